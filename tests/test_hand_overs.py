"""Integration tests for chained jobs, from ETL through release and scoring."""

import json
import re
from datetime import date

import numpy as np
import pandas as pd
import pytest
from modelkiln.plans import release
from modelkiln.plans.loaders import build_loader
from modelkiln.queries import images
from tests.support import add_file, assert_rows_equal, read_published_rows, stored_files

SMALL_ENSEMBLE_PARAMS = '{"n_estimators": 5, "max_depth": 3}'


def test_releases_trained_model_using_only_its_package(spark, tiny, tmp_path):
    def release_with_limits(limits):
        return release.release_package(
            spark, str(package_path), "again", str(tmp_path), limits
        ).first()

    args = (
        spark,
        f"{tiny}/raw_examples.parquet",
        "m",
        str(tmp_path),
        "xgboost",
        SMALL_ENSEMBLE_PARAMS,
    )
    rejected_row = release.train_and_release(*args, threshold=2).first()
    assert rejected_row[2:] == (False, None, "not_approved", *[None] * 5)
    assert not (tmp_path / "releases").exists()

    row = release.train_and_release(*args, '{"accuracy": 0.5}', threshold=0).first()
    (package_path,) = (tmp_path / "packages/1.0.0").iterdir()
    assert (row.status, row.n_timed, row.failed, row.deployment) == (
        "valid",
        1000,
        [],
        "dry_run",
    )
    validation = json.loads((tmp_path / "releases/m/1.0.0/validation.json").read_text())
    assert validation["values"] == {
        "accuracy": row.accuracy,
        "latency_ms": row.latency_ms,
    }
    assert (
        validation["metadata"]["metrics"]["accuracy"] == row.accuracy
        and row.latency_ms > 0
    )
    assert (tmp_path / "releases/m/1.0.0/deployment.json").exists()

    invalid_row = release_with_limits('{"accuracy": 2, "latency_ms": 0}')
    assert (invalid_row.status, invalid_row.failed) == (
        "invalid",
        ["accuracy", "latency_ms"],
    )
    assert not (tmp_path / "again/1.0.0/deployment.json").exists()
    with pytest.raises(FileNotFoundError, match="neither"):
        release.release_package(spark, str(tmp_path), "m", str(tmp_path))


def test_images_are_split_shuffled_and_batched(spark, small):
    loader_df = images.build_image_loaders(spark, small)
    prepared_df = images.image_tensors_resized(spark, small).drop("probe")
    assert_rows_equal(loader_df.select(prepared_df.columns), prepared_df.collect())
    loader_pdf = loader_df.toPandas().sort_values("position")
    n_rows = len(loader_pdf)
    splits = dict(iter(loader_pdf.groupby("split")))
    assert (len(splits["val"]), len(splits["test"])) == (n_rows // 5, n_rows // 10)
    assert all(
        split.position.tolist() == list(range(len(split))) for split in splits.values()
    )
    assert (loader_pdf.batch == loader_pdf.position // 32).all()
    assert (splits["train"].class_idx.diff() != 0).mean() > 0.5


def test_explicit_splits_require_both_val_and_test(spark, tiny, tmp_path, caplog):
    image_bytes = max(stored_files(tiny, "images").values(), key=len)
    paths = ["a/cat/1.png", "a/dog/1.png", "b/dog/2.png", "b/dog/1.png"]
    files = [(path, image_bytes) for path in paths] + [("c/cat/1.png", b"")]
    files.append(("d/x.csv", b"f,target\n" + b"1,0\n" * 10))
    store_path = add_file(tmp_path, "stored_files", files)

    def build(train, **options):
        return build_loader(
            spark, store_path, train, str(tmp_path), batch_size=1, **options
        )

    loader_df = build(
        "a", val="b", test="c", transform=lambda _: np.ones((3, 224, 224))
    )
    assert_rows_equal(
        loader_df.where("split != 'train'").select(
            "path", "class_idx", "batch", "channel_means"
        ),
        [
            ("b/dog/1.png", 1, 0, [1.0] * 3),
            ("b/dog/2.png", 1, 1, [1.0] * 3),
            ("c/cat/1.png", 0, 0, [0.0] * 3),
        ],
    )
    assert read_published_rows(spark, tmp_path / "unreadable") == [
        {"path": "c/cat/1.png"}
    ]
    assert json.loads((tmp_path / "class_mapping.json").read_text()) == {
        "0": "cat",
        "1": "dog",
    }

    split_sizes = pd.Series(
        row.split for row in build("d/x.csv", val="b").collect()
    ).value_counts()
    assert (
        split_sizes.to_dict() == {"train": 7, "val": 2, "test": 1}
        and "Ignoring b" in caplog.text
    )
    for missing_path in ("nowhere", "d/y.csv"):
        with pytest.raises(FileNotFoundError):
            build(missing_path)
