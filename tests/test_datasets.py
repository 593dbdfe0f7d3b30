from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from modelkiln.plans.datasets import build_loaders, load_datasets
from modelkiln.queries import datasets
from modelkiln.sources.files import read_files
from tests.plain_readers import npy, read_datasets
from tests.support import (
    add_file,
    assert_rows_equal,
    read_published_rows,
    to_records,
    stored_files,
)

GRID = np.arange(6).reshape(3, 2)

# Synthetic test files; many are deliberately malformed.
EDGE_CASE_FILES = {
    "csv": [
        b"a,target,b\n1,0,2\n1,0,2\n",
        b'\n\r\n"a,""x""\n",target\r\n"1.5","NA"\r\n\r\n -2e1 ,\r\n',
        b"\xef\xbb\xbftarget,a\n1,.5",
        b'"target"\n""\n3.\n',
        b"a,target\nnan,NULL\nN/A,null\nNaN,+1",
        b"a,target",
        b"a,target\n16777217,16777217\n",
        b"",
        b"a,Target\n1,2\n",
        b"a, target\n1,2\n",
        b'a,tar"get\n1,2\n',
        b"a,target\n1,2,3\n",
        b"a,target\n1,2\n1\n",
        b"a,target\n1,2\n \n",
        b"a,target\n1,two\n",
        b"a,target\n1, NA\n",
        b"a,target\n1d,2\n",
        b"a,target\ninf,2\n",
        b"a,target\n0x10,2\n",
        b'a,target\n"1,5",2\n',
        b"a,target\n\xff,2\n",
        ",".join([*map(str, range(5000)), "target"]).encode()
        + b"\n"
        + b"1," * 5000
        + b"2",
    ],
    "json": [
        b"[]",
        b"[{}]",
        b"[[], []]",
        b' [{"b": 1, "a": null}, {"c": 3e0, "target": 2, "b": -0.5}, {"a": 7}] ',
        b'[{"a": 1}, {"A": 2}]',
        b'[{"target": null}]',
        b"[ [1, null],\n[3, 123456789012345678901234567890]]",
        b'{"target": [1, null], "note": {"x": "y"}, "data": [[1], [2]]}',
        b'{"data": [], "target": []}',
        b"",
        b"7",
        b"null",
        b'"text"',
        b"{}",
        b"[1, 2]",
        b"[null]",
        b"[[1], null]",
        b'[{"a": 1}, null]',
        b'[{"a": 1}, [1]]',
        b'[[1], {"a": 1}]',
        b"[[1], [2, 3]]",
        b"[[[1]]]",
        b'[["1"]]',
        b'[[""]]',
        b'[["NaN"]]',
        b"[[NaN]]",
        b"[[true]]",
        b"[[01]]",
        b'[{"a": "1"}]',
        b'[{"a": [1]}]',
        b"[{'a': 1}]",
        b"[[1]] x",
        b"[[1]], [[2]]",
        b"[[1], [2]",
        b'{"data": [[1]]}',
        b'{"Data": [[1]], "target": [1]}',
        b'{"data": [[1]], "target": null}',
        b'{"data": [[1]], "target": [1, 2]}',
        b'{"data": [[1]], "target": ["cat"]}',
        b'{"data": [null], "target": [1]}',
        b'{"data": [1], "target": [1]}',
    ],
    "npy": [
        npy(GRID.astype(">i2")),
        npy(np.asfortranarray(GRID.astype("u1")), (2, 0)),
        npy(np.array([[np.nan, 0.1]]), (3, 0)),
        npy(GRID.astype("f2")),
        npy(np.empty((0, 4))),
        npy(np.empty((2, 0))),
        npy(GRID)[:-1],
        npy(GRID)[:40],
        npy(GRID)[:7],
        npy(GRID.ravel()),
        npy(GRID[None]),
        npy(GRID > 1),
        npy(GRID * 1j),
        npy(GRID.astype(object)),
        b"",
    ],
    "CSV": [b"a,target\n1,2\n"],
}
COMPANIONS = [
    npy([2, 0, 1]),
    npy([0.5, 1, 2]),
    npy([1, 2]),
    npy(GRID),
    npy(list("abc")),
    b"",
]


@pytest.fixture(scope="module")
def odd_files(spark, tmp_path_factory):
    files = {
        f"datasets/{suffix}{index}/train.{suffix}": content
        for suffix, contents in EDGE_CASE_FILES.items()
        for index, content in enumerate(contents)
    }
    for index, sidecar in enumerate(COMPANIONS):
        files[f"datasets/pair{index}/train.npy"] = npy(GRID)
        files[f"datasets/pair{index}/train_targets.npy"] = sidecar
    files["datasets/lone/x_targets.npy"] = npy([1])
    files |= {"datasets/csv": b"", "other/a.csv": b"target"}
    data_dir = tmp_path_factory.mktemp("odd-files")
    add_file(data_dir, "stored_files", files.items())
    return str(data_dir)


@pytest.fixture(params=["small", "odd_files"])
def store(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("suffix", ["csv", "json", "npy"])
def test_reader_matches_reference(spark, store, suffix):
    rows_by_path = read_datasets(stored_files(store, "datasets"))
    expected = [
        row
        for path, rows in rows_by_path.items()
        if path.endswith(suffix)
        for row in rows
    ]
    assert_rows_equal(
        getattr(datasets, f"read_{suffix}_datasets")(spark, store), expected
    )


def test_catalog_lists_all_files_except_target_sidecars(spark, store):
    files = stored_files(store, "datasets")
    rows_by_path, expected = read_datasets(files), []
    for path in files:
        suffix = next(
            (s for s in ("csv", "json", "npy") if path.endswith(f".{s}")), None
        )
        if path in rows_by_path:
            rows = rows_by_path[path]
            classes = {target for *_, target, has_target in rows if has_target} - {None}
            n_features = len(rows[0][2]) if rows else None
            expected.append(
                (path, suffix, "ok", len(rows), n_features, len(classes), False)
            )
        elif not path.endswith("_targets.npy"):
            status = "rejected" if suffix else "unsupported"
            expected.append((path, suffix, status, None, None, None, True))
    catalog_df = datasets.dataset_catalog(spark, store)
    assert_rows_equal(catalog_df.withColumn("reason", F.isnotnull("reason")), expected)


def test_read_files_includes_hidden_and_empty_files(spark, tmp_path):
    files = {
        "top/a": b"1",
        "top/_b/c/d.gz": b"2",
        "top/é [1]/.e": b"3",
        "top/f/empty": b"",
    }
    for path, content in {**files, "topmost/g": b"4"}.items():
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_bytes(content)
    (tmp_path / "top/vacant").mkdir()
    files_df = read_files(spark, tmp_path.as_uri(), "top").select(
        "path", "content", "size"
    )
    assert_rows_equal(
        files_df, [(path, content, len(content)) for path, content in files.items()]
    )


def test_read_files_recurses_and_skips_broken_symlinks(spark, tmp_path):
    paths = ["top/0", "top/a/1", "top/a/b/2", "top/a/c/3", "top/a/c/d/e/4"]
    for path in paths:
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_text(path)
    (tmp_path / "top/a/empty").mkdir()
    (tmp_path / "top/a/link").symlink_to(tmp_path / "nowhere")
    files_df = read_files(spark, tmp_path.as_uri(), "top").selectExpr(
        "path", "string(content)"
    )
    assert_rows_equal(files_df, zip(paths, paths))


def test_load_datasets_selects_named_columns_and_reports_rejected_files(
    spark, tmp_path
):
    tables_dir = tmp_path / "a store" / "tables"
    tables_dir.mkdir(parents=True)
    (tables_dir / "é 1.csv").write_text("a,label,b,c\n1,2,3,4\n")
    (tables_dir / "two.json").write_text('[{"c": 5, "a": 6, "label": 7}]')
    (tables_dir / "short.csv").write_text("a,label\n1,2\n")
    output = tmp_path / "output"
    paths = (str(tables_dir.parent), str(output))
    df = load_datasets(
        spark, *paths, target="label", features=["c", "a"], folder="tables"
    )
    assert_rows_equal(
        df,
        [
            ("tables/é 1.csv", 0, [4, 1], 2, True),
            ("tables/two.json", 0, [5, 6], 7, True),
        ],
    )
    assert read_published_rows(spark, output / "rejected") == [
        {
            "path": "tables/short.csv",
            "status": "rejected",
            "reason": "a feature column is missing",
        }
    ]


def test_loaders_use_predefined_splits_or_split_train_file(spark, store):
    by_dataset = defaultdict(dict)
    for path, rows in read_datasets(stored_files(store, "datasets")).items():
        _, dataset, name = path.split("/")
        by_dataset[dataset][name.split(".")[0]] = rows
    expected, batch_sizes = [], Counter()
    for dataset, files in by_dataset.items():
        is_presplit, n = files.keys() >= {"train", "val", "test"}, len(
            files.get("train", [])
        )
        sizes = {"train": n - n // 5 - n // 10, "val": n // 5, "test": n // 10}
        for split, size in sizes.items():
            rows = files.get(split, []) if is_presplit or split == "train" else []
            expected += [
                (path, row_no, dataset, is_presplit, y)
                for path, row_no, _, y, _ in rows
            ]
            positions = range(len(rows) if is_presplit else size)
            batch_sizes.update(
                (dataset, split, position // 32) for position in positions
            )

    result = datasets.build_data_loaders(spark, store)
    rows = to_records(result)
    assert_rows_equal(result.drop("split", "batch"), expected)
    assert (
        Counter((row["dataset"], row["split"], row["batch"]) for row in rows)
        == batch_sizes
    )
    for row in rows:
        if row["given_split"]:
            assert f"/{row['split']}." in row["path"]
            assert row["split"] == "train" or row["batch"] == row["row_no"] // 32


def test_loaders_shuffle_deterministically_transform_and_report_skipped_files(
    spark, tmp_path
):
    column = npy(np.arange(200).reshape(-1, 1))
    contents = {"train": column, "val": column, "test": b""}
    files = {f"datasets/a/{name}.npy": content for name, content in contents.items()}
    source = add_file(tmp_path, "stored_files", files.items())
    output = tmp_path / "output"

    def negate(features):
        return F.transform(features, lambda value: -value)

    first, second = (
        to_records(
            build_loaders(spark, source, str(output), transform=negate).orderBy(
                "row_no"
            )
        )
        for _ in range(2)
    )
    assert first == second
    assert [row["features"] for row in first] == [[-i] for i in range(200)]
    train_batches = [row["batch"] for row in first if row["split"] == "train"]
    assert train_batches != sorted(train_batches)
    skipped = {
        row["path"]: row["status"]
        for row in read_published_rows(spark, output / "skipped")
    }
    assert skipped == {
        "datasets/a/val.npy": "ignored",
        "datasets/a/test.npy": "rejected",
    }
