import json
import math

import numpy as np
import pandas as pd
import pytest

from modelkiln.operators import splits
from modelkiln.plans.examples import read_examples, split_stratified, standardize_table
from modelkiln.queries import examples
from modelkiln.sources import npy
from tests.support import add_file, assert_rows_equal, read_input, make_arrow_table

SCHEMA = (
    "row_id bigint, gaps double, constant double, absent double, far double, target int"
)
EDGE_CASE_ROWS = [
    (9, 1.0, 0.1, None, 1e9 + 1, 0),
    (-4, math.inf, 0.1, math.nan, 1e9 + 2, 1),
    (2, 4.0, None, None, 1e9 + 6, 1),
    (30, math.nan, 0.1, None, 1e9 + 3, 0),
    (7, 1e6, 5.0, 5.0, 0.0, None),
]


@pytest.fixture(params=["dirty", "odd", "empty"])
def data_dir(request, dirty, tmp_path):
    if request.param == "dirty":
        return dirty
    rows = EDGE_CASE_ROWS if request.param == "odd" else []
    add_file(tmp_path, "raw_examples", make_arrow_table("raw_examples", rows, SCHEMA))
    return str(tmp_path)


def table(data_dir: str) -> pd.DataFrame:
    pdf = pd.read_parquet(f"{data_dir}/raw_examples.parquet").replace(
        [np.inf, -np.inf], np.nan
    )
    return pdf.set_index("row_id").sort_index()


def by_row_id(df) -> pd.DataFrame:
    return df.toPandas().set_index("row_id").sort_index()


def assert_evenly_distributed(mask: pd.Series, low: float, high: float) -> None:
    assert mask.astype(float).rolling(1000).mean().dropna().between(low, high).all()


def test_standardization_matches_pandas(spark, data_dir):
    pdf = table(data_dir).dropna(subset="target")
    features = pdf.drop(columns="target")
    imputed = features.fillna(features.mean())
    scaled = ((features - imputed.mean()) / imputed.std(ddof=0)).fillna(0)
    scaled.loc[:, features.nunique() < 2] = 0.0
    expected = zip(pdf.index, scaled.values.tolist(), pdf.target)
    assert_rows_equal(examples.standardize_examples(spark, data_dir), expected)


def test_scaler_and_feature_list_are_written(spark, tmp_path):
    path = add_file(
        tmp_path,
        "raw_examples",
        make_arrow_table("raw_examples", EDGE_CASE_ROWS, SCHEMA),
    )
    standardize_table(spark, path, str(tmp_path))
    expected_stats = {
        "name": "gaps",
        "mean": 2.5,
        "deviation": np.std([1, 2.5, 4, 2.5]),
    }
    assert json.loads((tmp_path / "scaler.json").read_text())[0] == pytest.approx(
        expected_stats
    )
    assert json.loads((tmp_path / "features.json").read_text()) == {
        "features": ["gaps", "constant", "absent", "far"],
        "num_samples": 4,
        "num_features": 4,
        "num_dropped": 1,
    }


@pytest.mark.parametrize("layout", ["C", "F"])
def test_npy_file_is_read_into_multiple_partitions(
    spark, tmp_path, monkeypatch, layout
):
    monkeypatch.setattr(npy, "NUMBERS_PER_RANGE", 30)
    path = str(tmp_path / "my data.npy")
    values = np.arange(3 * 95).reshape(-1, 3)
    np.save(path, values.astype(">i2", order=layout))
    df = read_examples(spark, path)
    assert df.rdd.getNumPartitions() > 1
    assert_rows_equal(df, [(i, *row, None) for i, row in enumerate(values)])
    np.save(tmp_path / "my data_targets.npy", values[:, 0] % 2)
    assert_rows_equal(
        read_examples(spark, path), [(i, *row, i % 2) for i, row in enumerate(values)]
    )


def test_read_examples_parses_json_and_rejects_ragged_rows(spark, tmp_path):
    path = tmp_path / "data.json"
    path.write_text('{"data": [[1, null], [3, 4]], "target": [0, 1]}')
    assert_rows_equal(read_examples(spark, str(path)), [(0, 1, None, 0), (1, 3, 4, 1)])
    path.write_text("[[1], []]")
    with pytest.raises(ValueError, match="uneven length"):
        read_examples(spark, str(path))


def test_class_balance(spark, data_dir):
    pdf = table(data_dir)
    missing_by_class = (
        pdf.drop(columns="target").isna().any(axis=1).groupby(pdf.target, dropna=False)
    )
    expected = [(None if y != y else y, len(g), g.sum()) for y, g in missing_by_class]
    assert_rows_equal(examples.example_class_balance(spark, data_dir), expected)


def test_exact_stratified_split(spark, data_dir):
    actual = by_row_id(examples.stratified_split_exact(spark, data_dir))
    assert actual.target.to_dict() == table(data_dir).target.dropna().to_dict()
    for _, is_test in (actual.split == "test").groupby(actual.target):
        assert is_test.sum() == math.floor(len(is_test) / 5 + 0.5)
    assert_evenly_distributed(actual.split == "test", 0.1, 0.3)


def test_split_partitions_keep_features_and_target_together(spark, tiny, tmp_path):
    split_stratified(spark, f"{tiny}/raw_examples.parquet", str(tmp_path))
    partition_dirs = sorted(tmp_path.rglob("split=*"))
    assert [path.name for path in partition_dirs] == ["split=test", "split=train"]
    actual = (
        pd.concat(map(pd.read_parquet, partition_dirs)).set_index("row_id").sort_index()
    )
    pd.testing.assert_frame_equal(
        actual, table(tiny).dropna(subset="target"), check_dtype=False
    )


def test_three_way_split(spark, data_dir):
    actual = by_row_id(examples.random_split_three_way(spark, data_dir)).split
    assert list(actual.index) == list(table(data_dir).index)
    assert (sum(actual == "val"), sum(actual == "test")) == (
        len(actual) // 5,
        len(actual) // 10,
    )
    assert_evenly_distributed(actual == "train", 0.6, 0.8)


def test_stable_split_is_uniform_and_consistent_on_subsets(spark, dirty):
    actual = by_row_id(examples.stratified_split_approx(spark, dirty))
    is_test = actual.split == "test"
    midpoint = len(actual) // 2
    by_class = [group for _, group in is_test.groupby(actual.target)]
    for group in (*by_class, is_test[:midpoint], is_test[midpoint:]):
        assert abs(group.sum() - len(group) / 5) <= 2 * math.sqrt(len(group)) + 1
    subset_df = spark.createDataFrame(
        [(int(i),) for i in actual.index[::9]], "row_id bigint"
    )
    assert by_row_id(splits.stable_split(subset_df, ["row_id"])).split.equals(
        actual.split[::9]
    )


def test_minibatches_are_in_order(spark, data_dir):
    rows = sorted(
        (row["row_id"], row["target"]) for row in read_input(data_dir, "raw_examples")
    )
    expected = [
        (start // 16, *zip(*rows[start : start + 16]))
        for start in range(0, len(rows), 16)
    ]
    assert_rows_equal(examples.ordered_minibatches(spark, data_dir), expected)


def test_epoch_shuffles_are_uncorrelated_permutations(spark, dirty):
    actual = examples.epoch_shuffles(spark, dirty).toPandas()
    assert (actual.batch == actual.position // 32).all()
    positions = actual.pivot(index="row_id", columns="epoch", values="position")
    assert list(positions.index) == list(table(dirty).target.dropna().index)
    assert [sorted(positions[epoch]) for epoch in range(3)] == [
        list(range(len(positions)))
    ] * 3
    ranks = np.vstack([positions.values.T, np.arange(len(positions))])
    assert abs(np.corrcoef(ranks) - np.eye(4)).max() < 0.15


@pytest.mark.parametrize(
    "arrange",
    [
        lambda df: splits.stratified_split(df, ["id"], "label"),
        lambda df: splits.three_way_split(df, ["id"]),
        lambda df: splits.shuffle_epochs(df, ["id"], epochs=2),
    ],
)
def test_splits_and_shuffles_are_independent_of_partitioning(spark, arrange):
    def run_with_partitions(n_partitions):
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", n_partitions)
        return arrange(
            session.range(3000)
            .selectExpr("id", "id % 3 AS label")
            .repartition(n_partitions)
        )

    assert_rows_equal(run_with_partitions(1), run_with_partitions(17).collect())


def test_invalid_split_fractions_are_rejected(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        splits.three_way_split(spark.range(3), ["id"], 0.7, 0.4)
