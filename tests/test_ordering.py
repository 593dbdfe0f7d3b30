from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from modelkiln.frames import broadcast_if_small, collect_at_most
from modelkiln.operators.ordering import RunningAggregate, running
from tests.support import assert_rows_equal

# Skewed data: one hot key accounts for most rows, and some values are null.
ROWS = [
    ("hot" if n % 5 else f"k{n % 35}", n, n * 7 % 11 if n % 4 else None)
    for n in range(400)
]


@pytest.mark.parametrize("slices", [None, "n div 50"])
def test_running_aggregates_match_python_reference(spark, slices):
    agg_funcs = {"sum": sum, "min": min, "max": max}
    window_frames = {
        "through": int.__le__,
        "before": int.__lt__,
        "after": int.__gt__,
        "all": lambda *_: 1,
    }
    expected = []
    for key, n, value in ROWS:
        group = [(m, v) for k, m, v in ROWS if k == key and v is not None]
        frame_values = [
            [v for m, v in group if in_frame(m, n)]
            for in_frame in window_frames.values()
        ]
        results = [
            f(values) if values else None
            for f in agg_funcs.values()
            for values in frame_values
        ]
        expected.append((key, n, value, *results))
    aggregates = {
        f"{f}_{frame}": RunningAggregate(f, "value", frame)
        for f in agg_funcs
        for frame in window_frames
    }
    df = spark.createDataFrame(ROWS, "key string, n int, value int")
    assert_rows_equal(
        running(df, ["key"], ["n"], slices and F.expr(slices), **aggregates), expected
    )


def test_hot_key_is_distributed_across_partitions(spark):
    df = spark.range(20_000).selectExpr("'hot' AS key", "id")
    running_count_df = running(df, ["key"], ["id"], n=RunningAggregate("sum", F.lit(1)))
    partition_sizes = (
        running_count_df.groupBy(F.spark_partition_id()).agg(F.count("n")).collect()
    )
    assert max(size for _, size in partition_sizes) < 20_000 / 5


def test_broadcast_and_collect_respect_row_limits(spark):
    for limit, should_broadcast in ((10, True), (9, False)):
        df = broadcast_if_small(spark.range(10), limit)
        assert (
            "broadcast" in df._jdf.queryExecution().analyzed().toString()
        ) == should_broadcast
        assert df.count() == 10
    with pytest.raises(ValueError, match="more than 9 things"):
        collect_at_most(spark.range(10), 9, "things")
