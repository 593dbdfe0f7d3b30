"""Running aggregates and row numbers over groups of any size.

A standard window function processes a whole group in one task. Here each group is split into
*slices*, which are contiguous ranges of its sort order. The window is evaluated within each slice,
then combined with offsets from the other slices, joined from a table with one row per slice.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from modelkiln.frames import materialize
from modelkiln.functions.numbers import draw

RANDOM_SLICES_PER_TASK = 64

_AGGREGATE_FUNCTIONS = {"sum": F.sum, "min": F.min, "max": F.max}
_COMBINE_FUNCTIONS = {
    "sum": lambda left, right: F.coalesce(left + right, left, right),
    "min": F.least,
    "max": F.greatest,
}


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of ``value`` over a window frame within a group; null if the frame is empty.

    ``rows`` selects the frame: ``through`` (up to and including the current row), ``before``,
    ``after`` or ``all``.
    """

    function: Literal["sum", "min", "max"]
    value: Column | str
    rows: Literal["through", "before", "after", "all"] = "through"


def _build_window_spec(
    keys: Sequence[str], order: Sequence[str], frame: str
) -> WindowSpec:
    window = Window.partitionBy(*keys)
    if frame == "all":
        return window
    # Spark recomputes an unbounded following frame for every row, so reverse the sort order and
    # use a preceding frame instead.
    window = window.orderBy(*(map(F.desc, order) if frame == "after" else order))
    return window.rowsBetween(
        Window.unboundedPreceding, 0 if frame == "through" else -1
    )


def _compute_slice_offsets(
    sliced: DataFrame, keys: Sequence[str], aggregates: dict[str, RunningAggregate]
) -> DataFrame:
    """Compute each slice's offsets from the rest of its group, for groups with multiple slices."""
    partial_aggs, offset_cols = [], []
    for name, spec in aggregates.items():
        agg_fn = _AGGREGATE_FUNCTIONS[spec.function]
        offset_window = _build_window_spec(
            keys, ["_slice"], "before" if spec.rows == "through" else spec.rows
        )
        partial_aggs.append(agg_fn(spec.value).alias(name))
        offset_cols.append(agg_fn(name).over(offset_window).alias(f"_carried_{name}"))
    n_slices = F.count("*").over(_build_window_spec(keys, [], "all")).alias("_n_slices")
    slice_totals = sliced.groupBy(*keys, "_slice").agg(*partial_aggs)
    return slice_totals.select(*keys, "_slice", *offset_cols, n_slices).filter(
        "_n_slices > 1"
    )


def running(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    slice_id: Column | None = None,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add a column per aggregate, grouped by non-null ``keys`` and sorted ascending by ``order``.

    If given, ``slice_id`` must be a number that is non-decreasing in the sort order and keeps
    slices small. Otherwise the rows are range-partitioned, which adapts to any distribution, and
    checkpointed so the sampled partition bounds stay fixed across later passes and retries.
    """
    slice_keys = [*keys, "_slice"]
    local_aggs = {}
    global_aggs = {}
    for name, spec in aggregates.items():
        combine_fn = (
            F.coalesce if spec.rows == "all" else _COMBINE_FUNCTIONS[spec.function]
        )
        slice_window = _build_window_spec(slice_keys, order, spec.rows)
        local_aggs[name] = _AGGREGATE_FUNCTIONS[spec.function](spec.value).over(
            slice_window
        )
        global_aggs[name] = combine_fn(F.col(f"_carried_{name}"), F.col(name))

    if slice_id is None:
        partitioned = df.repartitionByRange(*keys, *order)
        sliced = materialize(partitioned.withColumn("_slice", F.spark_partition_id()))
        n_slices = sliced.rdd.getNumPartitions()
        if n_slices <= 1:
            return sliced.withColumns(local_aggs).drop("_slice")
        # Safe to broadcast: only a partition's first and last groups can span partitions, so there
        # are at most two offset rows per partition.
        offsets = F.broadcast(_compute_slice_offsets(sliced, keys, aggregates))
        sliced = sliced.repartitionById(n_slices, "_slice")
    else:
        sliced = df.withColumn("_slice", slice_id)
        offsets = _compute_slice_offsets(sliced, keys, aggregates)
    return (
        sliced.withColumns(local_aggs)
        .join(offsets, slice_keys, "left")
        .withColumns(global_aggs)
        .select(*df.columns, *aggregates)
    )


def with_position(
    df: DataFrame,
    order: Sequence[str],
    keys: Sequence[str] = (),
    slice_id: Column | None = None,
) -> DataFrame:
    """Add ``position``, a consecutive zero-based row number within each group."""
    numbered = running(
        df, keys, order, slice_id, position=RunningAggregate("sum", F.lit(1))
    )
    return numbered.withColumn("position", F.col("position") - 1)


def get_random_key_slice(df: DataFrame, random_key: Column | str) -> Column:
    """Derive a slice ID from the leading bits of a random key.

    Slices are evenly sized, and each is a small fraction of what one task can sort.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return F.shiftright(
        random_key, 64 - (n_partitions * RANDOM_SLICES_PER_TASK - 1).bit_length()
    )


def with_shuffled_position(
    df: DataFrame, id_cols: Sequence[str], keys: Sequence[str] = (), seed: int = 42
) -> DataFrame:
    """Add ``position`` in a pseudo-random order that is different for each group.

    The order depends on ``seed``, ``keys`` and ``id_cols``, not on the input partitioning.
    """
    keyed = df.withColumn("_draw", draw(seed, *keys, *id_cols))
    return with_position(
        keyed, ["_draw", *id_cols], keys, get_random_key_slice(df, "_draw")
    ).drop("_draw")
