"""Deterministic train/validation/test splits, shuffling and mini-batching.

Random keys are derived by hashing a row's ID columns with the seed, so results do not depend on
row order, partitioning or task retries.
"""

from collections.abc import Callable, Mapping, Sequence
from decimal import Decimal
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modelkiln.frames import broadcast_if_small
from modelkiln.functions.columns import all_of, any_of, quoted
from modelkiln.functions.numbers import draw
from modelkiln.operators.ordering import (
    get_random_key_slice,
    with_position,
    with_shuffled_position,
)

_SHARE_RESOLUTION = 1_000_000

# Maps a total row count to the row count of each holdout split.
SplitSizesFn = Callable[[Column], Mapping[str, Column]]


def exact_fraction_of(n: Column, fraction: float) -> Column:
    """Compute ``n * fraction`` in decimal arithmetic to avoid floating-point rounding errors."""
    return n * F.lit(Decimal(str(fraction)))


def get_split_for_position(position: Column, sizes: Mapping[str, Column]) -> Column:
    """Return the split for a position. Named splits fill in order; the remainder is ``train``."""
    upper_bounds = zip(sizes, accumulate(sizes.values()))
    return F.coalesce(
        *(F.when(position < bound, name) for name, bound in upper_bounds),
        F.lit("train"),
    )


def _find_split_boundaries(
    random_keys: DataFrame, split_sizes_fn: SplitSizesFn
) -> DataFrame:
    """Return one row per stratum with its row count ``_n`` and split boundaries ``_cuts``.

    Each boundary holds the random key at which a split ends and the ``start`` and ``end`` ranks of
    the rows with that key. A histogram locates the key slices that contain a boundary, so only the
    keys in those slices are sorted.
    """

    def with_rank_range(
        counts: DataFrame, keys: Sequence[str], order_column: str, offset: Column
    ) -> DataFrame:
        end = offset + F.sum("count").over(
            Window.partitionBy(*keys).orderBy(order_column)
        )
        return counts.withColumn("_end", end).withColumn(
            "_start", F.col("_end") - F.col("count")
        )

    last_ranks = [end - 1 for end in accumulate(split_sizes_fn(F.col("_n")).values())]
    has_boundary = any_of(
        (F.col("_start") <= rank) & (rank < F.col("_end")) for rank in last_ranks
    )
    stratum_keys = ["_stratum"]
    slice_keys = ["_stratum", "_slice"]
    sliced_df = random_keys.withColumn(
        "_slice", get_random_key_slice(random_keys, "_draw")
    )
    histogram = with_rank_range(
        sliced_df.groupBy(slice_keys).count(), stratum_keys, "_slice", F.lit(0)
    )
    histogram = histogram.withColumn(
        "_n", F.sum("count").over(Window.partitionBy(*stratum_keys))
    )
    boundary_slices = broadcast_if_small(
        histogram.filter(has_boundary).select(*slice_keys, "_start", "_n")
    )
    counts = (
        sliced_df.join(boundary_slices, slice_keys)
        .groupBy(*boundary_slices.columns, "_draw")
        .count()
    )
    boundary_sql = "struct(_draw AS draw, _start AS start, _end AS end)"
    return (
        with_rank_range(counts, slice_keys, "_draw", F.col("_start"))
        .filter(has_boundary)
        .groupBy(*stratum_keys)
        .agg(
            F.max("_n").alias("_n"),
            F.expr(f"sort_array(collect_list({boundary_sql})) AS _cuts"),
        )
    )


def _exact_split(
    df: DataFrame,
    id_columns: Sequence[str],
    stratify_by: Sequence[str],
    split_sizes_fn: SplitSizesFn,
    seed: int,
) -> DataFrame:
    """Split each stratum at exact random key ranks without sorting or shuffling the full table.

    Boundaries are computed from the key columns alone, and each row is assigned a split by
    comparing its random key with them. Only rows whose key equals a boundary, which share the same
    ID, need to be ranked.
    """
    columns = [quoted(name) for name in df.columns if name != "split"]
    labelled_df = df.filter(all_of(F.col(name).isNotNull() for name in stratify_by))
    stratum = F.struct(*stratify_by) if stratify_by else F.lit(0)
    keyed_df = labelled_df.withColumns(
        {"_stratum": stratum, "_draw": draw(seed, *id_columns)}
    )
    boundaries = broadcast_if_small(
        _find_split_boundaries(keyed_df.select("_stratum", "_draw"), split_sizes_fn)
    )
    joined_df = keyed_df.join(boundaries, "_stratum", "left").withColumns(
        {
            "_after": F.expr(
                "nvl(array_max(filter(_cuts, cut -> cut.draw < _draw).end), 0)"
            ),
            "_tied": F.expr("get(filter(_cuts, cut -> cut.draw = _draw).start, 0)"),
        }
    )
    sizes = split_sizes_fn(F.zeroifnull("_n"))
    rank = F.row_number().over(
        Window.partitionBy("_stratum", "_draw").orderBy(*columns)
    )
    non_boundary_df = joined_df.filter("_tied IS NULL").withColumn(
        "split", get_split_for_position(F.col("_after"), sizes)
    )
    boundary_df = joined_df.filter("_tied IS NOT NULL").withColumn(
        "_tied", F.col("_tied") + rank - 1
    )
    boundary_df = boundary_df.withColumn(
        "split", get_split_for_position(F.col("_tied"), sizes)
    )
    return non_boundary_df.select(*columns, "split").union(
        boundary_df.select(*columns, "split")
    )


def _validate_fractions(*fractions: float) -> None:
    if min(fractions) < 0 or sum(fractions) > 1:
        raise ValueError(
            f"Held-out shares must lie between 0 and 1 together, not {fractions}"
        )


def stratified_split(
    df: DataFrame,
    id_columns: Sequence[str],
    label_column: str,
    test_size: float = 0.2,
    seed: int = 42,
) -> DataFrame:
    """Add a train/test ``split``, rounding each label's test count and dropping null labels."""
    _validate_fractions(test_size)
    return _exact_split(
        df,
        id_columns,
        [label_column],
        lambda n: {"test": F.round(exact_fraction_of(n, test_size))},
        seed,
    )


def compute_holdout_sizes(
    n: Column, val_size: float = 0.2, test_size: float = 0.1
) -> dict[str, Column]:
    """Return the ``val`` and ``test`` row counts for ``n`` rows, rounded down."""
    _validate_fractions(val_size, test_size)
    return {
        "val": F.floor(exact_fraction_of(n, val_size)),
        "test": F.floor(exact_fraction_of(n, test_size)),
    }


def three_way_split(
    df: DataFrame,
    id_columns: Sequence[str],
    val_size: float = 0.2,
    test_size: float = 0.1,
    seed: int = 42,
) -> DataFrame:
    """Add an unstratified ``split`` column (``val``, ``test`` or ``train``) with exact sizes."""
    return _exact_split(
        df,
        id_columns,
        [],
        lambda n: compute_holdout_sizes(n, val_size, test_size),
        seed,
    )


def stable_split(
    df: DataFrame, id_columns: Sequence[str], test_size: float = 0.2, seed: int = 42
) -> DataFrame:
    """Add a hash-based ``split``: sizes are approximate, but new rows never reassign old ones."""
    _validate_fractions(test_size)
    is_test = (
        F.pmod(draw(seed, *id_columns), _SHARE_RESOLUTION)
        < test_size * _SHARE_RESOLUTION
    )
    return df.withColumn("split", F.when(is_test, "test").otherwise("train"))


def with_batch(
    df: DataFrame, order_columns: Sequence[str], batch_size: int
) -> DataFrame:
    """Add each row's ``position`` in the given sort order and its mini-batch index ``batch``."""
    return with_position(df, order_columns).withColumn(
        "batch", F.expr(f"position div {batch_size:d}")
    )


def shuffle_epochs(
    df: DataFrame,
    id_columns: Sequence[str],
    epochs: int,
    batch_size: int = 32,
    seed: int = 42,
) -> DataFrame:
    """Replicate the rows for each ``epoch``, with a reshuffled ``position`` and ``batch``."""
    replicated_df = df.withColumn("epoch", F.explode(F.lit(list(range(epochs)))))
    shuffled_df = with_shuffled_position(replicated_df, id_columns, ["epoch"], seed)
    return shuffled_df.withColumn("batch", F.expr(f"position div {batch_size:d}"))
