"""Windowed aggregations that stay correct with arbitrarily late data.

A watermark bounds streaming state by dropping late rows. This module stores the input rows in a
table instead. A row only affects results for a limited time after its timestamp, so each batch
recomputes just the time ranges it affects, and the cost scales with the batch size rather than the
full history.
"""

from collections.abc import Callable, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelkiln.frames import (
    ROWS_PER_TASK,
    broadcast_if_small,
    cached,
    concurrent_output_writers,
)
from modelkiln.functions.times import SECONDS_PER_DAY, to_period_index, to_utc_date
from modelkiln.sources.ledgers import KeyedTable, Ledger, Scope, matching
from modelkiln.streaming.runner import run_batches


def time_proximity_scope(
    batch: DataFrame,
    time_column: str = "ts",
    keys: Sequence[str] = (),
    slot_seconds: int = 60,
    offsets: Sequence[int] = (0,),
) -> Scope:
    """Build a scope that selects stored rows close in time to batch rows with the same ``keys``.

    Time is divided into fixed slots. A row matches if its slot is at one of the ``offsets`` from
    the slot of a ``ts`` in the batch. Only the matching day partitions are read, however widely
    the batch's timestamps are spread.
    """
    batch_slots = batch.select(
        *keys, to_period_index("ts", slot_seconds).alias("_slot")
    ).distinct()
    shifted_slot = F.explode(F.array(*(F.col("_slot") + offset for offset in offsets)))
    slots = broadcast_if_small(
        batch_slots.select(*keys, shifted_slot.alias("_slot")).distinct()
    )

    # Collect only one row per calendar day.
    slot_start = F.col("_slot") * slot_seconds
    by_day = slots.groupBy(F.floor(slot_start / SECONDS_PER_DAY))
    time_ranges = [
        row[1:]
        for row in by_day.agg(
            F.min(slot_start), F.max(slot_start) + slot_seconds
        ).collect()
    ]
    days = {
        date(1970, 1, 1) + timedelta(day)
        for start, end in time_ranges
        for day in range(start // SECONDS_PER_DAY, (end - 1) // SECONDS_PER_DAY + 1)
    }
    start, end = (min(time_ranges)[0], max(time_ranges)[1]) if time_ranges else (0, 0)
    in_range = (
        f"{time_column} BETWEEN timestamp_seconds({start}) AND timestamp_seconds({end})"
    )

    def filter_to_scope(df: DataFrame) -> DataFrame:
        pruned = df.filter(F.col("day").isin(sorted(days))).filter(in_range)
        with_slot = pruned.withColumn(
            "_slot", to_period_index(time_column, slot_seconds)
        )
        return matching(slots)(with_slot).drop("_slot")

    return filter_to_scope


def maintain_windows(
    stream: DataFrame,
    compute: Callable[[DataFrame], DataFrame],
    output: str,
    table: str,
    *,
    time_column: str,
    identity: Sequence[str],
    reach_seconds: int,
    keys: Sequence[str] = (),
    every: str | None = None,
) -> DataFrame:
    """Incrementally maintain ``output/table`` as ``compute`` applied to all rows streamed so far.

    Each result is keyed by ``identity`` and ``time_column``. It must depend only on input rows
    with the same ``keys`` whose ``ts`` is at most ``reach_seconds`` before that time. ``compute``
    must ignore duplicate rows, which also makes batch replays idempotent. A day partition of
    ``output/inputs`` can be deleted once no more rows can arrive for that day or the next.
    """
    spark = stream.sparkSession
    inputs = Ledger(spark, f"{output}/inputs", ["day"])
    results = KeyedTable(
        spark, f"{output}/{table}", [*identity, time_column, "day"], ["day"]
    )

    def compute_results(df: DataFrame) -> DataFrame:
        return compute(df.drop("day")).withColumn("day", to_utc_date(time_column))

    def append_inputs(batch: DataFrame, is_backlog: bool) -> None:
        # Each task reading a backlog covers few days, so it can write without a shuffle. The many
        # small batches that follow are worth repartitioning into one file per day.
        with concurrent_output_writers(batch.sparkSession):
            inputs.append(batch, is_backlog)

    def process_batch(batch: DataFrame) -> None:
        if not results.exists():
            append_inputs(batch, is_backlog=True)
            results.restate(compute_results(inputs.read()))
            return
        with cached(batch):
            append_inputs(batch, is_backlog=batch.count() > ROWS_PER_TASK)
            window_inputs = inputs.read(
                time_proximity_scope(batch, "ts", keys, reach_seconds, (-1, 0, 1))
            )
            affected_scope = time_proximity_scope(
                batch, time_column, keys, reach_seconds, (0, 1)
            )
            results.restate(
                affected_scope(compute_results(window_inputs)), affected_scope
            )

    run_batches(
        stream.withColumn("day", to_utc_date("ts")), process_batch, output, every
    )
    return results.read().drop("day")
