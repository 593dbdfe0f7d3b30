"""Values and rates of monitoring time series on a regular grid of evaluation times.

A series is identified by a metric, an instance and a label set. Samples store their labels either
in a ``labels`` map or, as in the sample store, in a ``label_key``.

Windows have a short lookback, so each series is partitioned into time blocks that are processed
independently. The few samples that the next block also needs are replicated into it. A task
therefore handles at most one block of a series at a time, regardless of the series' length or
sample rate. Samples are counted first, unless the caller passes an upper bound ``n_samples``, so
that larger inputs increase the number of tasks rather than their size.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modelkiln.frames import repartition_by_keys
from modelkiln.functions.labels import (
    get_label_value,
    format_label_key,
    label,
    label_key,
)
from modelkiln.functions.numbers import is_finite
from modelkiln.functions.times import MICROS_PER_SECOND, to_period_index

SERIES_KEY_COLUMNS = ("metric", "instance", "label_key")
COUNTER_SUFFIXES = ("_total", "_sum", "_count")

# The hash comes first so that sorting rarely has to compare the long, similar string keys.
_BLOCK_KEY_COLUMNS = ("block_hash", "block", *SERIES_KEY_COLUMNS)


@dataclass(frozen=True)
class EvaluationGrid:
    """Evaluation times ``t = step * step_seconds``, each with the lookback ``[t - window, t)``."""

    step_seconds: int = 15
    window_seconds: int = 300
    windows_per_block: int = 12

    def __post_init__(self):
        if self.window_seconds <= 0 or self.window_seconds % self.step_seconds:
            raise ValueError("The window must be a whole, positive number of steps")

    @property
    def reach(self) -> int:
        """The number of steps a sample stays in the window after its first step."""
        return self.window_seconds // self.step_seconds - 1

    @property
    def block_steps(self) -> int:
        """The number of steps in a block."""
        return (self.reach + 1) * self.windows_per_block

    def first_step(self, timestamp: Column | str) -> Column:
        """Return the first step whose window contains ``timestamp``."""
        return to_period_index(timestamp, self.step_seconds) + 1

    def time(self, step: Column | str) -> Column:
        """Return the evaluation timestamp of a step."""
        step = F.col(step) if isinstance(step, str) else step
        return F.timestamp_seconds(step * self.step_seconds)


def get_sample_label(samples: DataFrame, name: str) -> Column:
    """Return the value of the label ``name``, or an empty string if it is missing."""
    if "label_key" in samples.columns:
        return get_label_value(F.col("label_key"), name)
    return label(F.col("labels"), name)


def select_valid_samples(samples: DataFrame) -> DataFrame:
    """Select finite-valued samples with labels as ``label_key``. Supports batch and streaming."""
    if "label_key" not in samples.columns:
        samples = samples.withColumn("label_key", label_key(F.col("labels")))
    return samples.filter(is_finite("value")).select(*SERIES_KEY_COLUMNS, "ts", "value")


def deduplicate_samples(samples: DataFrame) -> DataFrame:
    """Deduplicate samples by series and timestamp, keeping the maximum finite value."""
    return (
        select_valid_samples(samples)
        .groupBy(*SERIES_KEY_COLUMNS, "ts")
        .agg(F.max("value").alias("value"))
    )


def _step_sequence_sql(first: str, last: str) -> str:
    return f"if({first} <= {last}, sequence({first}, {last}), array())"


def _expand_samples_to_blocks(
    samples: DataFrame, grid: EvaluationGrid, n_samples: int | None
) -> DataFrame:
    """Replicate each sample into every block that needs it and add its step ranges in that block.

    A sample is in the window from ``from_step`` to ``until``. It is the latest sample through
    ``latest_until``, and the previous sample is also in the window through ``paired_until``. A
    decrease is treated as a counter reset to 0; through ``restarted_until``, the window contains a
    reset at or before this sample.
    """
    block_steps = grid.block_steps
    overlap_steps = grid.reach
    blocks_sql = f"explode(sequence(floor(first / {block_steps}), floor((first + {overlap_steps}) / {block_steps})))"
    block_window = Window.partitionBy(*_BLOCK_KEY_COLUMNS).orderBy("micros")
    window_exprs = {
        "number": F.row_number(),
        "previous_value": F.lag("value"),
        "previous_micros": F.lag("micros"),
        "paired_until": F.lag(F.col("first") + overlap_steps),
        "next_value": F.lead("value"),
        "next_first": F.lead("first"),
    }
    reset_until = F.max(F.expr("if(value < previous_value, paired_until, NULL)"))
    cumulative_window = block_window.rowsBetween(Window.unboundedPreceding, 0)
    increase_sql = "if(value < previous_value, value, value - previous_value)"
    block_samples = (
        select_valid_samples(samples)
        .select(
            *SERIES_KEY_COLUMNS, "value", F.unix_micros("ts"), grid.first_step("ts")
        )
        .toDF(*SERIES_KEY_COLUMNS, "value", "micros", "first")
        .withColumn("block", F.expr(blocks_sql))
        .withColumn("block_hash", F.xxhash64("block", *SERIES_KEY_COLUMNS))
    )
    return (
        repartition_by_keys(
            block_samples,
            ["block_hash"],
            samples.count() if n_samples is None else n_samples,
        )
        .groupBy(*_BLOCK_KEY_COLUMNS, "micros", "first")
        .agg(F.max("value").alias("value"))
        .withColumns(
            {name: expr.over(block_window) for name, expr in window_exprs.items()}
        )
        .withColumn("restarted_until", reset_until.over(cumulative_window))
        .selectExpr(
            "*",
            f"{increase_sql} / ((micros - previous_micros) / {MICROS_PER_SECOND}) AS slope",
            f"greatest(first, block * {block_steps}) AS from_step",
            f"least(first + {overlap_steps}, block * {block_steps} + {block_steps - 1}) AS until",
            "least(until, next_first - 1) AS latest_until",
        )
    )


def get_latest_values(
    samples: DataFrame,
    grid: EvaluationGrid = EvaluationGrid(),
    n_samples: int | None = None,
) -> DataFrame:
    """Return the latest ``value`` in the window for each series and ``step``.

    ``slope`` is the per-second increase since the previous sample, if that is also in the window.
    """
    return (
        _expand_samples_to_blocks(samples, grid, n_samples)
        .withColumn(
            "step", F.explode(F.expr(_step_sequence_sql("from_step", "latest_until")))
        )
        .selectExpr(
            *SERIES_KEY_COLUMNS,
            "step",
            "value",
            "if(step <= paired_until, slope, NULL) AS slope",
        )
    )


def compute_window_rates(
    samples: DataFrame,
    grid: EvaluationGrid = EvaluationGrid(),
    n_samples: int | None = None,
) -> DataFrame:
    """Compute counter rates for each series and ``step`` with at least two samples in the window.

    ``rate`` spans the window's first to last sample, without extrapolation, and ``irate`` uses only
    the last two. Increases between counter resets sum to a single difference, so a window needs
    only its oldest sample and its *peaks*: the latest sample and any immediately before a reset.
    Each sample is therefore replicated to about two windows, regardless of how many contain it.
    """
    peak_steps_sql = _step_sequence_sql("from_step", "peak_until")
    oldest_steps_sql = _step_sequence_sql(
        "greatest(from_step, peak_until + 1, paired_until + 1)", "until"
    )
    is_peak = "step <= peak_until"
    has_reset = "step <= restarted_until"
    first_peak_sql = f"max(if({is_peak} AND ({has_reset}) IS NOT TRUE, value, NULL))"
    post_reset_sum_sql = f"sum(if({is_peak} AND {has_reset}, value, 0))"
    return (
        _expand_samples_to_blocks(samples, grid, n_samples)
        .withColumn("peak_until", F.expr("if(next_value < value, until, latest_until)"))
        .withColumn(
            "step", F.expr(f"explode(concat({peak_steps_sql}, {oldest_steps_sql}))")
        )
        .groupBy(*_BLOCK_KEY_COLUMNS, "step")
        .agg(
            F.expr("max(number) - min(number) + 1L AS n_samples"),
            F.expr(
                f"({first_peak_sql} - min_by(value, number)) + {post_reset_sum_sql} AS increase"
            ),
            F.expr(f"(max(micros) - min(micros)) / {MICROS_PER_SECOND} AS seconds"),
            F.expr("max_by(slope, number) AS irate"),
        )
        .filter("n_samples > 1")
        .selectExpr(
            *SERIES_KEY_COLUMNS,
            "step",
            "n_samples",
            "increase",
            "increase / seconds AS rate",
            "irate",
        )
    )


def format_for_display(
    points: DataFrame, grid: EvaluationGrid = EvaluationGrid()
) -> DataFrame:
    """Convert ``label_key`` to a ``labels`` string and ``step`` to a timestamp ``t``."""
    formatted_df = points.withColumns(
        {"label_key": format_label_key("label_key"), "step": grid.time("step")}
    )
    return formatted_df.withColumnsRenamed({"label_key": "labels", "step": "t"})
