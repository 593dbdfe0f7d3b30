"""Signal definitions and evaluation for dashboards and alert rules."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime, timedelta
from functools import reduce
from string import Formatter
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelkiln.frames import repartition_by_keys
from modelkiln.functions.columns import all_of, any_of, regexp_full_match, switch
from modelkiln.functions.labels import get_label_value, select_labels
from modelkiln.operators.timeseries import (
    SERIES_KEY_COLUMNS,
    EvaluationGrid,
    get_latest_values,
    get_sample_label,
    compute_window_rates,
)

_POINT_KEY_COLUMNS = ("signal", "instance", "label_key", "step")

_ALLOWED_VALUES = {
    "reading": ("latest", "slope", "rate"),
    "combine": (None, "sum", "mean"),
    "unit": ("plain", "percent", "percent_used"),
}


@dataclass(frozen=True)
class Signal:
    """A metric query, optionally aggregated across series and divided by another metric.

    ``equal``, ``unequal`` and ``matching`` filter series by label; ``matching`` uses a full-match
    regular expression. ``combine`` aggregates series grouped by the labels in ``by``, which may
    include ``instance``. Without ``combine``, each series is evaluated separately. A ratio is
    produced where both metrics have a value for the same labels, and is null if the divisor is 0.
    ``percent`` converts a fraction to a percentage, and ``percent_used`` converts a free or idle
    fraction to the percentage in use.
    """

    metric: str
    reading: Literal["latest", "slope", "rate"] = "latest"
    divided_by: str | None = None
    equal: Mapping[str, str] = field(default_factory=dict)
    unequal: Mapping[str, str] = field(default_factory=dict)
    matching: Mapping[str, str] = field(default_factory=dict)
    combine: Literal["sum", "mean"] | None = None
    by: Sequence[str] = ()
    unit: Literal["plain", "percent", "percent_used"] = "plain"

    def __post_init__(self):
        for name, choices in _ALLOWED_VALUES.items():
            if getattr(self, name) not in choices:
                raise ValueError(f"A signal's {name} must be one of {choices}")

    @property
    def metrics(self) -> list[str]:
        """The names of the metric and, if set, the divisor metric."""
        return [name for name in (self.metric, self.divided_by) if name]

    def selects(self, samples: DataFrame) -> Column:
        """Return a predicate on ``samples`` for this signal's metrics and label filters."""
        return all_of(
            [
                F.col("metric").isin(self.metrics),
                *(
                    get_sample_label(samples, n) == value
                    for n, value in self.equal.items()
                ),
                *(
                    get_sample_label(samples, n) != value
                    for n, value in self.unequal.items()
                ),
                *(
                    regexp_full_match(get_sample_label(samples, n), p)
                    for n, p in self.matching.items()
                ),
            ]
        )


@dataclass(frozen=True)
class Panel:
    """A dashboard panel: a signal and a legend template with ``{name}`` label placeholders."""

    name: str
    signal: Signal
    legend: str


def _compute_readings(
    samples: DataFrame,
    signals: Mapping[str, Signal],
    grid: EvaluationGrid,
    n_samples: int,
) -> DataFrame:
    """Compute per-series readings for each signal. Rate and non-rate signals must not be mixed."""
    filtered_df = samples.filter(
        any_of(signal.selects(samples) for signal in signals.values())
    )
    if any(signal.reading == "rate" for signal in signals.values()):
        points = compute_window_rates(filtered_df, grid, n_samples)
    else:
        points = get_latest_values(filtered_df, grid, n_samples).withColumnRenamed(
            "value", "latest"
        )

    def build_reading_struct(name: str, signal: Signal) -> Column:
        instance = F.col("instance")
        key = F.col("label_key")
        if signal.combine:
            instance = instance if "instance" in signal.by else F.lit("")
            key = select_labels(
                key, [label for label in signal.by if label != "instance"]
            )
        is_divisor = F.col("metric") != signal.metric
        fields = (F.lit(name), instance, key, is_divisor, F.col(signal.reading))
        names = ("signal", *SERIES_KEY_COLUMNS[1:], "is_divisor", "reading")
        reading_struct = F.struct(
            *(column.alias(alias) for column, alias in zip(fields, names))
        )
        return (
            F.when(signal.selects(points), reading_struct)
            if len(signals) > 1
            else reading_struct
        )

    reading_structs = F.array(
        *(build_reading_struct(name, signal) for name, signal in signals.items())
    )
    return points.select("step", F.inline(reading_structs)).filter(
        "reading IS NOT NULL"
    )


def _signal_value(signal: Signal) -> Column:
    def operand_sql(prefix: str) -> str:
        return (
            f"{prefix}_sum / {prefix}_count"
            if signal.combine == "mean"
            else f"{prefix}_sum"
        )

    value_sql = (
        f"try_divide({operand_sql('top')}, {operand_sql('bottom')})"
        if signal.divided_by
        else operand_sql("top")
    )
    unit_templates = {
        "plain": "{}",
        "percent": "100 * ({})",
        "percent_used": "100 * (1 - {})",
    }
    return F.expr(unit_templates[signal.unit].format(value_sql))


def _get_step_bucket(signals: Mapping[str, Signal], grid: EvaluationGrid) -> Column:
    """Return the step bucket used as a partition key when shuffling readings.

    Unaggregated series are bucketed by block, so their repeated labels compress well. Aggregated
    series are bucketed by step, because any number of them may contribute to a single point.
    """
    unaggregated_names = [
        name for name, signal in signals.items() if not signal.combine
    ]
    block = F.floor(F.col("step") / grid.block_steps)
    return F.when(F.col("signal").isin(unaggregated_names), block).otherwise(
        F.col("step")
    )


def count_samples(samples: DataFrame, signals: Iterable[Signal]) -> int:
    """Return an upper bound on the number of samples the signals read, ignoring label filters."""
    metrics = [name for signal in signals for name in signal.metrics]
    return samples.filter(F.col("metric").isin(metrics)).count()


def evaluate(
    samples: DataFrame,
    signals: Mapping[str, Signal],
    grid: EvaluationGrid = EvaluationGrid(),
) -> DataFrame:
    """Compute the ``value`` of each named ``signal`` per ``instance``, ``label_key`` and ``step``.

    Regardless of the number of signals, the samples are counted by metric and scanned at most
    twice: once for rate signals and once for the rest. The numerator and denominator of a ratio
    are computed in the same aggregation, which avoids a join.
    """
    rate_signals = {
        name: signal for name, signal in signals.items() if signal.reading == "rate"
    }
    non_rate_signals = {
        name: signal for name, signal in signals.items() if name not in rate_signals
    }
    reading_dfs, n_samples = [], 0
    for group in filter(None, (rate_signals, non_rate_signals)):
        n_group_samples = count_samples(samples, group.values())
        reading_dfs.append(_compute_readings(samples, group, grid, n_group_samples))
        n_samples += n_group_samples
    readings = reduce(DataFrame.union, reading_dfs)
    step_bucket = _get_step_bucket(signals, grid)
    # Map-side aggregation only reduces the shuffle for signals aggregated across instances.
    if any(
        not signal.combine or "instance" in signal.by for signal in signals.values()
    ):
        readings = repartition_by_keys(
            readings, ["signal", "instance", "label_key", step_bucket], n_samples
        )
    non_ratio_names = [
        name for name, signal in signals.items() if not signal.divided_by
    ]
    value = switch(
        F.col("signal"),
        {name: _signal_value(signal) for name, signal in signals.items()},
    )
    return (
        readings.groupBy(*_POINT_KEY_COLUMNS, step_bucket)
        .agg(
            F.expr("sum(if(is_divisor, NULL, reading)) AS top_sum"),
            F.expr("count_if(NOT is_divisor) AS top_count"),
            F.expr("sum(if(is_divisor, reading, NULL)) AS bottom_sum"),
            F.expr("count_if(is_divisor) AS bottom_count"),
        )
        .filter("top_count > 0")
        .filter(F.expr("bottom_count > 0") | F.col("signal").isin(non_ratio_names))
        .select(*_POINT_KEY_COLUMNS, value.alias("value"))
    )


def render_template(template: str, **constants: float) -> Column:
    """Render a string template for each row of a signal.

    ``{instance}`` and ``{value:.2f}`` refer to those columns, and ``{value:.1%}`` formats a
    fraction as a percentage. Any other placeholder is looked up in ``constants`` or else treated
    as a label, which may be missing.
    """
    parts = []
    for text, name, spec, _ in Formatter().parse(template):
        parts.append(F.lit(text))
        if name in constants:
            parts.append(F.lit(format(constants[name], spec)))
        elif name == "value" and spec.endswith("%"):
            parts.append(F.format_string(f"%{spec[:-1]}f%%", F.col("value") * 100))
        elif name == "value":
            parts.append(F.format_string(f"%{spec or 's'}", "value"))
        elif name == "instance":
            parts.append(F.col("instance"))
        elif name:
            parts.append(get_label_value(F.col("label_key"), name))
    return F.concat(*parts)


def build_dashboard_points(
    samples: DataFrame,
    panels: Sequence[Panel],
    start: datetime,
    end: datetime,
    grid: EvaluationGrid = EvaluationGrid(),
) -> DataFrame:
    """Build each panel's labelled points from ``start`` to ``end``, reading only needed samples."""
    ts = F.col("ts")
    lookback_start = start - timedelta(seconds=grid.window_seconds)
    panels_by_id = {str(index): panel for index, panel in enumerate(panels)}
    signals = {panel_id: panel.signal for panel_id, panel in panels_by_id.items()}
    points = evaluate(
        samples.filter((ts >= lookback_start) & (ts < end)), signals, grid
    )
    signal = F.col("signal")
    return points.select(
        switch(
            signal, {panel_id: panel.name for panel_id, panel in panels_by_id.items()}
        ).alias("panel"),
        switch(
            signal,
            {
                panel_id: render_template(panel.legend)
                for panel_id, panel in panels_by_id.items()
            },
        ).alias("legend"),
        grid.time("step").alias("t"),
        "value",
    ).filter(F.col("t").between(start, end) & F.col("value").isNotNull())
