"""Alert rules: a threshold breach starts as pending and fires once it lasts for the hold time."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from modelkiln.frames import repartition_by_keys
from modelkiln.functions.columns import switch
from modelkiln.functions.labels import format_label_key
from modelkiln.functions.numbers import round_for_comparison
from modelkiln.functions.times import SECONDS_PER_DAY
from modelkiln.operators.signals import Signal, count_samples, evaluate, render_template
from modelkiln.operators.timeseries import EvaluationGrid

_ALERT_KEY_COLUMNS = ("instance", "label_key", "rule")


@dataclass(frozen=True)
class AlertRule:
    """An alert condition and its message. ``description`` may also reference ``{limit}``."""

    name: str
    title: str
    signal: Signal
    direction: Literal["above", "below"]
    limit: float
    hold_seconds: int
    severity: str
    description: str

    def __post_init__(self):
        if self.direction not in ("above", "below"):
            raise ValueError(f"The direction of {self.name} must be 'above' or 'below'")

    def is_breached(self, value: Column) -> Column:
        """Check whether a value breaches the limit.

        The cheap raw comparison runs first, so most rows skip the expensive rounding.
        """
        if self.direction == "above":
            return (value > self.limit) & (round_for_comparison(value) > self.limit)
        return (value < self.limit) & (round_for_comparison(value) < self.limit)


def _switch_by_rule(
    rules: Sequence[AlertRule], value_fn: Callable[[AlertRule], object]
) -> Column:
    return switch(F.col("rule"), {rule.name: value_fn(rule) for rule in rules})


def _run_start(start_col: str, end_col: str, window: WindowSpec) -> Column:
    """Return the first step of the contiguous run containing each step range (gaps and islands)."""
    is_contiguous = F.lag(end_col).over(window).eqNullSafe(F.col(start_col) - 1)
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, 0)
    return F.max(F.when(~is_contiguous, F.col(start_col))).over(cumulative_window)


def find_alert_periods(
    samples: DataFrame,
    rules: Sequence[AlertRule],
    grid: EvaluationGrid = EvaluationGrid(),
) -> DataFrame:
    """Find each period of consecutive evaluation times during which a rule is breached.

    Every period has ``pending_at``, ``last_at`` and ``peak``. Periods that outlast the hold time
    also have ``firing_at`` and the ``value`` at that time. Periods are computed per day and then
    merged, so even a rule with a single series is spread across tasks.
    """
    hold_steps = _switch_by_rule(
        rules, lambda rule: math.ceil(rule.hold_seconds / grid.step_seconds)
    )
    daily_window = Window.partitionBy("day", *_ALERT_KEY_COLUMNS).orderBy("step")
    is_firing_candidate = F.col("step") <= F.col("first") + hold_steps
    breaches = (
        evaluate(samples, {rule.name: rule.signal for rule in rules}, grid)
        .withColumnRenamed("signal", "rule")
        .filter(_switch_by_rule(rules, lambda rule: rule.is_breached(F.col("value"))))
        .withColumn("day", F.floor(F.col("step") * grid.step_seconds / SECONDS_PER_DAY))
    )
    n_samples = count_samples(samples, (rule.signal for rule in rules))
    daily_periods = (
        repartition_by_keys(breaches, ["day", *_ALERT_KEY_COLUMNS], n_samples)
        .withColumn("first", _run_start("step", "step", daily_window))
        .groupBy("day", *_ALERT_KEY_COLUMNS, "first")
        .agg(
            F.max("step").alias("last"),
            F.min("value").alias("below"),
            F.max("value").alias("above"),
            F.collect_list(
                F.when(is_firing_candidate, F.struct("step", "value"))
            ).alias("opening"),
        )
    )
    alert_window = Window.partitionBy(*_ALERT_KEY_COLUMNS).orderBy("first")
    return (
        daily_periods.withColumn("start", _run_start("first", "last", alert_window))
        .withColumn("firing", F.col("start") + hold_steps)
        .groupBy(*_ALERT_KEY_COLUMNS, "start", "firing")
        .agg(
            F.max("last").alias("last"),
            F.min("below").alias("below"),
            F.max("above").alias("above"),
            F.expr("max(map_from_entries(opening)[firing]) AS value"),
        )
        .select(
            *_ALERT_KEY_COLUMNS,
            format_label_key("label_key").alias("labels"),
            grid.time("start").alias("pending_at"),
            grid.time("last").alias("last_at"),
            grid.time(F.expr("if(firing <= last, firing, NULL)")).alias("firing_at"),
            grid.time(F.expr("last + 1")).alias("ended_at"),
            _switch_by_rule(rules, lambda rule: F.col(rule.direction)).alias("peak"),
            "value",
        )
    )


def build_notifications(periods: DataFrame, rules: Sequence[AlertRule]) -> DataFrame:
    """Build a notification with title, severity and description for each period that fired."""
    return periods.filter("firing_at IS NOT NULL").select(
        _switch_by_rule(rules, lambda rule: rule.title).alias("alert"),
        "instance",
        "labels",
        "firing_at",
        F.col("ended_at").alias("resolved_at"),
        _switch_by_rule(rules, lambda rule: rule.severity).alias("severity"),
        "value",
        _switch_by_rule(
            rules, lambda rule: render_template(rule.description, limit=rule.limit)
        ).alias("description"),
    )


def build_state_changes(periods: DataFrame) -> DataFrame:
    """Expand each alert period into one row per state transition.

    A period goes from ``pending`` to ``firing`` to ``resolved``, or ``pending`` to ``cancelled``.
    """
    changes = """stack(3, pending_at, 'pending', firing_at, 'firing',
        ended_at, nvl2(firing_at, 'resolved', 'cancelled')) AS (changed_at, state)"""
    return periods.selectExpr("rule", "instance", "labels", changes).filter(
        "changed_at IS NOT NULL"
    )
