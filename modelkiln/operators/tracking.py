"""Runs with their parameters, tags and metrics, derived from the tracker's call log.

Calls are ordered by ``time_ms`` and then ``call_id``. Each current value is the minimum or maximum
of its calls in that order. These aggregations combine map-side and are unaffected by retried calls
or by how the log is partitioned, so the same functions can also merge new calls into stored results
incrementally.
"""

from collections.abc import Callable, Sequence
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modelkiln.frames import collect_at_most
from modelkiln.functions.columns import switch
from modelkiln.functions.times import to_utc_date, format_utc_millis
from modelkiln.operators.ordering import RunningAggregate, running

CALL_ORDER_COLUMNS = ("time_ms", "call_id")
RUN_ENTRY_KEY_COLUMNS = ("run_id", "name")
FOREST = "random_forest"
BOOSTING = "gradient_boosting"

# Each name is pivoted into a column of the comparison table, so exceeding this limit is an error.
MAX_COMPARED_NAMES = 10_000


def _select_one_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_columns: Sequence[str],
    agg_fn: Callable[[Column], Column],
) -> DataFrame:
    value_columns = [name for name in df.columns if name not in (*keys, *order_columns)]
    return (
        df.groupBy(*keys)
        .agg(agg_fn(F.struct(*order_columns, *value_columns)).alias("c"))
        .select(*keys, "c.*")
    )


def _select_named_calls(log: DataFrame, action: str, *value_exprs: str) -> DataFrame:
    calls = log.filter(F.col("action") == action).filter(
        "run_id IS NOT NULL AND name IS NOT NULL"
    )
    return calls.selectExpr(*RUN_ENTRY_KEY_COLUMNS, *CALL_ORDER_COLUMNS, *value_exprs)


def param_calls(log: DataFrame) -> DataFrame:
    """Select the ``log_param`` calls."""
    return _select_named_calls(log, "log_param", "text_value")


def tag_calls(log: DataFrame) -> DataFrame:
    """Select the ``set_tag`` calls."""
    return _select_named_calls(log, "set_tag", "text_value")


def metric_calls(log: DataFrame) -> DataFrame:
    """Select the ``log_metric`` calls, defaulting a null step to 0."""
    return _select_named_calls(
        log, "log_metric", "coalesce(step, 0) AS step", "num_value"
    )


def run_calls(log: DataFrame) -> DataFrame:
    """Select run starts and deletions as run records; deletions are inactive with no start time."""
    calls = log.filter("action IN ('start_run', 'delete_run') AND run_id IS NOT NULL")
    return calls.selectExpr(
        "run_id",
        "if(action = 'start_run', time_ms, NULL) AS start_ms",
        "call_id AS start_call_id",
        "experiment",
        "text_value AS run_name",
        "action = 'start_run' AS active",
    )


def experiment_calls(log: DataFrame) -> DataFrame:
    """Select the ``start_run`` calls that reference an experiment."""
    start_calls = log.filter(
        "action = 'start_run' AND run_id IS NOT NULL AND experiment IS NOT NULL"
    )
    return start_calls.select("experiment", *CALL_ORDER_COLUMNS)


def first_uses(calls: DataFrame) -> DataFrame:
    """Return each experiment's earliest call, which is the one that created it."""
    return _select_one_per_key(calls, ["experiment"], CALL_ORDER_COLUMNS, F.min)


def current_params(calls: DataFrame) -> DataFrame:
    """Return the first value of each run parameter, since parameters are immutable."""
    return _select_one_per_key(calls, RUN_ENTRY_KEY_COLUMNS, CALL_ORDER_COLUMNS, F.min)


def current_tags(calls: DataFrame) -> DataFrame:
    """Return the latest value of each run tag."""
    return _select_one_per_key(calls, RUN_ENTRY_KEY_COLUMNS, CALL_ORDER_COLUMNS, F.max)


def current_metrics(calls: DataFrame) -> DataFrame:
    """Return each run metric's latest value at its highest step, ignoring nulls and NaNs."""
    valid_calls = calls.filter("num_value IS NOT NULL AND NOT isnan(num_value)")
    return _select_one_per_key(
        valid_calls, RUN_ENTRY_KEY_COLUMNS, ("step", *CALL_ORDER_COLUMNS), F.max
    )


def current_runs(calls: DataFrame) -> DataFrame:
    """Return each started run as of its first start; it is ``active`` unless ever deleted."""
    first_start_sql = "min(struct(start_ms, start_call_id, experiment, run_name))"
    return (
        calls.groupBy("run_id")
        .agg(
            F.expr(f"{first_start_sql} FILTER (WHERE start_ms IS NOT NULL) AS start"),
            F.bool_and("active").alias("active"),
        )
        .filter("start IS NOT NULL")
        .select("run_id", "start.*", "active")
    )


def runs(log: DataFrame) -> DataFrame:
    """Return the started runs in a call log."""
    return current_runs(run_calls(log))


def metrics(log: DataFrame, names: Sequence[str] | None = None) -> DataFrame:
    """Return the current ``value`` of each run's metrics, optionally filtered to ``names``."""
    calls = metric_calls(log)
    if names is not None:
        calls = calls.filter(F.col("name").isin(list(names)))
    return current_metrics(calls).selectExpr(
        *RUN_ENTRY_KEY_COLUMNS, "num_value AS value"
    )


def _format_short_tags(log: DataFrame, run_ids: DataFrame) -> DataFrame:
    """Format each run's tags as ``name=value``, using the last segment of each dotted name."""
    return (
        tag_calls(log)
        .filter("text_value IS NOT NULL")
        .groupBy("run_id", F.substring_index("name", ".", -1).alias("short"))
        .agg(
            F.max_by("text_value", F.struct("name", *CALL_ORDER_COLUMNS)).alias("value")
        )
        .join(run_ids, "run_id", "left_semi")
        .groupBy("run_id")
        .agg(F.expr("sort_array(collect_list(concat(short, '=', value))) AS tags"))
    )


def _rank_runs(
    log: DataFrame, maximize: Sequence[str], minimize: Sequence[str], n: int
) -> DataFrame:
    """Return the top ``n`` active runs per experiment and metric.

    Spark also applies the rank limit before the shuffle, so a task sends at most ``n`` rows per
    group.
    """
    sort_signs = {**dict.fromkeys(maximize, -1), **dict.fromkeys(minimize, 1)}
    if not sort_signs:
        raise ValueError("Name at least one metric to rank by")
    rank_window = Window.partitionBy("experiment", "name").orderBy(
        F.col("value") * switch(F.col("name"), sort_signs), F.desc("start_ms"), "run_id"
    )
    return (
        runs(log)
        .filter("active AND experiment IS NOT NULL")
        .join(metrics(log, list(sort_signs)), "run_id")
        .withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") <= n)
    )


def best_runs(
    log: DataFrame,
    maximize: Sequence[str] = (),
    minimize: Sequence[str] = (),
    n: int = 5,
) -> DataFrame:
    """Return the top ``n`` active runs per experiment for each given metric, with their tags.

    Ties are broken by the latest start time and then the smallest run ID.
    """
    top_runs = _rank_runs(log, maximize, minimize, n)
    return top_runs.join(
        _format_short_tags(log, top_runs.select("run_id")), "run_id", "left"
    ).select(
        "experiment",
        F.col("name").alias("metric"),
        "rank",
        "run_id",
        "value",
        format_utc_millis(F.col("start_ms")).alias("start_time"),
        F.coalesce("tags", F.array()).alias("tags"),
    )


def get_best_run_metrics(log: DataFrame, metric: str = "accuracy") -> DataFrame:
    """Return all metrics of the active run with the highest ``metric`` in each experiment."""
    top_runs = _rank_runs(log, [metric], [], 1).select("experiment", "run_id")
    return top_runs.join(metrics(log), "run_id").select(
        "experiment", *RUN_ENTRY_KEY_COLUMNS, "value"
    )


def _collect_names(calls: DataFrame, max_names: int) -> list[str]:
    name_rows = collect_at_most(
        calls.select("name").distinct(), max_names, "names to compare"
    )
    return [row.name for row in name_rows]


def _deduplicate_column_names(names: Sequence[str]) -> list[str]:
    """Resolve case-insensitive name collisions by appending ``_2``, ``_3`` and so on."""
    reserved = {name.lower() for name in names}
    used = set()
    columns = []
    for name in names:
        candidates = (f"{name}_{suffix}" for suffix in count(2))
        available = (
            candidate
            for candidate in candidates
            if candidate.lower() not in reserved | used
        )
        columns.append(next(available) if name.lower() in used else name)
        used.add(columns[-1].lower())
    return columns


def compare_runs(
    log: DataFrame,
    run_ids: Sequence[str] | None = None,
    metric_names: Sequence[str] | None = None,
    param_names: Sequence[str] | None = None,
    max_names: int = MAX_COMPARED_NAMES,
) -> DataFrame:
    """Pivot to one row per run with a ``metric_`` or ``param_`` column per name (default: all)."""
    if run_ids is not None:
        log = log.filter(F.col("run_id").isin(list(run_ids)))
    model_types = current_tags(tag_calls(log).filter("name = 'model_type'"))
    comparison_df = runs(log).join(model_types, "run_id", "left")
    comparison_df = comparison_df.select(
        "run_id",
        format_utc_millis(F.col("start_ms")).alias("start_time"),
        F.coalesce("text_value", F.lit("Unknown")).alias("model_type"),
    )
    for prefix, names, calls, select_current, value_column in (
        ("metric", metric_names, metric_calls(log), current_metrics, "num_value"),
        ("param", param_names, param_calls(log), current_params, "text_value"),
    ):
        names = sorted(
            _collect_names(calls, max_names) if names is None else set(names)
        )
        pivot_exprs = [
            F.max(F.when(F.col("name") == name, F.col(value_column))).alias(
                f"{prefix}_{column}"
            )
            for name, column in zip(names, _deduplicate_column_names(names))
        ]
        if pivot_exprs:
            pivoted_df = (
                select_current(calls.filter(F.col("name").isin(names)))
                .groupBy("run_id")
                .agg(*pivot_exprs)
            )
            comparison_df = comparison_df.join(pivoted_df, "run_id", "left")
    return comparison_df


def select_daily_best_runs(log: DataFrame) -> DataFrame:
    """Select the better of the latest random forest and boosting runs per experiment and day.

    Runs are compared by F1, with ties going to gradient boosting. Days that lack either model type
    are omitted.
    """
    scores = (
        metrics(log, ["f1", "accuracy"])
        .groupBy("run_id")
        .agg(
            *(
                F.expr(f"max(if(name = '{n}', value, NULL)) AS {n}")
                for n in ("f1", "accuracy")
            )
        )
        .filter("f1 IS NOT NULL")
    )
    latest_run_sql = "min(struct(-start_ms, run_id, run_name, f1, accuracy))"
    return (
        runs(log)
        .filter("active AND experiment IS NOT NULL")
        .filter(F.col("run_name").isin(FOREST, BOOSTING))
        .join(scores, "run_id")
        .groupBy("experiment", to_utc_date(F.timestamp_millis("start_ms")).alias("day"))
        .agg(
            F.expr(f"{latest_run_sql} FILTER (WHERE run_name = '{FOREST}') AS forest"),
            F.expr(
                f"{latest_run_sql} FILTER (WHERE run_name = '{BOOSTING}') AS boosting"
            ),
        )
        .filter("forest IS NOT NULL AND boosting IS NOT NULL")
        .withColumn("winner", F.expr("if(forest.f1 > boosting.f1, forest, boosting)"))
        .selectExpr(
            "experiment",
            "day",
            "winner.run_name AS model_type",
            "winner.run_id",
            "winner.f1",
            "winner.accuracy",
            "if(forest.f1 > boosting.f1, boosting.run_id, forest.run_id) AS loser_run_id",
        )
    )


def get_etl_wait_outcomes(log: DataFrame, timeout_seconds: int = 3600) -> DataFrame:
    """Classify each run's wait for that day's ETL as ``ready``, ``blocked`` or ``timed_out``.

    Uses the latest terminal status at or before the run's start, falling back to the first one
    after it within the timeout. Run starts and statuses are unioned into one timeline to avoid a
    many-to-many join.
    """
    terminal_calls = log.filter("""action = 'etl_status' AND experiment IS NOT NULL
        AND text_value IN ('completed', 'failed', 'skipped')""")
    statuses = terminal_calls.groupBy("experiment", "time_ms").agg(
        F.max(F.struct("time_ms", "call_id", "text_value")).alias("status")
    )
    run_starts = runs(log).selectExpr("experiment", "start_ms AS time_ms", "run_id")
    timeline = statuses.unionByName(run_starts, allowMissingColumns=True)
    # Statuses have a null run ID, so they sort before runs that start in the same millisecond.
    adjacent_statuses = running(
        timeline.withColumn("day", to_utc_date(F.timestamp_millis("time_ms"))),
        ["experiment", "day"],
        ["time_ms", "run_id"],
        earlier=RunningAggregate("max", "status", "before"),
        later=RunningAggregate("min", "status", "after"),
    )
    timeout_ms = timeout_seconds * 1000
    effective_status_sql = (
        f"coalesce(earlier, if(later.time_ms - time_ms <= {timeout_ms}, later, NULL))"
    )
    return (
        adjacent_statuses.filter("run_id IS NOT NULL")
        .withColumn("deciding", F.expr(effective_status_sql))
        .selectExpr(
            "run_id",
            "experiment",
            """CASE WHEN deciding IS NULL THEN 'timed_out'
                WHEN deciding.text_value = 'completed' THEN 'ready' ELSE 'blocked' END outcome""",
            f"nvl2(deciding, greatest(deciding.time_ms - time_ms, 0), {timeout_ms}) AS waited_ms",
        )
    )
