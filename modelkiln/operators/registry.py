"""Rebuild the model registry from its ``register`` and ``transition`` calls.

The calls describe a state machine but are not processed sequentially. A version number is a running
count of the model's registrations. A version stays in Staging or Production until its next
transition or the next archiving call into that stage, whichever comes first. Both are computed as
running aggregates, so even a heavily skewed model's calls are spread across many tasks.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from modelkiln.frames import prepare_for_skew_join
from modelkiln.operators import tracking
from modelkiln.operators.ordering import RunningAggregate, running
from modelkiln.operators.tracking import CALL_ORDER_COLUMNS

STAGES = ("None", "Staging", "Production", "Archived")
SERVING_STAGES = ("Production", "Staging")

# Version numbers are unique within a model, so this caps the number of rows per slice.
_VERSIONS_PER_SLICE = 1024


class RegistryState(NamedTuple):
    """The current ``versions``, the ``history`` of stage changes and the ``ignored`` calls."""

    versions: DataFrame
    history: DataFrame
    ignored: DataFrame


def registry_calls(call_log: DataFrame) -> DataFrame:
    """Select the ``register`` and ``transition`` calls from a call log."""
    return call_log.filter("action IN ('register', 'transition')").select(
        *CALL_ORDER_COLUMNS,
        "action",
        "model_name",
        "run_id",
        "model_version",
        "stage",
        "archive_existing",
    )


def _validate_calls(call_log: DataFrame) -> DataFrame:
    """Deduplicate calls, adding a running ``n_versions`` per model and a ``reason`` if invalid."""
    calls = running(
        registry_calls(call_log).distinct(),
        ["model_name"],
        CALL_ORDER_COLUMNS,
        n_versions=RunningAggregate("sum", F.expr("int(action = 'register')")),
    )
    reason_sql = f"""CASE
        WHEN model_name IS NULL THEN 'no model name'
        WHEN action = 'register' THEN NULL
        WHEN n_versions = 0 THEN 'unknown model'
        WHEN (model_version BETWEEN 1 AND n_versions) IS NOT TRUE THEN 'unknown version'
        WHEN (stage IN {STAGES}) IS NOT TRUE THEN 'unknown stage' END"""
    return calls.withColumn("reason", F.expr(reason_sql))


def _build_stage_intervals(calls: DataFrame) -> DataFrame:
    """Return one row per stage assignment, with the call that ``archived`` the version, if any."""
    assignments = calls.filter("reason IS NULL").selectExpr(
        "model_name",
        "int(if(action = 'register', n_versions, model_version)) AS version",
        "if(action = 'register', 'None', stage) AS stage",
        "if(action = 'register', struct(time_ms, run_id), NULL) AS registration",
        "struct(time_ms, call_id) AS call",
        "archive_existing",
    )
    archiving_call_sql = (
        f"if(stage IN {SERVING_STAGES} AND archive_existing IS NOT FALSE, call, NULL)"
    )
    with_next_archiving_call = running(
        assignments,
        ["model_name", "stage"],
        ["call"],
        displaced=RunningAggregate("min", F.expr(archiving_call_sql), "after"),
    )
    intervals = running(
        with_next_archiving_call,
        ["model_name", "version"],
        ["call"],
        previous=RunningAggregate(
            "max", F.struct("call", "stage", "displaced"), "before"
        ),
        moved=RunningAggregate("min", "call", "after"),
    )
    archived_sql = "if(moved IS NULL OR displaced < moved, displaced, NULL)"
    return intervals.withColumn("archived", F.expr(archived_sql))


def replay(call_log: DataFrame) -> RegistryState:
    """Rebuild the registry state from its ordered calls, deduplicating retries."""
    calls = _validate_calls(call_log)
    intervals = _build_stage_intervals(calls)
    last_change_sql = """max(struct(coalesce(archived, call) AS call,
        if(archived IS NULL, stage, 'Archived') AS stage))"""
    versions = (
        intervals.groupBy("model_name", "version")
        .agg(
            F.max("registration").alias("registration"),
            F.expr(last_change_sql).alias("last"),
        )
        .selectExpr(
            "model_name",
            "version",
            "registration.run_id",
            "last.stage",
            "registration.time_ms AS registered_ms",
            "last.call.time_ms AS updated_ms",
        )
    )
    changes_sql = """stack(2,
        call, if(previous.displaced < call, 'Archived', previous.stage), stage,
        archived, stage, 'Archived') AS (cause, from_stage, to_stage)"""
    history = (
        intervals.selectExpr("model_name", "version", changes_sql)
        .filter("cause IS NOT NULL AND from_stage IS DISTINCT FROM to_stage")
        .select("model_name", "version", "cause.*", "from_stage", "to_stage")
    )
    return RegistryState(
        versions, history, calls.filter("reason IS NOT NULL").drop("n_versions")
    )


def model_tags(call_log: DataFrame) -> DataFrame:
    """Return the latest ``text_value`` for each registered model tag."""
    tag_calls = call_log.filter("action = 'set_model_tag'").groupBy(
        "model_name", "name"
    )
    return tag_calls.agg(
        F.max_by("text_value", F.struct(*CALL_ORDER_COLUMNS)).alias("text_value")
    )


def _artifact_uri() -> Column:
    return F.expr("concat('runs:/', run_id, '/model')")


def resolve_stages(versions: DataFrame) -> DataFrame:
    """Resolve each model's Production and Staging stages to the latest version in that stage."""
    return (
        versions.withColumn("wanted", F.explode(F.lit(list(SERVING_STAGES))))
        .groupBy("model_name", "wanted")
        .agg(
            F.expr("count_if(stage = wanted) AS n_in_stage"),
            F.expr("max(if(stage = wanted, struct(version, run_id), NULL)) AS newest"),
        )
        .selectExpr("model_name", "wanted AS stage", "n_in_stage", "newest.*")
        .withColumn("artifact_uri", _artifact_uri())
    )


def resolve_model(
    versions: DataFrame,
    model_name: str,
    version: int | None = None,
    stage: str = "Production",
) -> Row:
    """Look up a model by ``version``, or return its latest version in ``stage`` if omitted."""
    predicate = (
        F.col("stage") == stage if version is None else F.col("version") == version
    )
    matches = versions.filter((F.col("model_name") == model_name) & predicate)
    latest = (
        matches.withColumn("artifact_uri", _artifact_uri())
        .orderBy(F.desc("version"))
        .first()
    )
    if latest is None:
        requested = f"in stage {stage}" if version is None else version
        raise LookupError(f"Model {model_name!r} has no version {requested}")
    return latest


def plan_promotions(
    versions: DataFrame, call_log: DataFrame, metric: str = "f1"
) -> DataFrame:
    """Return each version's stage before and after promoting its model's best to Production.

    The best version is the one whose active run has the highest ``score``; ties go to the latest
    version. It is joined back per slice to avoid sending all of a model's versions to one task.
    """
    active_runs = tracking.runs(call_log).filter("active")
    scores = tracking.metrics(call_log, [metric]).join(
        active_runs, "run_id", "left_semi"
    )
    scores = scores.selectExpr("run_id", "value AS score")
    scored = versions.join(prepare_for_skew_join(scores), "run_id", "left")
    scored = scored.withColumn("slice", F.floor(F.col("version") / _VERSIONS_PER_SLICE))
    slice_best = F.expr(
        "max(struct(score, version)) FILTER (WHERE score IS NOT NULL) AS leader"
    )
    model_best = (
        F.max("leader").over(Window.partitionBy("model_name"))["version"].alias("best")
    )
    best_versions = (
        scored.groupBy("model_name", "slice")
        .agg(slice_best)
        .select("model_name", "slice", model_best)
    )
    return scored.join(best_versions, ["model_name", "slice"], "left").selectExpr(
        "model_name",
        "version",
        "run_id",
        "score",
        "version <=> best AS chosen",
        "stage AS stage_before",
        """CASE WHEN version = best THEN 'Production'
            WHEN version != best AND stage = 'Production' THEN 'Archived'
            ELSE stage END AS stage_after""",
    )
