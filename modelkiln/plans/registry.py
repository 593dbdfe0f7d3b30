"""The persisted model registry and the jobs that maintain it."""

import time
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from modelkiln.frames import run_concurrently, materialize
from modelkiln.operators import registry as ops
from modelkiln.sources.ledgers import KeyedTable, Ledger, everything, matching
from modelkiln.sources.tables import read_table


class Registry:
    """The ``calls`` log and its derived ``versions``, ``history`` and ``ignored`` tables.

    ``tags`` stores each model's description and other tags.
    """

    def __init__(self, spark: SparkSession, path: str):
        version_key_cols = ["model_name", "version"]
        call_key_cols = ["time_ms", "call_id"]
        self.calls = Ledger(spark, f"{path}/calls")
        self.versions = KeyedTable(spark, f"{path}/versions", version_key_cols)
        self.history = KeyedTable(
            spark, f"{path}/history", [*version_key_cols, *call_key_cols]
        )
        self.ignored = KeyedTable(
            spark, f"{path}/ignored", ["model_name", *call_key_cols]
        )
        self.tags = KeyedTable(spark, f"{path}/tags", ["model_name", "name"])

    def apply(self, log: DataFrame) -> None:
        """Ingest calls, which may be late or duplicated, and replay the affected models.

        Those models are replayed even if no call is new, so a retry completes an interrupted run.
        """
        calls_df = ops.registry_calls(log).distinct()
        model_scope = everything
        if self.calls.exists():
            model_scope = matching(calls_df.select("model_name").distinct())
            calls_df = calls_df.join(
                self.calls.read(model_scope), "call_id", "left_anti"
            )
        self.calls.append(calls_df)
        tables = (self.versions, self.history, self.ignored)
        results = zip(tables, ops.replay(self.calls.read(model_scope)))
        updates = [partial(table.restate, df, model_scope) for table, df in results]
        run_concurrently(log.sparkSession, *updates)

    def promote(self, versions_df: DataFrame) -> None:
        """Promote each ``model_name`` and ``version`` to Production, archiving what it replaces.

        Both changes are recorded as a single call ordered after the model's existing calls, so
        they apply atomically and survive any later replay.
        """
        last_calls_df = (
            self.calls.read()
            .groupBy("model_name")
            .agg(F.max("time_ms").alias("last_ms"))
        )
        calls_df = versions_df.join(last_calls_df, "model_name").selectExpr(
            f"greatest(last_ms + 1, {time.time_ns() // 1_000_000}) AS time_ms",
            "xxhash64(model_name, version, time_ms) AS call_id",
            "'transition' AS action",
            "model_name",
            "string(NULL) AS run_id",
            "version AS model_version",
            "'Production' AS stage",
            "true AS archive_existing",
        )
        calls_df = materialize(calls_df)
        if not calls_df.isEmpty():
            self.apply(calls_df)


def register_model(
    spark: SparkSession,
    log: str,
    model_name: str,
    run_id: str,
    tags: Mapping[str, str] = {},
) -> int:
    """Return the latest version of ``model_name`` registered for ``run_id`` in the call log."""
    versions_df = read_versions_from_log(spark, log, model_name).filter(
        F.col("run_id") == run_id
    )
    return versions_df.agg(F.max("version")).first()[0]


def read_versions_from_log(spark: SparkSession, log: str, model_name: str) -> DataFrame:
    """Return a model's versions by replaying the call log directly."""
    calls_df = read_table(spark, log, "tracking_log").filter(
        F.col("model_name") == model_name
    )
    return ops.replay(calls_df).versions


def update_registry(spark: SparkSession, log: str, registry: str) -> DataFrame:
    """Update the registry from a call log and return its versions."""
    store = Registry(spark, registry)
    calls_df = read_table(spark, log, "tracking_log")
    tags_df = ops.model_tags(calls_df)
    run_concurrently(
        spark, lambda: store.apply(calls_df), lambda: store.tags.upsert(tags_df)
    )
    return store.versions.read()


def promote_best(
    spark: SparkSession, log: str, registry: str, metric: str = "f1"
) -> DataFrame:
    """Update the registry, then make each model's best version its only Production version."""
    versions_df = update_registry(spark, log, registry)
    plan_df = ops.plan_promotions(
        versions_df, read_table(spark, log, "tracking_log"), metric
    )
    plan_df = materialize(plan_df)
    changed_models_df = (
        plan_df.filter("stage_before != stage_after").select("model_name").distinct()
    )
    Registry(spark, registry).promote(
        plan_df.filter("chosen").join(changed_models_df, "model_name")
    )
    return plan_df.withColumnRenamed("score", metric)


def resolve_model(
    spark: SparkSession,
    registry: str,
    model_name: str,
    version: int | None = None,
    stage: str = "Production",
) -> Row:
    """Look up a model's run and artifact by version if given, otherwise by stage."""
    return ops.resolve_model(
        Registry(spark, registry).versions.read(), model_name, version, stage
    )
