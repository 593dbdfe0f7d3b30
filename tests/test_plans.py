"""Physical plan checks for performance problems that would go unnoticed on small datasets."""

import re

import pytest
from pyspark.sql import functions as F

from modelkiln.operators import registry, splits
from modelkiln.queries import evaluation, examples, monitoring, traffic
from modelkiln.sources.tables import load

# Simulate a large cluster: disable automatic broadcasts and lower the skew threshold to a few KB.
SCALED_DOWN_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
}
SKEWED_KEY_EXPR = "if(id % 3 = 0, id, 1)"


def get_executed_plan(df) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.fixture(scope="module")
def session(spark):
    isolated_session = spark.newSession()
    for key, value in {
        **SCALED_DOWN_SETTINGS,
        "spark.sql.maxMetadataStringLength": "2000",
    }.items():
        isolated_session.conf.set(key, value)
    return isolated_session


def generate_table(session, data_dir, table_name, *column_exprs):
    """Generate 30,000 rows for a table, filling unspecified columns with nulls."""
    df = session.range(0, 30_000, 1, 8).selectExpr(*column_exprs)
    return df.unionByName(
        load(session, data_dir, table_name).limit(0), allowMissingColumns=True
    )


def test_exact_stratified_split_shuffles_only_boundary_rows(spark):
    isolated_session = spark.newSession()
    isolated_session.conf.set("spark.sql.shuffle.partitions", 4000)
    isolated_session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", True)
    df = isolated_session.range(600_000).selectExpr(
        "id DIV 7 AS id", "id % 3 = 0 AS y", "id AS payload"
    )
    split_df = splits.stratified_split(df, ["id"], "y")
    plan = split_df._jdf.queryExecution().executedPlan().toString()
    assert (
        "SortMergeJoin" not in plan and len(re.findall(r"\bExchange hash", plan)) == 1
    )
    assert re.search(r"Exchange hashpartitioning\(_stratum#\d+, _draw", plan)
    class_counts_df = split_df.where("split = 'test'").groupBy("y").count()
    assert dict(class_counts_df.collect()) == {True: 40_000, False: 80_000}


def test_skewed_model_versions_are_distributed_across_partitions(session, tiny):
    versions_df = session.range(0, 30_000, 1, 8).selectExpr(
        f"string({SKEWED_KEY_EXPR}) model_name",
        "id version",
        "string(id) run_id",
        "'None' stage",
    )
    call_exprs = (
        "id call_id",
        "id time_ms",
        "if(id % 2 = 0, 'start_run', 'log_metric') action",
    )
    metric_exprs = ("string(id div 2) run_id", "'f1' name", "double(id) num_value")
    log_df = generate_table(session, tiny, "tracking_log", *call_exprs, *metric_exprs)
    promotions_df = registry.plan_promotions(versions_df, log_df).withColumn(
        "task", F.spark_partition_id()
    )
    hot_key_pdf = promotions_df.toPandas().query("model_name == '1'")
    assert (
        len(hot_key_pdf) == 20_000
        and hot_key_pdf.task.value_counts().max() < len(hot_key_pdf) / 4
    )
    assert hot_key_pdf[hot_key_pdf.chosen].version.tolist() == [14_999]


@pytest.mark.parametrize(
    ("query", "pushed", "unread"),
    [
        (
            monitoring.panel_cpu_percent,
            "EqualTo(metric,node_cpu_seconds_total)",
            "nothing",
        ),
        (evaluation.binary_metrics_by_run, "IsNotNull(y_pred)", "y_prob"),
        (traffic.latency_per_prediction, "EqualTo(status,200)", "headers"),
        (traffic.canary_assignment, "", "body"),
        (examples.stratified_split_approx, "", "f01"),
    ],
)
def test_scans_use_predicate_pushdown_and_column_pruning(
    session, tiny, query, pushed, unread
):
    scans = " ".join(
        re.findall("PushedFilters: .*", get_executed_plan(query(session, tiny)))
    )
    assert "ReadSchema" in scans and pushed in scans and f"{unread}:" not in scans


@pytest.mark.parametrize("query", [examples.stratified_split_approx])
def test_row_wise_jobs_do_not_shuffle(session, tiny, query):
    assert "Exchange" not in get_executed_plan(query(session, tiny))


@pytest.mark.parametrize("query", [traffic.error_streak_ejections])
def test_rank_limits_apply_before_the_shuffle(session, small, query):
    assert re.search(
        "WindowGroupLimit .* Partial", get_executed_plan(query(session, small))
    )
