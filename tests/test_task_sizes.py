"""Tests that task count scales with input size while rows per task stay bounded."""

import pytest

from modelkiln import frames
from modelkiln.queries import monitoring, monitoring_sql
from modelkiln.sources.ledgers import KeyedTable
from tests.support import assert_rows_equal, assert_tables_equal, run_sql
from tests.task_metrics import collect_stage_metrics

ROWS_PER_TASK = 400

QUERIES = {
    "dashboards_recent_view": monitoring_sql.RECENT_DASHBOARD_POINTS,
    "alert_prediction_latency": monitoring_sql.HIGH_LATENCY_PERIODS,
    "panel_prediction_latency": monitoring_sql.PREDICTION_LATENCY,
    "stream_counter_rates": monitoring_sql.PREDICTION_COUNTER_RATES,
}


@pytest.fixture
def session(spark, monkeypatch):
    """Create a session with an intentionally low default shuffle partition count."""
    monkeypatch.setattr(frames, "ROWS_PER_TASK", ROWS_PER_TASK, raising=False)
    isolated_session = spark.newSession()
    isolated_session.conf.set("spark.sql.shuffle.partitions", 1)
    return isolated_session


@pytest.fixture(scope="module")
def samples(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("latencies")
    spark.range(4000).selectExpr(
        "timestamp'2025-03-16 05:00:00Z' + id DIV 200 * INTERVAL 15 SECONDS AS ts",
        "'model_prediction_duration_seconds_' || if(id % 2 = 0, 'sum', 'count') AS metric",
        "'pod-' || (id DIV 2 % 100) AS instance",
        "map('service', 'a') AS labels",
        "double(id DIV 200) AS value",
    ).write.parquet(f"{data_dir}/metric_samples.parquet")
    return str(data_dir)


@pytest.mark.parametrize("name", QUERIES)
def test_series_grouping_has_bounded_task_size(session, samples, name):
    def run_and_check_query():
        assert_tables_equal(
            getattr(monitoring, name)(session, samples), run_sql(QUERIES[name], samples)
        )

    grouping_stages = [
        stage
        for stage in collect_stage_metrics(session, run_and_check_query)
        if not stage.outputRecords()
    ]
    max_avg_rows_per_task = max(
        stage.shuffleReadRecords() / stage.numTasks() for stage in grouping_stages
    )
    assert 0 < max_avg_rows_per_task <= 3 * ROWS_PER_TASK


def test_keyed_table_read_has_bounded_task_size(session, tmp_path):
    table = KeyedTable(session, str(tmp_path), ["id"])
    table.restate(session.range(4000).selectExpr("id", "0 AS value"))
    table.upsert(session.range(10).selectExpr("id", "1 AS value"))
    assert_rows_equal(table.read(), [(n, int(n < 10)) for n in range(4000)])
    assert table.read().rdd.getNumPartitions() > 4000 / ROWS_PER_TASK
