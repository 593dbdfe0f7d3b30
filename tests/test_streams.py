"""Streaming tests covering restarts between batches, late and duplicate rows, and batch replay."""

from datetime import UTC, datetime
from functools import partial

import numpy as np
import pyarrow.parquet as pq
import pytest

from modelkiln.queries import (
    evaluation_sql,
    history_sql,
    monitoring_sql,
    tracking_sql,
    traffic_sql,
)
from modelkiln.sources.ledgers import Ledger
from modelkiln.streaming import monitoring, runs, traffic
from tests.support import add_file, assert_tables_equal, run_sql

STREAMS = {
    monitoring.ingest_samples: ("metric_samples", monitoring_sql.STORED_SERIES_DAYS),
    monitoring.follow_rates: (
        "metric_samples",
        monitoring_sql.PREDICTION_COUNTER_RATES,
    ),
    monitoring.follow_alerts: ("metric_samples", monitoring_sql.ALERT_STATE_CHANGES),
    traffic.follow_request_stats: ("predict_requests", traffic_sql.REQUEST_STATS),
    traffic.follow_ejections: ("predict_requests", traffic_sql.EJECTIONS),
    runs.follow_epochs: ("batch_history", history_sql.EPOCH_METRICS),
    runs.follow_evaluations: ("test_predictions", evaluation_sql.RUN_APPROVALS),
    runs.follow_call_log: ("tracking_log", tracking_sql.STORE_CONTENTS),
    runs.follow_registry: ("tracking_log", tracking_sql.MODEL_VERSIONS),
}
each_stream = pytest.mark.parametrize(
    "follow", STREAMS, ids=lambda stream_fn: stream_fn.__name__
)


def split_into_arrival_batches(table):
    """Split a table into two in-order batches and a third of late rows (~10%) and duplicates."""
    random_values = np.random.default_rng(5).random(len(table))
    is_on_time = random_values > 0.1
    is_first_half = np.arange(len(table)) < len(table) / 2
    return [
        table.filter(mask)
        for mask in (
            is_on_time & is_first_half,
            is_on_time & ~is_first_half,
            random_values < 0.15,
        )
    ]


@each_stream
def test_results_match_reference_sql_with_bounded_write_amplification(
    spark, tiny, tmp_path, follow
):
    table_name, sql = STREAMS[follow]
    table = pq.read_table(f"{tiny}/{table_name}.parquet")
    output_row_counts = []
    for batch in [*split_into_arrival_batches(table[:-3]), table[-3:]]:
        result_df = follow(
            spark, add_file(tmp_path, table_name, batch), str(tmp_path / "output")
        )
        assert_tables_equal(result_df, run_sql(sql, tmp_path))
        files = (tmp_path / "output").rglob("part-*.parquet")
        output_row_counts.append(sum(pq.read_metadata(file).num_rows for file in files))
    # Each input row is stored once and contributes to at most 20 windows.
    assert output_row_counts[-1] - output_row_counts[-2] <= 3 * 21


@each_stream
def test_partially_written_batch_completes_on_restart(
    spark, tiny, tmp_path, follow, monkeypatch
):
    table_name, sql = STREAMS[follow]
    original_append = Ledger.append

    def append_then_fail(*args):
        original_append(*args)
        raise ConnectionError("stopped on purpose")

    for batch in split_into_arrival_batches(
        pq.read_table(f"{tiny}/{table_name}.parquet")
    )[1:]:
        run_stream = partial(
            follow,
            spark,
            add_file(tmp_path, table_name, batch),
            str(tmp_path / "output"),
        )
        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped on purpose"
        ):
            patch.setattr(Ledger, "append", append_then_fail)
            run_stream()
        assert_tables_equal(run_stream(), run_sql(sql, tmp_path))


@each_stream
def test_empty_stream_returns_empty_table(spark, tmp_path, follow):
    table_name, sql = STREAMS[follow]
    source_dir = tmp_path / f"{table_name}.parquet"
    output_dir = str(tmp_path / "output")
    with pytest.raises(FileNotFoundError, match="nothing to follow"):
        follow(spark, str(source_dir), output_dir)
    source_dir.mkdir()
    assert follow(spark, str(source_dir), output_dir).isEmpty()
    assert_tables_equal(
        follow(spark, add_file(tmp_path, table_name, []), output_dir),
        run_sql(sql, tmp_path),
    )


def test_long_outage_does_not_rescan_history_of_other_pods(spark, tmp_path):
    def ingest_requests(*hours):
        rows = [
            {"request_id": 100 * hour + i, "pod": pod, "status": status, "uri": "/"}
            | {"ts": datetime(2025, 3, 1 + hour // 24, hour % 24, i, tzinfo=UTC)}
            for hour in hours
            for i, (pod, status) in enumerate([("down", 503), ("up", 200)] * 3)
        ]
        requests_path = add_file(tmp_path, "predict_requests", rows)
        return traffic.follow_ejections(spark, requests_path, str(tmp_path / "output"))

    ingest_requests(0, 48)
    first_day_files = (tmp_path / "output/answers/day=2025-03-01").rglob(
        "part-*.parquet"
    )
    (healthy_pod_file,) = (
        file
        for file in first_day_files
        if "up" in pq.read_table(file)["pod"].to_pylist()
    )
    # Intentionally corrupt the file so that any attempt to read it fails.
    healthy_pod_file.write_bytes(b"no table")
    result_df = ingest_requests(49)
    assert result_df.first().n_errors == 9
    assert_tables_equal(result_df, run_sql(traffic_sql.EJECTIONS, tmp_path))
