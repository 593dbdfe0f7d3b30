"""Batch jobs over monitoring samples: retention, alerting, dashboards and target selection."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelkiln.config import load_monitoring_config, load_relabel_rules
from modelkiln.frames import (
    bounded_scans,
    is_clustered,
    materialize,
    concurrent_output_writers,
)
from modelkiln.functions.times import MICROS_PER_SECOND, as_utc
from modelkiln.operators import alerts, relabel, signals
from modelkiln.sources.ledgers import KeyedTable, Ledger
from modelkiln.sources.published import find_published, publish
from modelkiln.sources.sample_store import (
    PARTITION_COLUMNS,
    expired_partitions_location,
    add_partition_columns,
    is_retained,
    get_retention_cutoff,
)
from modelkiln.sources.tables import is_columnar, read_table

RETENTION_DAYS = 15


def store_samples(spark: SparkSession, samples: str, store: str) -> DataFrame:
    """Publish the samples unchanged to a store partitioned by UTC day and hour.

    Files of scraped samples usually cover a few hours each. If a scan of the timestamps confirms
    this, they are written without a shuffle. Otherwise they are rebalanced by day and hour first.
    """
    samples_df = add_partition_columns(read_table(spark, samples, "metric_samples"))
    if is_columnar(samples):
        with bounded_scans(spark, samples_df.count()), concurrent_output_writers(spark):
            if is_clustered(samples_df, PARTITION_COLUMNS):
                return publish(samples_df, store, partition_by=PARTITION_COLUMNS).read()
    return publish(
        samples_df.hint("rebalance", *PARTITION_COLUMNS),
        store,
        partition_by=PARTITION_COLUMNS,
    ).read()


def prune_samples(
    spark: SparkSession, store: str, now: datetime, days: int = RETENTION_DAYS
) -> DataFrame:
    """Expire samples older than ``days`` days and return expired and retained counts per day.

    This is a soft delete: jobs no longer read expired samples, but the files remain because this
    library only deletes files it has just created. ``store/_expired`` lists the ``folder`` of each
    fully expired partition for a storage lifecycle rule to remove. A partition that spans the
    cutoff is listed by a later run. The list and cutoff are published atomically, so an interrupted
    run has no effect.
    """
    cutoff = as_utc(now) - timedelta(days)
    cutoff = max(cutoff, get_retention_cutoff(spark, store) or cutoff)
    within_retention = is_retained(cutoff)
    report_df = materialize(
        read_table(spark, store)
        .groupBy("day")
        .agg(
            F.count_if(~within_retention).alias("n_expired"),
            F.count_if(within_retention).alias("n_kept"),
            F.min(F.when(within_retention, F.col("ts"))).alias("oldest_kept"),
        )
    )
    stored_df = (find_published(spark, store) or Ledger(spark, store)).read()
    day, hour = F.col("day"), F.col("hour")
    is_expired = (day < cutoff.date()) | ((day == cutoff.date()) & (hour < cutoff.hour))
    partition_dir = F.regexp_replace("_metadata.file_path", "/[^/]*$", "").alias(
        "folder"
    )
    expired_dirs_df = stored_df.filter(is_expired).select(partition_dir).distinct()
    publish(
        expired_dirs_df,
        expired_partitions_location(store),
        "csv",
        notes={"limit": cutoff.isoformat()},
    )
    return report_df


def raise_alerts(
    spark: SparkSession, samples: str, output: str, config: str | None = None
) -> DataFrame:
    """Evaluate all alert rules and record each firing once in ``output/alert_history``.

    Stored firings within the samples' time range are replaced, since late-arriving samples may
    have shifted them. Earlier firings are kept, and one that extends into the range is not raised
    again.
    """
    monitoring_config = load_monitoring_config(spark, config)
    samples_df = read_table(spark, samples, "metric_samples")
    periods_df = alerts.find_alert_periods(
        samples_df, monitoring_config.alerts, monitoring_config.grid
    )
    firings_df = alerts.build_notifications(periods_df, monitoring_config.alerts)
    key_cols = ["alert", "instance", "labels"]
    history_table = KeyedTable(
        spark, f"{output}/alert_history", [*key_cols, "firing_at"]
    )
    if not history_table.exists():
        history_table.restate(firings_df)
        return history_table.read()

    min_ts, max_ts = samples_df.selectExpr(
        "unix_micros(min(ts))", "unix_micros(max(ts))"
    ).first()
    if min_ts is not None:
        firing_ts = F.unix_micros("firing_at")
        in_range = firing_ts.between(
            min_ts, max_ts + monitoring_config.grid.window_seconds * MICROS_PER_SECOND
        )
        earlier_by_key = history_table.read(
            lambda df: df.filter(firing_ts < min_ts)
        ).groupBy(key_cols)
        last_resolved_df = earlier_by_key.agg(F.max("resolved_at").alias("until"))
        new_firings_df = firings_df.join(last_resolved_df, key_cols, "left").filter(
            "until IS NULL OR firing_at >= until"
        )
        history_table.restate(
            new_firings_df.select(firings_df.columns), lambda df: df.filter(in_range)
        )
    return history_table.read()


def refresh_dashboards(
    spark: SparkSession,
    samples: str,
    output: str,
    now: datetime,
    hours: float = 3,
    config: str | None = None,
) -> DataFrame:
    """Overwrite ``output/recent_view`` with all panels' points for the ``hours`` up to ``now``."""
    monitoring_config = load_monitoring_config(spark, config)
    end = as_utc(now)
    points_df = signals.build_dashboard_points(
        read_table(spark, samples, "metric_samples"),
        monitoring_config.panels,
        end - timedelta(hours=hours),
        end,
        monitoring_config.grid,
    )
    return publish(points_df, f"{output}/recent_view").read()


def select_targets(
    spark: SparkSession, targets: str, output: str, config: str | None = None
) -> DataFrame:
    """Apply the relabel rules and publish every job's scrape targets with addresses and labels."""
    discovered_df = read_table(spark, targets, "scrape_targets")
    selected_df = relabel.relabel(discovered_df, load_relabel_rules(spark, config))
    return publish(selected_df, f"{output}/targets").read()
