"""Streaming jobs over on-time reports. Rejected reports are written unchanged to a side output.

A watermark would silently drop on-time reports from files that are read out of order. Instead,
these jobs merge each micro-batch into their stored output, reading only the hours that the batch
covers.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, floor, unix_seconds, window
from pyspark.sql.streaming import StreamingQuery

from tidelex.functions.times import HOUR
from tidelex.operators.vessels.tallies import average_gap, aggregate_measures
from tidelex.sources.positions import LOG_SCHEMA
from tidelex.sources.store import Changes, Store, Table
from tidelex.streaming.feeds import select_on_time_reports, select_rejected_rows
from tidelex.streaming.sinks import start_batch_commits, add_stored_totals
from tidelex.support.frames import null_safe_isin, all_not_null
from tidelex.support.joins import null_safe_join
from tidelex.support.scratch import materialize_with_metrics

WINDOW_LENGTH = "1 hour"
WINDOW_STEP = "15 minutes"

REJECTED_REPORTS = Table("untimely", LOG_SCHEMA)
# Spark writes no statistics for timestamps, so data skipping uses hours since the epoch instead.
GAP_WINDOWS = Table(
    "gap_windows",
    "station string, window_start timestamp, n_positions bigint, n_gaps bigint, gap_sum double, "
    "hour bigint",
    keys=("station", "window_start", "hour"),
    sort_by=("hour", "station"),
)
UNIQUE_REPORTS = Table(
    "unique_reports",
    "station string, mmsi string, report_time timestamp, latitude double, longitude double, "
    "hour bigint",
    sort_by=("hour", "report_time", "mmsi"),
)


def read_rejected_reports(spark: SparkSession, root: str) -> DataFrame:
    """Read the rejected reports from either job's side output."""
    return Store(spark, root).read(REJECTED_REPORTS)


def start_heading_gap_windows(
    log: DataFrame, root: str, interval: str | None = None
) -> list[StreamingQuery]:
    """Maintain each station's mean gap between heading and course over a one-hour sliding window.

    A window appears in the output as soon as its first report is processed.
    """

    def apply_batch(batch_df: DataFrame, store: Store, changes: Changes) -> None:
        reports = select_on_time_reports(
            batch_df, "station", "heading", "courseoverground", "speedoverground"
        )
        windows = aggregate_measures(
            reports, "station", window("report_time", WINDOW_LENGTH, WINDOW_STEP)
        )
        windows = GAP_WINDOWS.conform(
            windows.withColumn("window_start", col("window.start"))
        )
        incoming_df, hour_filter = _materialize_with_hour_filter(
            windows, "window_start"
        )
        stored_df = store.read(GAP_WINDOWS, where=hour_filter)
        changes.upsert(
            GAP_WINDOWS, add_stored_totals(incoming_df, stored_df, GAP_WINDOWS.keys)
        )
        changes.append(REJECTED_REPORTS, select_rejected_rows(batch_df))

    return [start_batch_commits(log, root, apply_batch, interval)]


def heading_gap_windows(spark: SparkSession, root: str) -> DataFrame:
    """Read the current output of :func:`start_heading_gap_windows`."""
    windows = Store(spark, root).read(GAP_WINDOWS)
    return windows.select("station", "window_start", "n_positions", average_gap())


def start_unique_reports(
    log: DataFrame, root: str, interval: str | None = None
) -> list[StreamingQuery]:
    """Append reports, deduplicated across files by station, vessel, time and position."""

    def apply_batch(batch_df: DataFrame, store: Store, changes: Changes) -> None:
        reports = select_on_time_reports(
            batch_df, "station", "mmsi", "latitude", "longitude"
        )
        distinct_df = reports.filter(all_not_null("station", "mmsi")).distinct()
        incoming_df, hour_filter = _materialize_with_hour_filter(
            distinct_df, "report_time"
        )
        stored_df = store.read(UNIQUE_REPORTS, where=hour_filter)
        new_reports = null_safe_join(
            incoming_df, stored_df, incoming_df.columns, "left_anti"
        )
        changes.append(UNIQUE_REPORTS, new_reports)
        changes.append(REJECTED_REPORTS, select_rejected_rows(batch_df))

    return [start_batch_commits(log, root, apply_batch, interval)]


def unique_reports(spark: SparkSession, root: str) -> DataFrame:
    """Read all reports written by :func:`start_unique_reports`."""
    return Store(spark, root).read(UNIQUE_REPORTS).drop("hour")


def _materialize_with_hour_filter(
    df: DataFrame, time_col: str
) -> tuple[DataFrame, Column]:
    """Materialize ``df`` with an ``hour`` column and return it with a filter on its hours."""
    df = df.withColumn("hour", floor(unix_seconds(time_col) / HOUR.total_seconds()))
    materialized_df, metrics = materialize_with_metrics(df, hours=collect_set("hour"))
    return materialized_df, null_safe_isin("hour", metrics["hours"])
