"""Sessionization of vessel reports into visits to each station's range.

Spark's session windows emit a visit only after it closes, and shuffle all reports for a station
and vessel to one task. Instead, each micro-batch is pre-aggregated into intervals of at most 30
minutes, which are then merged with a table of open visits.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.streaming import StreamingQuery

from tidelex.functions.times import MINUTE, floor_time, gap_exceeds
from tidelex.sources.store import Changes, Store, Table
from tidelex.streaming.feeds import MAX_DELAY, select_on_time_reports
from tidelex.streaming.sinks import start_batch_commits
from tidelex.support.frames import all_not_null, scalar

SESSION_GAP = 30 * MINUTE
VISIT_KEYS = ("station_number", "mmsi")

VISIT_SCHEMA = "station_number int, mmsi string, start_time timestamp, end_time timestamp, n_positions bigint"
RECENT_VISITS = Table("recent_visits", VISIT_SCHEMA)
CLOSED_VISITS = Table("final_visits", VISIT_SCHEMA)


def start_station_visits(
    log: DataFrame, root: str, interval: str | None = None
) -> list[StreamingQuery]:
    """Maintain a table of visits: sessions of on-time reports with no gap over 30 minutes.

    A delayed report can extend a visit or merge two. Files must arrive in ``delivered_at`` order.
    """
    reports = select_on_time_reports(log, *VISIT_KEYS).filter(all_not_null(*VISIT_KEYS))
    return [start_batch_commits(reports, root, _update_visits, interval)]


def _update_visits(reports: DataFrame, store: Store, changes: Changes) -> None:
    recent_visits = store.read(RECENT_VISITS)
    # Future reports can be at most MAX_DELAY older than the latest event time seen so far.
    max_event_time = scalar(recent_visits, F.max("end_time"))
    is_closed = gap_exceeds(col("end_time"), max_event_time, MAX_DELAY + SESSION_GAP)
    intervals = reports.groupBy(
        *VISIT_KEYS, floor_time(col("report_time"), SESSION_GAP)
    ).agg(
        F.min("report_time").alias("start_time"),
        F.max("report_time").alias("end_time"),
        count("*").alias("n_positions"),
    )
    changes.append(CLOSED_VISITS, recent_visits.filter(is_closed))
    open_visits = recent_visits.filter(~is_closed)
    changes.replace(
        RECENT_VISITS,
        _merge_intervals(open_visits.union(intervals.select(recent_visits.columns))),
    )


def _merge_intervals(intervals: DataFrame) -> DataFrame:
    """Merge intervals that overlap or are at most ``SESSION_GAP`` apart, per station and vessel."""
    window = Window.partitionBy(*VISIT_KEYS).orderBy("start_time", "end_time")
    prev_max_end = F.max("end_time").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn(
            "is_new", gap_exceeds(prev_max_end, col("start_time"), SESSION_GAP)
        )
        .withColumn("visit_no", count_if("is_new").over(window))
        .groupBy(*VISIT_KEYS, "visit_no")
        .agg(
            F.min("start_time").alias("start_time"),
            F.max("end_time").alias("end_time"),
            F.sum("n_positions").alias("n_positions"),
        )
    )


def read_station_visits(spark: SparkSession, root: str) -> DataFrame:
    """Read all open and closed visits written by :func:`start_station_visits`."""
    return Store(spark, root).read(CLOSED_VISITS, RECENT_VISITS)
