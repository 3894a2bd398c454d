"""Health and coverage metrics for receiving stations, keyed by station number."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    lag,
    lit,
    sort_array,
    try_divide,
    unix_micros,
)

from tidelex.functions.times import (
    HOUR,
    floor_time,
    gap_exceeds,
    micros,
    seconds_between,
)
from tidelex.operators.common.overlap import compute_label_overlap
from tidelex.support.frames import select_non_null, keep, all_not_null

# Identifies one transmission, regardless of which stations received it.
MESSAGE_KEY = ("mmsi", "report_time")


def station_outages(reports: DataFrame, max_gap: timedelta = 2 * HOUR) -> DataFrame:
    """Find gaps longer than ``max_gap`` between a station's consecutive reports.

    Such a gap cannot fit inside a time bucket of length ``max_gap``, so the window only needs each
    bucket's first and last timestamp. This avoids sorting all the reports of a busy station.
    """
    buckets = (
        select_non_null(reports, "station_number", "report_time")
        .groupBy("station_number", floor_time(col("report_time"), max_gap))
        .agg(
            F.min("report_time").alias("first_time"),
            F.max("report_time").alias("last_time"),
        )
    )
    station_window = Window.partitionBy("station_number").orderBy("first_time")
    start = col("silent_from")
    end = col("silent_until")
    return (
        buckets.select(
            "station_number",
            lag("last_time").over(station_window).alias("silent_from"),
            col("first_time").alias("silent_until"),
        )
        .filter(gap_exceeds(start, end, max_gap))
        .withColumn("seconds", seconds_between(start, end))
    )


def station_hourly_load(reports: DataFrame, lookback_hours: int = 24) -> DataFrame:
    """Compute each station's traffic per UTC hour and its ``ratio`` to the trailing hourly mean."""
    valid_reports = keep(
        reports.select("station_number", "report_time", "mmsi"),
        all_not_null("station_number", "report_time"),
    )
    lookback_window = (
        Window.partitionBy("station_number")
        .orderBy(unix_micros("hour_start"))
        .rangeBetween(-micros(lookback_hours * HOUR), -1)
    )
    return (
        valid_reports.groupBy(
            "station_number", floor_time(col("report_time"), HOUR).alias("hour_start")
        )
        .agg(count("*").alias("n_positions"), count_distinct("mmsi").alias("n_vessels"))
        .withColumn(
            "n_prior", coalesce(F.sum("n_positions").over(lookback_window), lit(0))
        )
        .withColumn("ratio", try_divide(lookback_hours * col("n_positions"), "n_prior"))
    )


def compute_station_overlap_jaccard(reports: DataFrame) -> DataFrame:
    """Compute the Jaccard index of the message sets of each station pair that shares a message."""
    receptions = select_non_null(reports, *MESSAGE_KEY, "station_number")
    return compute_label_overlap(
        receptions, MESSAGE_KEY, "station_number"
    ).withColumnsRenamed({"label_a": "station_a", "label_b": "station_b"})


def merged_receptions(reports: DataFrame) -> DataFrame:
    """Deduplicate to one row per message, with its report count, stations and first delivery time."""
    return (
        keep(
            reports.select(*MESSAGE_KEY, "station_number", "delivered_at"),
            all_not_null(*MESSAGE_KEY),
        )
        .groupBy(*MESSAGE_KEY)
        .agg(
            count("*").alias("n_reports"),
            sort_array(collect_set("station_number")).alias("stations"),
            F.min("delivered_at").alias("first_delivered"),
        )
    )
