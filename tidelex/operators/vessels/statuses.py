"""Navigational status frequencies, transitions and conflicts with the reported speed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, max_by

from tidelex.functions.navigation import valid_speed
from tidelex.operators.common.sequences import with_sequence_columns
from tidelex.operators.vessels.traffic import get_most_frequent
from tidelex.support.frames import select_non_null, scalar
from tidelex.support.scratch import materialize

# Raw AIS status codes, as sent by transponders.
UNDER_WAY = "0"
ANCHORED = "1"
MOORED = "5"
FISHING = "7"
SAILING = "8"


def top_statuses(reports: DataFrame, k: int = 3) -> DataFrame:
    """Return ``status, n_positions`` for the ``k`` most frequently reported statuses.

    Also accepts pre-aggregated measures.
    """
    return get_most_frequent(reports, "status", k)


def count_statuses(reports: DataFrame) -> DataFrame:
    """Count reports and distinct vessels per status, along with its ``share`` of all reports."""
    counts = materialize(
        reports.groupBy("status").agg(
            count("*").alias("n_positions"), count_distinct("mmsi").alias("n_vessels")
        )
    )
    return counts.withColumn(
        "share", col("n_positions") / scalar(counts, F.sum("n_positions"))
    )


def is_at_rest() -> Column:
    """Return whether the status is anchored or moored. Supports predicate pushdown on a raw log."""
    return col("status").isin(ANCHORED, MOORED)


def status_speed_conflicts(reports: DataFrame, max_knots: float = 3.0) -> DataFrame:
    """Find the days on which a vessel reported being anchored or moored above ``max_knots``."""
    at_rest_reports = reports.filter(is_at_rest())
    return (
        select_non_null(at_rest_reports, "mmsi", "date", valid_speed().alias("sog"))
        .groupBy("mmsi", "date")
        .agg(
            count("*").alias("n_at_rest"),
            count_if(col("sog") > max_knots).alias("n_conflicts"),
            F.max("sog").alias("max_sog"),
        )
        .filter(col("n_conflicts") > 0)
    )


def status_episodes(reports: DataFrame) -> DataFrame:
    """Group each vessel's reports into runs of one status, with the next status and its start time.

    Conflicting statuses for the same vessel and timestamp resolve to the lexicographic minimum.
    """
    statuses = (
        select_non_null(reports, "mmsi", "report_time", "status")
        .groupBy("mmsi", "report_time")
        .agg(F.min("status").alias("status"))
    )
    return (
        with_sequence_columns(
            statuses,
            "mmsi",
            "report_time",
            lambda previous, current: previous.status != current.status,
        )
        .groupBy("mmsi", "run_no", "status")
        .agg(
            F.min("report_time").alias("start_time"),
            F.max("report_time").alias("last_time"),
            count("*").alias("n_times"),
            max_by("next", "report_time").alias("next"),
        )
        .select(
            "mmsi",
            "start_time",
            "status",
            "last_time",
            "n_times",
            col("next.status").alias("next_status"),
            col("next.report_time").alias("end_time"),
        )
    )
