"""Drill-down queries for tracing the standard vessel report's figures back to the log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelex.operators.vessels import headings, speeds
from tidelex.sources.dataset import Dataset

REPORT_KEY = ("timestamp", "station", "mmsi")


def position_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date under which each report is counted."""
    return Dataset(spark, data_dir).reports().select(*REPORT_KEY, "date")


def station_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reports from station 8006, regardless of how its number is formatted."""
    reports = speeds.filter_by_stations(
        Dataset(spark, data_dir).reports(), speeds.STATION_A
    )
    return reports.select(*REPORT_KEY, "latitude", "longitude")


def station_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date, vessel and speed of each report from station 8006."""
    return speeds.get_station_speeds(
        Dataset(spark, data_dir).reports(), speeds.STATION_A
    )


def pair_mean_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count report pairs from stations 8006 and 10003 by vessel, date and mean speed."""
    pairs = speeds.build_same_day_pairs(Dataset(spark, data_dir).reports())
    return pairs.groupBy("mmsi", "date", "pair_sog").agg(
        F.sum("n_pairs").alias("n_pairs")
    )


def wrapped_angles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report's heading and course, with over-range values wrapped."""
    reports = headings.with_wrapped_angles(Dataset(spark, data_dir).reports())
    return reports.select(*REPORT_KEY, "heading_deg", "course_deg")


def heading_course_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the absolute difference between heading and course for each report."""
    return headings.with_gap(Dataset(spark, data_dir).reports()).select(
        *REPORT_KEY, "abs_gap"
    )
