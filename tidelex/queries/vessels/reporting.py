"""Aggregate reporting queries over the position log."""

from pyspark.sql import DataFrame, SparkSession

from tidelex.operators.vessels import (
    headings,
    sketches,
    speeds,
    stations,
    statuses,
    traffic,
)
from tidelex.sources.dataset import Dataset
from tidelex.sources.positions import parse_reports
from tidelex.support.scratch import create_scratch_path


def positions_per_station_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count position reports per station and day."""
    return traffic.positions_per_station_day(Dataset(spark, data_dir).reports())


def most_tracked_vessel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vessel with the most reports."""
    return traffic.most_tracked_vessel(Dataset(spark, data_dir).reports())


def vessel_position_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank vessels by report count, including where and when their reports were received."""
    return traffic.count_positions_per_vessel(Dataset(spark, data_dir).reports())


def daily_top_vessels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three vessels by report count per station and day."""
    return traffic.daily_top_vessels(Dataset(spark, data_dir).reports())


def traffic_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of report counts, vessel counts and speed by station, day and status."""
    return traffic.traffic_cube(Dataset(spark, data_dir).reports())


def cross_station_avg_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean speed of vessels seen by both stations 8006 and 10003 on the same day."""
    return speeds.cross_station_avg_speed(Dataset(spark, data_dir).reports())


def same_day_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the same-day speed pairs used to compute the mean for stations 8006 and 10003."""
    return speeds.build_same_day_pairs(Dataset(spark, data_dir).reports())


def station_pair_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean speed of shared vessels for each pair of stations."""
    return speeds.compute_station_pair_speeds(Dataset(spark, data_dir).reports())


def heading_course_gap_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean absolute heading-course difference per station, in descending order."""
    return headings.heading_course_gap_by_station(Dataset(spark, data_dir).reports())


def heading_gap_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of heading-course differences per station."""
    return headings.compute_heading_gap_histogram(Dataset(spark, data_dir).reports())


def circular_gap_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and median angular distance between heading and course per station."""
    return headings.compute_circular_gap_by_station(Dataset(spark, data_dir).reports())


def compass_bias_by_vessel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vessel's systematic heading-course offset to detect misaligned compasses."""
    return headings.compass_bias_by_vessel(Dataset(spark, data_dir).reports())


def top_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most frequent navigational statuses."""
    return statuses.top_statuses(Dataset(spark, data_dir).reports())


def status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the status distribution by report count and vessel count."""
    return statuses.count_statuses(Dataset(spark, data_dir).reports())


def status_speed_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which a vessel reported an anchored or moored status while moving."""
    at_rest_log = (
        Dataset(spark, data_dir).table("position_log").filter(statuses.is_at_rest())
    )
    return statuses.status_speed_conflicts(parse_reports(at_rest_log))


def status_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vessel's status episodes with their duration and next status."""
    return statuses.status_episodes(Dataset(spark, data_dir).reports())


def station_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than two hours in which a station received no reports."""
    return stations.station_outages(Dataset(spark, data_dir).reports())


def station_hourly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each station's hourly traffic with its preceding 24 hours."""
    return stations.station_hourly_load(Dataset(spark, data_dir).reports())


def station_overlap_jaccard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Jaccard similarity of coverage for each pair of stations."""
    return stations.compute_station_overlap_jaccard(Dataset(spark, data_dir).reports())


def merged_receptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate receptions within and across stations, returning one row per message."""
    return stations.merged_receptions(Dataset(spark, data_dir).reports())


def approx_distinct_vessels(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write sketches and use them to estimate distinct vessels per station-day and overall."""
    output = output or create_scratch_path(spark, "sketches")
    sketches.build_vessel_sketches(Dataset(spark, data_dir).reports()).write.parquet(
        output
    )
    return sketches.estimate_distinct_vessels(spark.read.parquet(output))


def approx_speed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of speed per station and status."""
    return sketches.estimate_speed_quantiles(Dataset(spark, data_dir).reports())


def approx_heavy_vessels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent vessels (heavy hitters) using fixed memory."""
    return sketches.estimate_frequent_vessels(Dataset(spark, data_dir).reports())
