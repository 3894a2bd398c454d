"""Vessel movement queries based on track data."""

from pyspark.sql import DataFrame, SparkSession

from tidelex.operators.vessels import encounters, lanes, simplify, stops, tracks
from tidelex.sources.dataset import Dataset


def vessel_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split vessel tracks into trips at reporting gaps and compute each trip's distance."""
    return tracks.vessel_trips(Dataset(spark, data_dir).reports())


def position_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find physically impossible position jumps in vessel tracks."""
    return tracks.position_jumps(Dataset(spark, data_dir).reports())


def track_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample vessel positions onto a common ten-minute grid."""
    return tracks.resample_tracks(Dataset(spark, data_dir).reports())


def track_simplify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify each track with a tolerance of 100 metres."""
    return simplify.simplify_tracks(Dataset(spark, data_dir).reports())


def traffic_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a traffic density grid measured in vessel-hours."""
    return tracks.build_traffic_density_grid(Dataset(spark, data_dir).reports())


def vessel_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the location and duration of each vessel's stops."""
    return stops.find_vessel_stops(Dataset(spark, data_dir).reports())


def stop_to_stop_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count passages between stops by origin and destination."""
    return stops.stop_to_stop_flows(Dataset(spark, data_dir).reports())


def anchorage_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify harbours and anchorages as connected areas where several vessels stopped."""
    return stops.anchorage_areas(Dataset(spark, data_dir).reports())


def close_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find moving vessels that came within 500 metres of each other."""
    return encounters.find_close_encounters(Dataset(spark, data_dir).reports())


def sea_lane_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sea grid cells by the traffic flowing through them."""
    return lanes.rank_sea_lanes(Dataset(spark, data_dir).reports())


def sea_route_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shortest-path distances from the busiest location along observed vessel routes."""
    return lanes.compute_sea_route_distances(Dataset(spark, data_dir).reports())
