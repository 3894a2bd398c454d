"""Models trained on vessel movements, and their predictions."""

from pyspark.sql import DataFrame, SparkSession

from tidelex.models.behaviour_clusters import cluster_vessels
from tidelex.models.position_forecast import forecast_positions
from tidelex.models.route_patterns import learn_routes
from tidelex.models.status_classifier import classify_statuses
from tidelex.models.unusual_trips import score_trips
from tidelex.sources.dataset import Dataset
from tidelex.support.scratch import create_scratch_path


def status_classifier(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict each vessel's hourly status from its movement."""
    output = output or create_scratch_path(spark, "classifier")
    return classify_statuses(Dataset(spark, data_dir).reports(), output)


def vessel_behaviour_clusters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Group vessels into five clusters by movement behaviour."""
    output = output or create_scratch_path(spark, "centres")
    return cluster_vessels(Dataset(spark, data_dir).reports(), output)


def position_forecast(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Forecast each vessel's position 30 minutes ahead, at 10-minute intervals."""
    output = output or create_scratch_path(spark, "forecast")
    return forecast_positions(Dataset(spark, data_dir).reports(), output)


def route_patterns(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Identify common sea routes, each with a representative path."""
    output = output or create_scratch_path(spark, "routes")
    return learn_routes(Dataset(spark, data_dir).reports(), output)


def unusual_trips(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score how far each trip's path, speed and stops deviate from the traffic baseline."""
    output = output or create_scratch_path(spark, "normal_traffic")
    return score_trips(Dataset(spark, data_dir).reports(), output)
