"""Cluster vessels by movement behaviour, without using registry data."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, col, count, lit, stddev_pop

from tidelex.functions.navigation import STATIONARY_THRESHOLD_KNOTS, valid_speed
from tidelex.models.scaling import standardise_features
from tidelex.support.frames import select_non_null

FEATURES = ("avg_sog", "sd_sog", "idle_share")
# K-means can converge to a poor local optimum, so keep the best of several initialisations.
N_STARTS = 3
MAX_ITERATIONS = 50
TOLERANCE = 0.005


def build_speed_profiles(reports: DataFrame, min_reports: int = 20) -> DataFrame:
    """Compute :data:`FEATURES` for each vessel with at least ``min_reports`` valid speeds."""
    return (
        select_non_null(reports, "mmsi", valid_speed().alias("sog"))
        .groupBy("mmsi")
        .agg(
            count("*").alias("n_speeds"),
            avg("sog").alias("avg_sog"),
            stddev_pop("sog").alias("sd_sog"),
            avg((col("sog") < STATIONARY_THRESHOLD_KNOTS).cast("int")).alias(
                "idle_share"
            ),
        )
        .filter(col("n_speeds") >= min_reports)
        .drop("n_speeds")
    )


def cluster_vessels(
    reports: DataFrame, centres_path: str, n_clusters: int = 5
) -> DataFrame:
    """Add ``cluster_id`` to :func:`build_speed_profiles` rows using k-means on standardised features.

    Each cluster's size and feature means, in the original units, are written to ``centres_path``.
    """
    profiles, z_scores = standardise_features(build_speed_profiles(reports), FEATURES)
    clustered = _with_clusters(profiles, list(z_scores.values()), n_clusters)
    clustered.groupBy("cluster_id").agg(
        count("*").alias("n_vessels"), *(avg(name).alias(name) for name in FEATURES)
    ).write.parquet(centres_path)
    return clustered


def _with_clusters(
    profiles: DataFrame, feature_columns: list[Column], n_clusters: int
) -> DataFrame:
    if not feature_columns:
        return profiles.withColumn("cluster_id", lit(0))
    vectors = profiles.withColumn("features", array_to_vector(array(*feature_columns)))
    k_means = KMeans(
        k=n_clusters, maxIter=MAX_ITERATIONS, tol=TOLERANCE, predictionCol="cluster_id"
    )
    models = [k_means.fit(vectors, {k_means.seed: seed}) for seed in range(N_STARTS)]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(vectors).drop("features")
