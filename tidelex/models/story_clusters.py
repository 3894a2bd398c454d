"""Discover topics by clustering story term vectors, without using category labels."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, sqrt

from tidelex.models.vectors import (
    explode_weights,
    sparse_vectors,
    term_features,
    unit_vectors,
)
from tidelex.support.joins import broadcast_if_small
from tidelex.support.scratch import materialize

MAX_ITERATIONS = 30
# Clustering converges when no centre moves by more than this cosine distance in an iteration.
TOLERANCE = 1e-3


def cluster_stories(
    entries: DataFrame, centres_path: str, n_clusters: int = 20, seed: int = 0
) -> DataFrame:
    """Run spherical k-means; return ``doc_id, cluster_id`` and ``cosine`` similarity to the centre.

    Stories with no positive weight are excluded. The centres, each the sum of its stories' unit
    vectors, are written to ``centres_path`` as ``cluster_id, term_id, weight``.
    """
    documents = materialize(unit_vectors(entries))
    assignments = broadcast_if_small(_assign_clusters(documents, n_clusters, seed))
    member_weights = explode_weights(documents.join(assignments, "doc_id"))
    weight_sums = member_weights.groupBy("cluster_id", "term_id").agg(
        F.sum("weight").alias("weight")
    )
    weight_sums.write.parquet(centres_path)

    centres = entries.sparkSession.read.schema(weight_sums.schema).parquet(centres_path)
    norms = centres.groupBy("cluster_id").agg(
        sqrt(F.sum(col("weight") ** 2)).alias("length")
    )
    unit_centres = centres.join(norms, "cluster_id").select(
        "cluster_id", "term_id", (col("weight") / col("length")).alias("direction")
    )
    return (
        member_weights.join(broadcast_if_small(unit_centres), ["cluster_id", "term_id"])
        .groupBy("doc_id", "cluster_id")
        .agg(F.sum(col("weight") * col("direction")).alias("cosine"))
    )


def _assign_clusters(documents: DataFrame, n_clusters: int, seed: int) -> DataFrame:
    features, n_features = term_features(documents)
    if n_features < 2:
        return documents.select("doc_id", lit(0).alias("cluster_id"))
    vectors = sparse_vectors(documents, features, n_features)
    k_means = KMeans(
        k=n_clusters,
        distanceMeasure="cosine",
        initMode="random",
        maxIter=MAX_ITERATIONS,
        tol=TOLERANCE,
        seed=seed,
        predictionCol="cluster_id",
    )
    return k_means.fit(vectors).transform(vectors).select("doc_id", "cluster_id")
