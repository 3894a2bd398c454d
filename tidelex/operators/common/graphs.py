"""Iterative graph algorithms that checkpoint to shared storage to truncate lineage."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from tidelex.support.joins import broadcast_if_small
from tidelex.support.scratch import (
    dropping_steps,
    materialize,
    materialize_with_metrics,
)

CHECKPOINT_INTERVAL = 5
# Ids of the two virtual nodes used by PageRank. Real node ids are never negative.
START, POOL = -2, -1


@dropping_steps()
def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component, size`` for undirected ``source, target`` edges with no self-loops.

    Each component is identified by its smallest node. Uses the alternating large-star/small-star
    algorithm (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014), whose
    iteration count is logarithmic in the length of the longest chain.
    """
    star_edges = materialize(
        edges.select(
            greatest("source", "target").alias("node"),
            least("source", "target").alias("lesser"),
        ).distinct()
    )
    while not _is_star_forest(star_edges):
        star_edges = materialize(_small_star(_large_star(star_edges)))
    roots = star_edges.select(col("lesser").alias("node"), "lesser").distinct()
    component_sizes = _aggregate_by_key(star_edges, "lesser", size=count("*") + 1)
    return (
        star_edges.unionByName(roots)
        .join(component_sizes, "lesser")
        .select("node", col("lesser").alias("component"), "size")
    )


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return _aggregate_by_key(edges, "node", least=F.min("lesser"))


def _aggregate_by_key(edges: DataFrame, key: str, **aggregates: Column) -> DataFrame:
    # Grouping by the hash stops this aggregation from sharing a shuffle with the downstream join.
    # Adaptive query execution can only split the skewed partition of a high-degree node when the
    # join reads both sides directly from a shuffle.
    agg_exprs = (aggregate.alias(name) for name, aggregate in aggregates.items())
    return edges.groupBy(xxhash64(key), key).agg(*agg_exprs).select(key, *aggregates)


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour."""
    return edges.join(
        _find_min_neighbours(edges).toDF("lesser", "least"), "lesser", "left"
    ).select("node", coalesce("least", "lesser").alias("lesser"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    member = when(col("lesser") == col("least"), col("node")).otherwise(col("lesser"))
    return (
        edges.join(_find_min_neighbours(edges), "node")
        .select(member.alias("node"), col("least").alias("lesser"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    return (
        edges.unpivot([], ["node", "lesser"], "end", "id")
        .groupBy("id")
        .agg(count("*").alias("degree"), bool_or(col("end") == "node").alias("is_leaf"))
        .filter(col("is_leaf") & (col("degree") > 1))
        .isEmpty()
    )


@dropping_steps()
def tree_roots(parents: DataFrame) -> DataFrame:
    """Return ``node, root, depth`` for a ``node, parent`` forest whose roots have null parents.

    Uses pointer jumping, which doubles the depth covered in each iteration.
    """
    ancestors = parents.select(
        "node",
        coalesce("parent", "node").alias("root"),
        col("parent").isNotNull().cast("int").alias("depth"),
    )
    while True:
        next_hops = ancestors.toDF("root", "further", "steps")
        updated = ancestors.join(next_hops, "root").select(
            "node",
            col("further").alias("root"),
            (col("depth") + col("steps")).alias("depth"),
            "steps",
        )
        updated, metrics = materialize_with_metrics(updated, steps=F.max("steps"))
        ancestors = updated.drop("steps")
        if not metrics["steps"]:
            return ancestors


def compute_page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Run PageRank over directed ``source, target, weight`` edges and return ``node, score``.

    Scores are initialised uniformly and always sum to 1: mass lost to damping or at dangling nodes
    is redistributed evenly across all nodes.
    """
    nodes, metrics = materialize_with_metrics(
        edges.select(explode(array("source", "target")).alias("node"))
        .distinct()
        .withColumn("id", monotonically_increasing_id()),
        n_nodes=count("*"),
    )
    n_nodes = max(metrics["n_nodes"], 1)
    transitions, teleport_probs = _compute_transition_shares(edges, nodes, damping)
    # POOL holds the teleport mass each node receives in the next iteration. A fixed fraction of a
    # node's incoming score will be teleported, so that fraction is credited to POOL up front. Each
    # iteration is then a single join and needs no global sum from the previous one.
    inflow = transitions.union(nodes.select(lit(POOL), "id", lit(1.0)))
    start_edges = nodes.select(lit(START), "id", lit(1 / n_nodes))
    pool_share = col("share") * col("leak") / n_nodes
    pool_edge = struct(lit(POOL).alias("target"), pool_share.alias("share"))
    shares = broadcast_if_small(
        inflow.union(start_edges)
        .join(teleport_probs.toDF("target", "leak"), "target")
        .select("id", inline(array(struct("target", "share"), pool_edge)))
        .groupBy("id", "target")
        .agg(F.sum("share").alias("share"))
    )
    scores = (
        shares.filter(col("id") == START).select("target", "share").toDF("id", "score")
    )
    for iteration in range(iterations):
        if iteration % CHECKPOINT_INTERVAL == 0:
            scores = materialize(scores)
        scores = (
            scores.join(shares, "id")
            .groupBy(col("target").alias("id"))
            .agg(F.sum(col("score") * col("share")).alias("score"))
        )
    return scores.join(nodes, "id").select("node", "score")


def _compute_transition_shares(
    edges: DataFrame, nodes: DataFrame, damping: float
) -> tuple[DataFrame, DataFrame]:
    """Return the transition (``id, target, share``) and teleport (``id, leak``) probabilities."""
    out_weights = edges.groupBy(col("source").alias("node")).agg(
        F.sum("weight").alias("total")
    )
    sources = nodes.join(out_weights, "node", "left").withColumnRenamed(
        "node", "source"
    )
    transitions = (
        edges.join(sources, "source")
        .join(nodes.toDF("target", "target_id"), "target")
        .select("id", "target_id", damping * col("weight") / col("total"))
        .toDF("id", "target", "share")
    )
    teleport_prob = when(col("total").isNull(), 1.0).otherwise(1 - damping)
    return transitions, sources.select("id", teleport_prob.alias("leak"))
