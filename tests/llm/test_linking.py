"""Tests that linking within groups is exact for any slicing and linear for a skewed star graph."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from tests.llm.brute_force import find_component_roots
from tidelex.llm.batches import rebatch_by_group
from tidelex.llm.linking import connect_alike


@pytest.mark.parametrize("n_passive", [0, 700])
def test_large_groups_match_brute_force_components(spark, n_passive):
    rng = random.Random(0)
    groups = [rng.sample(range(900), size) for size in (1, 2, 9, 40, 300)]
    rows = [
        (group, node, rng.random())
        for group, nodes in enumerate(groups)
        for node in nodes
    ]

    def make_distance_comparer(batch):
        nodes = batch["node"].to_numpy()
        return lambda left, right: np.abs(nodes[left] - nodes[right]) <= 2

    members_df = spark.createDataFrame(rows, "group long, node long, centrality double")
    passive_nodes = set(rng.sample(range(900), n_passive))
    members_df = members_df.withColumn("passive", col("node").isin(passive_nodes))
    edges = [
        (a, b) for nodes in groups for a, b in combinations(nodes, 2) if abs(a - b) <= 2
    ]
    edges = [edge for edge in edges if not passive_nodes.issuperset(edge)]
    expected = find_component_roots({node for edge in edges for node in edge}, edges)
    assert (
        dict(connect_alike(members_df, make_distance_comparer, slice_rows=16).collect())
        == expected
    )


def test_star_graph_needs_at_most_one_comparison_per_node(spark):
    n_compared = spark.sparkContext.accumulator(0)

    def make_hub_comparer(batch):
        nodes = batch["node"].to_numpy()

        def is_similar(left, right):
            n_compared.add(len(left))
            return (nodes[left] == 77) | (nodes[right] == 77)

        return is_similar

    members_df = spark.range(30_000).select(
        lit(2**40).alias("group"),
        col("id").alias("node"),
        (col("id") == 77).cast("int").alias("centrality"),
    )
    component_sizes_df = (
        connect_alike(members_df, make_hub_comparer).groupBy("component").count()
    )
    assert component_sizes_df.collect() == [(0, 30_000)]
    assert n_compared.value < 30_000


def test_groups_are_not_split_across_batches():
    input_keys = [[1, 1], [], [1], [1, 2], [3], [3, 3], [4, 5, 5]]
    batches = (
        pa.record_batch({"key": pa.array(keys, pa.int64())}) for keys in input_keys
    )
    rebatched_keys = [
        batch["key"].to_pylist() for batch in rebatch_by_group(batches, "key")
    ]
    assert rebatched_keys == [[1, 1, 1, 1], [2], [3, 3, 3, 4], [5, 5]]
