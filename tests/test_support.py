"""Tests for shared scratch storage, join helpers and DataFrame utilities."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, greatest, lit, spark_partition_id

from tests.builders import make_df, collect_rows, sorted_rows
from tests.plans import executed_plan
from tidelex.support.frames import repeat_rows
from tidelex.support.joins import (
    MAX_BROADCAST_BYTES_KEY,
    broadcast_if_small,
    null_safe_join,
    salted_join,
)
from tidelex.support.scratch import dropping_steps, materialize, shared_folder


def test_materialize_writes_to_shared_folder(spark):
    df = materialize(spark.range(5))
    shared_dir = urlparse(shared_folder(spark)).path
    assert df.count() == 5
    assert all(urlparse(uri).path.startswith(shared_dir) for uri in df.inputFiles())


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))


@pytest.mark.parametrize("limit, is_broadcast", [(10**6, True), (1000, False)])
def test_broadcast_depends_on_measured_size(spark, setting, limit, is_broadcast):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting(MAX_BROADCAST_BYTES_KEY, str(limit))
    lookup_df = spark.range(3).withColumn("text", lit("x" * 1000))
    joined_df = spark.range(10).join(broadcast_if_small(lookup_df), "id")
    assert ("BroadcastHashJoin" in executed_plan(joined_df)) == is_broadcast
    assert joined_df.count() == 3


def test_null_safe_join_matches_null_keys(spark):
    left = make_df(spark, "key a", [(None, 1), ("x", 2)])
    right = make_df(spark, "key b", [(None, 3), ("y", 4)])
    assert collect_rows(null_safe_join(left, right, ["key"], "inner")) == [(None, 1, 3)]


def test_salted_join_matches_plain_join_and_splits_hot_key_across_partitions(spark):
    join_key = greatest(col("id") - 100, lit(0)).alias("key")
    left = spark.range(120).select(join_key, col("id").alias("a"))
    right = spark.range(110).select(join_key, col("id").alias("b"))
    joined_df = salted_join(left, right, ["key"], pairs_per_block=200)
    assert sorted_rows(joined_df) == sorted_rows(left.join(right, "key"))
    partition_sizes = [
        size
        for _, size in collect_rows(joined_df.groupBy(spark_partition_id()).count())
    ]
    assert max(partition_sizes) < 0.5 * sum(partition_sizes)


def test_repeat_rows_across_blocks(spark):
    counts_df = make_df(
        spark, "name n", [("none", 0), ("one", 1), ("even", 20), ("odd", 23)]
    )
    actual_counts_df = repeat_rows(counts_df, "n", block=10).groupBy("name").count()
    assert dict(collect_rows(actual_counts_df)) == {"one": 1, "even": 20, "odd": 23}


def test_dropping_steps_keeps_only_last_materialization_in_scope(spark):
    preexisting_df = materialize(spark.range(1))
    with dropping_steps():
        with dropping_steps():
            first_df = materialize(preexisting_df)
            second_df = materialize(first_df)
        last_df = materialize(second_df)
    files = (
        Path(urlparse(df.inputFiles()[0]).path)
        for df in (preexisting_df, first_df, second_df, last_df)
    )
    assert [path.exists() for path in files] == [True, False, False, True]
