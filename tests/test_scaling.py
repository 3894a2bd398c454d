"""Tests for physical plan properties that determine whether a query scales on a large cluster."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    lit,
    spark_partition_id,
    timestamp_micros,
    when,
)

from tests.builders import collect_rows
from tests.plans import executed_plan, measure_shuffle_bytes
from tidelex.models.route_patterns import N_WAYPOINTS, compute_route_offsets
from tidelex.operators.common.proximity import find_nearby_targets
from tidelex.operators.common.sequences import with_sequence_columns
from tidelex.operators.corpus.relevance import compute_contingency_counts
from tidelex.queries.catalog import QUERIES


@pytest.fixture
def plan_of(spark, small_data, setting):
    """Return a function that gets a query's executed plan, with auto-broadcast off to mimic large inputs."""
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.maxMetadataStringLength", "1000")
    return lambda name: executed_plan(QUERIES[name](spark, small_data))


def test_vessel_trips_prunes_unused_columns(plan_of):
    assert (
        "ReadSchema: struct<timestamp:string,mmsi:string,longitude:string,latitude:string>"
        in (plan_of("vessel_trips"))
    )


def test_cross_station_average_avoids_joins(plan_of):
    assert "Join" not in plan_of("cross_station_avg_speed")


@pytest.mark.parametrize(
    "name, column", [("most_tracked_vessel", "mmsi"), ("top_statuses", "status")]
)
def test_top_n_reads_one_column_and_avoids_full_sort(plan_of, name, column):
    plan = plan_of(name)
    assert f"ReadSchema: struct<{column}:string>" in plan
    assert "TakeOrderedAndProject" in plan and "Sort " not in plan


def test_top_n_per_group_applies_limit_before_shuffle(plan_of):
    assert "row_number(), 3, Partial" in plan_of("daily_top_vessels")


@pytest.mark.parametrize(
    "micros_apart", [10_000_000, 1000], ids=["for days", "within an hour"]
)
def test_hot_key_sequence_is_split_across_partitions(spark, setting, micros_apart):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    event_time = timestamp_micros(col("id") * micros_apart).alias("time")
    events_df = spark.range(100_000).select((col("id") < 0).alias("key"), event_time)
    sequenced_df = with_sequence_columns(events_df, "key", "time", crowded_rows=5000)
    partition_sizes_df = sequenced_df.groupBy(spark_partition_id()).agg(count("next"))
    assert max(size for _, size in collect_rows(partition_sizes_df)) < 40_000


def test_hot_document_triggers_aqe_skew_join(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    row_id = col("id")
    doc_id = when(row_id < 100, row_id).otherwise(0).cast("string").alias("doc_id")
    vectors = spark.range(100_000).select(
        doc_id, array(row_id.cast("string")).alias("term_ids")
    )
    assignments = spark.range(50_000).select(
        doc_id, (row_id % 2).cast("string").alias("category")
    )
    assert "skew=true" in executed_plan(
        compute_contingency_counts(assignments, vectors)
    )


def test_status_filter_is_pushed_down_to_scan(plan_of):
    assert "PushedFilters: [In(status, [1,5])]" in plan_of("status_speed_conflicts")


def test_dense_grid_cell_shuffles_input_rows_not_pairs(spark):
    points_df = spark.range(2000).select("id", lit(2.0).alias("x"))
    pairs_df = find_nearby_targets(points_df, points_df, [col("x")], 1.0)
    totals_df = pairs_df.agg(count("*"), F.sum(col("a.id") * col("b.id")))
    assert measure_shuffle_bytes(spark, totals_df.collect) < 2000 * 2000 / 4
    assert collect_rows(totals_df) == [(2000 * 2000, sum(range(2000)) ** 2)]


def test_route_offsets_exclude_route_in_opposite_direction(spark):
    waypoints = [[6_371_000.0, 6000.0 * i, 0.0] for i in range(N_WAYPOINTS)]
    parallel_waypoints = [[x, y, 5000.0] for x, y, _ in waypoints]
    passages_df = spark.createDataFrame(
        [("a", 0, sum(waypoints, []))], ["mmsi", "start_time", "shape"]
    )
    routes = [
        ("beside", sum(parallel_waypoints, [])),
        ("back", sum(waypoints[::-1], [])),
    ]
    offsets_df = compute_route_offsets(
        passages_df, spark.createDataFrame(routes, ["peak", "shape"]), 5000
    )
    assert collect_rows(offsets_df.select("peak", "offset_m")) == [("beside", 5000)]
