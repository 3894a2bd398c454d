"""Approximate aggregations using sketches whose size is bounded regardless of input size."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
)

from tidelex.functions.navigation import valid_speed
from tidelex.support.frames import keep, all_not_null

# 2**14 registers: at most 16 KB per sketch, with a standard error under 1%.
DISTINCT_PRECISION = 14
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# Per-partition sketches are first merged in this many groups, so no single task merges them all.
COMBINE_GROUPS = 256


def build_vessel_sketches(reports: DataFrame) -> DataFrame:
    """Count non-null ``mmsi`` values and build their HyperLogLog ``sketch`` per station and day."""
    return (
        reports.filter(all_not_null("mmsi"))
        .groupBy("station", "date")
        .agg(
            count("*").alias("n_positions"),
            hll_sketch_agg("mmsi", DISTINCT_PRECISION).alias("sketch"),
        )
    )


def estimate_distinct_vessels(sketches: DataFrame) -> DataFrame:
    """Estimate ``n_vessels`` using only the output of :func:`build_vessel_sketches`.

    ``level`` is the row's aggregation level: ``station_date``, ``station``, ``date`` or ``all``.
    """
    level = get(
        lit(["station_date", "station", "date", "all"]), grouping_id().cast("int")
    )
    return (
        sketches.cube("station", "date")
        .agg(
            level.alias("level"),
            F.sum("n_positions").alias("n_positions"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("n_vessels"),
        )
        .select("level", "station", "date", "n_positions", "n_vessels")
    )


def estimate_speed_quantiles(
    reports: DataFrame, rank_error: float = 0.0005
) -> DataFrame:
    """Count valid speeds and estimate their :data:`QUANTILES` per station and status.

    Each estimate is a speed observed in the group, whose rank is off by at most ``rank_error``
    times the group size.
    """
    speeds = keep(
        reports.select("station", "status", valid_speed().alias("sog")),
        all_not_null("sog"),
    )
    estimates = percentile_approx(
        "sog", list(QUANTILES.values()), math.ceil(1 / rank_error)
    )
    return speeds.groupBy("station", "status").agg(
        count("*").alias("n_speeds"),
        *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
    )


def estimate_frequent_vessels(
    reports: DataFrame, min_share: float = 0.002
) -> DataFrame:
    """Return ``mmsi, n_positions, n_total`` for vessels with about ``min_share`` of reports or more.

    A single pass builds frequent-items sketches with ``20 / min_share`` counters, so the error in a
    vessel's share is under a quarter of ``min_share``. Every vessel that reaches the threshold is
    returned, and none below half of it. ``n_total`` is the exact count of reports with an ``mmsi``.
    """
    max_items_tracked = lit(math.ceil(20 / min_share))
    sketch = call_function("approx_top_k_accumulate", col("mmsi"), max_items_tracked)
    merged_sketch = call_function(
        "approx_top_k_combine", col("summary"), max_items_tracked
    )
    top_vessels = call_function(
        "approx_top_k_estimate", col("summary"), max_items_tracked
    )
    return (
        reports.filter(all_not_null("mmsi"))
        .withColumn("group", spark_partition_id() % COMBINE_GROUPS)
        .groupBy("group")
        .agg(sketch.alias("summary"), count("*").alias("n_total"))
        # A global aggregate would also run on empty input and fail with no sketch to merge.
        .groupBy(lit("all"))
        .agg(merged_sketch.alias("summary"), F.sum("n_total").alias("n_total"))
        .select(inline(top_vessels).alias("mmsi", "n_positions"), "n_total")
        .filter(col("n_positions") >= 0.75 * min_share * col("n_total"))
    )
