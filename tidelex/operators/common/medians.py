"""Exact medians of groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, log1p

from tidelex.support.joins import null_safe_join

# Adjacent buckets differ in value by about 0.1%.
BUCKETS_PER_LOG_UNIT = 1024


def compute_exact_medians(
    counts: DataFrame, keys: Sequence[str], value_col: str, count_col: str
) -> DataFrame:
    """Compute each group's ``median`` of a non-negative ``value_col``, weighted by ``count_col``.

    Spark's built-in median holds all of a group's distinct values in one task. This builds a fine
    histogram first, then sorts only the one or two buckets that contain each group's median.
    """

    def contains_median(cumulative_count: Column, size: Column) -> Column:
        return (2 * cumulative_count >= col("_total")) & (
            2 * (cumulative_count - size) <= col("_total")
        )

    bucketed = counts.withColumn(
        "_band", floor(log1p(value_col) * BUCKETS_PER_LOG_UNIT)
    )
    group_window = Window.partitionBy(*keys)
    median_buckets = (
        bucketed.groupBy(*keys, "_band")
        .agg(F.sum(count_col).alias("_size"))
        .withColumn("_through", F.sum("_size").over(group_window.orderBy("_band")))
        .withColumn("_total", F.sum("_size").over(group_window))
        .filter(contains_median(col("_through"), col("_size")))
        .select(
            *keys, "_band", "_total", (col("_through") - col("_size")).alias("_before")
        )
    )
    bucket_window = Window.partitionBy(*keys, "_band").orderBy(value_col)
    cumulative_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        null_safe_join(bucketed, median_buckets, [*keys, "_band"], "inner")
        .withColumn(
            "_through", col("_before") + F.sum(count_col).over(cumulative_window)
        )
        .filter(contains_median(col("_through"), col(count_col)))
        .groupBy(*keys)
        .agg(((F.min(value_col) + F.max(value_col)) / 2).alias("median"))
    )
