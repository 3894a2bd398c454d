"""Counts and sums of reports that can be added up again, by another query or in a later run."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_divide

from tidelex.functions.navigation import heading_course_abs_diff

MEASURES = ("n_positions", "n_speeds", "speed_sum", "n_gaps", "gap_sum")


def with_measures(reports: DataFrame) -> DataFrame:
    """Give each report the :data:`MEASURES` of a group of one. Tallies pass unchanged."""
    if set(MEASURES) <= set(reports.columns):
        return reports
    speed = col("speedoverground")
    gap = col("gap_sum")
    return reports.withColumn("gap_sum", heading_course_abs_diff()).withColumns(
        {
            "n_positions": lit(1),
            "n_speeds": speed.isNotNull().cast("int"),
            "speed_sum": speed,
            "n_gaps": gap.isNotNull().cast("int"),
        }
    )


def aggregate_measures(reports: DataFrame, *keys: str | Column) -> DataFrame:
    """Total the measures of reports, or of finer tallies, per group. Unused ones cost nothing."""
    return (
        with_measures(reports)
        .groupBy(*keys)
        .agg(*(F.sum(name).alias(name) for name in MEASURES))
    )


def average_gap() -> Column:
    """A tally's mean gap between heading and course, ``avg_abs_gap``; null if it has none."""
    return try_divide("gap_sum", "n_gaps").alias("avg_abs_gap")
