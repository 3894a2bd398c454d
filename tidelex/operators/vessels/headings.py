"""Statistics on the difference (gap) between a vessel's heading and its course over ground."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    atan2,
    avg,
    col,
    cos,
    count,
    count_if,
    degrees,
    desc,
    floor,
    greatest,
    hypot,
    least,
    lit,
    radians,
    sin,
    when,
)

from tidelex.functions.navigation import (
    MOVING_THRESHOLD_KNOTS,
    WRAP_THRESHOLD_DEGREES,
    angle_between,
    is_usable_angle,
    heading_course_abs_diff,
    valid_speed,
    wrapped_angle,
)
from tidelex.operators.common.medians import compute_exact_medians
from tidelex.operators.vessels.tallies import average_gap, aggregate_measures
from tidelex.support.frames import keep, all_not_null
from tidelex.support.joins import null_safe_join

# Below this mean resultant length, the circular mean is noise and is returned as null.
MIN_STEADINESS = 0.001


def with_wrapped_angles(reports: DataFrame) -> DataFrame:
    """Add ``heading_deg`` and ``course_deg``, the two angles with over-range values wrapped."""
    return reports.withColumns(
        {
            "heading_deg": wrapped_angle(col("heading")),
            "course_deg": wrapped_angle(col("courseoverground")),
        }
    )


def with_gap(reports: DataFrame) -> DataFrame:
    """Add ``abs_gap``, the absolute difference of the wrapped angles (not the shortest arc)."""
    return reports.withColumn("abs_gap", heading_course_abs_diff())


def heading_course_gap_by_station(reports: DataFrame) -> DataFrame:
    """Return ``station, avg_abs_gap``, sorted by descending gap with nulls last.

    Also accepts pre-aggregated measures.
    """
    averages = aggregate_measures(reports, "station").select("station", average_gap())
    return averages.orderBy(desc("avg_abs_gap"), "station")


def compute_heading_gap_histogram(
    reports: DataFrame, bin_degrees: int = 10
) -> DataFrame:
    """Compute the report count, wrapped-angle report count and mean gap per station and gap bin.

    ``gap_from`` is the bin's lower bound. The last bin holds all gaps of 360 or more.
    """
    angle_cols = ["heading", "courseoverground"]
    gap_from = floor(least("abs_gap", lit(360.0)) / bin_degrees) * bin_degrees
    return (
        with_gap(
            keep(reports.select("station", *angle_cols), all_not_null(*angle_cols))
        )
        .groupBy("station", gap_from.cast("int").alias("gap_from"))
        .agg(
            count("*").alias("n_positions"),
            count_if(greatest(*angle_cols) >= WRAP_THRESHOLD_DEGREES).alias(
                "n_wrapped"
            ),
            avg("abs_gap").alias("avg_abs_gap"),
        )
    )


def _filter_under_way(reports: DataFrame, key_col: str) -> DataFrame:
    """Filter to reports with valid angles and enough speed for the course to be meaningful."""
    return keep(
        reports.select(
            key_col, "heading", "courseoverground", valid_speed().alias("sog")
        ),
        is_usable_angle(col("heading"))
        & is_usable_angle(col("courseoverground"))
        & (col("sog") >= MOVING_THRESHOLD_KNOTS),
    )


def compute_circular_gap_by_station(reports: DataFrame) -> DataFrame:
    """Compute the mean and exact median shortest-arc gap of moving vessels, per station."""
    angle = angle_between(col("heading"), col("courseoverground"))
    angle_counts = (
        _filter_under_way(reports, "station")
        .groupBy("station", angle.alias("angle"))
        .count()
    )
    means = angle_counts.groupBy("station").agg(
        F.sum("count").alias("n_positions"),
        (F.sum(col("angle") * col("count")) / F.sum("count")).alias("avg_angle"),
    )
    medians = compute_exact_medians(angle_counts, ["station"], "angle", "count").toDF(
        "station", "median_angle"
    )
    return null_safe_join(means, medians, ["station"], "inner")


def compass_bias_by_vessel(reports: DataFrame, min_reports: int = 20) -> DataFrame:
    """Compute the circular mean of heading minus course for each moving vessel.

    ``bias_deg`` is positive when the heading is clockwise of the course. ``steadiness`` is the mean
    resultant length: near 1, the offset is almost constant, as with a misaligned compass.
    """
    offset = radians(col("heading") - col("courseoverground"))
    resultant_length = hypot("across", "along")
    bias = when(resultant_length >= MIN_STEADINESS, degrees(atan2("across", "along")))
    return (
        _filter_under_way(reports.filter(all_not_null("mmsi")), "mmsi")
        .groupBy("mmsi")
        .agg(
            count("*").alias("n_positions"),
            avg(sin(offset)).alias("across"),
            avg(cos(offset)).alias("along"),
        )
        .filter(col("n_positions") >= min_reports)
        .select(
            "mmsi",
            "n_positions",
            resultant_length.alias("steadiness"),
            bias.alias("bias_deg"),
        )
    )
