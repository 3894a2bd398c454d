"""Vessel tracks: trip sessionisation, position jump detection, resampling and traffic density."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    lit,
    max_by,
    min_by,
    sequence,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
)

from tidelex.functions import geo
from tidelex.functions.navigation import has_valid_position, valid_speed
from tidelex.functions.times import (
    MINUTE,
    floor_time,
    gap_exceeds,
    micros,
    seconds_between,
)
from tidelex.operators.common.sequences import with_sequence_columns
from tidelex.support.frames import keep, all_not_null, sum_if

# A vessel's position is treated as unknown during reporting gaps longer than this.
MAX_LEG_DURATION = 30 * MINUTE
RESAMPLE_INTERVAL = 10 * MINUTE
JUMP_MIN_METRES, JUMP_MIN_KNOTS = 1000.0, 60.0


def filter_located_reports(reports: DataFrame, *extra_columns: str) -> DataFrame:
    """Filter to reports with an MMSI, timestamp and valid position. ``sog`` is null if invalid."""
    columns = [
        "mmsi",
        "report_time",
        "latitude",
        "longitude",
        valid_speed().alias("sog"),
    ]
    return keep(
        reports.select(*columns, *extra_columns),
        all_not_null("mmsi", "report_time") & has_valid_position(),
        untested=["sog", *extra_columns],
    )


def build_track_points(reports: DataFrame) -> DataFrame:
    """Return ``mmsi, report_time, latitude, longitude, sog``, deduplicated by vessel and timestamp.

    Conflicting reports resolve to the minimum position (latitude first) and the minimum valid
    speed, so the result does not depend on duplicates or delivery order.
    """
    return (
        filter_located_reports(reports)
        .groupBy("mmsi", "report_time")
        .agg(F.min(geo.current_position()).alias("position"), F.min("sog").alias("sog"))
        .select("mmsi", "report_time", "position.*", "sog")
    )


def sessionise_trips(
    points: DataFrame, max_gap: timedelta = MAX_LEG_DURATION
) -> DataFrame:
    """Add the ``previous`` and ``next`` point, ``row_no`` and ``trip_no`` to each track point.

    A new trip starts after each reporting gap longer than ``max_gap``. The previous and next points
    may belong to a different trip.
    """

    def starts_new_trip(previous: Column, current: Column) -> Column:
        return gap_exceeds(previous.report_time, current.report_time, max_gap)

    return (
        with_sequence_columns(points, "mmsi", "report_time", starts_new_trip)
        .withColumn("trip_no", col("run_no").cast("int"))
        .drop("run_no")
    )


def leg_seconds() -> Column:
    """Return the duration of the leg from a trip point to the next."""
    return seconds_between(col("report_time"), col("next.report_time"))


def leg_metres() -> Column:
    """Return the length of the leg from a trip point to the next."""
    return geo.distance_m(geo.current_position(), col("next"))


def trip_continues(max_gap: timedelta = MAX_LEG_DURATION) -> Column:
    """Return whether a trip point has a next point within ``max_gap``; never null."""
    exceeds_max_gap = gap_exceeds(col("report_time"), col("next.report_time"), max_gap)
    return coalesce(~exceeds_max_gap, lit(False))


def is_jump() -> Column:
    """Return whether the leg to the next point exceeds both the jump distance and speed limits."""
    speed = geo.speed_knots(leg_metres(), leg_seconds())
    return (leg_metres() > JUMP_MIN_METRES) & (speed > JUMP_MIN_KNOTS)


def is_sailed_leg() -> Column:
    """Return whether the leg to the next point is within the trip and not a jump; never null."""
    return trip_continues() & ~is_jump()


def first_position() -> Column:
    """Return an aggregate expression for the position of a group's earliest point."""
    return geo.position(
        min_by("latitude", "report_time"), min_by("longitude", "report_time")
    )


def last_position() -> Column:
    """Return an aggregate expression for the position of a group's latest point."""
    return geo.position(
        max_by("latitude", "report_time"), max_by("longitude", "report_time")
    )


def vessel_trips(
    reports: DataFrame, max_gap: timedelta = MAX_LEG_DURATION
) -> DataFrame:
    """Return one row per trip, with ``distance_m`` sailed and ``direct_m`` between its endpoints."""
    return (
        sessionise_trips(build_track_points(reports).drop("sog"), max_gap)
        .groupBy("mmsi", "trip_no")
        .agg(
            F.min("report_time").alias("start_time"),
            F.max("report_time").alias("end_time"),
            count("*").alias("n_points"),
            sum_if(trip_continues(max_gap), leg_metres()).alias("distance_m"),
            geo.distance_m(first_position(), last_position()).alias("direct_m"),
        )
    )


def position_jumps(reports: DataFrame) -> DataFrame:
    """Find implausibly long and fast legs, which indicate bad position fixes or a shared MMSI."""
    return (
        sessionise_trips(build_track_points(reports).drop("sog"))
        .filter(is_jump())
        .select(
            "mmsi",
            col("report_time").alias("from_time"),
            col("next.report_time").alias("to_time"),
            leg_metres().alias("distance_m"),
            geo.speed_knots(leg_metres(), leg_seconds()).alias("implied_knots"),
        )
    )


def resample_tracks(
    reports: DataFrame,
    interval: timedelta = RESAMPLE_INTERVAL,
    max_gap: timedelta = MAX_LEG_DURATION,
) -> DataFrame:
    """Resample vessel positions at every multiple of ``interval`` (``mark_time``) within a trip.

    Positions between points are ``interpolated`` linearly in time, on unprojected coordinates.
    """
    start = unix_micros("report_time")
    # Each leg covers the sample times from its start (inclusive) to its end (exclusive).
    end = when(trip_continues(max_gap), unix_micros("next.report_time") - 1).otherwise(
        start
    )
    aligned_start = unix_micros(floor_time(col("report_time"), interval))
    sample_times = sequence(aligned_start, end, lit(micros(interval)))
    is_interpolated = col("mark") > start
    fraction = try_divide(col("mark") - start, unix_micros("next.report_time") - start)

    def interpolate(col_name: str) -> Column:
        interpolated = (
            col(col_name) + (col(f"next.{col_name}") - col(col_name)) * fraction
        )
        return (
            when(is_interpolated, interpolated).otherwise(col(col_name)).alias(col_name)
        )

    return (
        sessionise_trips(build_track_points(reports).drop("sog"), max_gap)
        .withColumn("mark", explode(sample_times))
        .filter(col("mark") >= start)
        .select(
            "mmsi",
            timestamp_micros("mark").alias("mark_time"),
            interpolate("latitude"),
            interpolate("longitude"),
            is_interpolated.alias("interpolated"),
        )
    )


def build_traffic_density_grid(
    reports: DataFrame, cells_per_degree: int = geo.SEA_CELLS_PER_DEGREE
) -> DataFrame:
    """Compute the point count, vessel count, mean speed and ``vessel_hours`` per grid cell.

    Each leg's duration is attributed to the cell it starts in. Hours are the better density measure
    because they are not biased towards vessels that report often.
    """
    return (
        sessionise_trips(build_track_points(reports))
        .withColumn("cell", geo.to_grid_cell(geo.current_position(), cells_per_degree))
        .groupBy("cell.cell_y", "cell.cell_x")
        .agg(
            count("*").alias("n_points"),
            count_distinct("mmsi").alias("n_vessels"),
            avg("sog").alias("avg_sog"),
            (sum_if(trip_continues(), leg_seconds()) / 3600).alias("vessel_hours"),
        )
    )
