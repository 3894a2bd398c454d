"""Detect close encounters between moving vessels, such as near misses, tows and escorts."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct

from tidelex.functions import geo
from tidelex.functions.navigation import MOVING_THRESHOLD_KNOTS
from tidelex.functions.times import MINUTE, floor_time, utc_date
from tidelex.operators.common.proximity import find_nearby_candidates
from tidelex.operators.vessels.tracks import filter_located_reports


def find_close_encounters(
    reports: DataFrame, max_distance_m: float = 500.0
) -> DataFrame:
    """Count the minutes in which each vessel pair was within ``max_distance_m``, per UTC day.

    The candidate search uses Earth-centred coordinates, so the poles and the antimeridian need no
    special handling.
    """
    ecef_position = geo.earth_centred_m(col("point"))
    return (
        find_nearby_candidates(
            _get_moving_points(reports), ecef_position, max_distance_m, ["minute"]
        )
        .withColumns({"mmsi_a": col("a.mmsi"), "mmsi_b": col("b.mmsi")})
        .filter(col("mmsi_a") < col("mmsi_b"))
        .withColumn("distance_m", geo.distance_m(col("a.point"), col("b.point")))
        .filter(col("distance_m") <= max_distance_m)
        .groupBy("mmsi_a", "mmsi_b", utc_date(col("minute")).alias("utc_date"))
        .agg(
            count("*").alias("n_minutes"),
            F.min("minute").alias("first_minute"),
            F.min("distance_m").alias("min_distance_m"),
        )
    )


def _get_moving_points(reports: DataFrame) -> DataFrame:
    """Return each vessel's earliest track ``point`` per ``minute``, if it was moving then."""
    null_speed_sentinel = lit(math.inf)
    first_speed = F.min(
        struct("report_time", coalesce("sog", null_speed_sentinel).alias("sog"))
    ).sog
    first_point = F.min(struct("report_time", "latitude", "longitude"))
    return (
        filter_located_reports(reports)
        .groupBy("mmsi", floor_time(col("report_time"), MINUTE).alias("minute"))
        .agg(first_point.alias("point"), first_speed.alias("sog"))
        .filter(
            (col("sog") >= MOVING_THRESHOLD_KNOTS) & (col("sog") < null_speed_sentinel)
        )
        .drop("sog")
    )
