"""Column expressions for validating and interpreting the numeric fields of position reports.

Transponders send out-of-range sentinel values for "not available": speed 102.3, course 360,
heading 511, latitude 91 and longitude 181. Functions without arguments read the columns of parsed
reports.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, lit, when

SPEED_NOT_AVAILABLE = 102.3
STATIONARY_THRESHOLD_KNOTS = 1.0
MOVING_THRESHOLD_KNOTS = 2.0
WRAP_THRESHOLD_DEGREES = 361


def is_usable_speed(knots: Column) -> Column:
    """Check whether a speed is non-negative and below the "not available" sentinel."""
    return (knots >= 0) & (knots < SPEED_NOT_AVAILABLE)


def is_usable_angle(degrees: Column) -> Column:
    """Check whether a course or heading is in the range [0, 360)."""
    return (degrees >= 0) & (degrees < 360)


def is_usable_latitude(degrees: Column) -> Column:
    """Check whether a latitude is in the range [-90, 90]."""
    return degrees.between(-90, 90)


def is_usable_longitude(degrees: Column) -> Column:
    """Check whether a longitude is in the range [-180, 180]."""
    return degrees.between(-180, 180)


def has_valid_position() -> Column:
    """Check whether both of the report's coordinates are valid. The result is never null."""
    is_valid = is_usable_latitude(col("latitude")) & is_usable_longitude(
        col("longitude")
    )
    return coalesce(is_valid, lit(False))


def valid_speed() -> Column:
    """Return the report's speed over ground if valid, otherwise null."""
    speed = col("speedoverground")
    return when(is_usable_speed(speed), speed)


def valid_angle(degrees: Column) -> Column:
    """Return the course or heading if valid, otherwise null."""
    return when(is_usable_angle(degrees), degrees)


def wrapped_angle(degrees: Column) -> Column:
    """Wrap angles of 361 or more modulo 360: 511 becomes 151; 360.5 and -10 are unchanged."""
    return when(degrees >= WRAP_THRESHOLD_DEGREES, degrees % 360).otherwise(degrees)


def heading_course_abs_diff() -> Column:
    """Return the absolute difference between the report's wrapped heading and course.

    This is not the shortest angular distance (350 and 10 give 340), and "not available" sentinels
    are treated as angles. Use :func:`angle_between` for the shortest angular distance.
    """
    return F.abs(wrapped_angle(col("heading")) - wrapped_angle(col("courseoverground")))


def angle_between(angle_a: Column, angle_b: Column) -> Column:
    """Return the shortest angular distance between two valid angles, from 0 to 180 degrees."""
    difference = F.abs(angle_a - angle_b)
    return least(difference, 360 - difference)
