"""Data quality checks for missing, unparseable and out-of-range values in the position log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    lit,
    struct,
)

from tidelex.functions.navigation import (
    is_usable_angle,
    is_usable_latitude,
    is_usable_longitude,
    is_usable_speed,
)
from tidelex.functions.text import non_empty, number
from tidelex.functions.times import instant

# The (parser, validator) pair for each audited field.
FIELD_RULES = {
    "timestamp": (instant, isnotnull),
    "latitude": (number, is_usable_latitude),
    "longitude": (number, is_usable_longitude),
    "speedoverground": (number, is_usable_speed),
    "courseoverground": (number, is_usable_angle),
    "heading": (number, is_usable_angle),
}


def audit_position_fields(raw_log: DataFrame) -> DataFrame:
    """Compute ``n_missing, n_unreadable, n_out_of_range, n_usable`` per station and field.

    All fields are counted in a single aggregation, and only the station totals are unpivoted.
    """
    parsed_cols = {
        f"{field}_value": parse(col(field)) for field, (parse, _) in FIELD_RULES.items()
    }
    return (
        raw_log.withColumns(parsed_cols)
        .groupBy(non_empty(col("station")).alias("station"))
        .agg(array(*map(_field_counts, FIELD_RULES)).alias("fields"))
        .select("station", inline("fields"))
    )


def _field_counts(field: str) -> Column:
    _, is_usable = FIELD_RULES[field]
    value = col(f"{field}_value")
    n_non_empty = count(non_empty(col(field)))
    n_parsed = count(value)
    n_usable = count_if(is_usable(value))
    return struct(
        lit(field).alias("field"),
        (count("*") - n_non_empty).alias("n_missing"),
        (n_non_empty - n_parsed).alias("n_unreadable"),
        (n_parsed - n_usable).alias("n_out_of_range"),
        n_usable.alias("n_usable"),
    )
