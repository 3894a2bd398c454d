"""Position report counts by station, day, vessel and status."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc, grouping, try_divide

from tidelex.functions.navigation import valid_speed
from tidelex.operators.common.ranking import top_per_group, with_place_by_count
from tidelex.operators.vessels.tallies import aggregate_measures
from tidelex.support.frames import select_non_null
from tidelex.support.scratch import materialize


def positions_per_station_day(reports: DataFrame) -> DataFrame:
    """Count positions per station and day, sorted by date and station. Input may be aggregated."""
    counts = aggregate_measures(reports, "station", "date").select(
        "station", "date", "n_positions"
    )
    return counts.orderBy("date", "station")


def get_most_frequent(reports: DataFrame, column: str, k: int) -> DataFrame:
    """Return the top ``k`` values by report count; ties sort ascending. Input may be aggregated."""
    counts = aggregate_measures(reports, column).select(column, "n_positions")
    return counts.orderBy(desc("n_positions"), column).limit(k)


def most_tracked_vessel(reports: DataFrame, k: int = 1) -> DataFrame:
    """Return ``mmsi, n_positions`` for the ``k`` vessels with the most reports."""
    return get_most_frequent(reports, "mmsi", k)


def count_positions_per_vessel(reports: DataFrame) -> DataFrame:
    """Return each vessel's report, station and day counts, time range and rank by report count."""
    vessel_stats = (
        reports.groupBy("mmsi", "station", "date")
        .agg(
            count("*").alias("n_positions"),
            F.min("report_time").alias("first_time"),
            F.max("report_time").alias("last_time"),
        )
        .groupBy("mmsi")
        .agg(
            F.sum("n_positions").alias("n_positions"),
            count_distinct("station").alias("n_stations"),
            count_distinct("date").alias("n_dates"),
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
        )
    )
    return with_place_by_count(materialize(vessel_stats), "n_positions")


def daily_top_vessels(reports: DataFrame, k: int = 3) -> DataFrame:
    """Return the ``k`` most tracked vessels per station and day, with their ``share`` of reports.

    Reports with a null station, date or MMSI are excluded.
    """
    group_keys = ["station", "date"]
    counts = (
        select_non_null(reports, *group_keys, "mmsi")
        .groupBy(*group_keys, "mmsi")
        .agg(count("*").alias("n_positions"))
    )
    totals = counts.groupBy(group_keys).agg(F.sum("n_positions").alias("n_all"))
    return (
        top_per_group(counts, group_keys, [desc("n_positions"), "mmsi"], k)
        .join(totals, group_keys)
        .withColumn("share", col("n_positions") / col("n_all"))
        .select(*group_keys, "place", "mmsi", "n_positions", "share")
    )


def traffic_cube(reports: DataFrame) -> DataFrame:
    """Build a cube of report count, vessel count and mean valid speed by station, date and status.

    ``by_station``, ``by_date`` and ``by_status`` distinguish a null key from a rolled-up dimension.
    The log is pre-aggregated per vessel and group because the cube expands its input eightfold.
    """
    dimensions = ["station", "date", "status"]
    flags = [f"by_{name}" for name in dimensions]
    return (
        reports.withColumn("sog", valid_speed())
        .groupBy(*dimensions, "mmsi")
        .agg(
            count("*").alias("n_positions"),
            count("sog").alias("n_speeds"),
            F.sum("sog").alias("speed_sum"),
        )
        .cube(*dimensions)
        .agg(
            *(
                (grouping(name) == 0).alias(flag)
                for name, flag in zip(dimensions, flags)
            ),
            F.sum("n_positions").alias("n_positions"),
            count_distinct("mmsi").alias("n_vessels"),
            try_divide(F.sum("speed_sum"), F.sum("n_speeds")).alias("avg_sog"),
        )
        .select(*flags, *dimensions, "n_positions", "n_vessels", "avg_sog")
    )
