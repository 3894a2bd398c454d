"""Speed statistics for vessels received by two stations on the same day.

Each report at one station pairs with every report for that vessel and day at the other, so a vessel
with 100,000 reports at each has ten billion pairs. The averages avoid this join explosion: with
``n`` speeds summing to ``s`` on each side, there are ``n_a * n_b`` pairs, whose means sum to
``(n_b * s_a + n_a * s_b) / 2``. All non-null speeds count here, including "not available" codes.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide

from tidelex.operators.vessels.tallies import with_measures
from tidelex.support.frames import select_non_null, keep, all_not_null, sum_if
from tidelex.support.joins import salted_join
from tidelex.support.scratch import materialize

# The two stations compared in the standard report.
STATION_A, STATION_B = 8006, 10003


def filter_by_stations(reports: DataFrame, *stations: int) -> DataFrame:
    """Filter reports to the given stations, compared numerically so ``08006`` matches 8006."""
    return reports.filter(col("station_number").isin(*stations))


def get_station_speeds(reports: DataFrame, station: int) -> DataFrame:
    """Return ``date, mmsi, sog`` for each report from a station."""
    return filter_by_stations(reports, station).select(
        "date", "mmsi", col("speedoverground").alias("sog")
    )


def aggregate_vessel_day_speeds(
    reports: DataFrame, station_a: int, station_b: int
) -> DataFrame:
    """Count and sum each station's speeds per vessel and day as ``n_a, sum_a, n_b, sum_b``.

    Also accepts pre-aggregated measures and streaming DataFrames.
    """
    is_station_a = col("station_number") == station_a
    is_station_b = col("station_number") == station_b
    measures = with_measures(filter_by_stations(reports, station_a, station_b))
    return (
        select_non_null(
            measures, "mmsi", "date", "station_number", "n_speeds", "speed_sum"
        )
        .groupBy("mmsi", "date")
        .agg(
            sum_if(is_station_a, "n_speeds").alias("n_a"),
            sum_if(is_station_a, "speed_sum").alias("sum_a"),
            sum_if(is_station_b, "n_speeds").alias("n_b"),
            sum_if(is_station_b, "speed_sum").alias("sum_b"),
        )
    )


def average_over_pairs(vessel_days: DataFrame, *keys: str) -> DataFrame:
    """Compute ``n_vessel_days, n_pairs, avg_sog`` per group.

    Takes :func:`aggregate_vessel_day_speeds` rows and uses those with speeds at both stations.
    """
    n_a, sum_a, n_b, sum_b = map(col, ("n_a", "sum_a", "n_b", "sum_b"))
    mean_speed = try_divide(F.sum(n_b * sum_a + n_a * sum_b), F.sum(2.0 * n_a * n_b))
    return (
        vessel_days.filter((n_a > 0) & (n_b > 0))
        .groupBy(*keys)
        .agg(
            count("*").alias("n_vessel_days"),
            F.sum(n_a * n_b).alias("n_pairs"),
            mean_speed.alias("avg_sog"),
        )
    )


def cross_station_avg_speed(
    reports: DataFrame, station_a: int = STATION_A, station_b: int = STATION_B
) -> DataFrame:
    """Return one row with ``avg_sog``, the mean speed over all pairs, or null if there are none.

    Also accepts pre-aggregated measures.
    """
    return average_over_pairs(
        aggregate_vessel_day_speeds(reports, station_a, station_b)
    ).select("avg_sog")


def compute_station_pair_speeds(reports: DataFrame) -> DataFrame:
    """Apply :func:`average_over_pairs` to all ``station_a < station_b`` that have paired reports.

    Reports are aggregated per vessel, day and station before the self-join, so the join size does
    not depend on a vessel's report count.
    """
    totals = (
        select_non_null(reports, "mmsi", "date", "station_number", "speedoverground")
        .groupBy("mmsi", "date", "station_number")
        .agg(count("*"), F.sum("speedoverground"))
    )
    vessel_days = (
        totals.toDF("mmsi", "date", "station_a", "n_a", "sum_a")
        .join(
            totals.toDF("mmsi", "date", "station_b", "n_b", "sum_b"), ["mmsi", "date"]
        )
        .filter(col("station_a") < col("station_b"))
    )
    return average_over_pairs(vessel_days, "station_a", "station_b")


def pair_mean_speed() -> Column:
    """Return ``pair_sog``, the mean of ``sog_a`` and ``sog_b``, or null if either is null."""
    return ((col("sog_a") + col("sog_b")) / 2).alias("pair_sog")


def build_same_day_pairs(
    reports: DataFrame, station_a: int = STATION_A, station_b: int = STATION_B
) -> DataFrame:
    """Build the distinct speed pairs per vessel and day, with their counts in ``n_pairs``.

    Returns one row per ``mmsi, date, sog_a, sog_b``. Null speeds are grouped like any other value.
    """
    join_keys = ["mmsi", "date"]
    station_reports = filter_by_stations(reports, station_a, station_b).select(
        *join_keys, "station_number", "speedoverground"
    )
    counts = materialize(
        keep(station_reports, all_not_null(*join_keys))
        .groupBy(station_reports.columns)
        .count()
    )

    def get_station_counts(station: int, suffix: str) -> DataFrame:
        station_counts = filter_by_stations(counts, station).drop("station_number")
        return station_counts.toDF(*join_keys, f"sog_{suffix}", f"n_{suffix}")

    n_pairs = (col("n_a") * col("n_b")).alias("n_pairs")
    pairs = salted_join(
        get_station_counts(station_a, "a"),
        get_station_counts(station_b, "b"),
        join_keys,
    )
    return pairs.select(*join_keys, "sog_a", "sog_b", pair_mean_speed(), n_pairs)
