"""Running totals over the streaming position log, including arbitrarily late reports.

There is no watermark, so Spark retains one state row per group indefinitely. State size grows with
the number of stations, days and vessels, not with the number of reports.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    inline,
    lit,
    map_from_arrays,
    struct,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from tidelex.functions.times import gap_exceeds
from tidelex.operators.common.ranking import top_per_group
from tidelex.operators.vessels.speeds import (
    STATION_A,
    STATION_B,
    average_over_pairs,
    aggregate_vessel_day_speeds,
)
from tidelex.operators.vessels.tracks import filter_located_reports
from tidelex.sources.positions import parse_reports
from tidelex.sources.store import Changes, Store, Table
from tidelex.streaming.feeds import MAX_DELAY
from tidelex.streaming.sinks import start_batch_commits, start_upserts

# Leaderboard name -> (column to rank, number of top entries to keep).
LEADERBOARD_SPECS = {"vessel": ("mmsi", 1), "status": ("status", 3)}

STATION_DAY_COUNTS = Table(
    "station_day_counts",
    "station string, date date, n_positions bigint, n_late bigint",
    keys=("station", "date"),
)
LEADERBOARDS = Table(
    "leaderboards", "board string, place int, label string, n_positions bigint"
)
VESSEL_DAY_SPEEDS = Table(
    "vessel_day_speeds",
    "mmsi string, date date, n_a bigint, sum_a double, n_b bigint, sum_b double",
    keys=("mmsi", "date"),
)
DAILY_SPEEDS = Table(
    "daily_speeds",
    "date date, n_vessels bigint, n_pairs bigint, avg_sog double",
    keys=("date",),
)
VESSEL_STATES = Table(
    "vessel_states",
    "mmsi string, last_time timestamp, latitude double, longitude double, sog double, "
    "status string, n_positions bigint",
    keys=("mmsi",),
)


def start_station_day_counts(
    log: DataFrame, root: str, interval: str | None = None
) -> list[StreamingQuery]:
    """Maintain total and late report counts per station and day."""
    is_late = gap_exceeds(col("report_time"), col("delivered_at"), MAX_DELAY)
    counts = (
        parse_reports(log)
        .groupBy("station", "date")
        .agg(count("*").alias("n_positions"), count_if(is_late).alias("n_late"))
    )
    return [start_upserts(counts, root, STATION_DAY_COUNTS, interval)]


def read_station_day_counts(spark: SparkSession, root: str) -> DataFrame:
    """Read the current output of :func:`start_station_day_counts`."""
    return Store(spark, root).read(STATION_DAY_COUNTS)


def start_leaderboards(
    log: DataFrame, root: str, interval: str | None = None
) -> list[StreamingQuery]:
    """Publish the most tracked vessel and the most frequent statuses after each micro-batch."""
    labels = [
        struct(lit(board).alias("board"), col(column).alias("label"))
        for board, (column, _) in LEADERBOARD_SPECS.items()
    ]
    counts = (
        parse_reports(log)
        .select(inline(array(*labels)))
        .groupBy("board", "label")
        .agg(count("*").alias("n_positions"))
    )
    return [start_batch_commits(counts, root, _update_leaderboards, interval)]


def _update_leaderboards(changed: DataFrame, store: Store, changes: Changes) -> None:
    """Re-rank only the previous leaders and updated rows, which suffices as counts only grow."""
    candidates = (
        changed.unionByName(store.read(LEADERBOARDS).drop("place"))
        .groupBy("board", "label")
        .agg(F.max("n_positions").alias("n_positions"))
    )
    sizes = [size for _, size in LEADERBOARD_SPECS.values()]
    board_size = map_from_arrays(lit(list(LEADERBOARD_SPECS)), lit(sizes))[col("board")]
    leaders = top_per_group(
        candidates, ["board"], [desc("n_positions"), "label"], max(sizes)
    )
    changes.replace(LEADERBOARDS, leaders.filter(col("place") <= board_size))


def read_leaderboards(spark: SparkSession, root: str) -> DataFrame:
    """Read the current output of :func:`start_leaderboards`."""
    return Store(spark, root).read(LEADERBOARDS)


def start_cross_station_speed(
    log: DataFrame,
    root: str,
    interval: str | None = None,
    station_a: int = STATION_A,
    station_b: int = STATION_B,
) -> list[StreamingQuery]:
    """Maintain the daily mean speed over pairs of same-vessel reports from two stations.

    No stream-stream join is needed: a count and a sum for each station summarize all pairs for a
    vessel and day, regardless of arrival order.
    """
    speed_totals = aggregate_vessel_day_speeds(parse_reports(log), station_a, station_b)
    return [start_batch_commits(speed_totals, root, _update_daily_speeds, interval)]


def _update_daily_speeds(changed: DataFrame, store: Store, changes: Changes) -> None:
    paired_df = changes.upsert(
        VESSEL_DAY_SPEEDS, changed.filter(col("n_a") * col("n_b") > 0)
    )
    unchanged_df = (
        store.read(VESSEL_DAY_SPEEDS)
        .join(paired_df.select("date").distinct(), "date", "left_semi")
        .join(paired_df, ["mmsi", "date"], "left_anti")
    )
    daily_speeds = average_over_pairs(paired_df.unionByName(unchanged_df), "date")
    changes.upsert(
        DAILY_SPEEDS, daily_speeds.withColumnRenamed("n_vessel_days", "n_vessels")
    )


def read_cross_station_speed(spark: SparkSession, root: str) -> DataFrame:
    """Read the current output of :func:`start_cross_station_speed`."""
    return Store(spark, root).read(DAILY_SPEEDS)


def start_latest_vessel_state(
    log: DataFrame, root: str, interval: str | None = None
) -> list[StreamingQuery]:
    """Maintain each vessel's last known position, speed and status.

    All values come from the report with the latest event time, so a late report never overwrites a
    newer one. Ties are broken by latitude, longitude, speed and status, in ascending order.
    """
    sort_key = struct(
        (-unix_micros("report_time")).alias("age"),
        "latitude",
        "longitude",
        "sog",
        "status",
        col("report_time").alias("last_time"),
    )
    states = (
        filter_located_reports(parse_reports(log), "status")
        .groupBy("mmsi")
        .agg(F.min(sort_key).alias("latest"), count("*").alias("n_positions"))
        .select("mmsi", "latest.*", "n_positions")
    )
    return [start_upserts(states, root, VESSEL_STATES, interval)]


def read_latest_vessel_state(spark: SparkSession, root: str) -> DataFrame:
    """Read the current output of :func:`start_latest_vessel_state`."""
    return Store(spark, root).read(VESSEL_STATES)
