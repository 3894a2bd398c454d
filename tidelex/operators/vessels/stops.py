"""Stop and anchorage detection, based on vessel speed rather than reported status."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    lag,
    lit,
    struct,
)

from tidelex.functions import geo
from tidelex.functions.navigation import (
    STATIONARY_THRESHOLD_KNOTS,
    has_valid_position,
    valid_speed,
)
from tidelex.functions.times import MINUTE, gap_exceeds, seconds_between
from tidelex.operators.common.graphs import connected_components
from tidelex.operators.common.medians import compute_exact_medians
from tidelex.operators.common.sequences import with_sequence_columns
from tidelex.operators.vessels.tracks import (
    MAX_LEG_DURATION,
    first_position,
    build_track_points,
)
from tidelex.support.frames import keep, all_not_null
from tidelex.support.scratch import materialize

MIN_STOP_DURATION = 15 * MINUTE
ANCHORAGE_CELLS_PER_DEGREE = 128
# (north, east) offsets to four of a cell's eight neighbours; symmetry covers the other four.
NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))


def find_track_stops(
    points: DataFrame, min_duration: timedelta = MIN_STOP_DURATION
) -> DataFrame:
    """Find stops in track points, as defined by :func:`find_vessel_stops`.

    Also returns each stop's first position as ``arrival``.
    """

    def starts_new_run(previous: Column, current: Column) -> Column:
        is_after_gap = gap_exceeds(
            previous.report_time, current.report_time, MAX_LEG_DURATION
        )
        return is_after_gap | (previous.sog >= STATIONARY_THRESHOLD_KNOTS)

    duration = seconds_between(col("start_time"), col("end_time"))
    return (
        with_sequence_columns(
            points.filter(all_not_null("sog")), "mmsi", "report_time", starts_new_run
        )
        .filter(col("sog") < STATIONARY_THRESHOLD_KNOTS)
        .groupBy("mmsi", "run_no")
        .agg(
            F.min("report_time").alias("start_time"),
            F.max("report_time").alias("end_time"),
            count("*").alias("n_points"),
            avg("latitude").alias("latitude"),
            avg("longitude").alias("longitude"),
            first_position().alias("arrival"),
        )
        .filter(duration >= min_duration.total_seconds())
        .drop("run_no")
    )


def find_vessel_stops(
    reports: DataFrame, min_duration: timedelta = MIN_STOP_DURATION
) -> DataFrame:
    """Find runs of points below one knot lasting at least ``min_duration``, with mean positions.

    Points without a speed are skipped. A reporting gap that ends a trip also ends a stop.
    """
    return find_track_stops(build_track_points(reports), min_duration).drop("arrival")


def stop_to_stop_flows(
    reports: DataFrame, min_duration: timedelta = MIN_STOP_DURATION
) -> DataFrame:
    """Count passages between consecutive stops in different grid cells, by origin and destination.

    A vessel has at most one stop per ``min_duration`` regardless of its reporting rate, so its
    stops can safely be sorted in a single window partition.
    """
    vessel_window = Window.partitionBy("mmsi").orderBy("start_time")
    transit_hours = (
        seconds_between(lag("end_time").over(vessel_window), col("start_time")) / 3600
    )
    route_key = ["origin", "destination"]
    passages = materialize(
        find_track_stops(build_track_points(reports), min_duration)
        .withColumn("destination", geo.to_grid_cell(col("arrival")))
        .withColumns(
            {"origin": lag("destination").over(vessel_window), "hours": transit_hours}
        )
        .filter(col("origin") != col("destination"))
        .select(*route_key, "mmsi", "hours")
    )
    medians = compute_exact_medians(
        passages.groupBy(*route_key, "hours").count(), route_key, "hours", "count"
    )
    return (
        passages.groupBy(route_key)
        .agg(count("*").alias("n_passages"), count_distinct("mmsi").alias("n_vessels"))
        .join(medians, route_key)
        .select("origin.*", "destination.*", "n_passages", "n_vessels", "median")
        .toDF(
            "from_y",
            "from_x",
            "to_y",
            "to_x",
            "n_passages",
            "n_vessels",
            "median_hours",
        )
    )


def anchorage_areas(reports: DataFrame, min_vessels: int = 2) -> DataFrame:
    """Find harbours and anchorages as connected components of cells with stationary vessels.

    Returns one row per cell in which at least ``min_vessels`` have been stationary.
    ``area_y, area_x`` is the minimum cell of its component and ``n_cells`` is the component size.
    """
    stationary_reports = keep(
        reports.select("mmsi", "latitude", "longitude", valid_speed().alias("sog")),
        all_not_null("mmsi")
        & has_valid_position()
        & (col("sog") < STATIONARY_THRESHOLD_KNOTS),
    )
    anchorage_cells = materialize(
        stationary_reports.withColumn(
            "cell", geo.to_grid_cell(geo.current_position(), ANCHORAGE_CELLS_PER_DEGREE)
        )
        .groupBy("cell.cell_y", "cell.cell_x")
        .agg(count_distinct("mmsi").alias("n_vessels"))
        .filter(col("n_vessels") >= min_vessels)
        .select(struct("cell_y", "cell_x").alias("node"), "n_vessels")
    )
    node = col("node")
    neighbours = [
        struct((node.cell_y + dy).alias("cell_y"), (node.cell_x + dx).alias("cell_x"))
        for dy, dx in NEIGHBOUR_OFFSETS
    ]
    candidate_edges = anchorage_cells.select(
        node.alias("source"), explode(array(*neighbours)).alias("target")
    )
    edges = candidate_edges.join(
        anchorage_cells.select(node.alias("target")), "target", "left_semi"
    )
    area = coalesce("component", "node")
    return anchorage_cells.join(connected_components(edges), "node", "left").select(
        "node.*",
        "n_vessels",
        area.cell_y.alias("area_y"),
        area.cell_x.alias("area_x"),
        coalesce("size", lit(1)).alias("n_cells"),
    )
