"""Discover common sea routes by clustering passages by shape.

A *passage* is the part of a trip between consecutive stops, and the ``offset`` between two shapes
is the root mean square distance between their corresponding waypoints. The number of routes is
unknown and many passages follow no route, so routes are detected as density peaks (Vedaldi and
Soatto, "Quick Shift and Kernel Methods for Mode Seeking", 2008).

Each passage is bucketed into one cell in each of several shifted grids. It is compared with the
mean shapes of those cells and then with nearby routes, so the cost grows linearly even in busy
lanes. A sparse, wide route may be split by the cell boundaries of every grid, so a second pass
compares only the unassigned passages with each other.
"""

import random
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    flatten,
    floor,
    lag,
    least,
    lit,
    max_by,
    nullif,
    posexplode,
    row_number,
    sequence,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from tidelex.functions import geo
from tidelex.functions.navigation import STATIONARY_THRESHOLD_KNOTS
from tidelex.functions.times import MINUTE, floor_time
from tidelex.operators.common.graphs import tree_roots
from tidelex.operators.common.proximity import find_nearby_targets
from tidelex.operators.common.ranking import with_row_number
from tidelex.operators.vessels.stops import find_track_stops
from tidelex.operators.vessels.tracks import (
    first_position,
    is_sailed_leg,
    leg_metres,
    leg_seconds,
    build_track_points,
    sessionise_trips,
)
from tidelex.support.frames import all_not_null, union_all
from tidelex.support.joins import broadcast_if_small
from tidelex.support.scratch import materialize

N_WAYPOINTS = 10
SEGMENT_DURATION = 5 * MINUTE
# The grids index the first, a middle and the last waypoint. Cell width is twice the maximum offset.
N_GRIDS = 16
GRID_WAYPOINTS = (0, 4, 9)
CELL_OFFSETS = 2
MOTIONLESS = "motionless"
TOO_SHORT = "too_short"
RARE = "rare"

COORDINATES = ["latitude", "longitude"]
TRIP_KEY = ["mmsi", "trip_no"]
PASSAGE_KEY = ["mmsi", "start_time"]


def learn_routes(
    reports: DataFrame,
    members_path: str,
    max_offset_m: float = 5000.0,
    min_trips: int = 3,
    min_length_m: float = 5000.0,
) -> DataFrame:
    """Return routes with at least ``min_trips`` passages within ``max_offset_m``, busiest first.

    Opposite directions count as separate routes. ``path`` and ``length_m`` come from the passage
    nearest the route's mean shape (``example_mmsi``, ``example_start``), so the path is one that
    was actually sailed.

    Route assignments for all trips are written to ``members_path``, one row per passage. Each row
    has either a ``route_id`` or a ``reason``: ``motionless``, ``too_short`` (under
    ``min_length_m``, such as a harbour manoeuvre) or ``rare``.
    """

    def to_cartesian(waypoint: Column) -> Column:
        return array(*geo.earth_centred_m(waypoint))

    passages = materialize(extract_passage_shapes(reports))
    shapes = materialize(
        passages.filter(
            all_not_null("path") & (col("length_m") >= min_length_m)
        ).select(*PASSAGE_KEY, flatten(transform("path", to_cartesian)).alias("shape"))
    )
    nearest_routes = materialize(
        compute_route_offsets(
            shapes, find_route_centres(shapes, max_offset_m, min_trips), max_offset_m
        )
        .filter(col("offset_m") <= max_offset_m)
        .groupBy(PASSAGE_KEY)
        .agg(F.min(struct("offset_m", "peak")).alias("nearest"))
        .select(*PASSAGE_KEY, "nearest.*")
    )
    assigned = _filter_by_min_trips(nearest_routes, min_trips)
    unassigned = materialize(shapes.join(assigned, PASSAGE_KEY, "left_anti"))
    assignments = union_all(
        [assigned, *_find_sparse_routes(unassigned, max_offset_m, min_trips)]
    )
    members = materialize(passages.join(assignments, PASSAGE_KEY, "left"))
    routes = _summarise_routes(members, min_trips)
    reason = (
        when(~all_not_null("path"), MOTIONLESS)
        .when(col("length_m") < min_length_m, TOO_SHORT)
        .when(~all_not_null("route_id"), RARE)
    )
    members.join(routes.select("peak", "route_id"), "peak", "left").select(
        *TRIP_KEY, "start_time", "length_m", "route_id", reason.alias("reason")
    ).write.parquet(members_path)
    return routes.drop("peak").orderBy("route_id")


def extract_passage_shapes(reports: DataFrame) -> DataFrame:
    """Split trips at their stops and return ``mmsi, trip_no, start_time, length_m, path``.

    Stops are defined as in ``find_vessel_stops``, so a short pause at sea does not split a trip.
    Each path is resampled to :data:`N_WAYPOINTS` equally spaced positions, making it independent of
    speed. A trip with no movement yields one row with a null path.
    """
    points = materialize(build_track_points(reports))
    segments = materialize(_build_segments(points))
    midpoint_time = col("start_time") + (col("end_time") - col("start_time")) / 2
    stops = find_track_stops(points).select("mmsi", midpoint_time.alias("time"))
    speed_knots = geo.speed_knots(col("metres"), col("seconds"))
    is_moving = col("sailed") & (speed_knots >= STATIONARY_THRESHOLD_KNOTS)
    n_stops = count_if(~all_not_null("trip_no")).over(
        Window.partitionBy("mmsi").orderBy("time")
    )
    moving_segments = (
        segments.filter(is_moving)
        .unionByName(stops, allowMissingColumns=True)
        .withColumn("passage_no", n_stops)
        .filter(all_not_null("trip_no"))
    )
    return (
        segments.groupBy(TRIP_KEY)
        .agg(F.min("time").alias("time"))
        .join(_build_passage_outlines(moving_segments), TRIP_KEY, "left")
        .select(
            *TRIP_KEY,
            coalesce("start_time", "time").alias("start_time"),
            zeroifnull("length_m").alias("length_m"),
            "path",
        )
    )


def find_route_centres(
    shapes: DataFrame, max_offset_m: float, min_trips: int
) -> DataFrame:
    """Return the mean shape at each peak of passage density, as ``peak, shape``.

    A cell with at least ``min_trips`` passages near its mean is a seed. Each seed links to the
    densest seed containing its most representative passage. Seeds that link to themselves are the
    peaks.
    """
    rng = random.Random(0)
    cell_width = CELL_OFFSETS * max_offset_m
    dims = [3 * waypoint + axis for waypoint in GRID_WAYPOINTS for axis in range(3)]
    shifts = lit([[rng.random() for _ in dims] for _ in range(N_GRIDS)])
    cell_indices = (
        floor(col("shape")[dim] / cell_width + col("shift")[i])
        for i, dim in enumerate(dims)
    )
    bucketed = shapes.select("*", posexplode(shifts).alias("grid", "shift")).select(
        *shapes.columns, xxhash64("grid", *cell_indices).alias("node")
    )
    cell_means = broadcast_if_small(
        bucketed.groupBy("node")
        .agg(count("*").alias("n_inside"), _mean_shape().alias("mean"))
        .filter(col("n_inside") >= min_trips)
    )
    inliers = materialize(
        bucketed.join(cell_means, "node")
        .select(
            "node", *PASSAGE_KEY, _offset_m(col("shape"), col("mean")).alias("offset_m")
        )
        .filter(col("offset_m") <= max_offset_m)
    )
    exemplar = F.min(struct(F.round("offset_m").alias("offset_m"), *PASSAGE_KEY)).alias(
        "typical"
    )
    seeds = broadcast_if_small(
        inliers.groupBy("node")
        .agg(count("*").alias("density"), exemplar)
        .filter(col("density") >= min_trips)
    )
    densest_seed = F.max(struct("density", "node"))["node"].alias("densest")
    parents = (
        seeds.select("node", "typical.*")
        .join(
            inliers.join(seeds, "node").groupBy(PASSAGE_KEY).agg(densest_seed),
            PASSAGE_KEY,
        )
        .select("node", nullif("densest", "node").alias("parent"))
    )
    return (
        tree_roots(materialize(parents))
        .join(cell_means.withColumnRenamed("mean", "shape"), "node")
        .groupBy(col("root").alias("peak"))
        .agg(_mean_shape().alias("shape"))
    )


def compute_route_offsets(
    shapes: DataFrame, centres: DataFrame, max_offset_m: float
) -> DataFrame:
    """Compute each passage's ``offset_m`` to every ``peak`` that may be within ``max_offset_m``."""
    # The distance between two shapes' centroids is a lower bound on their offset, as is the RMS
    # distance between the centroids of their halves, so pruning on these never misses a route.
    halves = range(N_WAYPOINTS // 2), range(N_WAYPOINTS // 2, N_WAYPOINTS)
    half_centroids = {
        f"half_{n}_{axis}": sum(col("shape")[3 * point + axis] for point in half)
        / len(half)
        for n, half in enumerate(halves)
        for axis in range(3)
    }
    centroid = [
        (col(f"half_0_{axis}") + col(f"half_1_{axis}")) / 2 for axis in range(3)
    ]
    lower_bound_sq = (
        sum((col(f"a.{name}") - col(f"b.{name}")) ** 2 for name in half_centroids) / 2
    )
    offset = _offset_m(col("a.shape"), col("b.shape")).alias("offset_m")
    join_inputs = (
        materialize(df.withColumns(half_centroids)) for df in (shapes, centres)
    )
    pairs = find_nearby_targets(*join_inputs, centroid, max_offset_m)
    pairs = pairs.filter(lower_bound_sq <= (1.001 * max_offset_m) ** 2)
    return pairs.select("a.mmsi", "a.start_time", "b.peak", offset)


def _find_sparse_routes(
    shapes: DataFrame, max_offset_m: float, min_trips: int
) -> Iterator[DataFrame]:
    """Yield ``mmsi, start_time, offset_m, peak`` assignments from an exact neighbour search.

    Each passage is matched to the densest centre in range, and a centre with at least ``min_trips``
    matches becomes a route. This repeats on the unassigned passages until no centre has enough.
    The densest centre always qualifies, so every iteration makes progress.
    """
    centres = _generate_candidate_centres(shapes, max_offset_m, min_trips)
    candidates = materialize(
        compute_route_offsets(shapes, centres, max_offset_m).filter(
            col("offset_m") <= max_offset_m
        )
    )
    score = struct(
        count("*").alias("density"), (-F.sum(F.round("offset_m"))).alias("fit")
    )
    best_match = max_by(struct("offset_m", "peak"), struct("merit", "peak")).alias(
        "pick"
    )
    while not (candidates := _filter_by_min_trips(candidates, min_trips)).isEmpty():
        scores = candidates.groupBy("peak").agg(score.alias("merit"))
        matches = (
            candidates.join(scores, "peak")
            .groupBy(PASSAGE_KEY)
            .agg(best_match)
            .select(*PASSAGE_KEY, "pick.*")
        )
        yield (assigned := _filter_by_min_trips(matches, min_trips))
        candidates = candidates.join(assigned, PASSAGE_KEY, "left_anti")


def _generate_candidate_centres(
    shapes: DataFrame, max_offset_m: float, min_trips: int
) -> DataFrame:
    """Return ``peak, shape`` for each passage and the mean of its ``min_trips`` nearest passages.

    The means cover routes where no passage runs along the centre line.
    """
    passage_centres = shapes.select(xxhash64(*PASSAGE_KEY).alias("peak"), "shape")
    offset_window = Window.partitionBy("peak").orderBy("offset_m", *PASSAGE_KEY)
    neighbour_means = (
        compute_route_offsets(shapes, passage_centres, 2 * max_offset_m)
        .filter(col("offset_m") <= 2 * max_offset_m)
        .withColumn("rank", row_number().over(offset_window))
        .filter(col("rank") <= min_trips)
        .join(shapes, PASSAGE_KEY)
        .groupBy(xxhash64("peak").alias("peak"))
        .agg(_mean_shape().alias("shape"))
    )
    return passage_centres.unionByName(neighbour_means)


def _filter_by_min_trips(offsets: DataFrame, min_trips: int) -> DataFrame:
    """Keep rows whose peak has at least ``min_trips`` passages."""
    peaks = offsets.groupBy("peak").count().filter(col("count") >= min_trips)
    return materialize(offsets.join(peaks, "peak", "left_semi"))


def _build_segments(points: DataFrame) -> DataFrame:
    """Aggregate each trip's legs by five-minute bucket and ``sailed`` flag.

    This bounds the size of downstream window partitions by the log's duration, regardless of how
    often a vessel reports.
    """
    # Aggregate the coordinates separately, since aggregating a struct would re-sort the points.
    end = geo.position(*(max_by(f"next.{name}", "report_time") for name in COORDINATES))
    return (
        sessionise_trips(points.drop("sog"))
        .groupBy(
            *TRIP_KEY,
            is_sailed_leg().alias("sailed"),
            floor_time(col("report_time"), SEGMENT_DURATION),
        )
        .agg(
            F.min("report_time").alias("time"),
            first_position().alias("start"),
            end.alias("end"),
            F.sum(leg_metres()).alias("metres"),
            F.sum(leg_seconds()).alias("seconds"),
        )
        .withColumn("metres", least("metres", geo.distance_m(col("start"), col("end"))))
        .select(*TRIP_KEY, "sailed", "time", "start", "end", "metres", "seconds")
    )


def _build_passage_outlines(segments: DataFrame) -> DataFrame:
    passage_window = Window.partitionBy(*TRIP_KEY, "passage_no")
    start, end, segment_m, cumulative_m = map(
        col, ("start", "end", "metres", "reached_m")
    )
    target_m = col("waypoint") / (N_WAYPOINTS - 1) * col("length_m")
    fraction = 1 - (cumulative_m - target_m) / segment_m
    longitude_delta = geo.wrap_longitude(end.longitude - start.longitude)
    position = geo.position(
        start.latitude + (end.latitude - start.latitude) * fraction,
        geo.wrap_longitude(start.longitude + longitude_delta * fraction),
    )
    waypoints = sort_array(collect_list(struct("waypoint", position.alias("position"))))
    return (
        segments.withColumn(
            "reached_m", F.sum(segment_m).over(passage_window.orderBy("time"))
        )
        .withColumn(
            "passed_m",
            lag(cumulative_m, default=-1.0).over(passage_window.orderBy("time")),
        )
        .withColumn("length_m", F.max(cumulative_m).over(passage_window))
        .withColumn("start_time", F.min("time").over(passage_window))
        .withColumn("waypoint", explode(sequence(lit(0), lit(N_WAYPOINTS - 1))))
        .filter((target_m > col("passed_m")) & (target_m <= cumulative_m))
        .groupBy(*TRIP_KEY, "start_time", "length_m")
        .agg(waypoints.position.alias("path"))
    )


def _mean_shape() -> Column:
    return array(*(avg(col("shape")[dim]) for dim in range(3 * N_WAYPOINTS)))


def _offset_m(shape_a: Column, shape_b: Column) -> Column:
    squared_diffs = zip_with(shape_a, shape_b, lambda a, b: (a - b) ** 2)
    return sqrt(
        aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x) / N_WAYPOINTS
    )


def _summarise_routes(members: DataFrame, min_trips: int) -> DataFrame:
    example = F.min(
        struct(F.round("offset_m"), "mmsi", "start_time", "length_m", "path")
    )
    routes = (
        members.filter(all_not_null("peak"))
        .groupBy("peak")
        .agg(
            count("*").alias("n_trips"),
            count_distinct("mmsi").alias("n_vessels"),
            avg("offset_m").alias("avg_offset_m"),
            example.mmsi.alias("example_mmsi"),
            example.start_time.alias("example_start"),
            example.length_m.alias("length_m"),
            example.path.alias("path"),
        )
        .filter(col("n_trips") >= min_trips)
    )
    ranked_routes = with_row_number(routes.orderBy(desc("n_trips"), "peak"), "route_id")
    return ranked_routes.select("route_id", *routes.columns)
