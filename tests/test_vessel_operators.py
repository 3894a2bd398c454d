"""Tests for vessel operators, using brute-force reference results and handcrafted tracks."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, explode, lit, sequence, when

from tests.builders import (
    time_at,
    make_report,
    make_reports_df,
    collect_rows,
    sorted_rows,
)
from tests.compare import sql_rows
from tests.geometry import distance_m
from tidelex.operators.vessels import (
    encounters,
    lanes,
    simplify,
    sketches,
    speeds,
    stops,
    tracks,
)
from tidelex.queries.vessels import movement, reporting
from tidelex.sources.dataset import Dataset

DATASETS = ["medium_data", "dirty_data"]


def test_averages_billions_of_pairs_without_materializing_them(spark):
    copies = explode(sequence(lit(1), lit(100_000)))
    base_df = make_reports_df(
        spark, [make_report(speedoverground=4), make_report(station=10003)]
    )
    reports_df = base_df.withColumn("copy", copies)
    assert collect_rows(speeds.compute_station_pair_speeds(reports_df)) == [
        (8006, 10003, 1, 10**10, 7.0)
    ]
    assert collect_rows(speeds.cross_station_avg_speed(reports_df, 10003, 8006)) == [
        (7.0,)
    ]


def test_trips_split_on_reporting_gaps_not_at_midnight(spark):
    log = [
        make_report(minute, latitude=lat)
        for minute, lat in [(700, 0), (730, 2), (760, 1)]
    ]
    trips_df = tracks.vessel_trips(make_reports_df(spark, [*log, make_report(790.001)]))
    degree_m = distance_m((0, 0), (1, 0))
    assert sorted_rows(trips_df.drop("mmsi")) == [
        (
            1,
            time_at(700),
            time_at(760),
            3,
            pytest.approx(3 * degree_m),
            pytest.approx(degree_m),
        ),
        (2, time_at(790.001), time_at(790.001), 1, 0.0, 0.0),
    ]


def test_stop_skips_points_without_speed_and_ends_at_one_knot(spark):
    speeds_by_minute = {50: 0, 58: 102.3, 65: 0.9, 66: 1, 67: 0, 81: 0, 112: 0}
    log = [
        make_report(minute, speedoverground=speed)
        for minute, speed in speeds_by_minute.items()
    ]
    stops_df = stops.find_vessel_stops(make_reports_df(spark, log)).drop("mmsi")
    assert collect_rows(stops_df) == [(time_at(50), time_at(65), 2, 10.0, 20.0)]


def test_detects_encounters_across_antimeridian_and_pole(spark):
    positions = {
        "a": (0, 179.999),
        "b": (0, -179.999),
        "c": (89.999, 0),
        "d": (89.999, 180),
    }
    positions["too far"] = (0.0046, 179.999)
    log = [
        make_report(mmsi=name, latitude=y, longitude=x)
        for name, (y, x) in positions.items()
    ]
    encounters_df = encounters.find_close_encounters(
        make_reports_df(spark, log)
    ).select("mmsi_a", "mmsi_b")
    assert sorted_rows(encounters_df) == [("a", "b"), ("c", "d")]


def count_cell_transitions(data_dir: str) -> dict[tuple, int]:
    rows = sql_rows("-- uses: cell_moves\nSELECT * FROM cell_moves", data_dir)
    return {((y, x), (to_y, to_x)): n for y, x, to_y, to_x, n in rows}


@pytest.mark.parametrize("dataset", DATASETS)
def test_sea_lane_rank_matches_reference_pagerank(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    transitions = count_cell_transitions(data_dir)
    cells = {cell for edge in transitions for cell in edge}
    out_weight, in_weight = Counter(), Counter()
    for (source, target), n in transitions.items():
        out_weight[source] += n
        in_weight[target] += n
    scores = dict.fromkeys(cells, 1 / len(cells))
    for _ in range(20):
        dangling_mass = sum(scores[cell] for cell in cells if not out_weight[cell])
        contributions = dict.fromkeys(cells, dangling_mass / len(cells))
        for (source, target), n in transitions.items():
            contributions[target] += scores[source] * n / out_weight[source]
        scores = {
            cell: 0.15 / len(cells) + 0.85 * contributions[cell] for cell in cells
        }
    expected = [
        (*c, in_weight[c], pytest.approx(scores[c], rel=1e-9)) for c in sorted(cells)
    ]
    assert sorted_rows(movement.sea_lane_rank(spark, data_dir)) == expected


def compute_shortest_distances(edges: set[tuple], origin: tuple) -> dict[tuple, float]:
    distances, changed = {origin: 0.0}, True
    while changed:
        changed = False
        for source, target in edges:
            centres = (
                [(index + 0.5) / 16 for index in cell] for cell in (source, target)
            )
            candidate = distances.get(source, math.inf) + distance_m(*centres)
            if candidate < distances.get(target, math.inf):
                distances[target], changed = candidate, True
    return distances


@pytest.mark.parametrize("dataset", DATASETS)
def test_sea_route_distances_match_reference_bellman_ford(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    edges = {
        edge for pair in count_cell_transitions(data_dir) for edge in (pair, pair[::-1])
    }
    cells = sorted({source for source, _ in edges})
    sql = "-- uses: track_points\nSELECT cell_y, cell_x FROM track_points"
    distances = compute_shortest_distances(
        edges, max(cells, key=Counter(sql_rows(sql, data_dir)).get)
    )
    expected = [(*cell, pytest.approx(distances.get(cell))) for cell in cells]
    assert sorted_rows(movement.sea_route_distances(spark, data_dir)) == expected


@pytest.mark.parametrize("overlap", [0, 1])
def test_shortest_path_can_leave_and_reenter_a_tile(spark, overlap):
    route = (
        [(0, x) for x in range(-3, 9)] + [(1, 9)] + [(2, x) for x in range(8, -4, -1)]
    )
    edges = {edge for pair in zip(route, route[1:]) for edge in (pair, pair[::-1])}
    cell_schema = "struct<cell_y: int, cell_x: int>"
    distances_df = lanes.shortest_distances(
        spark.createDataFrame(
            list(edges), f"source {cell_schema}, target {cell_schema}"
        ),
        spark.createDataFrame(route[:1], "cell_y int, cell_x int"),
        tile_cells=4,
        overlap_cells=overlap,
    )
    expected = compute_shortest_distances(edges, route[0])
    assert {
        (y, x): metres for y, x, metres in collect_rows(distances_df)
    } == pytest.approx(expected)


def interpolation_errors(points: list[tuple]) -> list[float]:
    """Return each interior point's distance in metres from its linearly interpolated position.

    Points are ``(time, latitude, longitude)`` tuples, interpolated between the first and last.
    """
    (start, *first), (end, *last) = points[0], points[-1]
    fractions = [(time - start) / (end - start) for time, _, _ in points[1:-1]]
    return [
        distance_m(position, [a + (b - a) * fraction for a, b in zip(first, last)])
        for fraction, (_, *position) in zip(fractions, points[1:-1])
    ]


def count_needed_splits(points: list[tuple]) -> int:
    errors = interpolation_errors(points)
    if max(errors, default=0) <= 100:
        return 0
    split_index = errors.index(max(errors)) + 1
    return (
        1
        + count_needed_splits(points[: split_index + 1])
        + count_needed_splits(points[split_index:])
    )


@pytest.mark.parametrize(
    "chunk_points, allowance", [(simplify.CHUNK_POINTS, 1.01), (40, 1.5)]
)
@pytest.mark.parametrize("dataset", DATASETS)
def test_simplified_tracks_stay_within_tolerance(
    spark, request, dataset, chunk_points, allowance
):
    data = Dataset(spark, request.getfixturevalue(dataset))
    simplified = collect_rows(
        simplify.simplify_tracks(data.reports(), chunk_points=chunk_points)
    )
    sql = "-- uses: legs\nSELECT mmsi, report_time, trip_no, latitude, longitude FROM legs"
    points = sorted(sql_rows(sql, data.folder))
    simplified_set = set(simplified)
    assert len(simplified_set) == len(simplified) and simplified_set <= set(points)
    trips = defaultdict(list)
    for point in points:
        trips[point[0], point[2]].append(point)
    n_reference_points = 0
    for trip in trips.values():
        retained_indices = [
            index for index, point in enumerate(trip) if point in simplified_set
        ]
        assert (retained_indices[0], retained_indices[-1]) == (0, len(trip) - 1)
        track = [
            (time, latitude, longitude) for _, time, _, latitude, longitude in trip
        ]
        for start, end in zip(retained_indices, retained_indices[1:]):
            assert max(interpolation_errors(track[start : end + 1]), default=0) <= 100
        n_reference_points += min(len(trip), 2) + count_needed_splits(track)
    assert len(simplified) <= allowance * n_reference_points


@pytest.mark.parametrize("chunk_points", [2, 7, 1000])
def test_straight_trip_simplifies_to_endpoints_for_any_chunk_size(
    spark, setting, chunk_points
):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "5")
    reports_df = make_reports_df(
        spark, [make_report(minute, latitude=minute / 500) for minute in range(99)]
    )
    simplified_df = simplify.simplify_tracks(
        reports_df, chunk_points=chunk_points
    ).select("report_time")
    assert sorted_rows(simplified_df) == [(time_at(0),), (time_at(98),)]


@pytest.mark.parametrize("dataset", ["large_data", "dirty_data"])
def test_distinct_vessel_estimates_are_within_tolerance_at_all_cube_levels(
    spark, request, dataset
):
    data_dir = request.getfixturevalue(dataset)
    sql = """-- uses: reports
        SELECT ['station_date', 'station', 'date', 'all'][grouping(station, date) + 1], station,
            date, count(*), count(DISTINCT mmsi)
        FROM reports WHERE mmsi IS NOT NULL GROUP BY CUBE (station, date)"""
    exact_counts = {tuple(group): n for *group, n in sql_rows(sql, data_dir)}
    actual = collect_rows(reporting.approx_distinct_vessels(spark, data_dir))
    assert {tuple(group): n for *group, n in actual} == pytest.approx(
        exact_counts, rel=0.03, abs=1
    )


@pytest.mark.parametrize("dataset", ["large_data", "dirty_data"])
def test_speed_quantiles_are_within_rank_error_bound(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    sql = """-- uses: reports
        SELECT station, status, list(sog ORDER BY sog) FROM reports WHERE sog >= 0 GROUP BY ALL"""
    sorted_speeds = {
        (station, status): values for station, status, values in sql_rows(sql, data_dir)
    }
    actual = collect_rows(reporting.approx_speed_quantiles(spark, data_dir))
    assert len(actual) == len(sorted_speeds)
    for station, status, n, *estimates in actual:
        assert n == len(sorted_speeds[station, status])
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = max(math.floor((quantile - 0.005) * n), 1)
            max_rank = math.ceil((quantile + 0.005) * n)
            assert estimate in sorted_speeds[station, status][min_rank - 1 : max_rank]


def test_finds_heavy_hitters_when_cardinality_far_exceeds_sketch_capacity(spark):
    row_id = col("id")
    mmsi = (
        when(row_id % 500 == 1, "just heavy")
        .when(row_id % 1010 == 3, "light")
        .when(row_id % 4 == 0, "flood")
        .otherwise(row_id.cast("string"))
    )
    ids_df = spark.range(0, 1_000_100, numPartitions=7)
    reports_df = ids_df.select(when(row_id < 10**6, mmsi).alias("mmsi"))
    assert sorted_rows(sketches.estimate_frequent_vessels(reports_df)) == [
        ("flood", pytest.approx(250_000, abs=500), 10**6),
        ("just heavy", pytest.approx(2000, abs=500), 10**6),
    ]
