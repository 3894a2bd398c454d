"""Test thresholds and tie-breaking on synthetic rows with hand-computed results."""

import math
from datetime import date

import pytest

from tests.builders import time_at, make_report, sorted_rows, write_dataset
from tidelex.queries.catalog import QUERIES

VESSEL, DAY = "200000002", date(2025, 10, 4)
SECOND = 1 / 60
DEGREES_PER_METRE = 180 / (math.pi * 6_371_000)


@pytest.fixture
def answer(spark, tmp_path):
    """Provide a function that runs a built-in query on a log or corpus and returns sorted rows."""

    def run_query(name: str, log=(), **corpus) -> list[tuple]:
        tables = {
            table: [{"file_name": "made_up", "line": line} for line in lines]
            for table, lines in corpus.items()
        }
        data_dir = write_dataset(tmp_path, position_log=list(log), **tables)
        return sorted_rows(QUERIES[name](spark, data_dir))

    return run_query


def test_outage_requires_gap_over_two_hours(answer):
    log = [
        make_report(0),
        make_report(120, station="08006"),
        make_report(240 + SECOND),
        make_report(180, station=1),
    ]
    assert answer("station_outages", log) == [
        (8006, time_at(120), time_at(240 + SECOND), 7201.0)
    ]


def test_hourly_load_looks_back_exactly_24_hours(answer):
    log = [
        make_report(0),
        make_report(60 - SECOND, mmsi=None),
        make_report(60),
        make_report(24 * 60),
    ]
    log += [make_report(25 * 60), make_report(25 * 60, mmsi=7)]
    assert answer("station_hourly_load", log) == [
        (8006, time_at(0), 2, 1, 0, None),
        (8006, time_at(60), 1, 1, 2, 12.0),
        (8006, time_at(24 * 60), 1, 1, 3, 8.0),
        (8006, time_at(25 * 60), 2, 2, 2, 24.0),
    ]


def test_timestamp_ties_use_lexicographically_smallest_status(answer):
    statuses = [(0, 15), (1, 5), (1, 15), (2, None), (9000, 15), (9001, 5), (9002, 15)]
    assert answer(
        "status_episodes",
        [make_report(minute, status=status) for minute, status in statuses],
    ) == [
        (VESSEL, time_at(0), "15", time_at(9000), 3, "5", time_at(9001)),
        (VESSEL, time_at(9001), "5", time_at(9001), 1, "15", time_at(9002)),
        (VESSEL, time_at(9002), "15", time_at(9002), 1, None, None),
    ]


def test_receptions_merge_by_instant_and_sort_stations_numerically(answer):
    log = [
        make_report(station=10003),
        make_report(station="08006", delay=2),
        make_report(1, station="x"),
    ]
    log += [make_report(timestamp="2025-10-04T14:00:00+02:00")]
    assert answer("merged_receptions", log) == [
        (VESSEL, time_at(0), 3, [8006, 10003], time_at(2)),
        (VESSEL, time_at(1), 1, [], time_at(6)),
    ]


def test_cube_distinguishes_null_keys_from_subtotals(answer):
    log = [
        make_report(station=None, speedoverground=102.3),
        make_report(),
        make_report(mmsi=7, speedoverground=4),
    ]
    cube = answer("traffic_cube", log)
    assert len(cube) == 12
    assert [row for row in cube if row[1:3] == (False, False)] == [
        (False, False, False, None, None, None, 3, 2, 7.0),
        (True, False, False, None, None, None, 1, 1, None),
        (True, False, False, "8006", None, None, 2, 2, 7.0),
    ]
    assert cube[-1] == (True, True, True, "8006", DAY, "0", 2, 2, 7.0)


def test_compass_bias_requires_20_reports_at_2_knots(answer):
    def make_heading_reports(mmsi, heading, count, knots=2):
        row = make_report(
            mmsi=mmsi, heading=heading, courseoverground=350, speedoverground=knots
        )
        return [row] * count

    log = (
        make_heading_reports("a", 350, 10)
        + make_heading_reports("a", 80, 10)
        + make_heading_reports("few", 0, 19)
        + make_heading_reports("few", 0, 1, knots=1.9)
    )
    log += (
        make_heading_reports("few", 360, 1)
        + make_heading_reports("opposed", 0, 10)
        + make_heading_reports("opposed", 180, 10)
    )
    assert answer("compass_bias_by_vessel", log) == [
        ("a", 20, pytest.approx(math.sqrt(0.5)), pytest.approx(45)),
        ("opposed", 20, pytest.approx(0), None),
    ]


def test_anchorage_cells_require_two_stationary_vessels_and_connect_diagonally(answer):
    def make_cell_reports(y, x, *speeds):
        position = {"latitude": (y + 0.5) / 128, "longitude": (x + 0.5) / 128}
        return [
            make_report(mmsi=n, speedoverground=knots, **position)
            for n, knots in enumerate(speeds)
        ]

    log = (
        make_cell_reports(-1, 0, 0, 0.9)
        + make_cell_reports(0, -1, 0, 0, 0)
        + make_cell_reports(0, 2, 0, 0)
    )
    log += make_cell_reports(0, 1, 0, 1) + make_cell_reports(-1, 1, 0) * 2
    assert answer("anchorage_areas", log) == [
        (-1, 0, 2, -1, 0, 2),
        (0, -1, 3, -1, 0, 2),
        (0, 2, 2, 0, 2, 1),
    ]


def test_flows_require_15_minute_stops_and_use_median_duration(answer):
    def make_stop_reports(mmsi, start, longitude, minutes=15):
        return [
            make_report(minute, mmsi=mmsi, longitude=longitude, speedoverground=0)
            for minute in (start, start + minutes)
        ]

    log = (
        make_stop_reports("a", 0, 20)
        + make_stop_reports("a", 75, 21)
        + make_stop_reports("a", 210, 20)
    )
    log += (
        make_stop_reports("b", 0, 20)
        + make_stop_reports("b", 100, 25, minutes=15 - SECOND)
        + make_stop_reports("b", 255, 21)
    )
    log += make_stop_reports("b", 400, 21.01)
    assert answer("stop_to_stop_flows", log) == [
        (160, 320, 160, 336, 2, 2, 2.5),
        (160, 336, 160, 320, 1, 1, 2.0),
    ]


def test_position_jump_requires_over_1000_metres_and_over_60_knots(answer):
    legs = {"short": (999.999, 1), "far": (1000.001, 1)}
    legs |= {"slow": (1851.999, 60), "fast": (1852.001, 60)}
    log = [
        make_report(
            endpoint * seconds / 60,
            mmsi=mmsi,
            latitude=endpoint * metres * DEGREES_PER_METRE,
        )
        for mmsi, (metres, seconds) in legs.items()
        for endpoint in (0, 1)
    ]
    assert answer("position_jumps", log) == [
        (
            "far",
            time_at(0),
            time_at(SECOND),
            pytest.approx(1000.001),
            pytest.approx(1000.001 * 3600 / 1852),
        ),
        ("fast", time_at(0), time_at(1), pytest.approx(1852.001), pytest.approx(60)),
    ]
