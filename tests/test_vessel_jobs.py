"""Tests for the position log batch jobs. All reports, including corrupt ones, are synthetic."""

from datetime import date

import pytest

from tests.builders import (
    time_at,
    make_log_df,
    make_report,
    make_reports_df,
    collect_rows,
    sorted_rows,
    write_lines,
    read_output_lines,
)
from tests.faults import stopped_at_commit
from tidelex.operators.vessels.tracks import vessel_trips
from tidelex.plans import position_backfill, position_ingest, summary_refresh
from tidelex.plans.vessel_report import run_vessel_report
from tidelex.sources.positions import parse_reports, read_numbered_csv_log
from tidelex.sources.store import Store

MINUTES_PER_DAY = 24 * 60
LOG = """timestamp,station,mmsi,speedoverground,courseoverground,heading,status
2024-04-15 08:00:00,8006,111,10.0,10.0,350,0
2024-04-15 09:00:00,8006,111,20.0,360.5,511,0
2024-04-15 10:00:00,10003,111,30.0,360.0,360,0
2024-04-15 11:00:00,10003,111,,361.0,1,15
2024-04-15 12:00:00,8006,222,2.0,90.0,,15
2024-04-15T23:30:00-05:00,10003,222,4.0,20.0,-10,5
2024-04-16 01:00:00,10003,222,50.0,100.0,720,5
junk,10001,333,1.0,5.0,x,
2024-04-15 13:00:00,8006,,7.0,0.0,0,0
2024-04-15 14:00:00,10003,,9.0,0.0,0,1"""


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


def test_vessel_report_writes_five_ordered_answers(spark, tmp_path):
    report_df = run_vessel_report(
        spark, write_lines(tmp_path / "log.csv", LOG), str(tmp_path / "out")
    )
    assert [
        read_output_lines(tmp_path / f"out/Question{number}") for number in range(1, 6)
    ] == [
        [
            "[10001,null,1]",
            "[10003,2024-04-15,4]",
            "[8006,2024-04-15,4]",
            "[10003,2024-04-16,1]",
        ],
        ["[111,4]"],
        ["[16.0]"],
        ["[8006,183.16666666666666]", "[10003,26.0]", "[10001,null]"],
        ["[0,4]", "[15,2]", "[5,2]"],
    ]
    assert sorted_rows(report_df)[3:6] == [
        (1, 4, "10003", date(2024, 4, 16), 1, None),
        (2, 1, "111", None, 4, None),
        (3, 1, None, None, None, 16.0),
    ]


def test_vessel_report_writes_null_for_stations_without_a_shared_vessel(
    spark, tmp_path
):
    log_path = write_lines(tmp_path / "log.csv", LOG)
    run_vessel_report(spark, log_path, str(tmp_path), station_b=10001)
    assert read_output_lines(tmp_path / "Question3") == ["[null]"]


def test_vessel_report_writes_nothing_if_any_output_dir_exists(spark, tmp_path):
    (tmp_path / "out/Question4").mkdir(parents=True)
    with pytest.raises(FileExistsError, match="Question4"):
        run_vessel_report(
            spark, write_lines(tmp_path / "log.csv", LOG), str(tmp_path / "out")
        )
    assert [path.name for path in (tmp_path / "out").iterdir()] == ["Question4"]


def test_ingest_keeps_earliest_duplicate_and_quarantines_rejects_unchanged(
    spark, store, tmp_path
):
    quarantined = [
        (make_report(timestamp="2025-10-04", station=None), "no_time"),
        (make_report(station="", mmsi="1"), "no_station"),
        (make_report(mmsi="200000002 ", latitude=91), "bad_mmsi"),
        *[(make_report(latitude=91), "no_position")] * 2,
        (make_report(status=None, delay=1), "repeat"),
        *[(make_report(status="", delay=60), "repeat")] * 2,
    ]
    valid = [
        make_report(status=None, delay=1),
        make_report(MINUTES_PER_DAY, speedoverground="N/A"),
    ]
    log_df = make_log_df(spark, [row for row, _ in quarantined] + valid)
    for _ in range(2):
        position_ingest.ingest_positions(log_df, store)
        stored_df = store.read(position_ingest.POSITIONS)
        assert sorted_rows(stored_df.select("delivered_at", "speedoverground")) == [
            (time_at(1), 10.0),
            (time_at(MINUTES_PER_DAY + 5), None),
        ]
        actual = collect_rows(store.read(position_ingest.QUARANTINE))
        expected = [(*row.values(), outcome) for row, outcome in quarantined]
        assert sorted(actual, key=str) == sorted(expected, key=str)
    assert list(tmp_path.glob("store/tables/positions-*/date=2025-10-05"))
    assert vessel_trips(stored_df).count() == 2


def test_ingest_keeps_existing_rows_and_deduplicates_across_runs(spark, store):
    position_ingest.ingest_positions(
        make_log_df(spark, [make_report(), make_report(mmsi=1)]), store
    )
    next_batch = [
        make_report(delay=60),
        make_report(delay=60, latitude="10.0"),
        make_report(1, delay=59),
    ]
    assert position_ingest.ingest_positions(make_log_df(spark, next_batch), store) == 3
    outcomes_df = position_ingest.summarise_ingest(store).select("outcome", "n_rows")
    assert sorted_rows(outcomes_df) == [("bad_mmsi", 1), ("repeat", 1), ("stored", 3)]


def test_backfill_merge_is_idempotent_and_prefers_later_files(spark, store, tmp_path):
    def make_backfill_df(file_name, *corrections):
        lines = (
            f"{time_at(minute)}Z,8006,200000002,{status}"
            for minute, status in corrections
        )
        path = write_lines(
            tmp_path / file_name, "timestamp,station,mmsi,status", *lines
        )
        return parse_reports(read_numbered_csv_log(spark, path))

    log_df = make_reports_df(
        spark, [make_report(0, status="late", delay=9), make_report(0), make_report(1)]
    )
    assert position_backfill.merge_log(log_df, store)
    backfill_df = make_backfill_df("2.csv", (1, "first"), (1, "best"), (2, "new"))
    with stopped_at_commit():
        position_backfill.merge_backfill(backfill_df, store)
    assert position_backfill.merge_backfill(backfill_df, store) == 2
    assert position_backfill.merge_backfill(backfill_df, store) == 0
    assert (
        position_backfill.merge_backfill(make_backfill_df("1.csv", (1, "stale")), store)
        == 0
    )
    assert (
        position_backfill.merge_backfill(make_backfill_df("3.csv", (2, "newer")), store)
        == 1
    )
    assert not position_backfill.merge_log(log_df, store)
    merged_df = position_backfill.read_merged_positions(store)
    assert sorted_rows(
        merged_df.select("report_time", "latitude", "status", "action")
    ) == [
        (time_at(0), 10.0, "late", "kept"),
        (time_at(1), None, "best", "replaced"),
        (time_at(2), None, "newer", "inserted"),
    ]


@pytest.mark.parametrize("after_publishing", [False, True])
def test_summary_merges_late_data_and_applies_loads_exactly_once(
    spark, store, after_publishing
):
    delay_minutes = 2 * MINUTES_PER_DAY
    log = [
        make_report(heading=100, station=None),
        make_report(heading=120, station=None, delay=delay_minutes),
        make_report(heading=None, station=None, delay=delay_minutes, mmsi=7),
        make_report(heading=None, mmsi=None),
    ]
    reports_df = make_reports_df(spark, log)
    first_load = date(2025, 10, 4)
    second_load = date(2025, 10, 6)
    assert summary_refresh.refresh_summary(reports_df, store, through=first_load) == [
        first_load
    ]
    with stopped_at_commit(after_publishing):
        summary_refresh.refresh_summary(reports_df, store)
    assert summary_refresh.refresh_summary(reports_df, store) == (
        [] if after_publishing else [second_load]
    )
    assert summary_refresh.list_applied_loads(store) == [first_load, second_load]
    assert sorted_rows(summary_refresh.read_station_day_summary(store)) == [
        (None, first_load, 3, 2, 20.0, second_load),
        ("8006", first_load, 1, 0, None, first_load),
    ]
