"""Tests for streaming jobs on synthetic reports, including recovery from mid-batch failures."""

import os
import time
from datetime import date, timezone

import pytest

from tests.builders import (
    make_assignments_df,
    time_at,
    make_report,
    collect_rows,
    sorted_rows,
    write_lines,
    write_table,
)
from tests.faults import stopped_at_commit
from tidelex.sources.positions import LOG_COLUMNS
from tidelex.sources.store import Store
from tidelex.streaming import corpus, feeds, timely, totals, visits
from tidelex.streaming.sinks import await_all

DAY = date(2025, 10, 4)
VESSEL = "200000002"


class StreamingJobHarness:
    """Test harness that writes log files to an input directory and runs a streaming job on it."""

    def __init__(self, spark, folder, start):
        self.spark, self.start = spark, start
        self.inbox = folder / "inbox"
        self.root = str(folder / "job")
        self.n_files = 0

    def deliver(self, *records):
        self.n_files += 1
        write_table(
            self.inbox / f"{self.n_files}.parquet", "position_log", list(records)
        )
        self.run()

    def deliver_with_a_stop(self, *records, after_publishing=False):
        with stopped_at_commit(after_publishing):
            self.deliver(*records)
        self.run()

    def run(self):
        await_all(
            self.start(feeds.parquet_log_feed(self.spark, str(self.inbox)), self.root)
        )


@pytest.mark.parametrize("after_publishing", [False, True])
def test_station_day_counts_include_each_report_exactly_once(
    spark, tmp_path, after_publishing
):
    job = StreamingJobHarness(spark, tmp_path, totals.start_station_day_counts)
    job.deliver(make_report(), make_report(station="", timestamp="junk"))
    job.deliver_with_a_stop(make_report(delay=180), after_publishing=after_publishing)
    job.deliver(
        make_report(delay=181), make_report(station=None, timestamp=None, delay=999)
    )
    assert sorted_rows(totals.read_station_day_counts(spark, job.root)) == [
        (None, None, 2, 0),
        ("8006", DAY, 3, 1),
    ]


def test_job_with_trigger_interval_keeps_processing_new_files(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    root = str(tmp_path / "job")
    input_dir.mkdir()
    stream_df = feeds.parquet_log_feed(spark, str(input_dir))
    [query] = totals.start_station_day_counts(stream_df, root, interval="1 second")
    try:
        for n_files in (1, 2):
            # Write then rename so the running stream never sees a partially written file.
            write_table(tmp_path / "upload", "position_log", [make_report()])
            (tmp_path / "upload").rename(input_dir / f"{n_files}.parquet")
            deadline = time.monotonic() + 120
            while Store(spark, root).version < n_files and time.monotonic() < deadline:
                query.processAllAvailable()
            assert collect_rows(totals.read_station_day_counts(spark, root)) == [
                ("8006", DAY, n_files, 0)
            ]
    finally:
        query.stop()


def test_leaderboards_are_published_after_each_batch(spark, tmp_path):
    job = StreamingJobHarness(spark, tmp_path, totals.start_leaderboards)
    job.deliver(
        *(make_report(mmsi="a", status=s) for s in (0, 0, 15, 5)),
        make_report(mmsi=None, status=7),
    )
    assert sorted_rows(totals.read_leaderboards(spark, job.root)) == [
        ("status", 1, "0", 2),
        ("status", 2, "15", 1),
        ("status", 3, "5", 1),
        ("vessel", 1, "a", 4),
    ]
    job.deliver_with_a_stop(*[make_report(mmsi=None, status=7)] * 3)
    assert sorted_rows(totals.read_leaderboards(spark, job.root)) == [
        ("status", 1, "7", 4),
        ("status", 2, "0", 2),
        ("status", 3, "15", 1),
        ("vessel", 1, None, 4),
    ]


def test_cross_station_speed_pairs_reports_across_batches(spark, tmp_path):
    job = StreamingJobHarness(spark, tmp_path, totals.start_cross_station_speed)
    other_vessel_reports = [
        make_report(mmsi=7, station=station, speedoverground=3)
        for station in (8006, 10003)
    ]
    job.deliver(make_report(speedoverground=10), *other_vessel_reports)
    job.deliver_with_a_stop(make_report(station=10003, speedoverground=30, delay=9000))
    job.deliver(
        make_report(station="08006", speedoverground=20),
        make_report(speedoverground="?"),
    )
    assert collect_rows(totals.read_cross_station_speed(spark, job.root)) == [
        (DAY, 2, 3, 16.0)
    ]


def test_older_report_does_not_overwrite_latest_vessel_state(spark, tmp_path):
    job = StreamingJobHarness(spark, tmp_path, totals.start_latest_vessel_state)
    job.deliver(make_report(10, latitude=2), make_report(20, latitude=91))
    job.deliver_with_a_stop(
        make_report(5), make_report(10, latitude=2, speedoverground=102.3, status=5)
    )
    assert collect_rows(totals.read_latest_vessel_state(spark, job.root)) == [
        (VESSEL, time_at(10), 2.0, 20.0, None, "5", 3)
    ]


def test_heading_gap_windows_accept_reports_at_lateness_threshold(spark, tmp_path):
    job = StreamingJobHarness(spark, tmp_path, timely.start_heading_gap_windows)
    job.deliver(
        make_report(0, heading=100),
        make_report(180, delay=0, station=1),
        make_report(9000, delay=-8820),
    )
    job.deliver_with_a_stop(
        make_report(0, heading=120, delay=180), make_report(0, delay=181)
    )
    windows_df = timely.heading_gap_windows(spark, job.root)
    assert sorted_rows(windows_df) == [
        *(("1", time_at(minute), 1, 0.0) for minute in (135, 150, 165, 180)),
        *(("8006", time_at(minute), 2, 20.0) for minute in (-45, -30, -15, 0)),
    ]
    assert timely.read_rejected_reports(spark, job.root).count() == 2


def test_unique_reports_deduplicates_across_files(spark, tmp_path):
    job = StreamingJobHarness(spark, tmp_path, timely.start_unique_reports)
    job.deliver(
        make_report(0, latitude="0"),
        make_report(0, latitude="x"),
        make_report(180, delay=0),
    )
    job.deliver(
        make_report(0, delay=180, latitude="-0.0", status=5),
        make_report(0, delay=180, latitude=None),
        make_report(0, delay=180, latitude=91),
        make_report(0, delay=181, latitude=1),
    )
    job.run()
    unique_df = timely.unique_reports(spark, job.root).select("report_time", "latitude")
    assert sorted_rows(unique_df) == [
        (time_at(0), None),
        (time_at(0), 0.0),
        (time_at(0), 91.0),
        (time_at(180), 10.0),
    ]
    rejected_rows = collect_rows(timely.read_rejected_reports(spark, job.root))
    assert rejected_rows == [tuple(make_report(0, delay=181, latitude=1).values())]


@pytest.mark.parametrize(
    "start, read, n_rows",
    [
        (timely.start_unique_reports, timely.unique_reports, 4),
        (timely.start_heading_gap_windows, timely.heading_gap_windows, 16),
    ],
)
def test_on_time_reports_in_out_of_order_file_are_not_dropped(
    spark, tmp_path, start, read, n_rows
):
    job = StreamingJobHarness(spark, tmp_path, start)
    job.deliver(make_report(0), make_report(5000))
    job.deliver(make_report(6000))
    job.deliver(make_report(0, delay=60), make_report(1000))
    assert read(spark, job.root).count() == n_rows
    assert timely.read_rejected_reports(spark, job.root).isEmpty()


def test_delayed_report_merges_two_visits(spark, tmp_path):
    job = StreamingJobHarness(spark, tmp_path, visits.start_station_visits)
    job.deliver(
        make_report(0),
        make_report(60),
        make_report(91),
        make_report(210, delay=0, mmsi=7),
    )
    assert visits.read_station_visits(spark, job.root).count() == 4
    job.deliver_with_a_stop(
        make_report(30, delay=180, station="08006"), make_report(900)
    )
    job.deliver(make_report(900, delay=60))
    assert sorted_rows(visits.read_station_visits(spark, job.root)) == [
        (8006, VESSEL, time_at(0), time_at(60), 3),
        (8006, VESSEL, time_at(91), time_at(91), 1),
        (8006, VESSEL, time_at(900), time_at(900), 2),
        (8006, "7", time_at(210), time_at(210), 1),
    ]
    assert Store(spark, job.root).read(visits.RECENT_VISITS).count() == 1


def test_term_category_counts_accumulate_across_files(spark, tmp_path):
    assignments = make_assignments_df(spark, "A 1", "A 1", "B 2")
    root = str(tmp_path / "job")

    def run_job():
        stream_df = feeds.read_line_stream(
            spark, str(tmp_path / "inbox"), files_per_batch=1
        )
        await_all(corpus.start_term_category_counts(stream_df, assignments, root))

    write_lines(tmp_path / "inbox/first", "1 x:1 x:2", "3 x:1", "2")
    write_lines(tmp_path / "inbox/second", "1 x:0", "2 y")
    with stopped_at_commit(after_publishing=True):
        run_job()
    run_job()
    assert sorted_rows(corpus.read_term_category_counts(spark, root)) == [
        ("A", "x", 6),
        ("B", "y", 1),
    ]


def test_csv_feed_uses_mtime_as_delivery_time_and_resolves_columns_by_name(
    spark, tmp_path
):
    root = str(tmp_path / "job")

    def run_job():
        stream_df = feeds.csv_log_feed(spark, str(tmp_path / "inbox"))
        await_all(totals.start_station_day_counts(stream_df, root))

    lines = [
        ",".join(make_report(minute)[name] for name in LOG_COLUMNS)
        for minute in (0, 100)
    ]
    path = write_lines(tmp_path / "inbox/first.csv", ",".join(LOG_COLUMNS), *lines)
    delivered_at = time_at(200).replace(tzinfo=timezone.utc).timestamp()
    os.utime(path, (delivered_at, delivered_at))
    run_job()
    assert collect_rows(totals.read_station_day_counts(spark, root)) == [
        ("8006", DAY, 2, 1)
    ]
    write_lines(
        tmp_path / "inbox/second.csv",
        "Remark,STATION,timestamp",
        '"late, again",7,junk',
    )
    run_job()
    counts = sorted_rows(totals.read_station_day_counts(spark, root))
    assert counts == [("7", None, 1, 0), ("8006", DAY, 2, 1)]
