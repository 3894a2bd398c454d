"""Tests that incremental jobs lose no rows between runs and read only the data they need.

All reports and lines are synthetic.
"""

import time
from datetime import timezone
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.builders import (
    make_assignments_df,
    time_at,
    make_report,
    collect_rows,
    sorted_rows,
    write_lines,
    write_table,
)
from tests.compare import assert_same_rows, run_sql
from tests.faults import unreadable
from tidelex.plans import position_backfill, position_ingest, summary_refresh
from tidelex.plans.relevance_update import DOCUMENTS, SCORES, update_relevance
from tidelex.plans.vessel_report import run_vessel_report
from tidelex.queries.definitions import load_definition
from tidelex.sources.dataset import Dataset
from tidelex.sources.deliveries import get_high_watermark
from tidelex.sources.positions import parse_reports, read_parquet_log
from tidelex.sources.store import Store
from tidelex.streaming import corpus, feeds
from tidelex.support import scratch

MINUTES_PER_DAY = 24 * 60


def ingest(log, store, backfill=None):
    position_ingest.ingest_positions(log, store)
    return position_ingest.summarise_ingest(store)


def merge(log, store, backfill=None):
    position_backfill.merge_log(parse_reports(log), store)
    if backfill:
        position_backfill.merge_backfill(backfill, store)
    return position_backfill.read_merged_positions(store)


def summarise(log, store, backfill=None):
    summary_refresh.refresh_summary(parse_reports(log), store)
    return summary_refresh.read_station_day_summary(store)


JOBS = {
    "position_log_ingest": ingest,
    "position_backfill_merge": merge,
    "station_day_summary_refresh": summarise,
}


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def file_per_value(setting):
    """Disable AQE partition coalescing so each file holds few sort key values, as it would at scale."""
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.mark.parametrize("name", JOBS)
def test_incremental_runs_match_single_full_run(spark, small_data, store, name):
    data = Dataset(spark, small_data)
    run_job = JOBS[name]
    log = data.table("position_log")
    backfill = data.backfill_reports()
    delivered_at = col("delivered_at")
    # Split the log partway through both a day and a single delivery.
    noon = time_at(-5 * MINUTES_PER_DAY).replace(tzinfo=timezone.utc)
    cutoff = log.filter(delivered_at >= noon).agg(F.min(delivered_at)).scalar()
    first_batch_df = log.filter(
        (delivered_at < cutoff) | ((delivered_at == cutoff) & (F.hash("*") > 0))
    )
    assert 0.2 < first_batch_df.count() / log.count() < 0.8
    run_job(first_batch_df, store, backfill)
    assert_same_rows(
        run_job(log, store, backfill), run_sql(load_definition(name), small_data)
    )
    version = store.version
    run_job(log, store, backfill)
    assert store.version == version


@pytest.mark.parametrize("name", JOBS)
def test_incremental_run_skips_old_deliveries_and_unaffected_partitions(
    spark, store, tmp_path, name
):
    def deliver(day, *records):
        write_table(tmp_path / f"log/{day}.parquet", "position_log", list(records))
        return read_parquet_log(spark, str(tmp_path / "log"), get_high_watermark(store))

    deliver(0, make_report(0))
    JOBS[name](deliver(1, make_report(MINUTES_PER_DAY)), store)
    old_partition_files = list(
        tmp_path.glob("store/tables/*/*date=2025-10-04/*.parquet")
    )
    with unreadable(tmp_path / "log/0.parquet", *old_partition_files):
        duplicate_report, new_report = (
            make_report(MINUTES_PER_DAY, delay=900, mmsi=n)
            for n in (200000002, 300000003)
        )
        incremental_df = JOBS[name](deliver(2, duplicate_report, new_report), store)
    assert len(old_partition_files) == 1
    full_log = read_parquet_log(spark, str(tmp_path / "log"))
    full_run_df = JOBS[name](full_log, Store(spark, str(tmp_path / "fresh")))
    assert sorted_rows(incremental_df) == sorted_rows(full_run_df)


def test_ingest_reads_each_row_once_and_writes_one_file_per_date(
    spark, small_data, store, tmp_path
):
    n_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_read.add(len(batch))
            yield batch

    log = Dataset(spark, small_data).table("position_log").repartition(4)
    n_ingested = position_ingest.ingest_positions(
        log.mapInArrow(count_rows, log.schema), store
    )
    assert n_read.value == n_ingested == log.count()
    partition_dirs = list(tmp_path.glob("store/tables/positions-*/date=*"))
    assert len(partition_dirs) > 10 and all(
        len(list(path.glob("*.parquet"))) == 1 for path in partition_dirs
    )


def test_vessel_report_scans_multi_split_file_once(spark, setting, tmp_path):
    def get_bytes_read() -> int:
        statistics = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        return sum(scheme_stats.getBytesRead() for scheme_stats in statistics)

    setting("spark.sql.files.maxPartitionBytes", "2m")
    lines = [f"{time_at(0)},8006,{'padding' * 30}"] * 60_000
    log_path = write_lines(tmp_path / "log.csv", "timestamp,station,remark", *lines)
    bytes_before = get_bytes_read()
    run_vessel_report(spark, log_path, str(tmp_path / "out"))
    assert (
        1
        <= (get_bytes_read() - bytes_before) / (tmp_path / "log.csv").stat().st_size
        < 1.2
    )


def test_relevance_batch_skips_processed_lines_and_unrelated_document_files(
    spark, store, tmp_path, file_per_value
):
    def deliver(name, *doc_ids):
        for table, template in {
            "category_lines": "A {}",
            "vector_lines": f"{{}} {name}:1",
        }.items():
            records = [
                {"file_name": name, "line": template.format(doc_id)}
                for doc_id in doc_ids
            ]
            write_table(tmp_path / table / f"{name}.parquet", table, records)

    def run_update():
        table_paths = (
            str(tmp_path / table) for table in ("category_lines", "vector_lines")
        )
        return update_relevance(*map(spark.read.parquet, table_paths), store)

    deliver("old", *range(1000, 40_000, 1000))
    assert run_update() == 2
    unrelated_files = files_without(store.read(DOCUMENTS), "7000")
    deliver("new", 7000, 7001)
    with unreadable(
        *tmp_path.glob("*_lines/old.parquet"), *unrelated_files, except_for="file_name"
    ):
        assert run_update() == 2
    scores_df = store.read(SCORES).select("term_id", "n_both", "n_category")
    assert sorted_rows(scores_df) == [("new", 2, 40), ("old", 39, 40)]


def test_vector_batch_skips_unrelated_assignment_files(
    spark, monkeypatch, tmp_path, file_per_value
):
    monkeypatch.setattr(scratch, "shared_folder", lambda _: str(tmp_path / "shared"))
    (tmp_path / "inbox").mkdir()
    stream_df = feeds.read_line_stream(spark, str(tmp_path / "inbox"))
    root = str(tmp_path / "job")
    assignments = make_assignments_df(
        spark, *(f"A {n}" for n in range(1000, 40_000, 1000))
    )
    [query] = corpus.start_term_category_counts(
        stream_df, assignments, root, "0 seconds"
    )
    try:
        materialized_df = spark.read.parquet(f"{tmp_path}/shared/*/rows")
        with unreadable(*files_without(materialized_df, "7000")):
            write_lines(tmp_path / "upload", "7000 x:1")
            (tmp_path / "upload").rename(tmp_path / "inbox/first")
            deadline = time.monotonic() + 120
            while not Store(spark, root).version and time.monotonic() < deadline:
                query.processAllAvailable()
    finally:
        query.stop()
    assert collect_rows(corpus.read_term_category_counts(spark, root)) == [
        ("A", "x", 1)
    ]


def files_without(df, doc_id: str) -> list[Path]:
    paths = (Path(uri.removeprefix("file:")) for uri in df.inputFiles())
    unrelated_files = [
        path
        for path in paths
        if doc_id not in pq.read_table(path)["doc_id"].to_pylist()
    ]
    assert len(unrelated_files) > 1
    return unrelated_files
