"""Tests that jobs storing positions shuffle the bulk of the log only to partition it by date."""

import pytest
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

from tests.builders import make_log_df, make_report, sorted_rows
from tests.plans import measure_shuffle_bytes
from tidelex.plans import position_backfill, position_ingest
from tidelex.sources.positions import parse_reports
from tidelex.sources.store import Store
from tidelex.support import sieves
from tidelex.support.scratch import materialize

N_REPORTS = 40_000


@pytest.fixture
def store(spark, tmp_path, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def log(spark):
    """Return a synthetic log with one report per vessel, plus duplicates of the first 100."""
    vessel_index = col("id") % N_REPORTS
    measurement_cols = (
        "latitude",
        "longitude",
        "speedoverground",
        "courseoverground",
        "heading",
    )
    numeric_cols = {
        name: pmod(xxhash64(vessel_index, lit(name)), 10**9) / 2e7
        for name in measurement_cols
    }
    numeric_cols["mmsi"] = 200_000_000 + vessel_index
    base_df = spark.range(N_REPORTS + 100).crossJoin(
        broadcast(make_log_df(spark, [make_report()]))
    )
    string_cols = {name: column.cast("string") for name, column in numeric_cols.items()}
    return materialize(base_df.withColumns(string_cols).drop("id"))


def measure_single_shuffle_bytes(df) -> int:
    return measure_shuffle_bytes(df.sparkSession, df.repartition(4).toArrow)


@pytest.mark.parametrize(
    "word_number_bits", [1, sieves.WORD_NUMBER_BITS], ids=["full", "roomy"]
)
def test_candidate_split_preserves_rows_and_flags_all_duplicates(
    spark, monkeypatch, word_number_bits
):
    monkeypatch.setattr(sieves, "WORD_NUMBER_BITS", word_number_bits)
    df = spark.range(1000).union(spark.range(50))
    unique_rows, candidate_rows = map(
        sorted_rows, sieves.split_duplicate_candidates(df, xxhash64("id"))
    )
    assert sorted(unique_rows + candidate_rows) == sorted(sorted_rows(df))
    assert all(row_id >= 50 for (row_id,) in unique_rows)


def test_ingest_shuffles_log_about_once(spark, log, store):
    ingest_bytes = measure_shuffle_bytes(
        spark, lambda: position_ingest.ingest_positions(log, store)
    )
    outcomes_df = position_ingest.summarise_ingest(store).select("outcome", "n_rows")
    assert sorted_rows(outcomes_df) == [("repeat", 100), ("stored", N_REPORTS)]
    assert ingest_bytes < 1.5 * measure_single_shuffle_bytes(
        store.read(position_ingest.POSITIONS)
    )


def test_small_backfill_avoids_full_table_shuffle(spark, log, store):
    reports = parse_reports(log)
    load_bytes = measure_shuffle_bytes(
        spark, lambda: position_backfill.merge_log(reports, store)
    )
    baseline_bytes = measure_single_shuffle_bytes(
        store.read(position_backfill.MERGED_POSITIONS)
    )
    source_cols = {"file_name": lit("1.csv"), "line_no": lit(2).cast("long")}
    backfill = reports.filter(col("mmsi") < "200000200").withColumns(source_cols)
    merge_bytes = measure_shuffle_bytes(
        spark, lambda: position_backfill.merge_backfill(backfill, store)
    )
    merged_df = position_backfill.read_merged_positions(store)
    read_bytes = measure_shuffle_bytes(spark, merged_df.toArrow)
    action_counts = sorted_rows(merged_df.groupBy("action").count())
    assert action_counts == [("kept", N_REPORTS - 200), ("replaced", 200)]
    assert (
        load_bytes < 1.6 * baseline_bytes
        and merge_bytes < 0.2 * baseline_bytes
        and read_bytes < 0.2 * baseline_bytes
    )
