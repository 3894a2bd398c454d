"""Test the corpus batch jobs on handwritten input files."""

from pathlib import Path

import pytest

from tests.builders import (
    make_lines_df,
    collect_rows,
    sorted_rows,
    write_lines,
    read_output_lines,
)
from tests.faults import stopped_at_commit
from tidelex.plans import corpus_load
from tidelex.plans.relevance_job import MalformedInputError, run_relevance_job
from tidelex.plans.relevance_update import SCORES, update_relevance_from_files
from tidelex.sources.store import Store


@pytest.fixture
def inputs(tmp_path):
    """Write the corpus input files and return their paths.

    Document 9 has no vector and document 4 has no category. Terms 20 and 30 share a stem,
    and term 40 has no stem.
    """
    write_lines(tmp_path / "vectors/a.dat", "1  10:0.5 20:0.1", "2  10:0.3 30:0.0 ")
    write_lines(tmp_path / "vectors/b.dat", "3\t20:0.7 40:0.2", "4  10:0.9")
    write_lines(tmp_path / "topics/a", "CA 1 1", "CA 2 1", "CB 2 1", "CB 3 1", "CB 9 1")
    stems_path = write_lines(
        tmp_path / "stems", "oil 10 1.5", "bank 20 2.5", "bank 30", "ship 50 4.5"
    )
    return str(tmp_path / "topics"), f"{tmp_path}/vectors/*.dat", stems_path


def test_relevance_job_writes_one_line_per_category_and_term(spark, inputs, tmp_path):
    assert run_relevance_job(spark, *inputs, str(tmp_path / "out"), strict=True) == {}
    assert sorted(read_output_lines(tmp_path / "out")) == [
        "CA ; bank ; 0.33333334",
        "CA ; bank ; 0.5",
        "CA ; oil ; 0.6666667",
        "CB ; bank ; 0.25",
        "CB ; bank ; 0.33333334",
        "CB ; oil ; 0.2",
    ]


def test_relevance_job_counts_duplicates(spark, tmp_path):
    topics_path = write_lines(
        tmp_path / "topics", *["A 1", "B 2"] * 2, *["C 3"] * 3, "D 004"
    )
    vectors_path = write_lines(
        tmp_path / "vectors", "1 a:1", "2 b:1 b:1", "3 c:1 c:1", "4 a2:1"
    )
    stems_path = write_lines(tmp_path / "stems", "x a", "y b", "z c", "w a2")
    run_relevance_job(
        spark, topics_path, vectors_path, stems_path, str(tmp_path / "out")
    )
    assert sorted(read_output_lines(tmp_path / "out")) == [
        f"A ; x ; {2 / (2 + 1 - 2)}",
        "B ; y ; null",
        f"C ; z ; {6 / (3 + 2 - 6)}",
    ]


def test_relevance_job_logs_or_raises_on_single_field_lines(
    spark, inputs, tmp_path, caplog
):
    write_lines(tmp_path / "topics/cut", "CA", "", "CB ")
    output_dir = tmp_path / "out"
    with pytest.raises(MalformedInputError, match="2 one-field line.*topics/cut"):
        run_relevance_job(spark, *inputs, str(output_dir), strict=True)
    assert not output_dir.exists()
    assert run_relevance_job(spark, *inputs, str(output_dir)) == {"assignments": 2}
    assert "topics/cut" in caplog.text
    assert len(read_output_lines(output_dir)) == 6


def test_relevance_job_fails_if_output_directory_exists(spark, inputs, tmp_path):
    with pytest.raises(FileExistsError):
        run_relevance_job(spark, *inputs, str(tmp_path))


def test_load_doc_terms_writes_parquet_table(spark, inputs, tmp_path):
    corpus_load.load_doc_terms(spark, inputs[1], str(tmp_path / "table"))
    actual = sorted_rows(spark.read.parquet(str(tmp_path / "table")))
    assert (len(actual), actual[3]) == (7, ("2", "30", 0.0))


def test_line_audit_quarantines_short_lines(spark, tmp_path):
    lines_df = make_lines_df(
        spark, "A 1 1", " A\t1 1", "a 1 1", " ", "B ", file_name="f"
    )
    counts_df = corpus_load.audit_corpus_lines(
        {"topics": lines_df}, str(tmp_path / "quarantine")
    )
    assert collect_rows(counts_df) == [("topics", "f", 5, 1, 1, 2, 1)]
    assert sorted_rows(spark.read.parquet(str(tmp_path / "quarantine"))) == [
        ("topics", "f", " ", "blank"),
        ("topics", "f", "B ", "one_field"),
    ]


def test_relevance_update_processes_files_once_and_recovers_from_failed_commit(
    spark, tmp_path
):
    store = Store(spark, str(tmp_path / "store"))
    paths = str(tmp_path / "topics"), str(tmp_path / "vectors")
    write_lines(tmp_path / "topics/first [1].txt", "A 1", "B 2")
    processed_path = write_lines(tmp_path / "vectors/first", "1 x:1", "3 x:1 y:1")
    assert update_relevance_from_files(spark, *paths, store) == 2
    initial_scores = [("A", "x", 1, 1, 2, 0.5)]
    assert collect_rows(store.read(SCORES)) == initial_scores

    # If this file were reprocessed, its new term would appear in the scores.
    write_lines(Path(processed_path), "1 reread:1")
    write_lines(tmp_path / "topics/second", "A 3", "A 1")
    write_lines(tmp_path / "vectors/second", "2 y:1", "1 x:1 y:1")
    with stopped_at_commit():
        update_relevance_from_files(spark, *paths, store)
    assert collect_rows(store.read(SCORES)) == initial_scores
    assert update_relevance_from_files(spark, *paths, store) == 2
    assert update_relevance_from_files(spark, *paths, store) == 0
    assert sorted_rows(store.read(SCORES)) == [
        ("A", "x", 2, 2, 2, 1.0),
        ("A", "y", 2, 2, 3, 2 / 3),
        ("B", "y", 1, 1, 3, 1 / 3),
    ]
