"""Tests for file readers and text sinks. Malformed lines are synthetic."""

import gzip
from datetime import date, timezone

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import desc

from tests.builders import (
    time_at,
    make_df,
    make_log_df,
    make_report,
    collect_rows,
    sorted_rows,
    write_lines,
    read_output_lines,
)
from tidelex.sources import corpus, lines, positions, sinks


def test_read_lines_accepts_file_directory_or_glob(spark, tmp_path):
    file_path = write_lines(tmp_path / "a.dat", "one", "two")
    write_lines(tmp_path / "b.dat", "three")
    (tmp_path / "c.gz").write_bytes(gzip.compress(b"four\n"))
    paths = [file_path, f"{tmp_path}/*.dat", str(tmp_path)]
    assert [lines.read_lines(spark, path).count() for path in paths] == [2, 3, 4]


def test_line_numbers_are_consecutive_across_file_splits(spark, setting, tmp_path):
    setting("spark.sql.files.maxPartitionBytes", "700")
    for name in ("a", "b"):
        write_lines(tmp_path / name, *map(str, range(1, 801)))
    numbered_df = lines.read_numbered_lines(spark, str(tmp_path)).select(
        "line_no", "line"
    )
    assert sorted_rows(numbered_df) == [
        (n, str(n)) for n in range(1, 801) for _ in "ab"
    ]


def test_corpus_readers_skip_lines_with_too_few_fields(spark, tmp_path):
    path = write_lines(tmp_path / "lines", "", "alone ", "\tCA  007 1", "CB 7")
    assert collect_rows(corpus.read_assignments(spark, path)) == [
        ("007", "CA"),
        ("7", "CB"),
    ]
    assert collect_rows(corpus.read_dictionary(spark, path)) == [
        ("007", "CA"),
        ("7", "CB"),
    ]


def test_read_entries_returns_one_row_per_entry(spark, tmp_path):
    path = write_lines(tmp_path / "vectors", "9", " 01\t5:0.5 5:0 6 :1 7:x 8:1:2 ")
    expected = [
        ("5", 0.5),
        ("5", 0.0),
        ("6", None),
        ("", 1.0),
        ("7", None),
        ("8", None),
    ]
    assert collect_rows(corpus.read_entries(spark, path)) == [
        ("01", *entry) for entry in expected
    ]


@pytest.mark.parametrize(
    "read", [positions.read_csv_log, positions.read_numbered_csv_log]
)
def test_csv_columns_are_resolved_from_each_file_header(spark, setting, tmp_path, read):
    setting("spark.sql.files.maxPartitionBytes", "200")
    bom_header = "\ufeffstation,mmsi,status"
    write_lines(tmp_path / "a b.csv", bom_header, "1,a, 0", " ", "2", "3,c,5,extra")
    header = 'Remark,MMSI,"Station",mmsi'
    write_lines(
        tmp_path / "b.csv", header, '"status, weak",d,4,no', header, *["x,e,5"] * 100
    )
    write_lines(tmp_path / "c.csv", "unknown,names", "station,mmsi")
    (tmp_path / "d.csv").write_bytes(b"mmsi,station\r\nf,6\r\n")
    assert sorted_rows(
        read(spark, str(tmp_path)).select("station", "mmsi", "status")
    ) == [
        (None, None, None),
        ("1", "a", " 0"),
        ("2", None, None),
        ("3", "c", "5"),
        ("4", "d", None),
        *[("5", "e", None)] * 100,
        ("6", "f", None),
    ]


@pytest.mark.parametrize("codec", ["none", "gzip", "deflate"])
def test_csv_readers_use_first_line_as_header_even_if_blank(spark, tmp_path, codec):
    for content in (["", "station", "1"], ["station", "2"]):
        lines_df = make_df(spark, "line", [(line,) for line in content]).coalesce(1)
        lines_df.write.mode("append").text(str(tmp_path / "100% a"), compression=codec)
    for read in (positions.read_csv_log, positions.read_numbered_csv_log):
        stations_df = read(spark, str(tmp_path / "100% a")).select("station")
        assert sorted_rows(stations_df) == [(None,), (None,), ("2",)]


@pytest.mark.parametrize("stored_as, n_read", [("TIMESTAMP_MICROS", 2), ("INT96", 3)])
def test_old_log_files_are_skipped_when_parquet_statistics_allow(
    spark, setting, tmp_path, stored_as, n_read
):
    setting("spark.sql.parquet.outputTimestampType", stored_as)
    for delay in (0, 1, 2):
        make_log_df(spark, [make_report(delay=delay)]).write.mode("append").parquet(
            str(tmp_path)
        )
    since_micros = int(time_at(1).replace(tzinfo=timezone.utc).timestamp()) * 10**6
    assert (
        positions.read_parquet_log(spark, str(tmp_path), since_micros).count() == n_read
    )


def test_relevance_text_round_trip(spark, tmp_path):
    scores = [(";", 'a;"b', 0.25), ("C", "null", None)]
    path = str(tmp_path / "scores")
    sinks.write_relevance_text(make_df(spark, "category stem jaccard", scores), path)
    assert sorted_rows(sinks.read_relevance_text(spark, path)) == scores


def test_write_bracket_rows_writes_null_literals_and_rejects_existing_path(
    spark, tmp_path
):
    df = make_df(spark, "a b c", [(None, date(2024, 4, 5), 1 / 3), ("x", None, None)])
    sinks.write_bracket_rows(df, str(tmp_path / "out"))
    expected = ["[null,2024-04-05,0.3333333333333333]", "[x,null,null]"]
    assert read_output_lines(tmp_path / "out") == expected
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        sinks.write_bracket_rows(df, str(tmp_path / "out"))


def test_write_bracket_rows_preserves_order_across_files(spark, setting, tmp_path):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    sinks.write_bracket_rows(
        spark.range(500).orderBy(desc("id")), str(tmp_path / "out")
    )
    assert len(list((tmp_path / "out").glob("part-*"))) > 1
    assert read_output_lines(tmp_path / "out") == [
        f"[{n}]" for n in reversed(range(500))
    ]
