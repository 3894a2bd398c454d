"""Test each CLI command end to end on synthetic input files."""

import pytest

from tests.builders import (
    time_at,
    make_report,
    collect_rows,
    write_lines,
    write_table,
    read_output_lines,
)
from tidelex.cli import main
from tidelex.queries.catalog import QUERIES
from tidelex.streaming import corpus, totals


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a CLI runner that expands ``@`` to ``tmp_path`` and returns the captured output."""
    write_lines(tmp_path / "topics", "A 1 1", "cut")
    write_lines(tmp_path / "vectors/part", "1 7:0.5", "2 7:0.1")
    write_lines(tmp_path / "stems", "oil 7 1.0")
    csv_lines = [
        "mmsi,station,timestamp,speedoverground",
        f"9,1,{time_at(0)},4",
        f"9,2,{time_at(1)},6",
    ]
    write_lines(tmp_path / "log.csv", *csv_lines)
    cross_station_lines = [f"9,{station},{time_at(0)},5" for station in (8006, 10003)]
    write_lines(tmp_path / "data/position_log.csv", csv_lines[0], *cross_station_lines)
    write_table(
        tmp_path / "log/part.parquet", "position_log", [make_report(), make_report()]
    )

    def run_command(line: str, status: int = 0) -> str:
        assert (
            main([arg.replace("@", f"{tmp_path}/") for arg in line.split()]) == status
        )
        return "".join(capsys.readouterr())

    return run_command


def test_relevance(run, tmp_path):
    line = "relevance @topics @vectors @stems @out"
    assert "one-field" in run(f"{line} --strict", status=1)
    run(line)
    assert read_output_lines(tmp_path / "out") == ["A ; oil ; 0.5"]
    assert "already exists" in run(line, status=1)


def test_vessel_report(run, tmp_path):
    assert "does not exist" in run("vessel-report @missing @out", status=1)
    run("vessel-report @log.csv @out --stations 1 2")
    assert read_output_lines(tmp_path / "out/Question3") == ["[5.0]"]


@pytest.mark.parametrize(
    "line", ["load-doc-terms @vectors @out", "load-positions @log.csv @out"]
)
def test_load_commands(spark, run, tmp_path, line):
    run(line)
    assert spark.read.parquet(str(tmp_path / "out")).count() == 2


@pytest.mark.parametrize(
    "line, printed",
    [
        ("audit-lines @topics @vectors @stems @out", "n_one_field"),
        ("update-relevance @topics @vectors @store", "Applied 2 file(s)"),
        ("ingest @log @store", "repeat"),
        ("ingest @log.csv @store --format csv", "bad_mmsi"),
        ("refresh-summary @log.csv @store --format csv", "Applied 1 load(s)"),
        ("query cross_station_avg_speed @data", "5.0"),
        ("backfill @log @log.csv @store", "Changed 2 row(s)"),
        ("refresh-summary @log @store --through 2025-10-03", "Applied 0 load(s)"),
        ("refresh-summary @log @store --through 2025-10-04", "Applied 1 load(s)"),
    ],
)
def test_maintenance_commands(run, line, printed):
    assert printed in run(line)


def test_streaming_commands(spark, run, tmp_path):
    run("stream-log @log @boards --job leaderboards")
    assert totals.read_leaderboards(spark, str(tmp_path / "boards")).count() == 2
    run("stream-vectors @vectors @topics @counts")
    assert collect_rows(
        corpus.read_term_category_counts(spark, str(tmp_path / "counts"))
    ) == [("A", "7", 1)]


def test_query_commands(spark, run, tmp_path, small_data):
    assert len(run("list").splitlines()) == len(QUERIES)
    run(f"query approx_distinct_vessels {small_data} --save @out --keep @sketches")
    assert "sketch" in spark.read.parquet(str(tmp_path / "sketches")).columns
    assert "n_vessels" in spark.read.parquet(str(tmp_path / "out")).columns
    assert "no tables" in run(f"query top_statuses {small_data} --keep @none", status=1)
