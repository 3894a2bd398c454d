"""Builders for small test inputs. All IDs, positions and texts are synthetic."""

from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.compare import to_arrow_table
from tidelex.sources.corpus import parse_assignments, parse_dictionary, parse_entries
from tidelex.sources.positions import LOG_COLUMNS, parse_reports

START = datetime(2025, 10, 4, 12)

_LINES = pa.schema({"file_name": pa.string(), "line": pa.string()})
_LOG_TEXT = dict.fromkeys(LOG_COLUMNS, pa.string())
SCHEMAS = {
    "position_log": pa.schema({**_LOG_TEXT, "delivered_at": pa.timestamp("us")}),
    "backfill_lines": _LINES.insert(1, pa.field("line_no", pa.int64())),
    "category_lines": _LINES,
    "vector_lines": _LINES,
    "stem_lines": _LINES,
}


def time_at(minutes: float) -> datetime:
    """Return the UTC timestamp ``minutes`` after :data:`START`."""
    return START + timedelta(minutes=minutes)


def make_report(minute: float = 0, delay: float = 5, **overrides) -> dict:
    """Build a valid raw log record sent at ``minute`` and delivered ``delay`` minutes later."""
    defaults = {
        "timestamp": time_at(minute),
        "station": 8006,
        "mmsi": 200000002,
        "longitude": 20,
        "latitude": 10,
        "speedoverground": 10,
        "courseoverground": 90,
        "heading": 90,
        "status": 0,
    }
    fields = {
        name: None if v is None else str(v)
        for name, v in {**defaults, **overrides}.items()
    }
    return {**fields, "delivered_at": time_at(minute + delay)}


def write_table(path: Path, table_name: str, records: list[dict]) -> None:
    """Write raw records to a single Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, SCHEMAS[table_name]), path)


def write_dataset(folder: Path, **tables: list[dict]) -> str:
    """Write a dataset directory, using empty tables for any that are omitted."""
    for name in SCHEMAS:
        write_table(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def write_lines(path: Path, *lines: str) -> str:
    """Write lines to a text file and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def read_output_lines(folder: Path) -> list[str]:
    """Read all lines from a directory's part files in file name order."""
    contents = (
        part.read_text(encoding="utf-8") for part in sorted(folder.glob("part-*"))
    )
    return [line for content in contents for line in content.splitlines()]


def make_df(spark: SparkSession, columns: str, records: list[tuple]) -> DataFrame:
    """Create a DataFrame from tuples and space-separated column names."""
    return spark.createDataFrame(
        pa.table(list(map(list, zip(*records))), names=columns.split())
    )


def make_log_df(spark: SparkSession, records: list[dict]) -> DataFrame:
    """Create a raw position log DataFrame."""
    schema = pa.schema({**_LOG_TEXT, "delivered_at": pa.timestamp("us", "UTC")})
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def make_reports_df(spark: SparkSession, records: list[dict]) -> DataFrame:
    """Parse raw log records into a DataFrame of typed reports."""
    return parse_reports(make_log_df(spark, records))


def make_lines_df(
    spark: SparkSession, *lines: str, file_name: str = "made_up.txt"
) -> DataFrame:
    """Create a DataFrame with one row per line of a single file."""
    records = [{"file_name": file_name, "line": line} for line in lines]
    return spark.createDataFrame(pa.Table.from_pylist(records, _LINES))


def make_assignments_df(spark: SparkSession, *lines: str) -> DataFrame:
    """Parse category assignment lines into a DataFrame."""
    return parse_assignments(make_lines_df(spark, *lines))


def make_entries_df(spark: SparkSession, *lines: str) -> DataFrame:
    """Parse vector lines into a DataFrame."""
    return parse_entries(make_lines_df(spark, *lines))


def make_dictionary_df(spark: SparkSession, *lines: str) -> DataFrame:
    """Parse dictionary lines into a DataFrame."""
    return parse_dictionary(make_lines_df(spark, *lines))


def collect_rows(result: DataFrame) -> list[tuple]:
    """Collect a DataFrame as tuples with naive UTC timestamps, preserving row order."""
    return list(zip(*(column.to_pylist() for column in to_arrow_table(result).columns)))


def sorted_rows(result: DataFrame) -> list[tuple]:
    """Return the output of :func:`collect_rows` in ascending order, nulls first."""
    return sorted(
        collect_rows(result),
        key=lambda row: [(value is not None, value) for value in row],
    )
