"""Read raw vessel position logs from CSV or Parquet and parse them into typed reports."""

import string
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, get, struct, translate

from tidelex.functions.text import csv_fields, integer, is_blank, non_empty, number
from tidelex.functions.times import instant, written_date
from tidelex.sources.heads import (
    list_files_with_data_since,
    first_line,
    read_first_lines,
)
from tidelex.sources.lines import read_numbered_lines
from tidelex.support.frames import empty_frame
from tidelex.support.joins import broadcast_if_small

NUMBER_COLUMNS = (
    "longitude",
    "latitude",
    "speedoverground",
    "courseoverground",
    "heading",
)
LOG_COLUMNS = ("timestamp", "station", "mmsi", *NUMBER_COLUMNS, "status")

# Declaring delivered_at as a timestamp also reads timezone-naive Parquet values as UTC.
LOG_SCHEMA = (
    ", ".join(f"{name} string" for name in LOG_COLUMNS) + ", delivered_at timestamp"
)


def empty_as_null(log: DataFrame) -> DataFrame:
    """Replace empty strings in the raw log with null."""
    return log.withColumns({name: non_empty(col(name)) for name in LOG_COLUMNS})


def parse_reports(log: DataFrame) -> DataFrame:
    """Parse a raw batch or streaming log, keeping all rows and setting unparseable values to null.

    Numeric columns are cast to double without range validation. ``timestamp``, ``station``,
    ``mmsi`` and ``status`` keep their original strings. Adds ``date`` (as written, ignoring any UTC
    offset), ``report_time`` (the parsed timestamp) and ``station_number``. Only columns that a
    query uses are parsed.
    """
    return log.withColumns(_typed_columns())


@cache
def _typed_columns() -> dict[str, Column]:
    parsers = {
        name: number if name in NUMBER_COLUMNS else non_empty for name in LOG_COLUMNS
    }
    return {
        **{name: parse(col(name)) for name, parse in parsers.items()},
        "date": written_date(col("timestamp")),
        "report_time": instant(col("timestamp")),
        "station_number": integer(col("station")),
    }


def _with_column_positions(headers: DataFrame) -> DataFrame:
    """Add ``places``, a struct of each log column's 1-based index in ``header`` (0 if missing)."""
    lowercase_header = translate(
        "header", string.ascii_uppercase, string.ascii_lowercase
    )
    column_positions = [
        array_position("names", name).cast("int").alias(name) for name in LOG_COLUMNS
    ]
    parsed_headers = headers.withColumn("names", csv_fields(lowercase_header))
    return parsed_headers.select(
        *headers.columns, struct(*column_positions).alias("places")
    )


def _bind_columns(lines: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Extract log columns from CSV lines by header position, keeping ``passthrough_columns``."""

    def extract_field(name: str) -> Column:
        return non_empty(get("values", col("places")[name] - 1)).alias(name)

    line = col("line")
    return (
        lines.filter(~is_blank(line) & ~line.eqNullSafe(col("header")))
        .withColumn("values", csv_fields(line))
        .select(*passthrough_columns, *map(extract_field, LOG_COLUMNS))
    )


def _select_lines_with_metadata(raw_lines: DataFrame) -> DataFrame:
    return raw_lines.select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_modification_time").alias("delivered_at"),
        col("value").alias("line"),
    )


def parse_csv_lines(numbered_lines: DataFrame) -> DataFrame:
    """Parse numbered CSV lines into a raw log with ``file_name`` and ``line_no``.

    Each file's first line is its header. Columns are resolved by name, ignoring ASCII case, so
    their order may vary between files. Missing columns are null and extra columns are ignored.
    Blank lines and repeated headers are skipped.
    """
    header_keys = numbered_lines.groupBy("file_name").agg(
        F.min("line_no").alias("line_no")
    )
    headers = numbered_lines.join(
        broadcast_if_small(header_keys), ["file_name", "line_no"]
    ).select("file_name", col("line").alias("header"))
    layouts = broadcast_if_small(_with_column_positions(headers.distinct()))
    return _bind_columns(
        numbered_lines.join(layouts, "file_name"), "file_name", "line_no"
    )


def read_numbered_csv_log(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files into a raw log keyed by ``file_name`` and ``line_no``."""
    return parse_csv_lines(read_numbered_lines(spark, path))


def read_csv_log(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files into a raw log using the :func:`parse_csv_lines` rules, without line numbers.

    Spark's CSV source would apply one file's header to all files and silently misalign columns.
    ``delivered_at`` is each file's modification time.
    """
    headers = read_first_lines(spark, path).withColumnRenamed("line", "header")
    layouts = broadcast_if_small(_with_column_positions(headers))
    lines = _select_lines_with_metadata(spark.read.text(path)).join(
        layouts, "file_name"
    )
    return _bind_columns(lines, "delivered_at").select(*LOG_COLUMNS, "delivered_at")


def parse_csv_stream(text_stream: DataFrame) -> DataFrame:
    """Parse a Spark text source stream into a raw log using the :func:`read_csv_log` rules."""
    lines = _select_lines_with_metadata(text_stream).withColumn(
        "header", first_line(col("file_name"))
    )
    return _bind_columns(_with_column_positions(lines), "delivered_at").select(
        *LOG_COLUMNS, "delivered_at"
    )


def read_parquet_log(
    spark: SparkSession, path: str, since_micros: int | None = None
) -> DataFrame:
    """Read the raw log from Parquet: nine string columns and the arrival time, ``delivered_at``.

    Files whose rows were all delivered before ``since_micros`` (epoch microseconds) may be skipped.
    """
    reader = spark.read.schema(LOG_SCHEMA)
    if since_micros is None:
        return reader.parquet(path)
    paths = list_files_with_data_since(spark, path, "delivered_at", since_micros)
    return reader.parquet(*paths) if paths else empty_frame(spark, LOG_SCHEMA)
