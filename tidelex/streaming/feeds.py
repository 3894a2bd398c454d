"""Streaming file sources and late-data filtering for position reports."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, unix_micros
from pyspark.sql.streaming import DataStreamReader

from tidelex.functions.times import HOUR, instant, micros
from tidelex.sources.positions import LOG_SCHEMA, parse_csv_stream, parse_reports
from tidelex.support.frames import keep

MAX_DELAY = 3 * HOUR


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    if files_per_batch is None:
        return spark.readStream
    return spark.readStream.option("maxFilesPerTrigger", files_per_batch)


def parquet_log_feed(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the raw position log from Parquet files, oldest first."""
    return (
        _create_stream_reader(spark, files_per_batch).schema(LOG_SCHEMA).parquet(path)
    )


def csv_log_feed(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the raw position log from CSV files; ``delivered_at`` is the file modification time.

    Columns are resolved from each file's own header, as in the batch reader.
    """
    return parse_csv_stream(_create_stream_reader(spark, files_per_batch).text(path))


def read_line_stream(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream text files as a DataFrame with one row per ``line``."""
    return (
        _create_stream_reader(spark, files_per_batch)
        .text(path)
        .withColumnRenamed("value", "line")
    )


def _is_on_time() -> Column:
    delay = unix_micros("delivered_at") - unix_micros("report_time")
    return coalesce(delay.between(0, micros(MAX_DELAY)), lit(False))


def select_on_time_reports(log: DataFrame, *columns: str) -> DataFrame:
    """Select ``report_time`` and ``columns`` for reports delivered within :data:`MAX_DELAY`.

    Lateness is measured from each row's event time to its own delivery time, so it does not depend
    on micro-batch boundaries.
    """
    reports = parse_reports(log).select("report_time", "delivered_at", *columns)
    return keep(reports, _is_on_time()).drop("delivered_at")


def select_rejected_rows(log: DataFrame) -> DataFrame:
    """Return raw rows that :func:`select_on_time_reports` rejects: late, early or no event time."""
    with_report_time = log.withColumn("report_time", instant(col("timestamp")))
    return keep(with_report_time, ~_is_on_time()).drop("report_time")
