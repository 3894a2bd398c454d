"""Line-based text file readers. A path may be a file, a directory or a glob."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    regexp_replace,
)

from tidelex.support.joins import broadcast_if_small
from tidelex.support.scratch import materialize

LINES_SCHEMA = "file_name string, line string"
NUMBERED_LINES_SCHEMA = "file_name string, line_no bigint, line string"


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List files without opening them, returning ``file_name`` and a glob-escaped ``path``."""
    escaped_path = regexp_replace("path", r"[\\{}\[\]*?]", r"\\$0")
    return (
        spark.read.format("binaryFile")
        .load(path)
        .select(
            col("_metadata.file_path").alias("file_name"), escaped_path.alias("path")
        )
    )


def read_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read one row per line, with ``file_name`` (the full file path) and ``line``."""
    return spark.read.text(path).select(
        col("_metadata.file_path").alias("file_name"), col("value").alias("line")
    )


def read_split_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read lines like :func:`read_lines`, adding ``split_start`` (a byte offset) and ``scan_no``.

    ``scan_no`` is consecutive within an input split and is not stable across scans.
    """
    return spark.read.text(path).select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("split_start"),
        monotonically_increasing_id().alias("scan_no"),
        col("value").alias("line"),
    )


def read_numbered_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read lines like :func:`read_lines`, adding a 1-based ``line_no`` within each file.

    Large files are still read in parallel splits; only the per-split line counts are sorted.
    """
    lines = materialize(read_split_lines(spark, path))
    split_keys = ["file_name", "split_start"]
    cumulative_lines = F.sum("n_lines").over(
        Window.partitionBy("file_name").orderBy("split_start")
    )
    first_line_no = cumulative_lines - col("n_lines") + 1
    offsets = (
        lines.groupBy(split_keys)
        .agg(count("*").alias("n_lines"), F.min("scan_no").alias("first_scan_no"))
        .select(*split_keys, (first_line_no - col("first_scan_no")).alias("shift"))
    )
    return lines.join(broadcast_if_small(offsets), split_keys).select(
        "file_name", (col("scan_no") + col("shift")).alias("line_no"), "line"
    )
