"""Read text file headers and Parquet footer statistics without a full scan.

Spark's readers cannot stop partway through a file, so tasks open files directly with PyArrow.
"""

import codecs
import re
from collections.abc import Callable
from datetime import datetime
from pathlib import PurePosixPath

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count_if,
    isnull,
    lit,
    min_by,
)

from tidelex.sources.lines import list_files, read_split_lines
from tidelex.support.scratch import materialize_with_metrics
from tidelex.support.workers import register_pickle_by_value

register_pickle_by_value(__name__)

HEAD_BYTES = 4096
# These codecs use Hadoop-specific framing that PyArrow cannot decompress.
HADOOP_CODECS = (".deflate", ".lz4", ".lzo", ".snappy")


def read_first_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the first line of each file under ``path`` as ``file_name, line``.

    Falls back to a Spark scan if PyArrow fails to open any file, e.g. due to missing credentials.
    """
    header = arrow_udf(
        lambda uris: _read_first_line_batch(uris, _try_read_first_line), "binary"
    )("file_name")
    headers, metrics = materialize_with_metrics(
        list_files(spark, path).select(
            "file_name", header.cast("string").alias("line")
        ),
        n_unopened=count_if(isnull("line")),
    )
    if not metrics["n_unopened"]:
        return headers
    return (
        read_split_lines(spark, path)
        .filter(col("split_start") == 0)
        .groupBy("file_name")
        .agg(min_by("line", "scan_no").alias("line"))
    )


def first_line(uri: Column) -> Column:
    """Return the first line of the file at each URI, failing if PyArrow cannot open one."""
    return arrow_udf(
        lambda uris: _read_first_line_batch(uris, _read_first_line), "binary"
    )(uri).cast("string")


def list_files_with_data_since(
    spark: SparkSession, path: str, column: str, since_micros: int
) -> list[str]:
    """List Parquet files whose statistics do not rule out ``column >= since_micros``.

    Spark's own data skipping only works for timestamps stored with a time zone.
    """

    def read_max_timestamps(uris: pa.Array) -> pa.Array:
        timestamps = [_read_max_timestamp(uri, column) for uri in uris.to_pylist()]
        return pa.array(timestamps, pa.timestamp("us")).cast(pa.int64())

    max_micros = coalesce(
        arrow_udf(read_max_timestamps, "long")("file_name"), lit(since_micros)
    )
    return [
        file.path
        for file in list_files(spark, path).filter(max_micros >= since_micros).collect()
    ]


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def _read_max_timestamp(uri: str, column: str) -> datetime | None:
    """Return the column's maximum, or None if the file is unreadable or lacks statistics."""
    try:
        fs, path = _resolve_filesystem(uri)
        footer = pq.read_metadata(path, filesystem=fs)
        column_index = footer.schema.names.index(column)
        stats = [
            footer.row_group(i).column(column_index).statistics
            for i in range(footer.num_row_groups)
        ]
        return (
            max(s.max for s in stats)
            if all(s and s.has_min_max for s in stats)
            else None
        )
    except (OSError, ValueError, pa.ArrowException):
        return None


def _read_first_line_batch(
    uris: pa.Array, read_line: Callable[[str], bytes | None]
) -> pa.Array:
    encoded = uris.dictionary_encode()
    return pa.array(map(read_line, encoded.dictionary.to_pylist()), pa.binary()).take(
        encoded.indices
    )


def _try_read_first_line(uri: str) -> bytes | None:
    try:
        return _read_first_line(uri)
    except (OSError, pa.ArrowException):
        return None


def _read_first_line(uri: str) -> bytes:
    if PurePosixPath(uri).suffix in HADOOP_CODECS:
        raise OSError(f"PyArrow cannot decompress {uri}")
    fs, path = _resolve_filesystem(uri)
    buffer = b""
    with fs.open_input_stream(path) as stream:
        while not re.search(b"[\r\n]", buffer) and (
            chunk := stream.read(HEAD_BYTES + len(buffer))
        ):
            buffer += chunk
    return re.match(b"[^\r\n]*", buffer.removeprefix(codecs.BOM_UTF8))[0]
