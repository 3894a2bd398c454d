"""Column and DataFrame helpers shared by the text operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, lit, struct, transform, xxhash64

from tidelex.support.scratch import materialize

NULL_ID = 2**63 - 1

_STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    "spark.sql.parquet.compression.codec": "zstd",
}


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def non_null_doc_id() -> Column:
    """Return ``doc_id`` as a long, replacing nulls with ``NULL_ID`` so they sort last."""
    return coalesce(col("doc_id").cast("long"), lit(NULL_ID))


def document_key_columns() -> list[Column]:
    """Return ``id, text_hash``, the sort and join key for documents whose ids may not be unique."""
    return [non_null_doc_id().alias("id"), xxhash64(text_or_empty()).alias("text_hash")]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def pack_row() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with operator columns."""
    return struct("*").alias("row")


def unpack_row(df: DataFrame, *result_cols: str, **computed_cols: Column) -> DataFrame:
    """Unpack the :func:`pack_row` struct and add results, overwriting columns of the same name."""
    new_cols = {**{name: col(name) for name in result_cols}, **computed_cols}
    row_cols = [
        new_cols.pop(name.lower(), col("row")[name]).alias(name)
        for name in df.schema["row"].dataType.names
    ]
    return df.select(
        *row_cols, *(value.alias(name) for name, value in new_cols.items())
    )


def checkpoint_step(df: DataFrame) -> DataFrame:
    """Checkpoint a large intermediate result to shared storage and clean up its shuffle files.

    A multi-step job then only needs enough local disk for its largest step. Arrow batches are kept
    small during the write because Spark does not manage the memory they use in Python workers.
    """
    conf = df.sparkSession.conf
    original_settings = {name: conf.get(name) for name in _STEP_SETTINGS}
    try:
        for name, value in _STEP_SETTINGS.items():
            conf.set(name, value)
        return materialize(df)
    finally:
        for name, value in original_settings.items():
            conf.set(name, value)
