"""Compact token files: ids are ranked by frequency and encoded with Stream VByte.

A token directory contains two Parquet tables:

- ``ranks`` has ``rank, token_id, frequency``. The most frequent id has rank 0, so the top 256 ids
  take one data byte each. Ties are broken by ascending id.
- ``tokens`` has ``doc_id, start, n_tokens, control, data``: each document's encoded ranks and its
  global token offset. Files (by name) and rows within each file are sorted by ascending ``doc_id``.

Parquet serves only as an uncompressed container. It makes writes atomic and safe to retry on any
file system, and lets a trainer read a single document with PyArrow and ``stream_vbyte.decode``.
"""

import posixpath
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, lit, xxhash64

from tidelex.llm import stream_vbyte
from tidelex.llm.batches import slices_by_size
from tidelex.llm.frames import checkpoint_step, non_null_doc_id
from tidelex.llm.ranges import compute_balanced_ranges, look_up
from tidelex.llm.tokenizing import ID_TYPE, binary_column, flat_bytes
from tidelex.support.files import Location
from tidelex.support.scratch import dropping_steps

FILE_TOKENS = 2**27
TOKENS_PER_STEP = 2**18

RANKS_SCHEMA = "rank long, token_id long, frequency long"
TOKENS_SCHEMA = "doc_id long, start long, n_tokens long, control binary, data binary"


@dropping_steps(keep_last=False)
def write_token_files(
    tokenized: DataFrame, folder: str, file_tokens: int = FILE_TOKENS
) -> None:
    """Write the output of ``tokenize`` to a new token directory.

    Each file holds at most ``file_tokens`` tokens, unless a single document exceeds that. All rows
    are written: null ids sort last, and duplicate ids are ordered by a hash of their tokens. Empty
    input produces empty tables.
    """
    spark = tokenized.sparkSession
    Location(spark, folder).require_absent()
    sort_key = array(non_null_doc_id(), xxhash64("ids"))
    keyed_docs = checkpoint_step(
        tokenized.select("doc_id", "n_tokens", "ids", sort_key.alias("key"))
    )
    ranks = _rank_ids(keyed_docs)
    ranges = compute_balanced_ranges(
        keyed_docs, col("key"), col("n_tokens"), file_tokens
    )
    encoded_docs = keyed_docs.mapInArrow(
        partial(_encode_batches, ranked_ids=ranks["token_id"].to_numpy()),
        "doc_id long, n_tokens long, key array<long>, control binary, data binary",
    )
    preceding_window = (
        Window.partitionBy("file")
        .orderBy("key")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset_in_file = coalesce(F.sum("n_tokens").over(preceding_window), lit(0))
    sorted_docs = (
        encoded_docs.withColumn("file", ranges.index_of(col("key")))
        .repartitionById(len(ranges.weights), "file")
        .withColumn(
            "start", look_up(ranges.weights_before(), col("file")) + offset_in_file
        )
        .sortWithinPartitions("file", "key")
        .select("doc_id", "start", "n_tokens", "control", "data")
    )
    sorted_docs.write.parquet(posixpath.join(folder, "tokens"), compression="none")
    ranks_df = spark.createDataFrame(ranks, RANKS_SCHEMA)
    ranks_df.coalesce(1).write.parquet(posixpath.join(folder, "ranks"))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a token directory as ``doc_id, start, n_tokens, ids``, with ids in ``tokenize`` format."""
    ranks_df = spark.read.schema(RANKS_SCHEMA).parquet(posixpath.join(folder, "ranks"))
    ranked_ids = (
        ranks_df.toArrow().sort_by("rank")["token_id"].to_numpy().astype(ID_TYPE)
    )
    tokens_df = spark.read.schema(TOKENS_SCHEMA).parquet(
        posixpath.join(folder, "tokens")
    )
    return tokens_df.mapInArrow(
        partial(_decode_batches, ranked_ids=ranked_ids),
        "doc_id long, start long, n_tokens long, ids binary",
    )


def _rank_ids(tokenized: DataFrame) -> pa.Table:
    """Rank the observed token ids by frequency. The result is bounded by the vocabulary size."""
    counts = (
        tokenized.select("n_tokens", "ids")
        .mapInArrow(_count_ids, "token_id long, frequency long")
        .groupBy("token_id")
        .agg(F.sum("frequency").alias("frequency"))
        .toArrow()
        .sort_by([("frequency", "descending"), ("token_id", "ascending")])
    )
    return counts.add_column(0, "rank", pa.array(np.arange(len(counts))))


def _split_batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rows:
        for batch_slice in slices_by_size(
            batch["n_tokens"].to_numpy(), TOKENS_PER_STEP
        ):
            yield batch[batch_slice]


def _count_ids(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = np.zeros(0, dtype=np.int64)
    for batch in _split_batches(rows):
        counts = np.bincount(
            flat_bytes(batch["ids"]).view(ID_TYPE), minlength=len(totals)
        )
        counts[: len(totals)] += totals
        totals = counts
    yield pa.record_batch(
        {"token_id": np.flatnonzero(totals), "frequency": totals[totals > 0]}
    )


def _encode_batches(
    rows: Iterator[pa.RecordBatch], ranked_ids: np.ndarray
) -> Iterator[pa.RecordBatch]:
    id_to_rank = np.zeros(ranked_ids.max(initial=0) + 1, dtype=ID_TYPE)
    id_to_rank[ranked_ids] = np.arange(len(ranked_ids))
    for batch in _split_batches(rows):
        counts = batch["n_tokens"].to_numpy()
        ranks = id_to_rank.take(flat_bytes(batch["ids"]).view(ID_TYPE))
        control, data, data_sizes = stream_vbyte.encode(ranks, counts)
        yield (
            batch.drop_columns("ids")
            .append_column(
                "control", binary_column(control, stream_vbyte.control_sizes(counts))
            )
            .append_column("data", binary_column(data, data_sizes))
        )


def _decode_batches(
    rows: Iterator[pa.RecordBatch], ranked_ids: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in _split_batches(rows):
        counts = batch["n_tokens"].to_numpy()
        ranks = stream_vbyte.decode(
            flat_bytes(batch["control"]), flat_bytes(batch["data"]), counts
        )
        ids = binary_column(ranked_ids.take(ranks), counts)
        yield batch.drop_columns(["control", "data"]).append_column("ids", ids)
