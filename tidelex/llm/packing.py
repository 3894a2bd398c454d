"""Pack tokenized documents into training sequences using sum-of-squares bin packing.

The algorithm balances the number of partially filled context windows across fill levels, so a later
piece of any length is likely to fill one exactly (Csirik et al., "On the Sum-of-Squares Algorithm
for Bin Packing", 2006). It is an online algorithm, so documents are hashed into buckets (*lanes*)
of bounded size, and each lane is packed as it streams through a task. Short documents are sorted
last to fill the windows that would otherwise remain partially filled at the end of the lane.
"""

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    bit_count,
    col,
    collect_list,
    concat,
    floor,
    inline,
    least,
    lit,
    log2,
    pmod,
    row_number,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from tidelex.llm.frames import checkpoint_step, let
from tidelex.llm.tokenizing import ID_TYPE

SEQUENCE_TOKENS = 4096
LANE_SEQUENCES = 512
ID_BYTES = ID_TYPE.itemsize


class SumOfSquaresPacker:
    """Online bin packer that assigns pieces to numbered, fixed-capacity windows."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.n_windows = 0
        self._counts = np.zeros(capacity + 1, dtype=np.int32)
        self._windows_at: dict[int, list[int]] = defaultdict(list)

    def place(self, length: int) -> tuple[int, int]:
        """Place a piece and return its ``(window, offset)``. Ties go to the fullest window."""
        level = self._best_level(length)
        if level:
            self._counts[level] -= 1
            window = self._windows_at[level].pop()
        else:
            window, self.n_windows = self.n_windows, self.n_windows + 1
        if level + length < self.capacity:
            self._counts[level + length] += 1
            self._windows_at[level + length].append(window)
        return window, level

    def _best_level(self, length: int) -> int:
        """Choose the fill level that minimizes the sum of squared counts; 0 opens a new window."""
        source_counts = self._counts[: self.capacity - length + 1]
        target_counts = self._counts[length:]
        cost_delta = 2 * (target_counts - source_counts + 1)
        # Empty and full windows are not counted, so leaving or reaching those levels has no cost.
        cost_delta[0] -= 1
        cost_delta[-1] -= 1
        np.putmask(
            cost_delta[1:], source_counts[1:] == 0, np.iinfo(cost_delta.dtype).max
        )
        return len(cost_delta) - 1 - int(cost_delta[::-1].argmin())


def pack_documents(
    tokenized: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    lane_sequences: int = LANE_SEQUENCES,
) -> DataFrame:
    """Pack the output of ``tokenize`` into sequences, assigning every token to exactly one piece.

    Returns ``doc_id, copy, start, length, doc_tokens, sequence_id, offset, ids`` per piece. Only
    documents longer than ``capacity`` are split, into full sequences and a remainder. An empty text
    yields one piece containing its end token. Duplicate rows are all packed, spread apart, and
    distinguished by the zero-based ``copy`` index. Rows with a null ``doc_id`` are packed normally.
    The result is independent of input partitioning.
    """
    if capacity < 1 or lane_sequences < 1:
        raise ValueError("capacity and lane_sequences must be positive")
    rows = checkpoint_step(tokenized.select("doc_id", "n_tokens", "ids"))
    n_tokens = rows.agg(F.sum("n_tokens")).first()[0] or 1
    n_lanes = math.ceil(n_tokens / (capacity * lane_sequences))
    bucketed = rows.withColumn("key", xxhash64("doc_id", "ids")).withColumn(
        "lane", pmod("key", lit(n_lanes)).cast("int")
    )
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    duplicate_window = Window.partitionBy("key", "lane").orderBy("doc_id")
    size_class = floor(log2(col("n_tokens") % capacity + 1))

    def assign_placements(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        return _pack_lanes(batches, capacity)

    # Send lengths to Python rather than token ids. A row's placements depend on the preceding rows,
    # so mark the UDF nondeterministic to stop the optimizer from moving it or dropping the sort.
    placements_udf = arrow_udf(
        assign_placements, "array<struct<window:long,offset:long>>"
    ).asNondeterministic()
    return (
        bucketed.repartitionById(min(n_lanes, n_partitions), "lane")
        .withColumn("copy", row_number().over(duplicate_window).cast("long") - 1)
        .sortWithinPartitions("lane", size_class.desc(), xxhash64("key", "copy"))
        .withColumn("places", placements_udf("lane", "n_tokens"))
        .select("doc_id", "copy", inline(_split_into_pieces(capacity, n_lanes)))
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, pad_id: int = 0
) -> DataFrame:
    """Concatenate packed pieces into training sequences: ``sequence_id, n_tokens, offsets, ids``.

    ``offsets`` holds the start of each piece, for building attention masks. ``ids`` is padded to
    ``capacity`` unless the sequence length is a power of two.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    n_pads = when(bit_count("n_tokens") == 1, 0).otherwise(capacity - col("n_tokens"))
    padding = lit(np.full(capacity, pad_id, ID_TYPE).tobytes())
    ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("pieces.offset").alias("offsets"),
        concat(ids, substring(padding, 1, n_pads * ID_BYTES)).alias("ids"),
    )


def _split_into_pieces(capacity: int, n_lanes: int) -> Column:
    """Split a document's ``ids`` into an array of pieces, using its ``places`` and ``lane``."""

    def split_ids(ids: Column) -> Column:
        def build_piece(placement: Column, index: Column) -> Column:
            start = index.cast("long") * capacity
            length = least(col("n_tokens") - start, lit(capacity))
            return struct(
                start.alias("start"),
                length.alias("length"),
                col("n_tokens").alias("doc_tokens"),
                (placement["window"] * n_lanes + col("lane")).alias("sequence_id"),
                placement["offset"].alias("offset"),
                substring(ids, start * ID_BYTES + 1, length * ID_BYTES).alias("ids"),
            )

        return transform("places", build_piece)

    return let(col("ids"), split_ids)


def _pack_lanes(
    batches: Iterator[tuple[pa.Array, pa.Array]], capacity: int
) -> Iterator[pa.Array]:
    """Yield the window and offset of each document's pieces, given batches of lanes and lengths."""
    current_lane, packer = None, None
    for lanes, lengths in batches:
        placements = []
        for lane, n_tokens in zip(lanes.to_pylist(), lengths.to_pylist()):
            if lane != current_lane:
                current_lane, packer = lane, SumOfSquaresPacker(capacity)
            remaining_lengths = range(n_tokens, 0, -capacity)
            placements.append(
                [packer.place(min(length, capacity)) for length in remaining_lengths]
            )
        yield pa.array(
            placements,
            pa.list_(pa.struct({"window": pa.int64(), "offset": pa.int64()})),
        )
