"""SimHash fingerprints and permuted block tables for Hamming distance search.

Each distinct word adds or subtracts its weight at all 64 bit positions, according to its hash. If
two fingerprints differ in at most ``radius`` of ``n_blocks`` bit blocks, the remaining blocks match.
One table is built per combination of matching blocks, and only fingerprints that share a key in
some table are compared (Manku et al., "Detecting Near-Duplicates for Web Crawling", 2007). More
blocks give longer keys and smaller buckets, at the cost of more tables.
"""

from collections.abc import Callable
from functools import partial
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    coalesce,
    col,
    count,
    explode,
    get,
    lit,
    lower,
    lpad,
    xxhash64,
)

from tidelex.llm.batches import hash_words, split_words, text_slices
from tidelex.llm.frames import checkpoint_step, unpack_row, pack_row
from tidelex.llm.linking import SLICE_ROWS, connect_alike
from tidelex.support.joins import salted_join

N_BITS = 64
RADIUS = 3
N_BLOCKS = 6
MAX_WEIGHTED_LENGTH = 12


def fingerprint(text: Column) -> Column:
    """Return the text's SimHash as a long, or 0 if the text is null or has no words.

    Text is split on ASCII whitespace, and A-Z is lowercased. A word's weight grows with the
    logarithm of its count and with its length, a proxy for rarity. No corpus statistics are used,
    so a text's fingerprint is stable across corpora and runs.
    """
    return arrow_udf(_compute_fingerprints, "long")(coalesce(text, lit("")))


def hamming_distance(left: Column, right: Column) -> Column:
    """Count the bits that differ between two fingerprints."""
    return bit_count(left.bitwiseXOR(right))


def hamming_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching bits: 1 for identical texts, about 0.5 for unrelated ones."""
    return 1 - hamming_distance(left, right) / N_BITS


def as_hex(value: Column) -> Column:
    """Format a fingerprint as 16 lowercase hexadecimal digits."""
    return lower(lpad(F.hex(value), N_BITS // 4, "0"))


def with_near_duplicate_classes(
    docs: DataFrame,
    radius: int = RADIUS,
    n_blocks: int = N_BLOCKS,
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Add ``class_id``, the minimum ``doc_id`` in each document's connected component.

    Fingerprints are connected if they differ in at most ``radius`` bits. ``docs`` must have a long
    ``fingerprint`` column and should omit texts unless they are needed in the result. Duplicate
    fingerprints form a single node. Null fingerprints get a null class, and null ids are ignored
    when choosing ``class_id``. Other columns are preserved. Empty input produces an empty result.
    """
    keyed_docs = checkpoint_step(
        docs.select(pack_row(), "doc_id", col("fingerprint").alias("node"))
    )
    nodes = checkpoint_step(
        keyed_docs.filter(col("node").isNotNull())
        .groupBy("node")
        .agg(count("*").alias("centrality"), F.min("doc_id").alias("least_id"))
    )
    members = _explode_table_keys(nodes, "node", table_masks(radius, n_blocks)).select(
        xxhash64("mask", "key").alias("group"), "node", "centrality"
    )
    components = connect_alike(
        members, partial(_make_radius_comparator, radius=radius), slice_rows
    )
    nodes = nodes.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )
    # Adaptive query execution can only split a skewed class if both join sides come from a shuffle.
    class_ids = checkpoint_step(
        nodes.groupBy("component").agg(F.min("least_id").alias("class_id"))
    )
    node_classes = checkpoint_step(
        nodes.join(class_ids, "component").select("node", "class_id")
    )
    return unpack_row(keyed_docs.join(node_classes, "node", "left"), "class_id")


def find_within_radius(
    queries: DataFrame,
    stored: DataFrame,
    radius: int = RADIUS,
    n_blocks: int = N_BLOCKS,
) -> DataFrame:
    """Return ``query, found, distance`` once per query and stored fingerprint within ``radius``.

    Both DataFrames must have a long ``fingerprint`` column. Nulls and duplicates are dropped.
    """
    masks = table_masks(radius, n_blocks)

    def build_tables(df: DataFrame, col_name: str) -> DataFrame:
        fingerprints = df.select(col("fingerprint").alias(col_name)).dropna().distinct()
        return _explode_table_keys(checkpoint_step(fingerprints), col_name, masks)

    query, candidate = col("query"), col("found")
    differing_bits = query.bitwiseXOR(candidate)
    matching_masks = F.filter(
        _as_array(masks), lambda mask: differing_bits.bitwiseAND(mask) == 0
    )
    return (
        salted_join(
            build_tables(stored, "found"),
            build_tables(queries, "query"),
            ["key", "mask"],
        )
        .filter(
            (hamming_distance(query, candidate) <= radius)
            & (col("mask") == get(matching_masks, 0))
        )
        .select(query, candidate, hamming_distance(query, candidate).alias("distance"))
    )


def table_masks(radius: int, n_blocks: int) -> list[int]:
    """Return each table's key bitmask as a signed 64-bit integer."""
    if not 0 <= radius < n_blocks <= N_BITS:
        raise ValueError(f"Need 0 <= radius < n_blocks <= {N_BITS}")
    boundaries = [N_BITS * block // n_blocks for block in range(n_blocks + 1)]
    block_masks = [2**end - 2**start for start, end in pairwise(boundaries)]
    masks = list(map(sum, combinations(block_masks, n_blocks - radius)))
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _as_array(masks: list[int]) -> Column:
    return lit(masks).cast("array<long>")


def _explode_table_keys(df: DataFrame, col_name: str, masks: list[int]) -> DataFrame:
    exploded = df.withColumn("mask", explode(_as_array(masks)))
    return exploded.withColumn("key", col(col_name).bitwiseAND(col("mask")))


def _make_radius_comparator(members: pa.RecordBatch, radius: int) -> Callable:
    fingerprints = members["node"].to_numpy().view(np.uint64)
    return (
        lambda left, right: np.bitwise_count(fingerprints[left] ^ fingerprints[right])
        <= radius
    )


def _compute_fingerprints(texts: pa.Array) -> pa.Array:
    fingerprint_bits = []
    for batch_slice in text_slices(texts):
        words, indices, offsets = split_words(pc.ascii_lower(texts[batch_slice]))
        hashes = hash_words(words).astype("<u8", copy=False)
        length_weights = (
            pc.utf8_length(words).to_numpy().clip(max=MAX_WEIGHTED_LENGTH) ** 2.0
        )
        for start, end in pairwise(offsets):
            terms, counts = np.unique(indices[start:end], return_counts=True)
            # Integer-valued weights keep sums exact, so ties break the same way on every machine.
            weights = length_weights[terms] * np.frexp(counts)[1]
            bits = np.unpackbits(hashes[terms].view(np.uint8)).reshape(-1, N_BITS)
            fingerprint_bits.append(
                2 * np.einsum("t,tb->b", weights, bits) > weights.sum()
            )
    return pa.array(np.packbits(np.array(fingerprint_bits, dtype=bool)).view("<i8"))
