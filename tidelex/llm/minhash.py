"""MinHash near-deduplication using an inverted index join on signature coordinates.

1. Documents with identical shingle sets are collapsed into one node.
2. Each node is added to the posting list of every (coordinate, MinHash value) in its signature.
3. Prefix filtering: two nodes that collide on ``t`` of ``k`` coordinates must share a posting list
   among the ``k - t + 1`` shortest of each, so only this prefix is merged. Collisions in the longer
   lists are counted from a sketch of one byte per coordinate stored with each posting. The merge
   also skips list members that are already connected.
4. If the prefix itself has long lists, as with pages from the same template, the merge skips pairs
   that only a rare shingle could link. These are joined on that shingle (see ``rare_shingles``).
5. Nodes with enough collisions form candidate clusters, whose links are verified on the full sets.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    arrow_udf,
    bitwise_not,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    lit,
    log,
    monotonically_increasing_id,
    nullif,
    row_number,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from tidelex.llm.batches import (
    lengths_to_offsets,
    flag_run_starts,
    splitmix64,
    text_slices,
    word_hashes,
)
from tidelex.llm.frames import (
    NULL_ID,
    checkpoint_step,
    document_key_columns,
    unpack_row,
    pack_row,
    text_or_empty,
)
from tidelex.llm.linking import SLICE_ROWS, connect_alike
from tidelex.llm.rare_shingles import (
    find_rare_shingles,
    empty_rare_shingles,
    build_rare_postings,
)
from tidelex.support.scratch import dropping_steps

N_PERMUTATIONS = 128
FALSE_NEGATIVE_PROBABILITY = 1e-6
SHINGLES_PER_STEP = 1024
LONG_LIST_SLICES = 4

_DOCUMENT_KEY = ["id", "text_hash"]
_SIGNATURE_SCHEMA = "id long, text_hash long, n_shingles long, set_key binary, signature array<long>, sketch binary"


@dropping_steps()
def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Group near-duplicates and return ``doc_id, text_hash, n_shingles, component_id, kept``.

    Each row is represented by its set of ``shingle_words``-word shingles after ASCII lowercasing; a
    shorter text is one shingle. Sets are linked if their Jaccard index is at least ``min_percent``
    percent. There are no false positives, and a pair exactly at the threshold is missed with
    probability at most ``FALSE_NEGATIVE_PROBABILITY``.

    ``component_id`` is the smallest id in the connected component, and ``kept`` marks that
    document. Null, empty and blank texts have no shingles and no links. Every input row gets an
    output row, and duplicate rows get the same result.
    """
    if shingle_words < 1 or not 0 < min_percent <= 100:
        raise ValueError("shingle_words must be positive and min_percent from 1 to 100")
    min_matches = match_threshold(min_percent / 100)
    texts = docs.select(*document_key_columns(), text_or_empty().alias("text"))
    signatures = checkpoint_step(
        texts.mapInArrow(
            partial(_compute_signatures, width=shingle_words), _SIGNATURE_SCHEMA
        )
    )
    distinct_sets = checkpoint_step(
        signatures.filter(col("n_shingles") > 0)
        .dropDuplicates(["set_key"])
        .withColumn("node", monotonically_increasing_id())
    )
    prefixes = checkpoint_step(_build_prefixes(distinct_sets, min_matches))
    skew_threshold = LONG_LIST_SLICES * slice_rows
    skewed_nodes = prefixes.filter(array_max("prefix.length") > skew_threshold).select(
        "node", *_DOCUMENT_KEY
    )
    if skewed_nodes.isEmpty():
        rare_shingles = empty_rare_shingles(docs.sparkSession)
    else:
        shingle_list_udf = arrow_udf(
            lambda text: _shingle_sets_as_lists(text, shingle_words), "array<long>"
        )
        node_shingles = _with_texts(skewed_nodes, texts).select(
            "node", shingle_list_udf("text").alias("shingles")
        )
        rare_shingles = find_rare_shingles(node_shingles, min_percent, slice_rows)
    collision_comparer = partial(_make_collision_comparator, min_matches=min_matches)
    clusters = connect_alike(
        _build_postings(prefixes, rare_shingles, skew_threshold),
        collision_comparer,
        slice_rows,
    )

    shingle_binary_udf = arrow_udf(
        lambda text: _shingle_sets_as_binary(text, shingle_words), "binary"
    )
    members = (
        _with_texts(_find_candidates(prefixes, rare_shingles, clusters), texts)
        .withColumn("shingles", shingle_binary_udf("text"))
        .select(inline("clusters"), "node", "centrality", "sketch", "shingles")
    )
    jaccard_comparer = partial(
        _make_jaccard_comparator, min_matches=min_matches, min_percent=min_percent
    )
    components = connect_alike(members, jaccard_comparer, slice_rows)
    nodes = distinct_sets.select("set_key", "node").join(components, "node", "left")
    return checkpoint_step(_label_components(signatures, nodes))


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, min_percent: int = 80
) -> DataFrame:
    """Keep the row :func:`near_duplicate_groups` selects from each group, preserving the columns.

    Rows with the same id and text are deduplicated to one.
    """
    groups = near_duplicate_groups(docs, shingle_words, min_percent)
    canonical_keys = groups.filter("kept").select(
        coalesce("doc_id", lit(NULL_ID)), "text_hash"
    )
    dedup_window = Window.partitionBy(*_DOCUMENT_KEY).orderBy(
        xxhash64(col("row").cast("string"))
    )
    return unpack_row(
        docs.select(pack_row(), *document_key_columns())
        .withColumn("twin", row_number().over(dedup_window))
        .filter(col("twin") == 1)
        .join(
            canonical_keys.toDF(*_DOCUMENT_KEY).distinct(), _DOCUMENT_KEY, "left_semi"
        )
    )


def match_threshold(similarity: float) -> int:
    """Return the highest collision threshold meeting ``FALSE_NEGATIVE_PROBABILITY`` at this similarity."""
    miss_probability = 0.0
    for n in range(N_PERMUTATIONS):
        outcome_probability = similarity**n * (1 - similarity) ** (N_PERMUTATIONS - n)
        miss_probability += math.comb(N_PERMUTATIONS, n) * outcome_probability
        if miss_probability > FALSE_NEGATIVE_PROBABILITY:
            return max(n, 1)
    return N_PERMUTATIONS


def _shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct 64-bit shingle hashes of each text."""
    for words in word_hashes(texts):
        n_shingles = max(len(words) - width + 1, 1)
        shingles = words[:n_shingles]
        for offset in range(1, min(width, len(words))):
            shingles = splitmix64(shingles) + words[offset : offset + n_shingles]
        shingles = np.sort(shingles)
        yield shingles[flag_run_starts(shingles)]


def _shingle_sets_as_binary(texts: pa.Array, width: int) -> pa.Array:
    return pa.array(
        (shingles.tobytes() for shingles in _shingle_sets(texts, width)), pa.binary()
    )


def _shingle_sets_as_lists(texts: pa.Array, width: int) -> pa.Array:
    sets = [shingles.view(np.int64) for shingles in _shingle_sets(texts, width)]
    return pa.array(sets, pa.list_(pa.int64()))


def _select_min_shingles(shingles: np.ndarray, permutations: np.ndarray) -> np.ndarray:
    """Select the minimum shingle under each permutation (an odd 32-bit multiplier).

    ``shingles`` must be sorted. Ranking on 32 bits is faster than on 64. Ties go to the smaller
    shingle, and the result keeps all 64 bits so that unrelated texts do not end up in the same
    posting list in a very large corpus.
    """
    minima = shingles[:0]
    for start in range(0, len(shingles), SHINGLES_PER_STEP):
        candidates = np.concatenate(
            (minima, shingles[start : start + SHINGLES_PER_STEP])
        )
        minima = candidates[
            (permutations[:, None] * candidates.astype(np.uint32)).argmin(axis=1)
        ]
    return minima


def _compute_signatures(
    rows: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    coordinate_seeds = splitmix64(np.arange(1, N_PERMUTATIONS + 1, dtype=np.uint64))
    permutations = coordinate_seeds.astype(np.uint32) | 1
    for batch in (
        source[chunk] for source in rows for chunk in text_slices(source["text"])
    ):
        set_sizes, set_keys = [], []
        minima = np.zeros((len(batch), N_PERMUTATIONS), np.uint64)
        for doc_minima, shingles in zip(minima, _shingle_sets(batch["text"], width)):
            set_sizes.append(len(shingles))
            set_keys.append(xxhash.xxh3_128_digest(shingles))
            if len(shingles):
                doc_minima[:] = _select_min_shingles(shingles, permutations)
        signatures = splitmix64(minima + coordinate_seeds).view(np.int64)
        offsets = np.arange(0, signatures.size + 1, N_PERMUTATIONS, dtype=np.int32)
        yield pa.record_batch(
            {
                **{name: batch[name] for name in _DOCUMENT_KEY},
                "n_shingles": set_sizes,
                "set_key": set_keys,
                "signature": pa.ListArray.from_arrays(offsets, signatures.ravel()),
                "sketch": [row.tobytes() for row in signatures.astype(np.uint8)],
            }
        )


def _build_prefixes(distinct_sets: DataFrame, min_matches: int) -> DataFrame:
    """Build each node's ``prefix`` of shortest posting lists, excluding singleton lists.

    Nodes that share fewer than ``min_matches`` lists cannot match any other node and are dropped.
    """
    postings = distinct_sets.select("node", explode("signature").alias("list"))
    list_lengths = checkpoint_step(
        postings.groupBy("list")
        .agg(count("*").alias("length"))
        .filter(col("length") > 1)
    )
    sorted_lists = sort_array(collect_list(struct("length", "list")))
    prefix = F.slice("lists", 1, col("n_shared") - min_matches + 1)
    return (
        postings.join(list_lengths, "list")
        .groupBy("node")
        .agg(
            sorted_lists.alias("lists"),
            count("*").alias("n_shared"),
            F.sum(log("length")).alias("centrality"),
        )
        .filter(col("n_shared") >= min_matches)
        .join(distinct_sets.select("node", *_DOCUMENT_KEY, "sketch"), "node")
        .select("node", *_DOCUMENT_KEY, "centrality", "sketch", prefix.alias("prefix"))
    )


def _with_texts(nodes: DataFrame, texts: DataFrame) -> DataFrame:
    return texts.join(nodes, _DOCUMENT_KEY).dropDuplicates(["node"])


def _build_postings(
    prefixes: DataFrame, rare_shingles: DataFrame, skew_threshold: int
) -> DataFrame:
    """Build the coordinate and rare-shingle postings to merge.

    Rare-shingle postings use the bitwise complement of the node id. This keeps their clusters
    separate from the coordinate clusters, in which two passive nodes never need to be compared.
    """
    skip_long_lists = col("apart").eqNullSafe(True)
    lists_to_merge = F.filter(
        "prefix", lambda entry: ~skip_long_lists | (entry["length"] <= skew_threshold)
    )
    coordinate_postings = prefixes.join(
        rare_shingles.drop("rarest"), "node", "left"
    ).select(
        explode(lists_to_merge["list"]).alias("group"),
        col("passive").eqNullSafe(True).alias("passive"),
        *("node", "centrality", "sketch"),
    )
    shingle_postings = build_rare_postings(rare_shingles).join(
        prefixes.select("node", "centrality", "sketch"), "node"
    )
    return coordinate_postings.unionByName(
        shingle_postings.withColumn("node", bitwise_not("node"))
    )


def _find_candidates(
    prefixes: DataFrame, rare_shingles: DataFrame, clusters: DataFrame
) -> DataFrame:
    """Return colliding nodes from :func:`_build_postings`, each with one or two ``clusters``."""

    def build_membership(cluster: Column) -> Column:
        is_passive = col("passive").eqNullSafe(True) & (cluster >= 0)
        return struct(cluster.alias("group"), is_passive.alias("passive"))

    return (
        clusters.groupBy(greatest("node", bitwise_not("node")).alias("node"))
        .agg(collect_list("component").alias("clusters"))
        .join(rare_shingles, "node", "left")
        .select("node", transform("clusters", build_membership).alias("clusters"))
        .join(prefixes.drop("prefix"), "node")
    )


def _make_collision_comparator(members: pa.RecordBatch, min_matches: int) -> Callable:
    """Build a comparator that requires at least ``min_matches`` sketch collisions.

    Equal MinHash values have equal sketch bytes, so collisions are never undercounted.
    """
    packed = b"".join(members["sketch"].to_numpy(zero_copy_only=False))
    sketches = np.frombuffer(packed, np.uint8).reshape(-1, N_PERMUTATIONS)
    return (
        lambda left, right: (sketches[left] == sketches[right]).sum(axis=1)
        >= min_matches
    )


def _make_jaccard_comparator(
    members: pa.RecordBatch, min_matches: int, min_percent: int
) -> Callable:
    """Build a comparator that verifies colliding pairs by their exact Jaccard index.

    Pairs with too many unshared shingles are pruned without computing their intersection.
    """
    has_enough_collisions = _make_collision_comparator(members, min_matches)
    packed = members["shingles"].to_numpy(zero_copy_only=False)
    set_sizes = np.fromiter(map(len, packed), np.int64) // 8
    tile_starts = np.flatnonzero(
        flag_run_starts(members["group"].to_numpy(), members["tile"].to_numpy())
    )
    n_shared = np.concatenate(
        [_count_shared_shingles(sets) for sets in np.split(packed, tile_starts[1:])]
    )

    def meets_threshold(
        n_common: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        return 100 * n_common >= min_percent * (
            set_sizes[left] + set_sizes[right] - n_common
        )

    def count_common(left: int, right: int) -> int:
        merged = np.sort(
            np.frombuffer(packed[left] + packed[right], np.uint64), kind="stable"
        )
        return np.count_nonzero(merged[1:] == merged[:-1])

    def verify_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        is_match = meets_threshold(
            np.minimum(n_shared[left], n_shared[right]), left, right
        )
        is_match[is_match] = has_enough_collisions(left[is_match], right[is_match])
        left, right = left[is_match], right[is_match]
        is_match[is_match] = meets_threshold(
            np.fromiter(map(count_common, left, right), np.int64), left, right
        )
        return is_match

    return verify_pairs


def _count_shared_shingles(packed_sets: np.ndarray) -> np.ndarray:
    """Count the shingles in each set that also occur in another set. Sets must be non-empty."""
    shingles = np.frombuffer(b"".join(packed_sets), np.uint64)
    _, inverse, counts = np.unique(shingles, return_inverse=True, return_counts=True)
    starts = lengths_to_offsets([len(packed) // 8 for packed in packed_sets])[:-1]
    return np.add.reduceat(counts[inverse] > 1, starts, dtype=np.int64)


def _label_components(signatures: DataFrame, nodes: DataFrame) -> DataFrame:
    """Label each row with its component's smallest document id, or its own if it has no shingles."""
    doc_key = struct(*_DOCUMENT_KEY)
    doc_components = checkpoint_step(
        signatures.join(nodes, "set_key", "left").select(
            *_DOCUMENT_KEY,
            "n_shingles",
            coalesce("component", "node").alias("component"),
        )
    )
    # Adaptive execution can split a skewed group only if both join sides come from a shuffle.
    canonical_keys = checkpoint_step(
        doc_components.groupBy("component").agg(F.min(doc_key).alias("leader"))
    )
    canonical_key = coalesce("leader", doc_key)
    return doc_components.join(canonical_keys, "component", "left").select(
        nullif("id", lit(NULL_ID)).alias("doc_id"),
        "text_hash",
        "n_shingles",
        nullif(canonical_key["id"], lit(NULL_ID)).alias("component_id"),
        (canonical_key == doc_key).alias("kept"),
    )
