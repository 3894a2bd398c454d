"""Duplicate substring detection within a text shard using the Burrows-Wheeler transform (BWT).

The text is treated as cyclic, so it needs no sentinel and may contain any byte.
"""

import numpy as np

from tidelex.llm.batches import expand_ranges, flag_run_starts

MAX_TEXT_BYTES = 2**21 - 1


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Build a suffix array sorted by at least the first ``depth`` bytes of each suffix.

    Uses prefix doubling, packing as many ranks into each sort key as fit alongside the position.
    """
    if len(text) > MAX_TEXT_BYTES:
        raise ValueError(
            f"A shard holds at most {MAX_TEXT_BYTES} bytes, not {len(text)}"
        )
    position_bits = len(text).bit_length()
    positions = np.arange(len(text), dtype=np.uint64)
    ranks = text.astype(np.uint64)
    rank_bits = 8
    sorted_depth = 1
    while True:
        n_ranks = (64 - position_bits) // rank_bits
        keys = ranks
        for step in range(1, n_ranks):
            keys = (keys << rank_bits) | np.roll(ranks, -step * sorted_depth)
        keys = np.sort((keys << position_bits) | positions)
        suffixes = (keys & (2**position_bits - 1)).view(np.int64)
        rank_bits = position_bits
        sorted_depth = sorted_depth * n_ranks
        if sorted_depth >= depth:
            return suffixes
        ranks[suffixes] = flag_run_starts(keys >> position_bits).cumsum()


def compute_lcp_array(bwt: np.ndarray, max_lcp: int) -> np.ndarray:
    """Compute each sorted suffix's common prefix length with its predecessor, up to ``max_lcp``.

    Level ``k`` takes the intervals of suffixes with a common ``k``-byte prefix and extends them
    backward by each preceding byte. If an extended interval ends at a boundary whose LCP is unset,
    that LCP is ``k``; only those intervals are extended further (Beller et al., "Computing the
    Longest Common Prefix Array Based on the Burrows-Wheeler Transform", 2013).
    """
    size = len(bwt)
    by_byte = np.argsort(bwt, kind="stable")
    is_bucket_start = flag_run_starts(bwt[by_byte])
    lf_mapping, prev_occurrence, next_occurrence = np.empty((3, size), dtype=np.int64)
    lf_mapping[by_byte] = np.arange(size)
    prev_occurrence[by_byte] = np.where(is_bucket_start, -1, np.roll(by_byte, 1))
    next_occurrence[by_byte] = np.where(
        np.roll(is_bucket_start, -1), size, np.roll(by_byte, -1)
    )

    lcp = np.full(size + 1, max_lcp)
    lcp[[0, size]] = 0
    starts, ends = np.array([0]), np.array([size])
    for level in range(max_lcp):
        widths = ends - starts
        rows = expand_ranges(starts, widths)
        # The intervals of a level are disjoint, so their sorted starts and ends pair up.
        starts = np.sort(
            lf_mapping[rows[prev_occurrence[rows] < starts.repeat(widths)]]
        )
        ends = (
            np.sort(lf_mapping[rows[next_occurrence[rows] >= ends.repeat(widths)]]) + 1
        )
        is_unset = lcp[ends] == max_lcp
        starts, ends = starts[is_unset], ends[is_unset]
        if not len(ends):
            break
        lcp[ends] = level
    return lcp[:size]


def flag_first_occurrences(
    text: np.ndarray, eligible: np.ndarray, length: int
) -> np.ndarray:
    """Flag the first eligible start position of each distinct ``length``-byte substring."""
    suffixes = suffix_array(text, length)
    starts = np.flatnonzero(compute_lcp_array(text[suffixes - 1], length) < length)
    is_first = np.zeros(len(text) + 1, dtype=bool)
    is_first[
        np.minimum.reduceat(np.where(eligible[suffixes], suffixes, len(text)), starts)
    ] = True
    return is_first[:-1]
