"""Split texts into segments so that identical windows always get the same key.

A *window* is a fixed-length substring. Its *anchor* (minimizer) is the minimum hash of the shorter
*n-grams* it contains. The anchor depends only on the window's bytes, and adjacent windows usually
share it. A *segment* is a run of consecutive windows with the same anchor.

To distinguish windows that share a very frequent n-gram, they are bucketed into *strides* by that
n-gram's offset. The anchor is then the hash of all bytes common to the windows in a stride.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tidelex.llm.batches import lengths_to_offsets, flag_run_starts, slices_by_size

BLOCK_BYTES = 2**16
MAX_RUN_WINDOWS = 1024
GRAM_SHARE = 0.32
_POSITION_MASK = np.uint64(2**20 - 1)


@dataclass(frozen=True)
class Segments:
    """A batch of segments, each with its source text index, byte offset, anchor and contents.

    ``loops`` flags segments whose anchor repeats. Only these can contain duplicate windows.
    """

    owners: np.ndarray
    starts: np.ndarray
    anchors: np.ndarray
    loops: np.ndarray
    contents: list[bytes]


def split_into_segments(
    texts: pa.Array, window: int, stride: int | None = None
) -> Iterator[Segments]:
    """Yield segments block by block, covering every window of the binary texts exactly once."""
    chunks = [
        (text_index, start, memoryview(text)[start : start + BLOCK_BYTES + window - 1])
        for text_index, text in enumerate(texts.to_numpy(zero_copy_only=False))
        for start in range(0, len(text) - window + 1, BLOCK_BYTES)
    ]
    sizes = np.array([len(content) for _, _, content in chunks])
    for batch_slice in slices_by_size(sizes, BLOCK_BYTES):
        text_indices, chunk_starts, contents = zip(*chunks[batch_slice])
        block, bounds = b"".join(contents), lengths_to_offsets(sizes[batch_slice])
        starts, ends, anchors, has_repeated_anchor = _find_anchor_runs(
            block, bounds, window, stride
        )
        chunk_indices = np.searchsorted(bounds, starts, "right") - 1
        yield Segments(
            owners=np.array(text_indices)[chunk_indices],
            starts=np.array(chunk_starts)[chunk_indices]
            + starts
            - bounds[chunk_indices],
            anchors=anchors.view(np.int64),
            loops=has_repeated_anchor,
            contents=[
                block[a:b]
                for a, b in zip(starts.tolist(), (ends + window - 1).tolist())
            ],
        )


def _find_anchor_runs(
    block: bytes, bounds: np.ndarray, window: int, stride: int | None
) -> tuple:
    """Return the start, end, anchor and repeated-anchor flag of each run of windows within a chunk."""
    gram_size = max(1, round(GRAM_SHARE * window))
    hashes = _gram_hashes(block, gram_size)
    indexed_hashes = (hashes & ~_POSITION_MASK) | np.arange(
        len(hashes), dtype=np.uint64
    )
    anchor_pos = (
        _sliding_reduce(np.minimum, indexed_hashes, 1, window - gram_size + 1)
        & _POSITION_MASK
    )
    if stride:
        anchor_pos -= (
            (anchor_pos - np.arange(len(anchor_pos), dtype=np.uint64))
            // stride
            * stride
        )
        hashes = _gram_hashes(block, window - stride + 1)

    limits = bounds[1:] - window + 1
    is_split = np.append(flag_run_starts(anchor_pos), True)
    is_split[bounds[:-1]] = is_split[limits] = True
    splits = np.flatnonzero(is_split)
    in_bounds = splits[:-1] < limits[np.searchsorted(bounds, splits[:-1], "right") - 1]
    starts = splits[:-1][in_bounds]
    ends = splits[1:][in_bounds]
    anchors = hashes[anchor_pos[starts]]

    # Periodic text repeats the same anchor every few bytes, so merge those adjacent runs.
    is_run_start = flag_run_starts(anchors, starts // MAX_RUN_WINDOWS) | (
        starts != np.roll(ends, 1)
    )
    is_run_end = np.roll(is_run_start, -1)
    return (
        starts[is_run_start],
        ends[is_run_end],
        anchors[is_run_start],
        ~is_run_end[is_run_start],
    )


def _gram_hashes(block: bytes, gram_size: int) -> np.ndarray:
    def mix_bits(values: np.ndarray) -> np.ndarray:
        values = values * 0x9E3779B97F4A7C15
        values ^= values >> 32
        return values

    width = min(gram_size, 8)
    words = np.ndarray(len(block) - width + 1, "<u8", block + bytes(8), strides=1)
    words = words & np.uint64(2 ** (8 * width) - 1)
    return mix_bits(
        _sliding_reduce(
            lambda left, right: mix_bits(mix_bits(left) + right),
            words,
            width,
            gram_size,
        )
    )


def _sliding_reduce(combine, values: np.ndarray, span: int, width: int) -> np.ndarray:
    """Extend sliding aggregates over ``span`` positions to ``width`` by repeated doubling."""
    while span < width:
        step = min(span, width - span)
        values = combine(values[:-step], values[step:])
        span = span + step
    return values
