"""Stream VByte codec: 32-bit integers in one to four bytes each, with lengths stored separately.

Each control byte holds four 2-bit codes (byte length minus one), starting from the lowest bits.
Data bytes are little-endian (Lemire et al., "Stream VByte", 2018). One call encodes multiple
lists. Each list starts on a new control byte so that it can be decoded independently.
"""

import numpy as np

from tidelex.llm.batches import expand_ranges, lengths_to_offsets

_SHIFTS = np.arange(0, 8, 2, dtype=np.uint8)
# Lookup tables: control byte to its four lengths, and length to a mask of the stored bytes.
_LENGTHS = (np.arange(256, dtype=np.uint8)[:, None] >> _SHIFTS & 3) + 1
_STORED_BYTE_MASKS = np.arange(4) < np.arange(5)[:, None]


def control_sizes(counts: np.ndarray) -> np.ndarray:
    """Return the number of control bytes needed for lists of the given lengths."""
    return (counts + 3) // 4


def encode(
    values: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the control bytes, data bytes and per-list data sizes. Lists must be non-empty."""
    values = values.astype("<u4", copy=False)
    length_codes = sum((values >= 256**size).view(np.uint8) for size in (1, 2, 3))
    offsets = lengths_to_offsets(counts)
    padded_codes = np.insert(length_codes, offsets[1:].repeat(-counts % 4), 0)
    control = sum(
        padded_codes[index::4] << shift for index, shift in enumerate(_SHIFTS)
    )
    data = values.view(np.uint8).compress(
        _look_up(_STORED_BYTE_MASKS, length_codes + 1)
    )
    return (
        control,
        data,
        counts + np.add.reduceat(length_codes, offsets[:-1], dtype=np.int64),
    )


def decode(control: np.ndarray, data: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Decode all lists into one flat array of integers."""
    n_padding = -counts % 4
    padding_indices = expand_ranges(
        4 * control_sizes(counts).cumsum() - n_padding, n_padding
    )
    lengths = np.delete(_look_up(_LENGTHS, control), padding_indices)
    unpacked = np.zeros(4 * len(lengths), dtype=np.uint8)
    unpacked[np.flatnonzero(_look_up(_STORED_BYTE_MASKS, lengths))] = data
    return unpacked.view("<u4")


def _look_up(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Gather four-byte table rows into a flat array, reading each as a single 32-bit word."""
    return table.view(np.uint32).ravel().take(keys).view(table.dtype)
