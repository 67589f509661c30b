"""Content-defined anchors: substrings selected so that identical windows have identical anchors.

A window's anchor is its mod-minimizer (Groot Koerkamp and Pibiri 2024). It spans more than half the
window, so chance matches are rare, and adjacent windows usually share it: 50-byte windows produce
one 29-byte anchor per 15 bytes of text.
"""

import numpy as np

from recordflow.llm.arrays import splitmix64
from recordflow.llm.suffix_arrays import sliding_window_view

SHORTEST_WINDOW, LONGEST_WINDOW = 10, 2**15

_SEED_LENGTH = 7
# The low byte is zero, so the eighth byte of a 64-bit word does not affect the product.
_SEED_MULTIPLIER = np.uint64(0x3779B97F4A7C1500)
_CHUNK_SIZE = 2**16


def anchor_length(window_size: int) -> int:
    return window_size - _num_anchor_candidates(window_size) + 1


def find_anchor_starts(text: np.ndarray, window_size: int) -> np.ndarray:
    """Return the anchor start for the window at each offset, zero-padding the end of the text."""
    num_seeds = window_size - _SEED_LENGTH + 1
    num_candidates = np.uint16(_num_anchor_candidates(window_size))
    words = sliding_window_view(
        np.append(text, np.zeros(window_size + 8, np.uint8)), "<u8"
    )
    offsets = np.arange(_CHUNK_SIZE, dtype=np.uint16)
    starts = np.empty(len(text), np.int32)
    for chunk_start in range(0, len(text), _CHUNK_SIZE - num_seeds):
        count = min(_CHUNK_SIZE - num_seeds, len(text) - chunk_start)
        hashes = (
            words[chunk_start : chunk_start + count + num_seeds - 1] * _SEED_MULTIPLIER
        ).view("<u4")[1::2]
        minimizers = _sliding_minimum(
            hashes & np.uint32(0xFFFF0000) | offsets[: len(hashes)], num_seeds
        )
        relative_offsets = minimizers.astype(np.uint16) - offsets[:count]
        relative_offsets -= relative_offsets // num_candidates * num_candidates
        starts[chunk_start : chunk_start + count] = (
            offsets[:count] + relative_offsets + np.int32(chunk_start)
        )
    return starts


def compute_fingerprints(
    text: np.ndarray, starts: np.ndarray, length: int
) -> np.ndarray:
    """Compute a 64-bit hash of the `length` bytes at each start; `length` must be at least 8."""
    words = sliding_window_view(text, "<u8")
    hashes = np.zeros(len(starts), np.uint64)
    for offset in (*range(0, length - 8, 8), length - 8):
        hashes = splitmix64(hashes + words[offset:][starts])
    return hashes


def _num_anchor_candidates(window_size: int) -> int:
    return (window_size - _SEED_LENGTH + 1) // 2


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values
