"""Order MinHash sketches of texts (Marçais, DeBlasio, Pandey and Kingsford 2019).

Batches of texts are represented as one flat array of values, with `offsets` delimiting each text.
"""

import numpy as np
import pyarrow as pa
from xxhash import xxh32_intdigest

from recordflow.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    find_run_offsets,
    splitmix64,
)
from recordflow.llm.texts import Words

_SELECTED_SENTINEL = np.iinfo(np.uint64).max
_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = Words(texts)
    encoded = words.values.view(pa.binary()).dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxh32_intdigest, vocabulary), np.uint32, len(vocabulary))
    return hashes.take(encoded.indices.to_numpy()), words.bounds


def hash_labelled_shingles(
    words: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash each shingle of `width` words together with its occurrence index within the text.

    A non-empty text with fewer than `width` words produces a single shingle.
    """
    word_counts = np.diff(offsets)
    starts = offsets[:-1] + np.arange(len(word_counts)) * width
    padded = np.zeros(len(words) + (len(word_counts) + 1) * width, np.uint64)
    padded[concat_ranges(starts, word_counts)] = splitmix64(words + _HASH_BASE)
    window_hashes = np.zeros(len(padded) - width, np.uint64)
    for shift in range(width):
        window_hashes = (
            window_hashes * _HASH_BASE + padded[shift : shift + len(window_hashes)]
        )
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    shingles = window_hashes.take(concat_ranges(starts, shingle_counts))

    salted = shingles + np.repeat(
        splitmix64(np.arange(len(shingle_counts), dtype=np.uint64)), shingle_counts
    )
    sort_order = np.argsort(salted)
    run_offsets = find_run_offsets(salted.take(sort_order))
    duplicate_runs = np.flatnonzero(np.diff(run_offsets) > 1)
    run_lengths = run_offsets[duplicate_runs + 1] - run_offsets[duplicate_runs]
    positions = sort_order[concat_ranges(run_offsets[duplicate_runs], run_lengths)]
    positions = positions[
        np.lexsort([positions, np.repeat(duplicate_runs, run_lengths)])
    ]
    shingles[positions] += concat_ranges(np.zeros_like(run_lengths), run_lengths).view(
        np.uint64
    )
    return splitmix64(shingles), lengths_to_offsets(shingle_counts)


def compute_lsh_buckets(
    shingles: np.ndarray, offsets: np.ndarray, num_hashes: int, num_samples: int
) -> np.ndarray:
    """Return one row of LSH buckets per text. Every text must have at least one shingle.

    For each hash function, the bucket is a hash of the `num_samples` smallest shingles in text order.
    Two texts share a bucket only if they have those shingles in common, and in the same order.
    """
    shingle_counts = np.diff(offsets)
    positions = np.arange(len(shingles), dtype=np.uint32)
    keys = np.empty(len(shingles), "<u8")
    multipliers = splitmix64(np.arange(1, num_hashes + 1, dtype=np.uint64)) | np.uint64(
        1
    )
    selected = np.empty((num_samples, len(shingle_counts), num_hashes), np.int64)
    for hash_index, multiplier in enumerate(multipliers):
        # Store the position in the low 32 bits of each key, so the minimum also gives the argmin.
        np.multiply(shingles, multiplier, out=keys).view("<u4")[::2] = positions
        for sample in range(num_samples):
            min_positions = np.minimum.reduceat(keys, offsets[:-1]).astype(np.uint32)
            selected[sample, :, hash_index] = np.where(
                sample < shingle_counts, min_positions, offsets[:-1]
            )
            keys[selected[sample, :, hash_index]] = _SELECTED_SENTINEL
    buckets = np.tile(multipliers, (len(shingle_counts), 1))
    for sample_positions in np.sort(selected, axis=0):
        buckets = splitmix64(buckets + shingles[sample_positions])
    return buckets.view(np.int64)
