"""A Bloom filter over the word n-grams of test items, used to rule out texts that contain none."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from recordflow.llm.arrays import splitmix64
from recordflow.llm.order_minhash import hash_words

# One filter byte per byte of item text gives a false positive rate of about 1 in 100 million
# windows. Beyond this size limit the filter saturates and rules out fewer texts.
MAX_FILTER_BYTES = 2**26
NUM_PROBES = 12

_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


class WindowBloomFilter:
    """Indexes every `window`-word n-gram of each item, and shorter items in full (Bloom 1970).

    There are no false negatives, and the result for a text does not depend on the other texts in
    its batch.
    """

    def __init__(self, window: int, item_bytes: int):
        self.window = window
        self._widths: set[int] = set()
        self._bits = np.zeros(
            min(1 << item_bytes.bit_length(), MAX_FILTER_BYTES), np.uint8
        )

    def add(self, items: pa.Array) -> None:
        word_hashes, offsets = hash_words(items)
        widths = np.minimum(np.diff(offsets), self.window)
        self._widths.update(np.unique(widths).tolist())
        for width, item_idx, hashes in self._windows(word_hashes, offsets):
            hashes = hashes[widths[item_idx] == width]
            for _ in range(NUM_PROBES):
                hashes = splitmix64(hashes)
                np.bitwise_or.at(self._bits, *self._places(hashes))

    def screen(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's word count and whether it may contain an indexed n-gram."""
        word_hashes, offsets = hash_words(texts)
        is_candidate = np.zeros(len(texts), bool)
        for _, text_idx, hashes in self._windows(word_hashes, offsets):
            for _ in range(NUM_PROBES):
                hashes = splitmix64(hashes)
                byte_idx, bit_mask = self._places(hashes)
                hits = np.flatnonzero(self._bits[byte_idx] & bit_mask)
                text_idx, hashes = text_idx[hits], hashes[hits]
            is_candidate[text_idx] = True
        return np.diff(offsets), is_candidate

    def _windows(
        self, word_hashes: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each indexed width with the text index and hash of every n-gram of that width."""
        text_idx = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        words_remaining = offsets[1:][text_idx] - np.arange(len(word_hashes))
        mixed_hashes = splitmix64(word_hashes + _HASH_BASE)
        ngram_hashes = np.zeros(len(word_hashes) + 1, np.uint64)
        for width in range(1, max(self._widths, default=0) + 1):
            ngram_hashes = ngram_hashes[:-1] * _HASH_BASE + mixed_hashes[width - 1 :]
            if width in self._widths:
                valid_starts = np.flatnonzero(words_remaining >= width)
                yield width, text_idx[valid_starts], ngram_hashes[valid_starts]

    def _places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        byte_idx = (hashes & np.uint64(len(self._bits) - 1)).view(np.int64)
        return byte_idx, np.uint8(1) << (hashes >> 61).astype(np.uint8)
