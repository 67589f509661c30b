"""Segmentation lattices over a fixed subword vocabulary, with likelihoods and expected counts.

Under a unigram model a segmentation's probability is the product of its pieces' probabilities
(Kudo 2018). The forward algorithm sums this over all segmentations, vectorised across words.
"""

import base64
import hashlib
from collections.abc import Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa

from recordflow.llm.arrays import concat_ranges, find_run_offsets, unpack

# With this minimum piece probability, words up to this many bytes can't underflow a double.
LEAST_PROBABILITY, SHORT_WORD = 1e-9, 32


class Vocabulary:
    """A trie of byte strings. Every single byte is a piece, so any word can be segmented."""

    def __init__(self, pieces: Sequence[bytes]):
        pieces = list(dict.fromkeys([*pieces, *(bytes([byte]) for byte in range(256))]))
        edges: dict[int, int] = {}
        terminal_nodes = []
        for piece in pieces:
            node = 0
            for byte in piece:
                node = edges.setdefault(node * 256 + byte, len(edges) + 1)
            terminal_nodes.append(node)
        self.size = len(pieces)
        self.digest = hashlib.sha256(
            b" ".join(map(base64.b64encode, pieces))
        ).hexdigest()
        self._edges = pd.Index(np.fromiter(edges, np.int64))
        self.piece_at = np.full(len(edges) + 1, -1, np.int32)
        self.piece_at[terminal_nodes] = np.arange(self.size)

    @classmethod
    def from_ranks(cls, path: str) -> "Vocabulary":
        """Load a `.tiktoken` file, which has one Base64-encoded piece and its rank per line."""
        return cls(
            [base64.b64decode(piece) for piece in Path(path).read_bytes().split()[::2]]
        )

    def step(self, nodes: np.ndarray, next_bytes: np.ndarray) -> np.ndarray:
        """Return each node's child for the corresponding next byte, or 0 if there is none."""
        return self._edges.get_indexer(nodes * 256 + next_bytes) + 1


class Lattice:
    """Segmentation lattice for a batch of non-empty words of any length."""

    def __init__(self, vocabulary: Vocabulary, words: pa.Array):
        self._count = len(words)
        is_long = np.diff(unpack(words)[1]) > SHORT_WORD
        lattice_types = ((~is_long, _ShortWordLattice), (is_long, _LongWordLattice))
        self._parts = [
            (mask, lattice_cls(vocabulary, words.filter(mask)))
            for mask, lattice_cls in lattice_types
            if mask.any()
        ]

    def log_likelihoods(self, probabilities: np.ndarray) -> np.ndarray:
        """Return each word's log-likelihood, marginalised over all of its segmentations."""
        log_probs = np.zeros(self._count)
        for mask, lattice in self._parts:
            log_probs[mask] = lattice.log_likelihoods(probabilities)
        return log_probs

    def expected_counts(
        self, probabilities: np.ndarray, frequencies: np.ndarray
    ) -> np.ndarray:
        """Return the expected count of each piece, weighted by the given word frequencies."""
        counts = np.zeros(len(probabilities))
        for mask, lattice in self._parts:
            counts += lattice.expected_counts(probabilities, frequencies[mask])
        return counts


class _ShortWordLattice:
    """Lattice of all piece occurrences in words of 1 to `SHORT_WORD` bytes.

    Lattice nodes are the byte boundaries of a word, including both ends, and each occurrence is an
    arc between two nodes. Arcs are grouped by their offsets in the word and ordered by start.
    """

    def __init__(self, vocabulary: Vocabulary, words: pa.Array):
        content, bounds = unpack(words)
        lengths = np.diff(bounds)
        self._first = bounds[:-1] + np.arange(len(words))
        self._last = self._first + lengths
        self._points = len(content) + len(words)
        self._arcs = []
        for start in range(lengths.max(initial=0)):
            word_indices = np.flatnonzero(lengths > start)
            trie_nodes = np.zeros(len(word_indices), np.int64)
            end = start
            while len(word_indices):
                trie_nodes = vocabulary.step(
                    trie_nodes, content[bounds[word_indices] + end]
                )
                end += 1
                piece_ids = vocabulary.piece_at[trie_nodes]
                matched = np.flatnonzero(piece_ids >= 0)
                self._arcs.append(
                    (
                        self._first[word_indices[matched]] + start,
                        end - start,
                        piece_ids[matched],
                    )
                )
                active = np.flatnonzero(
                    (trie_nodes > 0) & (lengths[word_indices] > end)
                )
                word_indices = word_indices[active]
                trie_nodes = trie_nodes[active]

    def log_likelihoods(self, probabilities: np.ndarray) -> np.ndarray:
        return np.log(self._forward(probabilities)[self._last])

    def expected_counts(
        self, probabilities: np.ndarray, frequencies: np.ndarray
    ) -> np.ndarray:
        forward = self._forward(probabilities)
        backward = np.zeros(self._points)
        backward[self._last] = frequencies / forward[self._last]
        counts = np.zeros(len(probabilities))
        for origins, length, piece_ids in reversed(self._arcs):
            suffix_scores = probabilities[piece_ids] * backward[origins + length]
            backward[origins] += suffix_scores
            np.add.at(counts, piece_ids, forward[origins] * suffix_scores)
        return counts

    def _forward(self, probabilities: np.ndarray) -> np.ndarray:
        forward = np.zeros(self._points)
        forward[self._first] = 1
        for origins, length, piece_ids in self._arcs:
            forward[length:][origins] += forward[origins] * probabilities.take(
                piece_ids
            )
        return forward


class _LongWordLattice:
    """Lattice for words longer than `SHORT_WORD` bytes, such as sentences in unspaced scripts.

    Their probabilities would underflow, so they are computed in log space, which is slower. Arcs
    are grouped by start offset; no two arcs in a group end at the same node.
    """

    def __init__(self, vocabulary: Vocabulary, words: pa.Array):
        content, bounds = unpack(words)
        lengths = np.diff(bounds)
        self._first = bounds[:-1] + np.arange(len(words))
        self._last = self._first + lengths
        self._points = len(content) + len(words)
        offsets = concat_ranges(np.zeros_like(lengths), lengths).astype(np.int32)
        remaining_bytes = np.repeat(lengths.astype(np.int32), lengths) - offsets

        starts = np.arange(len(content), dtype=np.int32)
        arcs_by_length = []
        trie_nodes = np.zeros(len(content), np.int64)
        while len(starts):
            trie_nodes = vocabulary.step(
                trie_nodes, content[starts + len(arcs_by_length)]
            )
            length = len(arcs_by_length) + 1
            piece_ids = vocabulary.piece_at[trie_nodes]
            arcs_by_length.append(
                np.stack([starts, np.full_like(starts, length), piece_ids])[
                    :, piece_ids >= 0
                ]
            )
            is_active = (trie_nodes > 0) & (remaining_bytes[starts] > length)
            starts = starts[is_active]
            trie_nodes = trie_nodes[is_active]
        arcs = np.concatenate(arcs_by_length, axis=1)
        starts, length, self._pieces = arcs.take(
            np.argsort(offsets[arcs[0]], kind="stable"), axis=1
        )
        self._origins = concat_ranges(self._first, lengths)[starts]
        self._targets = self._origins + length
        self._bundles = find_run_offsets(offsets[starts])

    def log_likelihoods(self, probabilities: np.ndarray) -> np.ndarray:
        return self._forward(np.log(probabilities)[self._pieces])[self._last]

    def expected_counts(
        self, probabilities: np.ndarray, frequencies: np.ndarray
    ) -> np.ndarray:
        log_probs = np.log(probabilities)[self._pieces]
        forward = self._forward(log_probs)
        backward = np.full(self._points, -np.inf)
        backward[self._last] = np.log(frequencies) - forward[self._last]
        for end, start in pairwise(self._bundles[::-1]):
            suffix_scores = log_probs[start:end] + backward[self._targets[start:end]]
            np.logaddexp.at(backward, self._origins[start:end], suffix_scores)
        arc_counts = np.exp(
            forward[self._origins] + log_probs + backward[self._targets]
        )
        return np.bincount(self._pieces, arc_counts, len(probabilities))

    def _forward(self, log_probs: np.ndarray) -> np.ndarray:
        forward = np.full(self._points, -np.inf)
        forward[self._first] = 0
        for start, end in pairwise(self._bundles):
            targets = self._targets[start:end]
            prefix_scores = forward[self._origins[start:end]]
            forward[targets] = np.logaddexp(
                forward[targets], prefix_scores + log_probs[start:end]
            )
        return forward
