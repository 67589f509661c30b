"""Banded alignment for finding texts within a maximum edit distance of each other.

Texts are arrays of word hashes. Columns of the edit distance matrix are encoded as bit vectors in
Python integers, so each step computes a whole column of the band (Myers 1999, Hyyrö 2003).
"""

from collections.abc import Iterator, Sequence

import numpy as np

from recordflow.llm.arrays import lengths_to_offsets
from recordflow.llm.order_minhash import hash_labelled_shingles

ROUNDING_TOLERANCE = 1e-9

_FIRST_BAND, _COLUMNS_AT_ONCE = 128, 256
_BITS_PER_WORD = 8


def max_edit_distance(length, threshold: float):
    """Return the maximum edit distance between similar texts when the longer has `length` words."""
    return np.floor((1 - threshold) * length + ROUNDING_TOLERANCE).astype(np.int64)


def are_similar(left: np.ndarray, right: np.ndarray, threshold: float) -> bool:
    max_distance = int(max_edit_distance(max(len(left), len(right)), threshold))
    return banded_edit_distance(left, right, max_distance) is not None


def banded_edit_distance(
    left: np.ndarray, right: np.ndarray, max_distance: int
) -> int | None:
    """Return the edit distance between two sequences, or None if it exceeds `max_distance`.

    The diagonal band starts narrow and is widened until it covers the distance (Ukkonen 1985),
    so the running time is O(length * distance).
    """
    length_diff = abs(len(left) - len(right))
    if length_diff > max_distance:
        return None
    for _ in ("from the start", "from the end"):
        mismatches = np.append(left[: len(right)] != right[: len(left)], True)
        left = left[mismatches.argmax() :][::-1]
        right = right[mismatches.argmax() :][::-1]
    rows = left.tolist()
    columns = right.tolist()
    band = min(max(length_diff, _FIRST_BAND), max_distance)
    while (distance := _distance_in_band(rows, columns, band)) > band:
        if band == max_distance:
            return None
        band = min(8 * band, distance, max_distance)
    return distance


def _distance_in_band(left: list[int], right: list[int], band: int) -> int:
    """Return the minimum alignment cost within the band, which is exact if it is at most `band`.

    The current column is tracked from `start_row` to `end_row`. `top_score` is its first value,
    and the bit vectors `v_pos` and `v_neg` mark the rows with a vertical delta of +1 and -1.
    """
    top_score = start_row = end_row = v_pos = v_neg = 0
    block_size = max(band, _COLUMNS_AT_ONCE)
    for column in range(0, len(right), block_size):
        words = right[column : column + block_size]
        shift = max(column - band, 0) - start_row
        shift_mask = (1 << shift) - 1
        top_score += (
            (v_pos & shift_mask).bit_count()
            - (v_neg & shift_mask).bit_count()
            + len(words)
        )
        start_row += shift
        overlap = end_row - start_row
        end_row = min(column + len(words) + band, len(left))
        row_mask = (1 << end_row - start_row) - 1
        match_masks = {}
        v_pos = (v_pos >> shift | -1 << overlap) & row_mask
        v_neg = v_neg >> shift
        for row, word in enumerate(left[start_row:end_row]):
            match_masks[word] = match_masks.get(word, 0) | 1 << row
        for word in words:
            match_or_neg = match_masks.get(word, 0) | v_neg
            diag_zero = ((match_or_neg & v_pos) + v_pos ^ v_pos) | match_or_neg
            h_pos = (v_neg | row_mask & ~(diag_zero | v_pos)) << 1 | 1
            h_neg = (v_pos & diag_zero) << 1
            v_pos = (h_neg | ~(diag_zero | h_pos)) & row_mask
            v_neg = h_pos & diag_zero & row_mask
    return top_score + v_pos.bit_count() - v_neg.bit_count() + len(left) - end_row


def find_spanning_edges(
    texts: Sequence[np.ndarray],
    group_ids: np.ndarray,
    is_query: np.ndarray,
    is_target: np.ndarray,
    threshold: float,
) -> Iterator[tuple[int, int]]:
    """Yield enough group id pairs to connect each query text to every similar target text.

    A text is aligned only with candidates from other groups that pass the length and bag-of-words
    filters, in ascending order of their edit distance lower bound. Groups are merged as they are
    linked, so a cluster of n texts yields n - 1 edges rather than all pairs.
    """
    lengths = np.array([len(text) for text in texts])
    group_ids = group_ids.copy()
    is_target = is_target.copy()
    was_target = is_target.copy()
    length_buckets = np.frexp(lengths)[1]
    for bucket in np.unique(length_buckets[is_query]).tolist():
        neighbours = np.flatnonzero(abs(length_buckets - bucket) <= 1)
        bitmaps = _build_word_bitmaps(
            [texts[i] for i in neighbours], max(_BITS_PER_WORD << bucket, 64)
        )
        for local_idx in np.flatnonzero(
            is_query[neighbours] & (length_buckets[neighbours] == bucket)
        ):
            query_idx = neighbours[local_idx]
            length_diffs = lengths[neighbours] - lengths[neighbours[local_idx]]
            max_distances = max_edit_distance(
                lengths[query_idx] + length_diffs.clip(0), threshold
            )
            # If both texts are queries as well as targets, compare them in one direction only.
            is_eligible = (is_target if is_target[query_idx] else was_target)[
                neighbours
            ]
            is_eligible &= group_ids[neighbours] != group_ids[query_idx]
            candidates = np.flatnonzero(
                is_eligible & (abs(length_diffs) <= max_distances)
            )
            lower_bounds = _edit_distance_lower_bound(
                bitmaps[local_idx], bitmaps[candidates], length_diffs[candidates]
            )
            within_limit = np.flatnonzero(lower_bounds <= max_distances[candidates])
            for target_idx in neighbours[
                candidates[within_limit[np.argsort(lower_bounds[within_limit])]]
            ].tolist():
                in_different_groups = group_ids[target_idx] != group_ids[query_idx]
                if in_different_groups and are_similar(
                    texts[query_idx], texts[target_idx], threshold
                ):
                    yield int(group_ids[query_idx]), int(group_ids[target_idx])
                    group_ids[group_ids == group_ids[query_idx]] = group_ids[target_idx]
            is_target[query_idx] = False


def _build_word_bitmaps(texts: list[np.ndarray], num_bits: int) -> np.ndarray:
    """Build a `num_bits`-wide bitmap per text, setting a bit for each occurrence-labelled word."""
    lengths = [len(text) for text in texts]
    bit_indices = hash_labelled_shingles(
        np.concatenate(texts), lengths_to_offsets(lengths), 1
    )[0] % np.uint64(num_bits)
    bitmaps = np.zeros(len(texts) * num_bits // 64, np.uint64)
    block_indices = np.repeat(np.arange(len(texts)) * (num_bits // 64), lengths) + (
        bit_indices >> 6
    ).view(np.int64)
    np.bitwise_or.at(
        bitmaps, block_indices, np.uint64(1) << (bit_indices & np.uint64(63))
    )
    return bitmaps.reshape(len(texts), -1)


def _edit_distance_lower_bound(
    bitmap: np.ndarray, other_bitmaps: np.ndarray, length_diffs: np.ndarray
) -> np.ndarray:
    """Return lower bounds on edit distance: each missing word and each extra word costs an edit."""
    num_missing = np.bitwise_count(bitmap & ~other_bitmaps).sum(axis=1, dtype=np.int64)
    num_extra = np.bitwise_count(~bitmap & other_bitmaps).sum(axis=1, dtype=np.int64)
    return np.maximum(
        num_missing + length_diffs.clip(0), num_extra - length_diffs.clip(None, 0)
    )
