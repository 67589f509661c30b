"""Per-shard suffix array and LCP array construction, and merging of sorted runs."""

import numpy as np

# Kasai's algorithm is sequential, so the text is split into lanes of this length that are
# processed in lockstep.
LANE_SIZE = 64
# With many shards, runs are tiny. Runs with up to this many keys in total are sorted into a single
# run before merging.
POOLED_KEYS = 512


def sliding_window_view(text: np.ndarray, dtype) -> np.ndarray:
    """Return an overlapping view of the bytes with one `dtype` value starting at each offset."""
    count = max(len(text) - np.dtype(dtype).itemsize + 1, 0)
    return np.ndarray(count, dtype, np.ascontiguousarray(text), strides=1)


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of a byte array by prefix doubling (Larsson and Sadakane 2007).

    Suffixes are first sorted by as many symbols as fit into a machine word. Each later pass sorts
    only the groups that are still tied, by the rank of the suffix that follows the compared
    prefix, which doubles the prefix length.
    """
    size = len(text)
    keys, prefix_len = _pack_leading_symbols(text)
    suffix_array = np.arange(size, dtype=np.int32)
    rank = np.zeros(size + 1, np.int32)
    positions = suffixes = suffix_array.copy()
    while len(positions):
        sort_idx = np.argsort(keys)
        keys = keys.take(sort_idx)
        suffixes = suffixes.take(sort_idx)
        is_group_start = np.ones(len(keys) + 1, bool)
        is_group_start[1:-1] = keys[1:] != keys[:-1]
        suffix_array[positions] = suffixes
        rank[suffixes] = np.maximum.accumulate(positions * is_group_start[:-1]) + 1

        tied_idx = np.flatnonzero(~(is_group_start[:-1] & is_group_start[1:]))
        positions = positions.take(tied_idx)
        suffixes = suffixes.take(tied_idx)
        keys = rank.take(suffixes).astype(np.int64) << 32 | rank[prefix_len:].take(
            suffixes
        )
        prefix_len *= 2
    return suffix_array


def _pack_leading_symbols(text: np.ndarray) -> tuple[np.ndarray, int]:
    """Pack each suffix's leading symbols into an integer; return the keys and the prefix length."""
    codes = np.cumsum(np.bincount(text, minlength=256) > 0)
    symbol_bits = max(int(codes[-1]).bit_length(), 4)
    symbols = codes.astype(np.int16).take(text)
    prefix_len = 63 // symbol_bits
    keys = np.zeros(len(text), np.int64)
    for offset in range(prefix_len):
        keys <<= symbol_bits
        keys[: max(len(text) - offset, 0)] |= symbols[offset:]
    return keys, prefix_len


def compute_lcp_array(
    text: np.ndarray, suffix_array: np.ndarray, max_lcp: int
) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each sorted suffix and its predecessor.

    Lengths are in bytes, capped at `max_lcp`. In text order, the LCP drops by at most one from one
    suffix to the next, so comparison resumes from there (Kasai et al. 2001), eight bytes at a time.
    """
    size = len(text)
    words = sliding_window_view(np.append(text, np.zeros(8, np.uint8)), "<u8")
    predecessors = np.full(size, size, np.int32)
    predecessors[suffix_array[1:]] = suffix_array[:-1]
    lcp = np.zeros(size, np.int32)
    lower_bound = np.zeros(size // LANE_SIZE + 1, np.int64)
    for step in range(min(LANE_SIZE, size)):
        pos = np.arange(step, size, LANE_SIZE)
        prev_pos = predecessors[step::LANE_SIZE].astype(np.int64)
        max_length = np.minimum(size - np.maximum(pos, prev_pos), max_lcp)
        length = np.minimum(lower_bound[: len(pos)], max_length)
        active = np.flatnonzero(length < max_length)
        while len(active):
            diff_bits = (
                words[pos[active] + length[active]]
                ^ words[prev_pos[active] + length[active]]
            )
            matched_bytes = (
                np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) >> 3
            )
            length[active] += matched_bytes
            active = active[
                (matched_bytes == 8) & (length[active] < max_length[active])
            ]
        lcp[step::LANE_SIZE] = length = np.minimum(length, max_length)
        lower_bound = np.maximum(length - 1, 0)
    return lcp.take(suffix_array)


def merge_sorted_runs(
    keys: np.ndarray, run_offsets: np.ndarray, owners: np.ndarray
) -> np.ndarray:
    """Merge sorted runs of distinct keys pairwise by binary search; return a mask of duplicates.

    When a key appears in several runs, every occurrence with the lowest value in `owners` is kept
    and the rest are flagged.
    """
    parent = np.arange(len(keys), dtype=np.int32)

    def sort_and_deduplicate(indices: np.ndarray) -> np.ndarray:
        indices = indices[np.argsort(owners[indices])]
        indices = indices[np.argsort(keys[indices], kind="stable")]
        duplicates = np.flatnonzero(keys[indices[1:]] == keys[indices[:-1]]) + 1
        parent[indices[duplicates]] = indices[duplicates - 1]
        return np.delete(indices, duplicates)

    def merge_range(start: int, end: int) -> np.ndarray:
        if end - start <= 1 or run_offsets[end] - run_offsets[start] <= POOLED_KEYS:
            indices = np.arange(run_offsets[start], run_offsets[end], dtype=np.int32)
            return indices if end - start == 1 else sort_and_deduplicate(indices)
        left = merge_range(start, (start + end) // 2)
        right = merge_range((start + end) // 2, end)
        left_keys = keys.take(left)
        right_keys = keys.take(right)
        positions = np.searchsorted(left_keys, right_keys)
        is_match = left_keys.take(positions, mode="clip") == right_keys
        left_matches = left[positions[is_match]]
        right_matches = right[is_match]
        keep_right = owners[right_matches] < owners[left_matches]
        canonical = np.where(keep_right, right_matches, left_matches)
        parent[left_matches] = parent[right_matches] = left[positions[is_match]] = (
            canonical
        )
        return np.insert(left, positions[~is_match], right[~is_match])

    merge_range(0, len(run_offsets) - 1)
    while not np.array_equal(grandparent := parent.take(parent), parent):
        parent = grandparent
    return owners > owners.take(parent)
