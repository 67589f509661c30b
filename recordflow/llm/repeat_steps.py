"""Per-shard and per-bucket stages of duplicate window detection, orchestrated by `repeats`."""

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from recordflow.llm import anchors
from recordflow.llm.arrays import (
    lengths_to_offsets,
    spans_to_mask,
    pack_binary,
    concat_ranges,
    find_run_offsets,
    find_true_runs,
    unpack,
)
from recordflow.llm.suffix_arrays import (
    compute_lcp_array,
    merge_sorted_runs,
    build_suffix_array,
    sliding_window_view,
)

MAX_DOC_ID = np.iinfo(np.int64).max
_UINT16_DTYPE = np.dtype("<u2")
_SPAN_DTYPE = np.dtype([("start", "<i4"), ("end", "<i4")])
_DUPLICATE_RUN_DTYPE = np.dtype(
    [("start", "<i4"), ("first", "<i4"), ("windows", "<i4")]
)
_SEGMENT_DTYPE = np.dtype([("owner", "<i8"), ("start", "<i4"), ("windows", "<i4")])


def _message_schema(*payload_cols: str) -> pa.Schema:
    """Build a schema for shard/bucket messages. Each payload column holds one packed array."""
    return pa.schema(
        {
            "shard": pa.int64(),
            "bucket": pa.int64(),
            **dict.fromkeys(payload_cols, "binary"),
        }
    )


REPORT_SCHEMA = _message_schema("prints", "counts")
RESPONSE_SCHEMA = _message_schema("shared", "crowded")
RUN_SCHEMA = _message_schema("stretches", "content", "order", "repeats", "twins")
MATCH_SCHEMA = _message_schema("repeats", "twins")
RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_bytes": pa.int64(),
        "spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        "kept": pa.binary(),
    }
)


class Shard:
    """The texts of one shard, concatenated in `doc_id` order."""

    def __init__(self, rows: pa.Table, messages: pa.Table, window: int):
        self.rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.number = rows["shard"][0].as_py()
        self.window = window
        self.ids = self.rows["doc_id"].fill_null(MAX_DOC_ID).to_numpy()
        self.text, self.bounds = unpack(self.rows["text"])

        duplicates = messages.select(["copy", "digest"]).drop_null()
        duplicate_keys = set(zip(*duplicates.to_pydict().values()))
        self.is_copy = np.isin(self.ids, duplicates["copy"].to_numpy())
        for row_idx in np.flatnonzero(self.is_copy):
            digest = hashlib.sha256(
                self.text[self.bounds[row_idx] : self.bounds[row_idx + 1]]
            ).digest()
            self.is_copy[row_idx] = (self.ids[row_idx], digest) in duplicate_keys

    def windows_in(self, row_mask: np.ndarray) -> np.ndarray:
        """Return a mask of the window start offsets within the rows selected by `row_mask`."""
        row_mask = row_mask & (np.diff(self.bounds) >= self.window)
        ends = self.bounds[1:][row_mask] - self.window + 1
        return spans_to_mask(len(self.text), self.bounds[:-1][row_mask], ends)

    def owners(self, offsets: np.ndarray) -> np.ndarray:
        return self.ids[np.searchsorted(self.bounds, offsets, "right") - 1]

    def anchored_runs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, length and fingerprint of each run of windows sharing an anchor."""
        anchor_starts = anchors.find_anchor_starts(self.text, self.window)
        is_searched = self.windows_in(~self.is_copy)
        bounds = find_run_offsets(anchor_starts, is_searched)
        run_mask = is_searched[bounds[:-1]]
        run_starts = bounds[:-1][run_mask]
        run_lengths = np.diff(bounds)[run_mask]
        anchor_length = anchors.anchor_length(self.window)
        return (
            run_starts,
            run_lengths,
            anchors.compute_fingerprints(
                self.text, anchor_starts[run_starts], anchor_length
            ),
        )


@dataclass(frozen=True)
class RepeatSearch:
    """Search stages, each handling one shard's or bucket's messages. Bucket count equals `shards`."""

    window: int
    shards: int
    crowd: int

    def report_anchors(self, shard: Shard, _messages: pa.Table) -> pa.Table:
        """Count each anchor's occurrences in a shard and emit the counts to the buckets."""
        keys, counts = np.unique(
            self._keys(shard.anchored_runs()[2]), return_counts=True
        )
        bounds = find_run_offsets(keys >> 32)
        fingerprints, counts = (
            pack_binary(values.astype(np.uint32), bounds) for values in (keys, counts)
        )
        return _table(
            REPORT_SCHEMA,
            shard.number,
            keys[bounds[:-1]] >> 32,
            prints=fingerprints,
            counts=counts,
        )

    def count_anchors(self, reports: pa.Table) -> pa.Table:
        """Sum a bucket's anchor counts and return each shard's repeated and hot (skewed) anchors."""
        fingerprints, bounds = unpack(reports["prints"], np.uint32)
        anchor_idx = np.unique(fingerprints, return_inverse=True)[1]
        totals = np.bincount(anchor_idx, unpack(reports["counts"], np.uint32)[0])[
            anchor_idx
        ]
        repeated_anchors, hot_anchors = (
            pack_binary(fingerprints[indices], np.searchsorted(indices, bounds))
            for indices in (
                np.flatnonzero(totals > 1),
                np.flatnonzero(totals > self.crowd),
            )
        )
        responses = _table(
            RESPONSE_SCHEMA,
            reports["shard"],
            reports["bucket"],
            shared=repeated_anchors,
            crowded=hot_anchors,
        )
        return responses.filter(pc.field("shared") != b"")

    def sort_windows(self, shard: Shard, responses: pa.Table) -> pa.Table:
        """Deduplicate windows within a shard and emit each first occurrence to its bucket."""
        bucket_by_offset = self._route_windows(shard, responses)
        windows, bounds = _sort_windows(shard.text, bucket_by_offset >= 0, self.window)
        # Texts are sorted by id, so the lowest offset among equal windows has the smallest id.
        distinct_windows = np.minimum.reduceat(windows, bounds[:-1])
        first_offsets = np.repeat(distinct_windows, np.diff(bounds))
        duplicates = windows[windows != first_offsets]
        first_offsets = first_offsets[windows != first_offsets]
        is_later_doc = shard.owners(duplicates) > shard.owners(first_offsets)

        # A duplicate in the same document as its first occurrence is removed only if that one is.
        same_doc_runs = _find_duplicate_runs(
            duplicates[~is_later_doc], first_offsets[~is_later_doc]
        )
        cross_doc_offsets = np.sort(duplicates[is_later_doc])
        local_payload = {
            "repeats": _pack_spans_by_row(
                cross_doc_offsets, np.zeros_like(cross_doc_offsets), 1
            ),
            "twins": [same_doc_runs.tobytes()],
        }
        # Shard-local matches are routed through a bucket and back to the same shard.
        local_matches = _table(
            RUN_SCHEMA, shard.number, [shard.number], **local_payload
        )
        return pa.concat_tables(
            [local_matches, self._runs(shard, distinct_windows, bucket_by_offset)]
        )

    def merge_windows(self, runs: pa.Table) -> pa.Table:
        """Merge a bucket's sorted runs and return each shard's windows seen in an earlier document."""
        local_matches = runs.filter(pc.field("stretches").is_null()).select(
            MATCH_SCHEMA.names
        )
        runs = runs.filter(pc.field("stretches").is_valid())
        segments, segment_bounds = unpack(runs["stretches"], _SEGMENT_DTYPE)
        window_counts = segments["windows"]
        bounds = lengths_to_offsets(window_counts)[segment_bounds]
        row_indices = np.repeat(np.arange(len(runs), dtype=np.int32), np.diff(bounds))
        sort_order = bounds[row_indices] + unpack(runs["order"], _UINT16_DTYPE)[0]
        content_offsets = concat_ranges(
            lengths_to_offsets(window_counts + self.window - 1)[:-1], window_counts
        )[sort_order]
        keys = sliding_window_view(unpack(runs["content"])[0], f"S{self.window}")[
            content_offsets
        ]
        doc_ids = np.repeat(segments["owner"], window_counts)[sort_order]
        duplicate_indices = np.sort(
            sort_order[merge_sorted_runs(keys, bounds, doc_ids)]
        )

        offsets = concat_ranges(segments["start"], window_counts)[duplicate_indices]
        repeats = _pack_spans_by_row(offsets, row_indices[duplicate_indices], len(runs))
        merged = _table(MATCH_SCHEMA, runs["shard"], runs["bucket"], repeats=repeats)
        return pa.concat_tables(
            [
                local_matches.cast(MATCH_SCHEMA),
                merged.filter(pc.field("repeats") != b""),
            ]
        )

    def cut(self, shard: Shard, matches: pa.Table) -> pa.Table:
        """Remove the bytes covered by a shard's duplicate windows. Extra columns pass through."""
        n_bytes = len(shard.text)
        repeats = unpack(matches["repeats"], _SPAN_DTYPE)[0]
        same_doc_runs = unpack(matches["twins"], _DUPLICATE_RUN_DTYPE)[0]
        is_repeat = spans_to_mask(n_bytes, repeats["start"], repeats["end"])
        is_repeat |= shard.windows_in(shard.is_copy)
        duplicate_offsets, first_offsets = (
            concat_ranges(same_doc_runs[field], same_doc_runs["windows"])
            for field in ("start", "first")
        )
        is_repeat[duplicate_offsets] = is_repeat[first_offsets]
        starts, ends = find_true_runs(is_repeat)
        is_removed = spans_to_mask(n_bytes, starts, ends + self.window - 1)

        split_points = np.union1d(
            np.concatenate(find_true_runs(is_removed)), shard.bounds
        )
        is_span = is_removed[split_points[:-1]]
        starts = split_points[:-1][is_span]
        ends = split_points[1:][is_span]
        span_bounds = np.searchsorted(starts, shard.bounds)
        doc_starts = np.repeat(shard.bounds[:-1], np.diff(span_bounds))
        spans = pa.StructArray.from_arrays(
            [starts - doc_starts, ends - doc_starts], ["start", "end"]
        )
        deduplicated = pack_binary(
            shard.text[~is_removed],
            shard.bounds - lengths_to_offsets(ends - starts)[span_bounds],
        )
        spans_by_doc = pa.ListArray.from_arrays(span_bounds.astype(np.int32), spans)
        passthrough = shard.rows.drop_columns(["shard", "doc_id", "text"])
        columns = [
            shard.rows["doc_id"],
            np.diff(shard.bounds),
            spans_by_doc,
            deduplicated,
            *passthrough.columns,
        ]
        return pa.table(
            columns, schema=pa.schema([*RESULT_SCHEMA, *passthrough.schema])
        )

    def _keys(self, fingerprints: np.ndarray) -> np.ndarray:
        """Replace each fingerprint's upper 32 bits with its bucket id, so payloads can omit them."""
        buckets = (fingerprints >> 32) * np.uint64(self.shards) >> 32
        return (buckets << 32 | fingerprints & np.uint64(0xFFFFFFFF)).view(np.int64)

    def _route_windows(self, shard: Shard, responses: pa.Table) -> np.ndarray:
        """Return the bucket of the window at each offset, or -1 if there is no duplicate candidate."""
        run_starts, run_lengths, fingerprints = shard.anchored_runs()
        keys = self._keys(fingerprints)

        def match_keys(column: str) -> np.ndarray:
            low_bits, bounds = unpack(responses[column], np.uint32)
            buckets = np.repeat(
                responses["bucket"].fill_null(0).to_numpy(), np.diff(bounds)
            )
            return pc.is_in(keys, pa.array(buckets << 32 | low_bits)).to_numpy(
                zero_copy_only=False
            )

        bucket_by_offset = np.full(
            len(shard.text), -1, np.min_scalar_type(-self.shards)
        )
        is_repeated = match_keys("shared")
        is_hot = match_keys("crowded")
        candidate_offsets = concat_ranges(
            run_starts[is_repeated], run_lengths[is_repeated]
        )
        bucket_by_offset[candidate_offsets] = np.repeat(
            keys[is_repeated] >> 32, run_lengths[is_repeated]
        )
        hot_offsets = concat_ranges(run_starts[is_hot], run_lengths[is_hot])
        bucket_by_offset[hot_offsets] = (
            self._keys(
                anchors.compute_fingerprints(shard.text, hot_offsets, self.window)
            )
            >> 32
        )
        return bucket_by_offset

    def _runs(
        self, shard: Shard, windows: np.ndarray, bucket_by_offset: np.ndarray
    ) -> pa.Table:
        """Encode sorted `windows` as per-bucket runs: text segments plus the windows' sort order."""
        offsets = np.sort(windows)
        offsets = offsets[np.argsort(bucket_by_offset[offsets], kind="stable")]
        buckets = bucket_by_offset[offsets]
        positions = np.arange(len(offsets))
        bounds = find_run_offsets(
            buckets, positions // (np.iinfo(_UINT16_DTYPE).max + 1)
        )
        run_sizes = np.diff(bounds)
        run_ids = np.repeat(
            np.arange(len(run_sizes), dtype=np.min_scalar_type(len(run_sizes))),
            run_sizes,
        )
        position_by_offset = np.zeros(len(shard.text), np.int32)
        position_by_offset[offsets] = positions
        sort_order = position_by_offset[windows]
        sort_order = sort_order[np.argsort(run_ids[sort_order], kind="stable")]

        split_points = find_run_offsets(run_ids, offsets - positions)
        starts = offsets[split_points[:-1]]
        window_counts = np.diff(split_points)
        segments = np.rec.fromarrays(
            [shard.owners(starts), starts, window_counts], _SEGMENT_DTYPE
        )
        lengths = window_counts + self.window - 1
        segment_bounds = np.searchsorted(split_points, bounds)
        return _table(
            RUN_SCHEMA,
            shard.number,
            buckets[bounds[:-1]],
            stretches=pack_binary(segments, segment_bounds),
            content=pack_binary(
                shard.text[concat_ranges(starts, lengths)],
                lengths_to_offsets(lengths)[segment_bounds],
            ),
            order=pack_binary(
                (sort_order - bounds[run_ids]).astype(_UINT16_DTYPE), bounds
            ),
        )


def _sort_windows(
    text: np.ndarray, is_candidate: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return candidate window offsets sorted by content, and the bounds of each equal group."""
    starts, ends = find_true_runs(is_candidate)
    offsets = np.flatnonzero(
        spans_to_mask(len(text), starts, ends + window - 1)
    ).astype(np.int32)
    passages = text[offsets]
    suffix_array = build_suffix_array(passages)
    group_ids = np.cumsum(
        compute_lcp_array(passages, suffix_array, window) < window, dtype=np.int32
    )
    candidate_ranks = np.flatnonzero(is_candidate[offsets][suffix_array])
    return offsets[suffix_array[candidate_ranks]], find_run_offsets(
        group_ids[candidate_ranks]
    )


def _pack_spans_by_row(
    offsets: np.ndarray, row_indices: np.ndarray, n_rows: int
) -> pa.Array:
    """Merge each row's consecutive offsets into packed spans. Offsets must ascend within a row."""
    bounds = find_run_offsets(row_indices, offsets - np.arange(len(offsets)))
    spans = np.rec.fromarrays(
        [offsets[bounds[:-1]], offsets[bounds[1:] - 1] + 1], _SPAN_DTYPE
    )
    return pack_binary(
        spans, np.searchsorted(row_indices[bounds[:-1]], np.arange(n_rows + 1))
    )


def _find_duplicate_runs(windows: np.ndarray, first_offsets: np.ndarray) -> np.ndarray:
    """Run-length encode (window, first occurrence) pairs where both offsets are consecutive."""
    sort_order = np.argsort(windows)
    windows = windows[sort_order]
    first_offsets = first_offsets[sort_order]
    bounds = find_run_offsets(
        windows - np.arange(len(windows)), windows - first_offsets
    )
    return np.rec.fromarrays(
        [windows[bounds[:-1]], first_offsets[bounds[:-1]], np.diff(bounds)],
        _DUPLICATE_RUN_DTYPE,
    )


def _table(schema: pa.Schema, shard, bucket, **payload) -> pa.Table:
    """Build a message table. `shard` is a single id or a column; missing payloads are null."""
    shard = pa.repeat(shard, len(bucket)) if isinstance(shard, int) else shard
    columns = {"shard": shard, "bucket": bucket, **payload}
    return pa.table(
        [columns.get(name, pa.nulls(len(bucket))) for name in schema.names],
        schema=schema,
    )
