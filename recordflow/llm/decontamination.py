"""Detect and remove passages from test items in training documents.

The items' normalised words are indexed in a generalised suffix automaton. Each document's words are
streamed through it to track the longest item passage that ends at each word. A match counts once it
reaches the window length or covers an entire shorter item. The corpus is scanned in place and never
shuffled.

If the items need several automata, they are first added to a single Bloom filter of bounded size.
Only the candidate documents it flags are materialised and scanned by the automata, so the corpus is
read at most twice.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from recordflow.llm.arrays import spans_to_mask, find_run_offsets, find_true_runs
from recordflow.llm.suffix_automaton import SuffixAutomaton
from recordflow.llm.texts import (
    Words,
    replace_spans,
    broadcast_with_code,
    make_text_udf,
    unique_column_name,
    sanitise_text,
)
from recordflow.llm.window_filter import WindowBloomFilter
from recordflow.operators.totals import add_prefix_sums
from recordflow.scratch import materialize_to_parquet

WINDOW_WORDS = 10
# In each Python worker, an automaton uses about 70 times its items' size in memory.
BLOCK_BYTES = 2**21

_SPAN_TYPE = pa.struct(
    [(name, pa.int64()) for name in ("first_word", "end_word", "start", "end")]
)
_OVERLAP_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "n_hit": pa.int64(),
        "longest_match": pa.int64(),
        "spans": pa.list_(_SPAN_TYPE),
        "item_ids": pa.list_(pa.string()),
        "remainder": pa.string(),
    }
)
_NO_HITS = {"n_hit": 0, "longest_match": 0, "spans": [], "item_ids": []}


def find_overlap(
    docs: DataFrame,
    items: DataFrame,
    window: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
    output: str = "overlap",
) -> DataFrame:
    """Add a struct column `output` describing each `text`'s overlap with `items` (item_id, text).

    A word is a hit if it is part of a match of `window` consecutive words of an item, or of an
    entire shorter item. The struct contains `n_words`, `n_hit`, the `longest_match` in words, the
    maximal `spans` of hits (as word and code point offsets, end-exclusive), the sorted distinct
    `item_ids` as strings, and the `remainder`: the text with each span replaced by a newline, or
    null if there are no hits.

    Items are broadcast in blocks of at most `block_bytes` plus one item. Each additional block
    costs one pass over the candidate documents. The result does not depend on the block size.

    Rows are processed independently, so duplicate rows get identical results. Null texts have no
    words, items without words match nothing, and items with a null id match but are not listed. An
    existing column named `output` is replaced; all other columns pass through.
    """
    if window < 1:
        raise ValueError("The window must hold at least one word.")
    spark = docs.sparkSession
    blocks = _ItemBlocks(items, block_bytes)
    overlap = F.lit(None).cast(from_arrow_type(_OVERLAP_TYPE))
    if len(blocks) == 1:
        (block,) = blocks
        return docs.withColumn(
            output,
            _scan(broadcast_with_code(spark, _ItemIndex(block, window)), overlap),
        )

    prefiltered = docs.withColumn(
        output,
        _bloom_prefilter(broadcast_with_code(spark, blocks.window_filter(window))),
    )
    candidates = prefiltered.where(F.col(output).isNull())
    for block in blocks:
        index = broadcast_with_code(spark, _ItemIndex(block, window))
        candidates = materialize_to_parquet(
            candidates.withColumn(output, _scan(index, overlap))
        )
        overlap = F.col(output)
        index.destroy()
    return prefiltered.where(F.col(output).isNotNull()).union(candidates)


def decontaminate(
    docs: DataFrame,
    items: DataFrame,
    window: int = WINDOW_WORDS,
    max_coverage: float = 0.5,
) -> DataFrame:
    """Remove the spans found by `find_overlap` from each `text`, preserving the input columns.

    A document is dropped if the fraction of its words that are hits exceeds `max_coverage`.
    Documents without hits, including null and empty texts, are unchanged. An `n_chars` column, if
    present, is updated to match the new text.
    """
    overlap_col_name = unique_column_name(docs, "overlap")
    overlap = F.col(overlap_col_name)
    updates = {"text": F.coalesce(overlap.remainder, "text")}
    if "n_chars" in docs.columns:
        length = F.length(overlap.remainder).cast(docs.schema["n_chars"].dataType)
        updates["n_chars"] = F.coalesce(length, "n_chars")
    with_overlap = find_overlap(docs, items, window, output=overlap_col_name)
    filtered_docs = with_overlap.where(overlap.n_hit <= max_coverage * overlap.n_words)
    return filtered_docs.withColumns(updates).drop(overlap_col_name)


class _ItemBlocks:
    """Deduplicated items, collected one block at a time. There is always at least one block."""

    def __init__(self, items: DataFrame, block_bytes: int):
        texts = items.select(
            F.col("item_id").cast("string"), sanitise_text().alias("text")
        )
        item_bytes = F.octet_length(F.concat_ws(" ", "item_id", "text"))
        self._placed = add_prefix_sums(
            texts.distinct(), ["item_id", "text"], {"offset": item_bytes}
        )
        max_offset, self._bytes = self._placed.agg(
            F.max("offset"), F.sum(item_bytes)
        ).first()
        self._starts = range(0, (max_offset or 0) + 1, block_bytes)

    def __len__(self) -> int:
        return len(self._starts)

    def __iter__(self) -> Iterator[pa.Table]:
        with_offsets = (
            materialize_to_parquet(self._placed) if len(self) > 1 else self._placed
        )
        for first_offset in self._starts:
            last_offset = first_offset + self._starts.step - 1
            yield with_offsets.where(
                F.col("offset").between(first_offset, last_offset)
            ).toArrow()

    def window_filter(self, window: int) -> WindowBloomFilter:
        bloom_filter = WindowBloomFilter(window, self._bytes or 0)
        for block in self:
            bloom_filter.add(block["text"].combine_chunks())
        return bloom_filter


def _bloom_prefilter(bloom_filter: Broadcast) -> Column:
    """Return an empty overlap for texts the Bloom filter rules out, and null for candidates."""

    def prefilter(texts: pa.Array) -> list[dict | None]:
        results = zip(*(column.tolist() for column in bloom_filter.value.screen(texts)))
        return [
            None if is_candidate else {"n_words": count, **_NO_HITS}
            for count, is_candidate in results
        ]

    return make_text_udf(prefilter, _OVERLAP_TYPE)(sanitise_text())


def _scan(index: Broadcast, previous_overlap: Column) -> Column:
    overlap_udf = make_text_udf(
        lambda texts, previous: _compute_overlaps(index.value, texts, previous),
        _OVERLAP_TYPE,
    )
    return overlap_udf(sanitise_text(), previous_overlap)


@dataclass
class _DocumentHits:
    """One document's matches: its word spans and the indexed windows they matched."""

    spans: list[tuple[int, int]] = field(default_factory=list)
    windows: set[tuple[int, int]] = field(default_factory=set)
    item_ids: set[str] = field(default_factory=set)
    longest_match: int = 0


class _ItemIndex:
    """A suffix automaton index over one block of items. Windows are keyed by (width, state)."""

    def __init__(self, items: pa.Table, window: int):
        words = Words(items["text"].combine_chunks())
        encoded = words.values.dictionary_encode()
        word_ids = encoded.indices.to_numpy().tolist()
        sequences = [word_ids[start:end] for start, end in pairwise(words.bounds)]
        self.window = window
        self.vocabulary = encoded.dictionary
        self.automaton = SuffixAutomaton(sequences)

        self.items_of: dict[tuple[int, int], set[str]] = defaultdict(set)
        for item_id, sequence in zip(items["item_id"].to_pylist(), sequences):
            width = min(window, len(sequence))
            for state in self.automaton.window_states(sequence, width):
                self.items_of[width, state].add(item_id)
        self.narrowest = min((width for width, _ in self.items_of), default=window)

        links = self.automaton.links
        lengths = self.automaton.lengths
        self.windows_ending: list[tuple] = [()] * len(links)
        for width, state in self.items_of:
            self.windows_ending[state] += ((width, state),)
        for state in sorted(range(1, len(links)), key=lengths.__getitem__):
            self.windows_ending[state] += self.windows_ending[links[state]]

    def search(self, words: Words) -> dict[int, _DocumentHits]:
        """Return hits keyed by document index, omitting documents with no matches."""
        word_ids = pc.index_in(words.values, self.vocabulary).fill_null(-1).to_numpy()
        doc_indices = np.repeat(np.arange(len(words.counts)), words.counts)
        # Out-of-vocabulary words reset the automaton, so short runs between them can't match.
        run_offsets = find_run_offsets(doc_indices, word_ids < 0)
        is_candidate = (word_ids[run_offsets[:-1]] >= 0) & (
            np.diff(run_offsets) >= self.narrowest
        )

        hits_by_doc = defaultdict(_DocumentHits)
        for start, stop in zip(
            run_offsets[:-1][is_candidate].tolist(),
            run_offsets[1:][is_candidate].tolist(),
        ):
            doc_index = int(doc_indices[start])
            matches = self.automaton.stream(word_ids[start:stop].tolist())
            for end, (state, length) in enumerate(
                matches, start - int(words.bounds[doc_index]) + 1
            ):
                for window in self.windows_ending[state]:
                    if window[0] <= length:
                        hits = hits_by_doc[doc_index]
                        hits.spans.append((end - window[0], end))
                        hits.windows.add(window)
                        match_length = length if length >= self.window else window[0]
                        hits.longest_match = max(hits.longest_match, match_length)
        for hits in hits_by_doc.values():
            hits.item_ids.update(*(self.items_of[window] for window in hits.windows))
        return hits_by_doc


def _compute_overlaps(
    index: _ItemIndex, texts: pa.Array, previous_overlaps: pa.Array
) -> list[dict]:
    words = Words(texts)
    hits_by_doc = index.search(words)
    for doc_index, previous in enumerate(previous_overlaps.to_pylist()):
        if previous and previous["spans"]:
            hits = hits_by_doc[doc_index]
            hits.spans += [
                (span["first_word"], span["end_word"]) for span in previous["spans"]
            ]
            hits.item_ids.update(previous["item_ids"])
            hits.longest_match = max(hits.longest_match, previous["longest_match"])

    overlaps = [{"n_words": count, **_NO_HITS} for count in words.counts.tolist()]
    for doc_index, hits in hits_by_doc.items():
        is_hit = spans_to_mask(words.counts[doc_index], *np.array(hits.spans).T)
        word_spans = np.column_stack(find_true_runs(is_hit)).tolist()
        char_spans = words.locate(doc_index, word_spans)
        overlaps[doc_index].update(
            n_hit=int(is_hit.sum()),
            longest_match=hits.longest_match,
            spans=[
                (*word_span, *char_span)
                for word_span, char_span in zip(word_spans, char_spans)
            ],
            item_ids=sorted(hits.item_ids - {None}),
            remainder=replace_spans(
                texts[doc_index].as_py(),
                ((*char_span, "\n") for char_span in char_spans),
            ),
        )
    return overlaps
