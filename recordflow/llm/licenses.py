"""Detect short license notices, using fuzzy matching to tolerate misspellings.

A phrase that allows k edits is split into k + 1 seeds, so any match must contain at least one
seed exactly. A single Aho-Corasick pass finds all seeds, and the `regex` library's fuzzy matching
then verifies only a small window around each hit.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.llm.texts import Words, make_text_udf, unique_column_name, sanitise_text

MAX_ERROR_RATE = 0.1
# Fuzzy matching time grows steeply with the edit distance, so cap it even for long phrases.
MAX_EDITS = 4


@dataclass(frozen=True)
class LicenseNotice:
    """A `phrase` that identifies a license.

    The words in `exact` must match exactly, to distinguish it from similar licenses. `least_edits`
    is a lower bound on the edit budget, for phrases too short for the error rate to allow an edit.
    """

    label: str
    phrase: str
    exact: str = ""
    least_edits: int = 0


# SPDX identifiers by label, as they appear after "SPDX-License-Identifier:" in a file header.
SPDX_IDENTIFIERS = {
    "agpl-3": "AGPL-3",
    "apache-2": "Apache-2",
    "bsd": "BSD",
    "cc0": "CC0",
    "epl": "EPL",
    "gpl-2": "GPL-2",
    "gpl-3": "GPL-3",
    "isc": "ISC",
    "lgpl": "LGPL",
    "mit": "MIT",
    "mpl-2": "MPL-2",
    "unlicense": "Unlicense",
}
# Creative Commons license versions, and the phrases that precede the version in a GPL notice.
CREATIVE_COMMONS_VERSIONS = ("1 0", "2 0", "2 5", "3 0", "4 0")
GPL_VERSION_PHRASES = (
    "version",
    "as published by the free software foundation version",
    "as published by the free software foundation either version",
)

LICENSE_NOTICES = (
    LicenseNotice("agpl-3", "gnu affero general public license", "affero"),
    LicenseNotice("all-rights-reserved", "all rights reserved"),
    LicenseNotice("apache-2", "apache license version 2", "2"),
    LicenseNotice("apache-2", "apache license 2 0", "2"),
    LicenseNotice("bsd", "redistribution and use in source and binary forms"),
    LicenseNotice("bsd", "under the bsd license", "bsd"),
    *(LicenseNotice("bsd", f"bsd {count} clause", f"bsd {count}") for count in "23"),
    *(
        LicenseNotice("cc-by", f"cc by {version}", f"cc {version}", 1)
        for version in CREATIVE_COMMONS_VERSIONS
    ),
    *(
        LicenseNotice("cc-by", f"ccby {version}")
        for version in CREATIVE_COMMONS_VERSIONS
    ),
    *(
        LicenseNotice("cc-by", f"creative commons attribution {version}", version)
        for version in CREATIVE_COMMONS_VERSIONS
    ),
    LicenseNotice("cc-by-nc", "cc by nc"),
    LicenseNotice("cc-by-nc", "creative commons attribution noncommercial"),
    LicenseNotice("cc-by-nd", "cc by nd"),
    LicenseNotice("cc-by-nd", "creative commons attribution noderivatives"),
    LicenseNotice("cc-by-sa", "cc by sa"),
    LicenseNotice("cc-by-sa", "creative commons attribution sharealike"),
    LicenseNotice("cc0", "cc0 1 0 universal", "cc0"),
    *(
        LicenseNotice(
            f"gpl-{version}",
            f"gnu general public license {wording} {version}",
            f"gnu {version}",
        )
        for version in "23"
        for wording in GPL_VERSION_PHRASES
    ),
    LicenseNotice("lgpl", "gnu lesser general public license", "lesser"),
    LicenseNotice("mit", "under the mit license", "mit"),
    LicenseNotice("mit", "permission is hereby granted free of charge"),
    LicenseNotice("mpl-2", "mozilla public license version 2", "2"),
    LicenseNotice("mpl-2", "mozilla public license v 2 0", "2"),
    LicenseNotice("public-domain", "released into the public domain"),
    *(
        LicenseNotice(label, f"SPDX-License-Identifier: {identifier}", identifier)
        for label, identifier in SPDX_IDENTIFIERS.items()
    ),
)

_MATCH_TYPE = pa.struct(
    {
        "label": pa.string(),
        "phrase": pa.string(),
        "edits": pa.int32(),
        "similarity": pa.float64(),
        "first_word": pa.int64(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)
_SCAN_RESULT_TYPE = pa.struct({"n_words": pa.int64(), "notices": pa.list_(_MATCH_TYPE)})


def find_license_notices(
    docs: DataFrame,
    notices: Sequence[LicenseNotice] = LICENSE_NOTICES,
    error_rate: float = MAX_ERROR_RATE,
) -> DataFrame:
    """Add each `text`'s word count as `n_words` and its license matches, by position, as `notices`.

    Texts and phrases are normalised to lowercase words separated by single spaces. A match starts
    and ends on word boundaries and allows at most `error_rate` edits per phrase character, capped
    at four in total. Each match has the notice's `label` and `phrase`, the edit distance (`edits`),
    a `similarity` from 0 to 1, the index of its `first_word`, and `start` and exclusive `end`
    offsets in code points of the original text. All exact matches are reported; a fuzzy match is
    reported only if it does not overlap a better match of the same phrase.

    Rows are processed independently, so duplicates get identical results. A null text has zero
    words. Existing `n_words` and `notices` columns are overwritten; all other columns are preserved.
    """
    if not notices or not 0 <= error_rate < 0.5:
        raise ValueError(
            "Give at least one notice, and an error rate from 0 to below 0.5."
        )
    temp_col = unique_column_name(docs, "scan")
    scan_udf = make_text_udf(
        _NoticeScanner(notices, error_rate).scan, _SCAN_RESULT_TYPE
    )
    scanned_df = docs.withColumn(temp_col, scan_udf(sanitise_text()))
    return scanned_df.withColumns(
        {field: F.col(temp_col)[field] for field in _SCAN_RESULT_TYPE.names}
    ).drop(temp_col)


def _join_words(words: Words) -> list[str]:
    """Join the words of each text with single spaces."""
    return pc.binary_join(
        pa.LargeListArray.from_arrays(words.bounds, words.values), " "
    ).tolist()


class _PhraseMatcher:
    def __init__(self, notice: LicenseNotice, error_rate: float):
        self.notice = notice
        self.text, exact = _join_words(Words(pa.array([notice.phrase, notice.exact])))
        if not self.text:
            raise ValueError(f"The phrase of {notice.label!r} has no words.")
        self.exact = set(exact.split())
        self.max_edits = min(int(len(self.text) * error_rate), MAX_EDITS)
        self.max_edits = max(self.max_edits, notice.least_edits) if error_rate else 0
        self.patterns = [
            regex.compile(
                rf"(?<= )(?! )(?:{regex.escape(self.text)}){{e<={edits}}}(?<! )(?= )"
            )
            for edits in range(self.max_edits + 1)
        ]

    def seeds(self) -> Iterator[tuple[str, int]]:
        num_seeds = self.max_edits + 1
        boundaries = (len(self.text) * i // num_seeds for i in range(num_seeds + 1))
        return ((self.text[start:end], start) for start, end in pairwise(boundaries))

    def matches(
        self, text: str, candidate_starts: set[int]
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (start, end, edits) for each verified match near the candidate start offsets."""
        matched_offsets: set[int] = set()
        for edits, start, end in sorted(
            {self._verify(text, start) for start in candidate_starts} - {None}
        ):
            if not edits or matched_offsets.isdisjoint(range(start, end)):
                matched_offsets.update(range(start, end))
                yield start, end, edits

    def _verify(self, text: str, start: int) -> tuple[int, int, int] | None:
        for edits, pattern in enumerate(self.patterns):
            window_start = max(start - edits - 1, 0)
            window_end = start + len(self.text) + edits + 1
            match = pattern.search(text, window_start, window_end)
            if match and self.exact.issubset(match[0].split(" ")):
                return edits, *match.span()
        return None


class _NoticeScanner:
    def __init__(self, notices: Sequence[LicenseNotice], error_rate: float):
        self.phrases = [_PhraseMatcher(notice, error_rate) for notice in notices]
        self.seeds = ahocorasick.Automaton()
        for phrase_index, matcher in enumerate(self.phrases):
            for seed, offset in matcher.seeds():
                entry = (phrase_index, offset + len(seed) - 1)
                self.seeds.add_word(seed, [*self.seeds.get(seed, []), entry])
        self.seeds.make_automaton()

    def scan(self, texts: pa.Array) -> list[tuple]:
        words = Words(texts)
        row_matches = (
            self._notices(words, row_index, f" {text} ")
            for row_index, text in enumerate(_join_words(words))
        )
        return list(zip(words.counts.tolist(), row_matches))

    def _notices(self, words: Words, row_index: int, text: str) -> list[tuple]:
        candidates = defaultdict(set)
        for seed_end, entries in self.seeds.iter(text):
            for phrase_index, end_offset in entries:
                candidates[phrase_index].add(seed_end - end_offset)
        matches = sorted(
            (*match, phrase_index)
            for phrase_index, starts in candidates.items()
            for match in self.phrases[phrase_index].matches(text, starts)
        )
        if not matches:
            return []

        records = []
        word_spans = []
        first_word = 0
        prev_start = 1
        for start, end, edits, phrase_index in matches:
            first_word = first_word + text.count(" ", prev_start, start)
            prev_start = start
            word_spans.append(
                (first_word, first_word + text.count(" ", start, end) + 1)
            )
            matcher = self.phrases[phrase_index]
            similarity = 1 - edits / len(matcher.text)
            records.append(
                (
                    matcher.notice.label,
                    matcher.notice.phrase,
                    edits,
                    similarity,
                    first_word,
                )
            )
        return [
            (*record, *char_span)
            for record, char_span in zip(records, words.locate(row_index, word_spans))
        ]
