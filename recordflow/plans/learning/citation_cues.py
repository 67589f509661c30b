"""Extract fields from citation text, regardless of the field order of its citation style.

Each field has its own regex patterns, tried from most to least reliable. No pattern can match a run
of characters in more than one way or start inside one, so matching is linear in the text length.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from recordflow.functions.arrays import evaluate_once
from recordflow.functions.text import fold_case_and_accents, null_if_empty

_YEAR = r"((?:1[5-9]|20)\d\d)[a-z]?"
_PAGES = r"(\p{L}?\d++(?:-\p{L}?\d++)?)"
_ISSUE = r" ?\([^()]{0,20}+\)"

YEAR_PATTERNS = (
    rf"\({_YEAR}[,)]",
    rf"(?<![\w-]){_YEAR}[^;:.]{{0,16}}+;",
    rf"(?<=[,.] ){_YEAR}(?![\w-])",
    rf"(?<![\w-]){_YEAR}(?![\w-])",
)
VOLUME_PATTERNS = (
    r"(?i)\bvol(?:ume)?\.? ?(\d++)",
    r"; ?(\p{L}?\d\w*+)",
    r"(?<![\w-])(\d++) ?\((?!\d{4}\))",
    rf"(?<=[\p{{L}}.,] )(\d++)(?:{_ISSUE})?[,:] ?(?:pp?\. ?)?\p{{L}}?\d",
)
PAGE_PATTERNS = (
    rf"\bpp?\. ?{_PAGES}",
    rf"(?<=[\d);]): ?{_PAGES}",
    r"(?<![\w(-])(\p{L}?\d++-\p{L}?\d++)(?![\w)-])",
    rf"(?<=[\d)]), {_PAGES}(?![\w(])",
)
# Captures the first author's family name, after any initials and up to more initials or punctuation.
AUTHOR_PATTERN = (
    r"\A[\W\d]*+(?:\p{Lu}\.[ -]?)*+"
    r"(\p{L}[\p{L}\p{M}'’-]*+(?: (?!et al|and )\p{L}[\p{Ll}\p{M}][\p{L}\p{M}'’-]*+){0,3}+)"
)

# Maximum number of consecutive clauses in a lookup phrase. Longer names are matched by prefix.
CLAUSES_PER_PHRASE = 6

_CLAUSE_DELIMITER = r"""[.?!,;:"“”()]| (?=\d)"""


def parse_citation_fields(text: Column) -> dict[str, Column]:
    """Extract the first author's family name, year, volume and pages. Missing fields are null."""
    normalized = F.regexp_replace(text, "[‐-―]|--", "-")
    field_patterns = {
        "author": [AUTHOR_PATTERN],
        "year": YEAR_PATTERNS,
        "volume": VOLUME_PATTERNS,
        "pages": PAGE_PATTERNS,
    }
    return {
        field: F.coalesce(
            *(
                null_if_empty(F.regexp_extract(normalized, pattern, 1))
                for pattern in patterns
            )
        )
        for field, patterns in field_patterns.items()
    }


def phrases(text: Column) -> Column:
    """Return the normalized clause n-grams of the text, as candidate titles or journal names."""

    def build_ngrams(clauses: Column) -> Column:
        def build_ngrams_at(_: Column, index: Column) -> Column:
            lengths = range(1, CLAUSES_PER_PHRASE + 1)
            return F.array(
                *(F.array_join(F.slice(clauses, index + 1, n), "") for n in lengths)
            )

        return F.array_distinct(F.flatten(F.transform(clauses, build_ngrams_at)))

    return evaluate_once(_split_clauses(text), build_ngrams)


def opening(name: Column) -> Column:
    """Return the normalized title or journal name, truncated to `CLAUSES_PER_PHRASE` clauses."""
    return F.array_join(F.slice(_split_clauses(name), 1, CLAUSES_PER_PHRASE), "")


def _split_clauses(text: Column) -> Column:
    clauses = F.split(fold_case_and_accents(text), _CLAUSE_DELIMITER)
    normalized = F.transform(
        clauses, lambda clause: F.regexp_replace(clause, r"[^\p{L}\p{N}]+", "")
    )
    return F.array_remove(normalized, "")
