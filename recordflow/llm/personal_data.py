"""Detect and mask PII: email addresses, IP addresses, card numbers and phone numbers.

Transducers normalise homoglyphs, spelled-out digits and "at"/"dot" obfuscation. The detectors run
on the normalised text, and their spans are mapped back to source offsets. They also run on the
source text, so deobfuscation can never hide an identifier that was already detectable.
"""

import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.llm.deobfuscation import OBFUSCATION_HINT_PATTERN, DeobfuscatedText
from recordflow.llm.texts import (
    replace_spans,
    make_text_udf,
    unique_column_name,
    sanitise_text,
)

PII_TYPES = ("email", "ip", "card", "phone")

_LOCAL_PART_CHARS = (
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
)
_EMAIL_HOST_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
_IP_PATTERN = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "disguised": pa.bool_(),
    }
)
_PII_RESULT_TYPE = pa.struct({"spans": pa.list_(_SPAN_TYPE), "masked": pa.string()})

Span = tuple[str, int, int]


def detect_pii(docs: DataFrame) -> DataFrame:
    """Add the PII `spans` found in `text`, and `masked_text` with those spans replaced by tags.

    Each span has a `kind`, a `start` and an exclusive `end` in source code points. It is marked
    `disguised` if it was only detected after deobfuscation. Spans are sorted by start, kind and
    end, and may overlap. Runs in time linear in the text length.

    Rows are processed independently, so duplicate rows get identical results. Null or empty text
    has no spans and is copied to `masked_text` unchanged. Existing `spans` and `masked_text`
    columns are overwritten; all other columns pass through.
    """
    temp_col = unique_column_name(docs, "findings")
    detected_df = docs.withColumn(
        temp_col, make_text_udf(_detect_and_mask, _PII_RESULT_TYPE)(sanitise_text())
    )
    output_cols = {
        "spans": F.col(temp_col).spans,
        "masked_text": F.coalesce(F.col(temp_col).masked, "text"),
    }
    return detected_df.withColumns(output_cols).drop(temp_col)


def _detect_and_mask(texts: pa.Array) -> list[tuple]:
    results = [([], None)] * len(texts)
    is_candidate = pc.match_substring_regex(texts, f"[0-9@]|{OBFUSCATION_HINT_PATTERN}")
    for row_idx in pc.indices_nonzero(is_candidate).to_pylist():
        text = texts[row_idx].as_py()
        if spans := find_pii_spans(text):
            replacements = (
                (start, end, f"<{kind.upper()}>") for kind, start, end, _ in spans
            )
            results[row_idx] = (spans, replace_spans(text, replacements))
    return results


def find_pii_spans(text: str) -> list[tuple[str, int, int, bool]]:
    """Return the kind, start and end of each PII match in `text`, and whether it was obfuscated."""
    plain_spans = set(_find_identifiers(text))
    spans = set(plain_spans)
    deobfuscated = DeobfuscatedText(text)
    if deobfuscated.text != text:
        for kind, start, end in _find_identifiers(deobfuscated.text):
            spans.add((kind, *deobfuscated.source_span(start, end)))
        spans.update(_find_spelled_phones(text, deobfuscated))
    sorted_spans = sorted(
        spans, key=lambda span: (span[1], PII_TYPES.index(span[0]), span[2])
    )
    return [(*span, span not in plain_spans) for span in sorted_spans]


def _find_identifiers(text: str) -> Iterator[Span]:
    yield from _find_emails(text)
    for kind, pattern, is_valid in (
        ("ip", _IP_PATTERN, _is_valid_ip),
        ("card", _CARD_PATTERN, _is_valid_card),
        (
            "phone",
            _PHONE_PATTERN,
            lambda number: 9 <= len(_extract_digits(number)) <= 15,
        ),
    ):
        yield from (
            (kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )


def _find_emails(text: str) -> Iterator[Span]:
    """Yield email spans, matching the host first: local part first is quadratic in word length."""
    min_start = 0
    for host in _EMAIL_HOST_PATTERN.finditer(text):
        start = min_start + len(
            text[min_start : host.start()].rstrip(_LOCAL_PART_CHARS)
        )
        min_start = host.start()
        if start < host.start():
            yield "email", start, host.end()
            min_start = host.end()


def _find_spelled_phones(source: str, deobfuscated: DeobfuscatedText) -> Iterator[Span]:
    """Yield mostly spelled-out phone numbers. Spelling signals intent, so no country code is needed."""
    for match in _CARD_PATTERN.finditer(deobfuscated.text):
        n_digits = len(_extract_digits(match[0]))
        has_country_code = deobfuscated.text.endswith("+", 0, match.start())
        if (
            10 <= n_digits <= 15
            and not has_country_code
            and not _is_valid_card(match[0])
        ):
            start, end = deobfuscated.source_span(*match.span())
            if 2 * sum(map(str.isdigit, source[start:end])) < n_digits:
                yield "phone", start, end


def _extract_digits(number: str) -> str:
    return re.sub("[^0-9]", "", number)


def _is_valid_ip(address: str) -> bool:
    octets = (octet.lstrip("0") for octet in address.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_valid_card(number: str) -> bool:
    """Return whether `number` has 12 to 19 digits and passes the Luhn check."""
    digits = _extract_digits(number)
    if not 12 <= len(digits) <= 19:
        return False
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0
