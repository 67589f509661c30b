"""Tests for PII detection and masking. All addresses and numbers are synthetic."""

import hashlib
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from recordflow.llm.personal_data import PII_TYPES, detect_pii, find_pii_spans
from recordflow.llm.queries import personal_data
from tests.llm.support import index_by_id, documents
from tests.support import to_dicts, input_rows

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
OBFUSCATED_PII_CASES = [
    ("email", "ann [at] mail [dot] example"),
    ("email", "ann(AT)mail.example"),
    ("email", "ann dot roe at mail dot example"),
    ("email", "аnn＠mаil．ехаmрlе"),
    ("email", "a​nn@ma­il.example"),
    ("email", "ann at mail dot example"),
    ("email", "ann77 at the dot invalid"),
    ("email", "ann-at-mail-dot-example"),
    ("email", "ann.roe at mail.example.com"),
    ("email", "a n n @ m a i l . e x a m p l e"),
    ("ip", "192[.]0[.]2[.]1"),
    ("ip", "one nine two dot zero dot two dot one seven"),
    ("ip", "١٩٢.٠.٢.١"),
    ("card", "four one one one 1111 1111 111 one"),
    ("card", "４１１１ １１１１ １１１１ １１１１"),
    ("phone", "plus one, two oh two, five-five-five, zero one four three"),
    ("phone", "zwei null zwei fünf fünf fünf null eins vier drei"),
]


def reference_pii_spans(text: str) -> list[tuple]:
    def is_valid(pii_type: str, candidate: str) -> bool:
        digits = [int(digit) for digit in reversed(re.sub("[^0-9]", "", candidate))]
        luhn_sum = sum(
            sum(divmod(digit * (1 + i % 2), 10)) for i, digit in enumerate(digits)
        )
        if pii_type == "ip":
            return max(map(int, candidate.split("."))) <= 255
        if pii_type == "card":
            return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0
        return pii_type == "email" or 9 <= len(digits) <= 15

    spans = [
        (pii_type, *match.span())
        for pii_type, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(pii_type, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


TEXT_FRAGMENTS = [
    "a",
    "@",
    "b.c",
    ".",
    "_",
    " ",
    "-",
    "+1",
    "0",
    "25",
    "1.2.",
    "4111 ",
    "1111",
    "0000",
    "(",
]
TEXT_FRAGMENTS += [
    " dot ",
    " at ",
    "[at]",
    "one ",
    "un ",
    "​",
    "é",
    "１",
    "ſix ",
    "FİVE ",
    "plus ",
]


@settings(max_examples=1500)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join))
def test_unobfuscated_spans_match_reference_regexes(text):
    spans = find_pii_spans(text)
    assert [span[:3] for span in spans if not span[3]] == reference_pii_spans(text)
    assert all(0 <= start < end <= len(text) for _, start, end, _ in spans)


def test_sample_data_spans_match_reference(spark, sample_dir):
    results = index_by_id(personal_data(spark, sample_dir))
    for row in input_rows(sample_dir, "documents"):
        spans = reference_pii_spans(row["text"])
        serialized_spans = ",".join(
            f"{pii_type}:{start}:{end}" for pii_type, start, end in spans
        )
        counts = [sum(span[0] == pii_type for span in spans) for pii_type in PII_TYPES]
        digest = hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert list(results[row["doc_id"]].values())[1:] == [
            *counts,
            digest,
            serialized_spans,
        ]


def test_obfuscated_pii_is_masked_at_original_offsets(spark):
    prefix = "😀 two​ dots [dot] then: "
    results = index_by_id(
        detect_pii(
            documents(
                spark, [f"{prefix}{text}; bye" for _, text in OBFUSCATED_PII_CASES]
            )
        )
    )
    for doc_id, (pii_type, text) in enumerate(OBFUSCATED_PII_CASES):
        expected_span = {
            "kind": pii_type,
            "start": len(prefix),
            "end": len(prefix + text),
            "disguised": True,
        }
        assert results[doc_id]["spans"] == [expected_span], text
        assert results[doc_id]["masked_text"] == f"{prefix}<{pii_type.upper()}>; bye"


def test_non_pii_and_edge_case_rows_are_unchanged(spark):
    texts = [
        "We met at home.Then one or two left.",
        "See it at shop.example",
        "We met at the dot com party",
        "She stared at a dot com chart. Visit us at shop dot example, or aim at red dot targets.",
        "Это просто текст",
        "",
    ]
    rows = [*enumerate(texts), (None, None), (None, None)]
    results = to_dicts(detect_pii(documents(spark, rows)))
    assert [(row["spans"], row["masked_text"]) for row in results] == [
        ([], text) for _, text in rows
    ]
    assert detect_pii(documents(spark, [])).isEmpty()


@pytest.mark.parametrize(
    "unit", ["a", "9", "@", "+1(", "1.", "un ", " at a", "a@b", "a ", "-at-", "a1"]
)
def test_runs_in_linear_time_on_adversarial_text(unit):
    start_time = time.process_time()
    find_pii_spans(unit * 100_000)
    assert time.process_time() - start_time < 5
