"""Tests for splitting files into records, using synthetic and deliberately corrupted files."""

import bz2
import gzip
import json
import lzma
import tracemalloc
from random import Random

import pyarrow as pa
import pytest

from recordflow.sources import cutting
from recordflow.sources.cutting import (
    CorruptFileError,
    cut_json,
    cut_xml,
    decompress_chunks,
)


def collect_until_corrupt(read_records) -> tuple[list[str], bool]:
    raw_records = []
    try:
        raw_records.extend(record.raw for record in read_records())
    except CorruptFileError:
        return raw_records, True
    return raw_records, False


@pytest.mark.parametrize(
    "body",
    [
        '{"items":[{"DOI":"a"}]},"end of file"',
        '{"items":[{"DOI":"a"}]} {}',
        '{"items":[{"DOI":"a"},]}',
        '{"items":[{"DOI":NaN}]}',
        '{1:2,"items":[{}]}',
        '{"items":[' + "[" * 100_000,
    ],
    ids=lambda body: body[:40],
)
def test_invalid_json_document_yields_no_records(body):
    assert collect_until_corrupt(lambda: cut_json("items", [body.encode()])) == (
        [],
        True,
    )


def test_json_elements_preserve_raw_text():
    elements = ['{ "n": 1e999, "m": null }', '"{}"', "null", "9" * 5000]
    body = f' {{"items": [1], "x": {{"items": [2]}}, "it\\u0065ms": [\n{" , ".join(elements)}]}}\n'
    assert [record.raw for record in cut_json("items", [body.encode()])] == elements


@pytest.mark.parametrize("size, held", [(1, 10_000), (5, 0), (23, 20), (10_000, 0)])
def test_chunked_json_parsing_matches_stdlib(monkeypatch, size, held):
    monkeypatch.setattr(cutting, "HELD_CHARACTERS", held)
    valid_json = (
        '{"items": [0], "s": [1, {"t": ["é 😀 and a text of some length", [], {}]}], "items": '
        '[{"DOI": "a\\ud83d\\ude00\\n", "n": [-1.5e+10, true, false]}, 12345678901234567890.5e1]}'
    )
    rng = Random(size)
    edits = ["", "", *'{}[]",:\\x0 e\n', ', "items": 1', "]}"]
    for _ in range(2000):
        pos = rng.randrange(len(valid_json) + 1)
        body = (
            valid_json[:pos]
            + rng.choice(edits)
            + valid_json[pos + rng.choice([0, 1, 5, 200]) :]
        )
        try:
            items = json.loads(body).get("items")
            expected = items if isinstance(items, list) else [], False
        except ValueError:
            expected = [], True
        content = body.encode()
        chunks = [
            content[start : start + size] for start in range(0, len(content), size)
        ]
        raw_records, is_corrupt = collect_until_corrupt(
            lambda: cut_json("items", chunks)
        )
        assert (list(map(json.loads, raw_records)), is_corrupt) == expected, body


@pytest.mark.parametrize(
    "start, end, count", [("", "]}", 20_001), ("", "]", None), ("{x", "]}", None)]
)
def test_json_peak_memory_scales_with_record_size_not_file_size(start, end, count):
    records = f'{{"text": "{"x" * 2000}"}}, ' * 20_000
    body = f'{{"other": [{records}1], "items": [{start}{records}1{end}'
    compressed = gzip.compress(body.encode(), 1)
    tracemalloc.start()
    try:
        actual_count = sum(
            1 for _ in cut_json("items", decompress_chunks(compressed, "1.json.gz"))
        )
    except CorruptFileError:
        actual_count = None
    finally:
        peak_bytes = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
    assert actual_count == count and peak_bytes < 16_000_000 < len(body) / 5


@pytest.mark.parametrize("size", [1, 7, 10_000])
def test_xml_records_are_independent_of_chunk_size(size):
    records = ["<r a='>'>é<r>inner</r></r >", "<r/>", "<r><![CDATA[</r>]]></r>"]
    body = (
        f"<?xml version='1.0'?><all>{'<!-- <r/> --> text'.join(records)}</all>".encode()
    )
    chunks = [body[start : start + size] for start in range(0, len(body), size)]
    assert collect_until_corrupt(lambda: cut_xml("r", chunks)) == (records, False)


def test_xml_records_are_yielded_lazily():
    chunks = iter([b"<all><r>1</r><r>", b"2</r>", b"</all>"])
    assert next(cut_xml("r", chunks)).raw == "<r>1</r>"
    assert len(list(chunks)) == 2


def test_expands_internal_entities_and_ignores_external_entities(tmp_path):
    (tmp_path / "outside").write_text("leaked")
    entities = '<!ENTITY e "&#201;cole"><!ENTITY f "&e; \'&amp;">'
    entities += f'<!ENTITY x SYSTEM "{tmp_path}/outside">'
    raw = "<r a='&f;'>&e;&x;<![CDATA[&e;]]></r>"
    (record,) = cut_xml("r", [f"<!DOCTYPE all [{entities}]><all>{raw}</all>".encode()])
    assert record == (raw, """<r a="École '&amp;">École&amp;e;</r>""")


@pytest.mark.parametrize(
    "ending, pack",
    [
        ("gz", gzip.compress),
        ("bz2", lambda content: bz2.compress(content, 1)),
        ("xz", lzma.compress),
        ("zst", lambda content: pa.compress(content, "zstd", asbytes=True)),
    ],
)
def test_truncated_compressed_xml_yields_complete_records(ending, pack):
    records = [f"<r>{Random(seed).randbytes(500).hex()}</r>" for seed in range(3000)]
    compressed = pack(f"<all>{''.join(records)}</all>".encode())

    def read_records(content: bytes):
        return collect_until_corrupt(
            lambda: cut_xml("r", decompress_chunks(content, f"1.xml.{ending}"))
        )

    assert read_records(compressed) == (records, False)
    recovered, is_corrupt = read_records(compressed[: len(compressed) // 2])
    assert (
        is_corrupt and len(recovered) > 1000 and recovered == records[: len(recovered)]
    )
    assert read_records(b"not packed") == ([], True)


def test_truncated_compressed_json_yields_no_records():
    truncated = gzip.compress(json.dumps({"items": [{"DOI": "a"}]}).encode())[:-4]
    assert collect_until_corrupt(
        lambda: cut_json("items", decompress_chunks(truncated, "1.json.gz"))
    ) == ([], True)
