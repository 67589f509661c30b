import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from recordflow.llm import presets
from recordflow.llm.plane_format import Layout, PlaneReader, PlaneWriter
from recordflow.llm.queries import token_files
from recordflow.llm.token_store import read_tokens, write_tokens
from recordflow.llm.tokenising import TextEncoder
from tests.llm.support import documents, generate_text
from tests.support import to_dicts, input_rows

TEXT_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\r",
    "\x1c",
    "\x85",
    "\xa0",
    " ",
    "　",
    "\0",
    "a",
    "The",
    "é",
]
TEXT_FRAGMENTS += [
    "'",
    "'s",
    "ll",
    ".",
    "!",
    "1",
    "23",
    "中",
    "😀",
    "’",
    "<|endoftext|>",
    "<|",
    "́",
]


def tokenizer_path(name: str = presets.TOKENIZER) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(tokenizer_path())
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        presets.END_ID,
    ]


@pytest.fixture(scope="module")
def encoder():
    return presets.load_text_encoder()


@settings(max_examples=1500)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=10).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_chunked_encoding_matches_full_text_encoding(encoder, ids_of, texts):
    ids, counts = encoder.encode(pa.array(texts))
    actual = [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])]
    assert actual == list(map(ids_of, texts))


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    path = tokenizer_path("word_bpe_49k.json")
    text = "It's  a Test.\nOf words"
    ids, _ = TextEncoder(path, 0).encode(pa.array([text]))
    assert ids.tolist() == [
        *Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids,
        0,
    ]


@pytest.mark.parametrize(
    "layout", [Layout(13, 17, 1), Layout(16, 17, 8), Layout(500, 32, 1)]
)
def test_reads_arbitrary_token_ranges(layout):
    ids = np.random.default_rng(1).integers(2**layout.id_bits, size=96, dtype=np.uint32)
    stream = pa.BufferOutputStream()
    writer = PlaneWriter(stream, layout)
    writer.add(pa.array([4, None]), ids[:30], np.array([10, 20]))
    writer.add(pa.array([5]), ids[30:], np.array([66]))
    writer.finish()
    content = stream.getvalue()
    reader = PlaneReader(pa.BufferReader(content))
    assert reader.documents.to_pydict() == {
        "doc_id": [4, None, 5],
        "n_tokens": [10, 20, 66],
    }
    for start, end in [(0, 96), (0, 0), (12, 14), (16, 32), (95, 96)]:
        assert reader.read(start, end).tolist() == ids[start:end].tolist()
    with pytest.raises(ValueError, match="not a complete file"):
        PlaneReader(pa.BufferReader(content[:-1]))


@pytest.mark.parametrize("plane_bits", [1, 8])
def test_edge_case_rows_round_trip_in_order(
    spark, tmp_path, settings, encoder, ids_of, plane_bits
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [
        (-3, None),
        (1, ""),
        (2, "twice"),
        (2, "twice"),
        (3, generate_text(0, 300_000, "bb")),
    ]
    rows += [
        *((key, generate_text(key, 40, "cc")) for key in range(4, 60)),
        (None, "no id"),
    ]
    docs_df = documents(spark, rows[::-1])
    write_tokens(
        docs_df,
        str(tmp_path),
        encoder,
        block_size=999,
        plane_bits=plane_bits,
        file_tokens=400,
    )
    (tmp_path / "0000000000-000000-of-a-lost-task.planes").write_bytes(b"cut off")

    start = 0
    actual = sorted(
        to_dicts(read_tokens(spark, str(tmp_path))), key=lambda row: row["start"]
    )
    for (doc_id, text), row in zip(rows, actual, strict=True):
        ids = np.array(ids_of(text), "<u4")
        assert row == {
            "doc_id": doc_id,
            "start": start,
            "n_tokens": len(ids),
            "ids": ids.tobytes(),
        }
        start += len(ids)
    with pytest.raises(FileExistsError):
        write_tokens(docs_df, str(tmp_path), encoder)


def test_sample_checksums_match_reference_tokenizer(spark, sample_dir, ids_of):
    expected, start = [], 0
    for row in sorted(
        input_rows(sample_dir, "documents"), key=lambda row: row["doc_id"]
    ):
        ids = np.array(ids_of(row["text"]), "<u4")
        expected.append((row["doc_id"], start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert sorted(token_files(spark, sample_dir).collect()) == expected


def test_empty_table_produces_empty_corpus(spark):
    assert presets.write_and_read_back_tokens(documents(spark, [])).isEmpty()
