"""Tests for distributed file listing and splitting, using deliberately corrupt synthetic files."""

import gzip
from random import Random

import pyarrow as pa
import pytest

from recordflow.plans.works.directory import articles, load_directory
from recordflow.sources import splits
from recordflow.sources.cutting import cut_xml
from recordflow.sources.deliveries import read_raw_files
from recordflow.sources.formats import XmlElements, enumerate_records
from recordflow.sources.listing import list_files
from tests.support import assert_same_rows

PROLOG = "<?xml version='1.0'?><!DOCTYPE all [<!ENTITY e 'École'><!ENTITY whole '<r>w</r>'>]>"
SIMPLE_FRAGMENTS = ["<r>é text</r>", "<r a='>'/>", "\n", "<r>&e;</r >"]
AMBIGUOUS_FRAGMENTS = [
    "<!-- <r>hidden</r> <r> -->",
    "<r><![CDATA[<r>not one</r>]]></r>",
    "<r>outer<r>inner</r><r/></r>",
    "<![CDATA[ <r> ]]><rr/>",
    "</some><other><r>deep</r></other><some>",
    f"<r>{'long ' * 60}</r>",
    "&whole;",
]


def generate_edge_case_xml(rng: Random) -> bytes:
    fragments = rng.choices(
        SIMPLE_FRAGMENTS * 3 + AMBIGUOUS_FRAGMENTS, k=rng.randrange(30)
    )
    body = f"{PROLOG}<all><some>{''.join(fragments)}</some></all>".encode()
    offset = rng.randrange(len(body))
    return rng.choice(
        [
            body,
            body,
            body[:offset],
            body + b"<r/>",
            body[:offset] + b"<&" + body[offset:],
        ]
    )


def extract_splits_locally(path, split_bytes: int) -> tuple[list[dict], int]:
    """Extract and reconcile splits without Spark.

    Return the rows and the number of records that the reconcile step had to extract itself.
    """
    file_info = {"file_path": str(path)}
    speculative_rows = {}
    summaries = []
    for split_index in range(-(-path.stat().st_size // split_bytes)):
        split = pa.scalar(file_info | {"piece": split_index})
        *speculative_rows[split_index], summary_row = splits._extract_split(
            "r", split_bytes, split
        )
        summary = pa.scalar(summary_row["summary"], splits._SPLIT_SUMMARY_TYPE).as_py()
        summaries.append(
            summary | {"piece": split_index, "damage": summary_row.get("damage")}
        )
    rows, reparsed_count = [], 0
    for row in splits._reconcile_splits(
        "r", split_bytes, pa.scalar(file_info | {"pieces": summaries})
    ):
        split_rows = speculative_rows.get(row.get("piece"), ())
        rows += [
            record | {"record_no": record["record_no"] + row["before"]}
            for record in split_rows
        ]
        rows += [] if "piece" in row else [row]
        reparsed_count += "record_no" in row
    return rows, reparsed_count


@pytest.mark.parametrize("chunk_bytes", [128, 2**20])
def test_split_extraction_matches_sequential_read_on_edge_case_xml(
    tmp_path, monkeypatch, chunk_bytes
):
    monkeypatch.setattr(splits, "CHUNK_BYTES", chunk_bytes)
    rng = Random(chunk_bytes)
    path = tmp_path / "1.xml"
    for _ in range(500):
        path.write_bytes(body := generate_edge_case_xml(rng))
        expected = list(enumerate_records(lambda: cut_xml("r", [body])))
        assert (
            extract_splits_locally(path, rng.choice([17, 64, 200]))[0] == expected
        ), body


def test_simple_file_needs_no_reparsing(tmp_path):
    (tmp_path / "1.xml").write_text(f"<all>{'<r><a>text</a></r> ' * 1000}</all>")
    rows, reparsed_count = extract_splits_locally(tmp_path / "1.xml", 1000)
    assert (len(rows), reparsed_count) == (1001, 0)


def test_extract_from_listed_files_matches_whole_file_read(spark, tmp_path):
    input_dir, rng = tmp_path / "in", Random(5)
    names = [f"{number % 3}/deep/{number}.xml" for number in range(10)]
    for name in [*names, "_upload/7.xml", ".8.xml"]:
        (input_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (input_dir / name).write_bytes(generate_edge_case_xml(rng))
    (input_dir / "11.xml.gz").write_bytes(gzip.compress(generate_edge_case_xml(rng), 0))
    (input_dir / "12.xml").write_text("<r/>")
    file_format = XmlElements("a string", "r")
    scratch_dir = str(tmp_path / "scratch")
    expected = (
        file_format.cut(read_raw_files(spark, str(input_dir))).toArrow().to_pylist()
    )

    (input_dir / "13.xml").write_bytes(b" " * 900)
    files = list_files(spark, str(input_dir), scratch_dir)
    (input_dir / "13.xml").unlink()
    missing_file_row = {
        "file_id": 13,
        "file_path": f"file:{input_dir}/13.xml",
        "damage": "has vanished",
    }
    extracted_df = splits.extract_from_listed_files(
        files, file_format, scratch_dir, split_bytes=200
    )
    assert_same_rows(
        extracted_df,
        [*expected, dict.fromkeys(extracted_df.columns) | missing_file_row],
    )


def test_large_single_file_dump_is_loaded_in_splits(spark, warehouse, tmp_path):
    record_template = "<record><header><identifier>{}</identifier></header></record>"
    records = map(record_template.format, range(500))
    (tmp_path / "dump.xml").write_text(f"<all>{''.join(records)}</all>")
    loaded_df = load_directory(
        str(tmp_path / "dump.xml"), warehouse, split_bytes=8_000
    ).read()
    assert_same_rows(
        loaded_df, articles(read_raw_files(spark, str(tmp_path / "dump.xml")))
    )
    assert loaded_df.count() == 500
