"""Tests for raw file ingestion, using Python's JSON and XML parsers as the reference."""

import gzip
import json
import re
from collections import Counter
from datetime import date
from random import Random

import pyarrow.parquet as pq
import pytest

from recordflow.cli import discover_queries
from recordflow.plans.works import BIOMED, FEEDS, REGISTRY
from recordflow.plans.works.backfill import backfill_registry, get_backfill_column_names
from recordflow.plans.works.directory import articles
from recordflow.plans.works.upkeep import read_stored_works
from recordflow.sources import formats
from recordflow.sources.cutting import decompress_chunks
from recordflow.sources.deliveries import read_raw_files, restore_raw_files
from recordflow.sources.listing import list_files
from recordflow.sources.store import Warehouse
from recordflow.sources.tables import read_table
from recordflow.streaming.feeds import read_raw_records, run_feed
from recordflow.streaming.runner import Streams
from tests.brute_force import (
    assign_record_ids,
    clean_doi,
    build_landing_rows,
    parse_file,
    title_key,
)
from tests.support import assert_same_rows, to_dicts, input_rows, run_sql, run_sql_spec

QUERIES = discover_queries()
parametrize_feeds = pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.name)

ARTICLES_SQL = """
    SELECT header.identifier AS article_id, header.datestamp, header.setspec AS categories,
        dc.title, dc.identifier AS identifiers, dc.date AS publication_date,
        dc.relation AS related_links, dc.description, dc.creator AS authors, dc.publisher, dc.type,
        dc.subject AS subjects, dc.language AS languages, dc.source
    FROM (SELECT header, metadata.dc AS dc FROM dump)
"""


def expected_landing_rows(data_dir, feed):
    return build_landing_rows(input_rows(data_dir, feed.table("files")), feed.files)


def directory_articles(data_dir):
    landing_rows = build_landing_rows(
        input_rows(data_dir, "directory_files"), formats.DIRECTORY_FORMAT
    )
    return run_sql(ARTICLES_SQL, dump=landing_rows)


def parse_records(spark, file_format, body):
    return to_dicts(
        file_format.records(
            spark.createDataFrame([(1, body)], "file_id long, body string")
        )
    )


@parametrize_feeds
def test_landing_returns_all_parseable_records(spark, data_dir, feed):
    assert_same_rows(
        QUERIES[feed.table("landing")](spark, data_dir),
        expected_landing_rows(data_dir, feed),
    )


@parametrize_feeds
def test_feed_builds_works_from_ingested_records(spark, sample_dir, feed):
    record_tables = {
        feed.table("records"): assign_record_ids(
            expected_landing_rows(sample_dir, feed)
        )
    }
    works_df = QUERIES[feed.table("feed")](spark, sample_dir)
    assert_same_rows(works_df, run_sql_spec(feed.table("works"), **record_tables))


def test_directory_feed_keeps_every_record(spark, data_dir):
    assert_same_rows(
        QUERIES["directory_feed"](spark, data_dir), directory_articles(data_dir)
    )


def test_refresh_merges_new_files_with_existing_records(spark, data_dir):
    tables = {}
    for feed in (REGISTRY, BIOMED):
        existing_records = pq.read_table(f"{data_dir}/{feed.table('records')}.parquet")
        new_records = assign_record_ids(
            expected_landing_rows(data_dir, feed), first_id=2**62
        )
        union_sql = "FROM landed UNION ALL BY NAME FROM later"
        tables[feed.table("records")] = run_sql(
            union_sql, landed=existing_records, later=new_records
        )
    assert_same_rows(
        QUERIES["catalogue_refresh"](spark, data_dir),
        run_sql_spec("merged_works", **tables),
    )


def test_audit_reports_every_file(spark, data_dir):
    expected = []
    formats_by_feed = {feed.name: feed.files for feed in FEEDS} | {
        "directory": formats.DIRECTORY_FORMAT
    }
    key_paths = {"registry": ["doi"], "biomed": ["medlinecitation", "pmid", "_value"]}
    for name, file_format in formats_by_feed.items():
        files = input_rows(data_dir, f"{name}_files")
        for file in files:
            is_readable, keys = parse_file(file["body"], file_format)
            for field in key_paths.get(name, ["header", "identifier"]):
                keys = [key and key[field] for key in keys]
            original_id = min(
                other["file_id"] for other in files if other["body"] == file["body"]
            )
            expected.append(
                {
                    "feed": name,
                    "file_id": file["file_id"],
                    "status": (
                        "broken" if not is_readable else "ok" if keys else "empty"
                    ),
                    "records": len(keys),
                    "records_without_key": keys.count(None),
                    "bytes": len(file["body"].encode()),
                    "copy_of": None if original_id == file["file_id"] else original_id,
                }
            )
    assert_same_rows(QUERIES["feed_file_audit"](spark, data_dir), expected)


def test_locations_are_linked_to_works_by_doi_or_title(spark, data_dir):
    copies = [
        ("repository", work["identifier"], work["ids"]["doi"], work["title"])
        for work in to_dicts(run_sql_spec("repository_works", data_dir))
    ]
    for article in to_dicts(directory_articles(data_dir)):
        doi = next(filter(None, map(clean_doi, article["identifiers"] or [])), None)
        if article["article_id"] is not None:
            copies.append(("directory", article["article_id"], doi, article["title"]))

    works = [
        (work["work_key"], title_key(work["title"]))
        for work in to_dicts(run_sql_spec("keyed_works", data_dir))
    ]
    expected = set()
    for source, location, doi, title in copies:
        if doi is not None:
            match_type = "doi_match"
            matches = [key for key, _ in works if key == doi]
        else:
            copy_title = title_key(title)
            match_type = "title_match"
            matches = [
                key
                for key, work_title in works
                if work_title == copy_title and len(work_title) > 20
            ]
        expected.add(
            (
                source,
                location,
                *(
                    (match_type, matches[0])
                    if len(matches) == 1
                    else ("unlinked", None)
                ),
            )
        )

    actual = [
        tuple(row) for row in QUERIES["work_locations"](spark, data_dir).collect()
    ]
    assert len(actual) == len(expected) and set(actual) == expected

    copy_counts = Counter(
        (key, source) for source, _, key in {(s, i, key) for s, i, _, key in expected}
    )
    statuses = []
    for key, _ in works:
        listings = copy_counts[key, "directory"]
        copies = copy_counts[key, "repository"]
        statuses.append(
            (
                key,
                listings,
                copies,
                "gold" if listings else "green" if copies else "closed",
            )
        )
    assert sorted(QUERIES["open_access_status"](spark, data_dir).collect()) == sorted(
        statuses
    )


def test_adds_works_found_only_in_locations(spark, data_dir):
    expected = run_sql_spec(
        "added_works", data_dir, directory_articles=directory_articles(data_dir)
    )
    assert len(expected) > 0
    assert_same_rows(QUERIES["catalogue_additions"](spark, data_dir), expected)


def test_json_validation_matches_stdlib_on_fuzzed_files(spark):
    # Fuzz a synthetic file by applying one or two random edits.
    valid_json = '{"s": [1, {"t": "u"}], "items": [{"DOI": "a\\n", "n": [-1.5, true]}, {}], "z": null}'
    rng, bodies = Random(1), {valid_json}
    edits = ["", "", *"{}[]\",:\\x0 \n\x01'/", ', "k": 1', "}, ", "]}"]
    for _ in range(6000):
        body = valid_json
        for _ in range(rng.choice([1, 2])):
            pos = rng.randrange(len(body) + 1)
            body = (
                body[:pos] + rng.choice(edits) + body[pos + rng.choice([0, 1, 1, 5]) :]
            )
        bodies.add(body)

    def is_valid(body):
        try:
            json.loads(body)
        except ValueError:
            return False
        return True

    files_df = spark.createDataFrame([(body,) for body in bodies], "body string")
    split_df = formats.REGISTRY_FORMAT.cut(files_df.withColumn("text", files_df.body))
    eof_df = split_df.filter(~formats.is_record())
    results = eof_df.select("text", eof_df.damage.isNull()).collect()
    assert len(results) == len(bodies)
    assert [
        body for body, is_readable in results if is_readable != is_valid(body)
    ] == []


def test_json_type_mismatch_nulls_only_that_value(spark):
    # Synthetic file with deliberately invalid values.
    body = '{"items": [{"DOI": "a", "title": 5, "indexed": {"date-time": "?"}}, 7, {"DOI": "b"}]}'
    records = parse_records(spark, formats.REGISTRY_FORMAT, body)
    assert [(record["doi"], record["title"]) for record in records] == [
        ("a", None),
        (None, None),
        ("b", None),
    ]


def test_unparseable_xml_value_nulls_only_that_value(spark):
    # Synthetic file with a deliberately invalid datestamp.
    header = "<ns0:identifier>a</ns0:identifier><ns0:datestamp>soon</ns0:datestamp>"
    body = f"<ns0:record><ns0:header>{header}</ns0:header></ns0:record>"
    (record,) = parse_records(spark, formats.REPOSITORY_FORMAT, body)
    assert record["header"] == {"identifier": "a", "datestamp": None, "setspec": None}


def test_xml_records_are_split_by_structure_not_text_matching(spark):
    def make_record(identifier):
        return f"<record><header><identifier a='1'>{identifier}</identifier></header></record >"

    body = (
        f"<records><!-- {make_record('hidden')} -->{make_record('<![CDATA[</record>]]>')}"
        f"{make_record('first</identifier><identifier>é last')}<record note='>'/></records>"
    )
    headers = [
        row["header"] for row in parse_records(spark, formats.DIRECTORY_FORMAT, body)
    ]
    assert [header and header["identifier"] for header in headers] == [
        "</record>",
        "é last",
        None,
    ]


def test_well_formed_xml_edge_cases_match_stdlib(spark):
    rng = Random(2)
    texts = [
        "a",
        " ",
        "\r\n",
        "&amp;",
        "&#233;",
        "<![CDATA[ <b> ]]>",
        "<!--c-->",
        "<?p q?>",
        "null",
    ]
    noise_nodes = [
        "",
        "\n",
        "stray text",
        "<!--c-->",
        "<other/>",
        "<other><other>x</other><dc:title>y</dc:title><identifier>z</identifier></other>",
    ]

    def make_element(tag, *children):
        attributes = rng.choice(["", "", ' xml:lang="en"', ' xmlns="urn:x"'])
        return (
            f"<{tag}{attributes}>{''.join(children)}</{tag}>{rng.choice(noise_nodes)}"
        )

    def make_fields(*tags):
        sampled_tags = rng.choices(tags, k=rng.randrange(5))
        return [
            make_element(tag, *rng.choices(texts, k=rng.randrange(4)))
            for tag in sampled_tags
        ]

    def make_record():
        dublin_core = make_element("oai_dc:dc", *make_fields("dc:title", "dc:creator"))
        header = make_element("header", *make_fields("identifier", "setSpec"))
        return make_element("record", header, make_element("metadata", dublin_core))

    root_tag = '<all xmlns:dc="urn:dc" xmlns:oai_dc="urn:oai">'
    files = [
        {"file_id": file_id, "body": f"{root_tag}{make_record()}</all>"}
        for file_id in range(1500)
    ]
    expected = run_sql(
        ARTICLES_SQL, dump=build_landing_rows(files, formats.DIRECTORY_FORMAT)
    )
    assert_same_rows(articles(spark.createDataFrame(files)), expected)


def test_file_id_is_last_number_in_filename(spark, tmp_path):
    ids = {
        "feed-2024-07-01-17.json": 17,
        "-3.xml": -3,
        "dump.xml": None,
        "v2/0042_final.xml": 42,
    }
    (tmp_path / "v2").mkdir()
    for name in ids:
        (tmp_path / name).write_text(name)
    (tmp_path / "24n0007.xml.gz").write_bytes(gzip.compress(b"packed"))
    files = read_raw_files(spark, str(tmp_path)).collect()
    bodies = [
        b"".join(decompress_chunks(file.body, file.file_path)).decode()
        for file in files
    ]
    assert {body: file.file_id for body, file in zip(bodies, files)} == ids | {
        "packed": 7
    }


def test_feed_runs_on_hadoop_only_filesystem(spark, odd_dir, tmp_path):
    mount_key = "fs.viewfs.mounttable.shared.link./data"
    spark._jsc.hadoopConfiguration().set(mount_key, tmp_path.as_uri())
    input_dir = "viewfs://shared/data/in"
    warehouse = Warehouse(spark, "viewfs://shared/data/out")
    restore_raw_files(read_table(spark, odd_dir, "biomed_files"), input_dir, "xml")
    run_feed(BIOMED, input_dir, Streams(warehouse))
    expected = run_sql_spec(
        "biomed_works",
        biomed_records=assign_record_ids(expected_landing_rows(odd_dir, BIOMED)),
    )
    assert_same_rows(read_stored_works(BIOMED, warehouse), expected)
    with pytest.raises(ValueError, match="Tasks can't open"):
        list_files(spark, input_dir, str(tmp_path))


def test_declared_xml_entity_is_decoded(spark):
    dc_fields = "<dc:title>&e; &amp; more</dc:title><dc:type>article</dc:type>"
    record = f"<record><metadata><oai_dc:dc>{dc_fields}</oai_dc:dc></metadata></record>"
    body = f'<!DOCTYPE all [<!ENTITY e "Ecole">]><all>{record}</all>'
    (parsed,) = (
        row["metadata"]["dc"]
        for row in parse_records(spark, formats.DIRECTORY_FORMAT, body)
    )
    assert (parsed["title"], parsed["type"]) == ("Ecole & more", "article")


def test_read_partition_count_scales_with_input_size(spark, settings, tmp_path):
    for file_id in range(60):
        (tmp_path / f"{file_id}.json").write_bytes(b" " * 10_000)
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "20000",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    records_df = formats.REGISTRY_FORMAT.records(read_raw_files(spark, str(tmp_path)))
    assert records_df.rdd.getNumPartitions() == 30


def test_archive_preserves_every_raw_record(spark, data_dir):
    archived = sorted(QUERIES["delivery_archive"](spark, data_dir).collect())
    for feed in FEEDS:
        rows, landing_rows = [
            row for row in archived if row.feed == feed.name
        ], expected_landing_rows(data_dir, feed)
        keys_df = spark.createDataFrame(landing_rows).select(
            "file_id", feed.key().cast("string")
        )
        assert [(row.file_id, row.record_key) for row in rows] == keys_df.collect()
        for file in input_rows(data_dir, feed.table("files")):
            file_rows = [row for row in rows if row.file_id == file["file_id"]]
            raw_records = [row.raw_record for row in file_rows]
            assert [row.record_no for row in file_rows] == list(
                range(1, len(file_rows) + 1)
            )
            if feed is REGISTRY:
                assert (
                    not file_rows
                    or list(map(json.loads, raw_records))
                    == json.loads(file["body"])["items"]
                )
            else:
                tag = feed.files.row_tag
                assert (
                    raw_records
                    == re.findall(f"(?s)<{tag}[ >].*?</{tag}>", file["body"])[
                        : len(file_rows)
                    ]
                )


def test_backfills_undeclared_fields_from_first_record_of_version(warehouse, tmp_path):
    def make_record(doi, year, **fields):
        return {
            "DOI": doi,
            "indexed": {"date-time": year and f"{year}-01-01T00:00:00Z"},
            **fields,
        }

    def write_file(file_id, *records):
        (tmp_path / "in" / f"{file_id}.json").write_text(json.dumps({"items": records}))

    def make_issued(*parts):
        return {"date-parts": [parts, [1999]]}

    (tmp_path / "in").mkdir()
    extra_fields = {"is-referenced-by-count": 3, "update-policy": "é\n"}
    links = [{"URL": "u"}, {}, None, {"URL": "u"}]
    write_file(
        1,
        make_record("a", 2020, **extra_fields),
        make_record("b", None, issued=make_issued(2021, 2, 30), **extra_fields),
    )
    write_file(
        2,
        make_record("a", 2021, license=[], link=links, issued=make_issued(2020)),
        make_record("a", 2021, **extra_fields),
    )
    write_file(
        3,
        make_record("b", None, issued=make_issued(2021)),
        make_record("c", 2020, link=5, issued=make_issued(None)),
    )
    run_feed(REGISTRY, str(tmp_path / "in"), Streams(warehouse))
    original_df = read_stored_works(REGISTRY, warehouse)
    for _ in range(2):
        backfilled_df = backfill_registry(
            read_raw_records(REGISTRY, warehouse), warehouse
        )
        assert_same_rows(backfilled_df.drop(*get_backfill_column_names()), original_df)
        assert sorted(
            backfilled_df.select("doi", *get_backfill_column_names()).collect()
        ) == [
            ("a", None, None, [], ["u", None, None, "u"], date(2020, 1, 1)),
            ("b", 3, "é\n", None, None, None),
            ("c", None, None, None, None, None),
        ]
    write_file(4, make_record("d", 2020))
    run_feed(REGISTRY, str(tmp_path / "in"), Streams(warehouse))
    updated_df = read_stored_works(REGISTRY, warehouse)
    assert (updated_df.columns, updated_df.count()) == (backfilled_df.columns, 4)
