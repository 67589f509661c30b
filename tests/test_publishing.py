import gzip
import json
from collections import Counter, defaultdict
from datetime import UTC, date, datetime
from pathlib import Path

import pyarrow.compute as pc
import pytest

from recordflow.cli import main
from recordflow.plans.catalogue.queries import work_locations
from recordflow.plans.inputs import Inputs
from recordflow.plans.publishing import queries
from recordflow.plans.publishing.export import get_latest_export_path, export
from recordflow.plans.publishing.jobs import export_catalogue
from recordflow.plans.publishing.tables import PUBLISHED_TABLES, publish
from recordflow.plans.publishing.work_ids import WORK_IDS_TABLE
from tests.odd_tables import write_tables
from tests.support import assert_same_rows, to_dicts, run_sql_spec

RECORD_TABLES = ("biomed_records", "registry_records")


def test_published_tables_are_readable_by_name_and_fully_overwritten(
    spark, warehouse, odd_dir, odd_tables
):
    report = {
        row.table_name: row
        for row in queries.catalogue_publish(spark, odd_dir, "shelf").collect()
    }
    assert report.keys() == PUBLISHED_TABLES.keys()
    spec_by_table = {name: name for name in PUBLISHED_TABLES if name.endswith("works")}
    for name, spec_name in (
        spec_by_table | {"organisations": "organisation_feed"}
    ).items():
        expected = run_sql_spec(spec_name, odd_dir)
        metadata = PUBLISHED_TABLES[name]
        key_count = pc.count_distinct(expected[metadata.key]).as_py()
        assert_same_rows(spark.table(f"shelf.{name}"), expected)
        assert report[name] == (
            name,
            f"shelf.{name}",
            metadata.quality,
            *expected.shape,
            key_count,
        )
        assert spark.catalog.getTable(f"shelf.{name}").description == metadata.comment
    assert_same_rows(
        spark.table("shelf.harvest_results"), odd_tables["harvest_results"]
    )

    merged_df = spark.table("shelf.merged_works")
    for df in (merged_df.filter("pmid IS NULL"), merged_df.select("doi").limit(0)):
        expected = to_dicts(df)
        (report_row,) = publish({"merged_works": df}, "shelf", warehouse).collect()
        assert (report_row.quality, report_row.row_count) == ("gold", len(expected))
        assert_same_rows(spark.table("shelf.merged_works"), expected)


def test_export_preserves_all_works_and_replaces_previous_export(
    spark, odd_dir, tmp_path
):
    edges = to_dicts(run_sql_spec("citation_edges", odd_dir))
    locations_by_work = defaultdict(set)
    for row in work_locations(spark, odd_dir).collect():
        locations_by_work[row.work_key].add((row.source, row.location_id))
    expected = []
    for work in to_dicts(run_sql_spec("keyed_works", odd_dir)):
        key, updated_at = work["work_key"], work["last_updated_date"]
        derived_fields = {
            "cited_by": sum(edge["cited_key"] == key for edge in edges),
            "referenced_works": sorted(
                e["cited_key"] for e in edges if e["citing_key"] == key
            ),
            "locations": [
                {"source": source, "location_id": location_id}
                for source, location_id in sorted(locations_by_work[key])
            ],
            "updated_month": (
                f"{updated_at.astimezone(UTC):%Y-%m}" if updated_at else "unknown"
            ),
        }
        expected.append({"work_key": key} | work | derived_fields)
    output_dir = str(tmp_path)
    exported_df = export_catalogue(Inputs(spark, odd_dir), output_dir)
    assert_same_rows(export(exported_df, len(expected), output_dir), expected)

    with pytest.raises(RuntimeError, match="but there are 1 works"):
        export(exported_df, 1, output_dir)
    export_dir = Path(get_latest_export_path(spark, output_dir).removeprefix("file:"))
    assert export_dir.name.endswith("2")
    manifest_lines = [
        line
        for part in export_dir.glob("manifest/part*")
        for line in part.read_text().splitlines()
    ]
    assert Counter(
        tuple(json.loads(line).values()) for line in manifest_lines
    ) == Counter(
        (
            str(file.relative_to(export_dir)),
            file.stat().st_size,
            gzip.decompress(file.read_bytes()).count(b"\n"),
        )
        for file in export_dir.glob("works/updated_month=*/*.json.gz")
    )
    assert export(exported_df.limit(0), 0, output_dir).isEmpty()


def filter_landed_until(tables: dict, month: date) -> dict:
    def has_landed(row: dict) -> bool:
        return row["landed_at"].date().replace(day=1) <= month

    return {
        name: tables[name].filter(list(map(has_landed, to_dicts(tables[name]))))
        for name in RECORD_TABLES
    }


def reference_assign_ids(tables: dict) -> list[dict]:
    def get_work_key(row: dict) -> tuple:
        return (None, row["pmid"]) if row["doi"] is None else (row["doi"].lower(), None)

    landing_times = [
        time for name in RECORD_TABLES for time in tables[name]["landed_at"].to_pylist()
    ]
    id_rows, last_pmid = {}, {}
    for month in sorted({time.date().replace(day=1) for time in landing_times}):
        release = to_dicts(
            run_sql_spec("merged_works", **filter_landed_until(tables, month))
        )
        active_works = {get_work_key(row): row["pmid"] for row in release}
        for doi, pmid in sorted(active_works, key=lambda key: (key[0] is None, key)):
            new_row = {
                "work_id": len(id_rows) + 1,
                "doi": doi,
                "pmid": pmid,
                "first_release": month,
            }
            id_rows.setdefault((doi, pmid), new_row)["last_release"] = month
        last_pmid |= active_works
    candidates = to_dicts(
        run_sql_spec(
            "merge_candidates", **{name: tables[name] for name in RECORD_TABLES}
        )
    )
    for work_key, row in id_rows.items():
        successors = (
            [work_key]
            if work_key in active_works
            else [
                get_work_key(c) for c in candidates if c["pmid"] == last_pmid[work_key]
            ]
        )
        row["current_id"] = min(
            id_rows[successor]["work_id"] for successor in successors
        )
    return list(id_rows.values())


def test_work_ids_match_reference_implementation(spark, odd_dir, odd_tables):
    expected = reference_assign_ids(odd_tables)
    assert any(row["current_id"] != row["work_id"] for row in expected)
    assert_same_rows(queries.stable_work_ids(spark, odd_dir), expected)


def test_work_ids_are_stable_across_incremental_and_repeated_releases(
    spark, warehouse, odd_dir, odd_tables, tmp_path
):
    earlier_dir = write_tables(
        filter_landed_until(odd_tables, date(2024, 1, 1)), tmp_path
    )
    # Once the later months are released, the first month's records are no longer needed.
    since_may = pc.field("landed_at") >= datetime(2024, 5, 1, tzinfo=UTC)
    later_tables = {name: odd_tables[name].filter(since_may) for name in RECORD_TABLES}
    for source in (
        earlier_dir,
        odd_dir,
        write_tables(later_tables, tmp_path / "later"),
    ):
        main(["release", "--source", source, "--warehouse", warehouse.root], spark)
    work_ids_df = warehouse.table(WORK_IDS_TABLE).read().drop("last_pmid")
    assert_same_rows(work_ids_df, reference_assign_ids(odd_tables))
