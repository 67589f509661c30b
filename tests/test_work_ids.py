"""Test that a single backfill assigns the same work IDs as processing each monthly release in turn.

All records are synthetic.
"""

from datetime import UTC, date, datetime

import pyarrow as pa
import pytest

from recordflow.plans.publishing import work_ids
from recordflow.plans.works import BIOMED, REGISTRY
from recordflow.sources.store import Table
from tests.support import rows_read

JANUARY, FEBRUARY, MARCH = (date(2024, month, 1) for month in (1, 2, 3))


def landed(record_id, month):
    return {
        "record_id": record_id,
        "landed_at": month and datetime(2024, month, 9, tzinfo=UTC),
    }


def article(record_id, month, pmid, doi, revised=2020):
    citation = {"pmid": {"_value": pmid}, "daterevised": {"year": str(revised)}}
    article_ids = {"articleidlist": {"articleid": [{"_idtype": "doi", "_value": doi}]}}
    return landed(record_id, month) | {
        "medlinecitation": citation,
        "pubmeddata": article_ids,
    }


@pytest.fixture
def delivery(spark, odd_tables, tmp_path):
    def create_feed_dfs(biomed_rows, registry_rows):
        feed_dfs = {}
        for feed, rows in {BIOMED: biomed_rows, REGISTRY: registry_rows}.items():
            schema = odd_tables[feed.table("records")].schema
            nullable_schema = pa.schema(field.with_nullable(True) for field in schema)
            path = str(tmp_path / feed.name)
            spark.createDataFrame(
                pa.Table.from_pylist(rows, nullable_schema)
            ).write.parquet(path)
            feed_dfs[feed] = spark.read.parquet(path)
        return feed_dfs

    return create_feed_dfs


def test_backfill_reads_records_once_and_writes_ids_once(spark, warehouse, delivery):
    versions = [
        landed(n, 1 + n % 3) | {"doi": f"10.1000/{n % 10}"} for n in range(20_000)
    ]
    feed_dfs = delivery([], versions)
    table = warehouse.table(work_ids.WORK_IDS_TABLE)
    scanned_row_count = rows_read(spark, lambda: work_ids.add_releases(feed_dfs, table))
    # Allow for an extra scan that reads only the landing timestamps to list the months.
    assert scanned_row_count < 2.2 * len(versions)
    assert table.version() == 2
    assert table.read().count() == 10


def test_edge_case_records_get_same_ids_after_restart(warehouse, delivery, monkeypatch):
    biomed_rows = [
        article(1, 1, pmid=7, doi=None),
        article(2, 2, pmid=7, doi="10.1000/b", revised=2021),
        article(3, 3, pmid=7, doi="10.1000/a", revised=2022),
        article(4, 1, pmid=8, doi=None, revised=2022),
        article(5, 2, pmid=8, doi="10.1000/stale"),
        article(6, 2, pmid=9, doi="10.1000/c"),
        article(6, 3, pmid=9, doi="10.1000/tied"),
        article(7, 2, pmid=None, doi="10.1000/keyless"),
        article(8, None, pmid=10, doi="10.1000/undated"),
    ]
    registry_rows = [landed(1, 1) | {"doi": "10.1000/Z"}] * 2 + [
        landed(2, 3) | {"doi": None}
    ]
    feed_dfs = delivery(biomed_rows, registry_rows)
    table = warehouse.table(work_ids.WORK_IDS_TABLE)

    def failing_merge(target_table, *args, original_merge=Table.merge):
        if (
            target_table.exists()
            and REGISTRY.name in target_table.path.rpartition("/")[2]
        ):
            raise InterruptedError
        original_merge(target_table, *args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "merge", failing_merge)
        work_ids.add_releases(feed_dfs, table)
    work_ids.add_releases(feed_dfs, table)

    assert sorted(table.read().drop("last_pmid").collect()) == [
        (1, "10.1000/z", None, JANUARY, MARCH, 1),
        (2, None, 7, JANUARY, JANUARY, 6),
        (3, None, 8, JANUARY, MARCH, 3),
        (4, "10.1000/b", None, FEBRUARY, FEBRUARY, 6),
        (5, "10.1000/c", None, FEBRUARY, MARCH, 5),
        (6, "10.1000/a", None, MARCH, MARCH, 6),
    ]
