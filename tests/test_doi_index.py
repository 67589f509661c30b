from pathlib import Path

import pytest

from recordflow.cli import main
from recordflow.plans.harvest import doi_index
from recordflow.plans.harvest.doi_index import DoiIndex
from recordflow.plans.inputs import Inputs
from recordflow.plans.works import BIOMED, REGISTRY
from tests.support import assert_same_rows, final_plan, run_sql_spec


def test_incrementally_loaded_index_joins_without_shuffle(
    spark, warehouse, odd_dir, settings
):
    inputs = Inputs(spark, odd_dir)
    index = DoiIndex.open(warehouse, "in_portions", buckets=3)
    for condition in ("record_id % 2 = 0", "true"):
        index.add_registry(inputs.records(REGISTRY).filter(condition))
    index.add_biomed(inputs.records(BIOMED))
    index.add_results(inputs.results())

    reopened = DoiIndex.open(warehouse, "under_another_name", buckets=50)
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    joined_dfs = {
        "harvest_frontier": reopened.frontier(),
        "doi_ledger": reopened.ledger(),
    }
    for name, df in joined_dfs.items():
        assert_same_rows(df, run_sql_spec(name, odd_dir))
        plan = final_plan(df)
        assert "Join" in plan and "Exchange" not in plan
    expected_retries = run_sql_spec("retry_fetches", odd_dir).select(["doi"])
    assert_same_rows(reopened.frontier(retry_failed=True), expected_retries)
    with pytest.raises(ValueError, match="not the index of this warehouse"):
        DoiIndex.open(warehouse.section("other"), "in_portions")


def test_compaction_adds_buckets_and_preserves_results_even_if_interrupted(
    spark, warehouse, odd_dir, settings, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    inputs = Inputs(spark, odd_dir)
    index = DoiIndex.open(warehouse, "compacted", buckets=1)
    other_handle = DoiIndex.open(warehouse, "opened_before")
    for _ in range(3):
        index.add_registry(inputs.records(REGISTRY))
    index.add_results(inputs.results())
    assert not index.is_cluttered()
    monkeypatch.setattr(doi_index, "MANY_FILES", 3)
    assert index.is_cluttered()

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(DoiIndex, "_finish", interrupt)
        index.compact(buckets=7)
    assert (index.buckets, index.superseded()) == (1, [])
    assert_same_rows(index.frontier(), run_sql_spec("harvest_frontier", odd_dir))

    root = Path(warehouse.path("doi_index"))
    total_bytes = sum(
        file.stat().st_size for file in root.glob("*-1/registry_dois/*.parquet")
    )
    monkeypatch.setattr(doi_index, "BUCKET_BYTES", total_bytes // 3 + 1)
    index.compact()
    assert index.buckets == len(list(root.glob("*-3/registry_dois/*.parquet"))) == 3
    assert len(index.superseded()) == 2 and not index.is_cluttered()
    registry_df = spark.table("compacted.registry_dois")
    assert 0 < registry_df.count() == registry_df.select("doi").distinct().count()

    other_handle.add_biomed(inputs.records(BIOMED))
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert_same_rows(index.ledger(), run_sql_spec("doi_ledger", odd_dir))
    unharvested_df = registry_df.join(
        spark.table("compacted.harvested_dois"), "doi", "left_anti"
    )
    assert "Exchange" not in final_plan(index.frontier()) + final_plan(unharvested_df)


def test_rate_limited_harvest_reads_frontier_from_index(spark, warehouse, odd_dir):
    def run_cli(*args):
        main([*args, "--warehouse", warehouse.root], spark)

    for name in ("registry_records", "harvest_results"):
        run_cli("import", name, "--source", odd_dir)
    offline_args = "--recorded-pages", f"{odd_dir}/publisher_pages.parquet"
    run_cli(
        "harvest",
        "backlog",
        "--index",
        "for_harvests",
        "--buckets",
        "2",
        "--paced",
        *offline_args,
    )
    fetched_df = (
        warehouse.table("harvest_results")
        .appended_since(1)
        .drop("s3_path", "last_harvested")
    )
    assert_same_rows(fetched_df, run_sql_spec("frontier_fetches", odd_dir))
    run_cli("index", "for_harvests")
    index = DoiIndex.open(warehouse, "for_harvests")
    assert index.frontier().isEmpty()
    run_cli("index", "for_harvests", "--compact", "--buckets", "4")
    assert index.buckets == 4 and index.frontier().isEmpty()
