"""End-to-end tests that run CLI jobs in sequence against a shared warehouse."""

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from recordflow.cli import main
from recordflow.plans.harvest.queries import harvest_frontier
from recordflow.plans.inputs import Inputs
from recordflow.plans.works import BIOMED, REGISTRY, REPOSITORY
from recordflow.sources.formats import DIRECTORY_FORMAT
from tests.brute_force import assign_record_ids, build_landing_rows
from tests.support import assert_same_rows, to_dicts, run_sql, run_sql_spec


@pytest.fixture
def run(spark, warehouse):
    return lambda *args: main([*map(str, args), "--warehouse", warehouse.root], spark)


def test_pipeline_from_raw_files_to_reports(
    spark, run, warehouse, odd_dir, odd_tables, capsys
):
    inputs = Inputs(spark, odd_dir)
    record_tables = {}
    input_dirs = {}
    for feed in (REGISTRY, BIOMED, REPOSITORY):
        files = to_dicts(odd_tables[feed.table("files")])
        record_tables[feed.table("records")] = assign_record_ids(
            build_landing_rows(files, feed.files)
        )
        input_dirs[feed] = inputs.restored_archive(feed.name, feed.files)

    for _ in range(2):
        run(
            "refresh",
            "--registry-files",
            input_dirs[REGISTRY],
            "--biomed-files",
            input_dirs[BIOMED],
        )
        assert_same_rows(
            warehouse.table("merged_works").read(),
            run_sql_spec("merged_works", **record_tables),
        )
    run("feed-run", "repository", "--files", input_dirs[REPOSITORY])
    with pytest.raises(ValueError, match="runs on a schedule"):
        run("feed", "repository", "--files", input_dirs[REPOSITORY])
    with pytest.raises(ValueError, match="runs as a stream"):
        run("feed-run", "registry", "--files", input_dirs[REGISTRY])
    run("directory", "--files", inputs.restored_archive("directory", DIRECTORY_FORMAT))
    assert not warehouse.table("directory_articles").read().isEmpty()

    run("merge")
    run("additions")
    run("follow", "feed-volume")
    run("metrics")
    assert '"stream":"feed_volume"' in capsys.readouterr().out
    copy_count = (
        warehouse.table("added_works").read().groupBy().sum("copies").first()[0]
    )
    assert warehouse.table("added_work_locations").read().count() == copy_count
    run("harvest", "stream", "--recorded-pages", f"{odd_dir}/publisher_pages.parquet")
    assert not warehouse.table("feed_volume").read().isEmpty()
    assert harvest_frontier(spark, warehouse.root).isEmpty()

    for name in ("authorships", "best_repository_copy", "doi_cleanup"):
        run("query", name)
        assert_same_rows(
            warehouse.table(f"results/{name}").read(),
            run_sql_spec(name, **record_tables),
        )


def test_harvest_appends_to_imported_results(
    run, warehouse, odd_dir, odd_tables, capsys
):
    offline_args = [
        "--source",
        odd_dir,
        "--recorded-pages",
        f"{odd_dir}/publisher_pages.parquet",
    ]
    results = warehouse.table("harvest_results")
    initial_count = len(odd_tables["harvest_results"])
    run("import", "harvest_results", "--source", odd_dir)
    with pytest.raises(FileExistsError):
        run("import", "harvest_results", "--source", odd_dir)
    run("harvest", "run", "--limit", 5, "--batch-size", 2, "--tasks", 2, *offline_args)
    assert results.read().count() == initial_count + 5
    run("harvest", "backlog", "--instalment-size", 1000, *offline_args)
    assert results.read().count() == initial_count + len(
        run_sql_spec("harvest_frontier", odd_dir)
    )

    run("compact", "harvest_results")
    run("superseded", "harvest_results")
    assert len(capsys.readouterr().out.split()) == 3
    run("follow", "harvest-progress")
    expected = run_sql_spec(
        "harvest_progress", harvest_results=results.read().toArrow()
    )
    assert_same_rows(warehouse.table("harvest_progress").read(), expected)


@pytest.mark.parametrize(
    "command, table, statement",
    [
        ("screen", "expectation_report", "expectation_report"),
        ("follow doi-links", "doi_links", "first_doi_links"),
        ("withdrawals --purge", "repository_withdrawals", "repository_withdrawals"),
        ("harvest content", "harvested_content", "registry_fetches"),
    ],
)
def test_jobs_read_from_external_source(
    run, warehouse, odd_dir, command, table, statement
):
    offline_args = ["--recorded-pages", f"{odd_dir}/publisher_pages.parquet"]
    run(
        *command.split(),
        "--source",
        odd_dir,
        *(offline_args if "harvest" in command else []),
    )
    expected = run_sql_spec(statement, odd_dir)
    assert_same_rows(
        warehouse.table(table).read().select(expected.column_names), expected
    )


def test_organisations_load_and_resync(run, warehouse, odd_dir, odd_tables, tmp_path):
    snapshots = odd_tables["organisation_snapshots"]
    for agg_func, options in ((pc.min, []), (pc.max, ["--resync"])):
        day = agg_func(snapshots["snapshot_date"])
        pq.write_table(
            snapshots.filter(pc.field("snapshot_date") == day), tmp_path / f"{day}"
        )
        run("organisations", "--snapshot", tmp_path / f"{day}", *options)
    assert_same_rows(
        warehouse.table("organisations").read(),
        run_sql_spec("organisation_load", odd_dir),
    )


def deliver(input_dir, files, feed):
    input_dir.mkdir(exist_ok=True)
    for file in files:
        (input_dir / f"{file['file_id']}.{feed.files.extension}").write_bytes(
            file["body"].encode()
        )
    return input_dir


def test_catalogue_updates_from_feeds_in_same_warehouse(
    run, warehouse, odd_tables, tmp_path
):
    files = {
        feed: to_dicts(odd_tables[feed.table("files")]) for feed in (REGISTRY, BIOMED)
    }
    for batch in (slice(3), slice(3, None)):
        for feed in files:
            run(
                "feed",
                feed.name,
                "--files",
                deliver(tmp_path / feed.name, files[feed][batch], feed),
            )
        run("follow", "catalogue")
    record_tables = {
        f.table("records"): assign_record_ids(build_landing_rows(files[f], f.files))
        for f in files
    }
    assert_same_rows(
        warehouse.table("merged_works").read(),
        run_sql_spec("merged_works", **record_tables),
    )


def test_queries_include_imported_and_streamed_records(
    spark, run, warehouse, odd_dir, odd_tables, tmp_path
):
    files = to_dicts(odd_tables["registry_files"])
    for name in ("registry_records", "biomed_records"):
        run("import", name, "--source", odd_dir)
    run(
        "feed",
        "registry",
        "--files",
        deliver(tmp_path / "in", files, REGISTRY),
        "--watermark",
        7,
    )
    streamed_records = assign_record_ids(
        build_landing_rows(files, REGISTRY.files), first_id=2**62
    )
    all_records = run_sql(
        "FROM old UNION ALL BY NAME FROM fed",
        old=odd_tables["registry_records"],
        fed=streamed_records,
    )
    for name in ("registry_works", "funder_outputs"):
        run("query", name)
        expected = run_sql_spec(name, registry_records=all_records)
        assert_same_rows(warehouse.table(f"results/{name}").read(), expected)
    expected = run_sql_spec("merged_works", odd_dir, registry_records=all_records)
    for job in (["merge"], ["follow", "catalogue"]):
        run(*job)
        assert_same_rows(warehouse.table("merged_works").read(), expected)
    run("publish", "--database", "from_the_command_line", "--tables", "merged_works")
    assert_same_rows(spark.table("from_the_command_line.merged_works"), expected)
