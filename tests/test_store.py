from pathlib import Path
from random import Random
from threading import current_thread, main_thread
from types import SimpleNamespace

import pytest
from py4j import protocol
from pyspark.sql import functions as F

from recordflow import scratch
from recordflow.sources import store
from recordflow.sources.filesystem import Location
from recordflow.sources.tables import read_table


@pytest.fixture(params=[None, "lower(key)"], ids=["plain", "with lookup key"])
def table(warehouse, request):
    return warehouse.table("things", request.param)


@pytest.fixture
def rows(spark):
    return lambda values: spark.createDataFrame(
        list(values.items()), "key string, value int"
    )


def content(table):
    return sorted(map(tuple, table.read().collect()), key=str)


def test_reader_keeps_snapshot_when_table_is_replaced(table, rows):
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(rows({"a": 1}))
    snapshot_df = table.read()
    table.replace(rows({"b": 2}))
    assert content(table) == [("b", 2)]
    assert snapshot_df.collect() == [("a", 1)]


def test_empty_table_preserves_schema(table, rows):
    table.replace(rows({}))
    assert table.matching(rows({}), ["key"]).columns == ["key", "value"]
    table.merge(rows({"a": 1}), ["key"])
    assert content(table) == [("a", 1)]


def test_append_is_idempotent_per_tag(table, rows):
    table.append(rows({"a": 1}), tag="monday")
    version = table.version()
    table.append(rows({"b": 2}))
    table.compact()
    assert table.append(rows({"c": 3}), tag="monday").collect() == [("a", 1)]
    assert content(table) == [("a", 1), ("b", 2)]
    assert table.appended_since(version).collect() == [("b", 2)]
    with pytest.raises(ValueError):
        table.append(rows({}), tag="../elsewhere")


def test_tidy_compacts_appends_into_one_directory(warehouse, rows, monkeypatch):
    monkeypatch.setattr(store, "FEW_MERGES", 2)
    table, last_writes = warehouse.table("log"), []
    for value in range(4):
        table.append(rows({"a": value}))
        table.tidy()
        last_writes.append(sorted(row.value for row in table.last_write().collect()))
    assert last_writes == [[0], [1], [0, 1, 2], [3]] and len(table.superseded()) == 3
    assert content(table) == [("a", value) for value in range(4)]


def test_glob_makes_bounded_number_of_jvm_calls(spark, tmp_path, monkeypatch):
    def spy_send_command(command, *args, **kwargs):
        if (
            command.startswith(protocol.CALL_COMMAND_NAME)
            and current_thread() is main_thread()
        ):
            jvm_calls.append(command)
        return original_send(command, *args, **kwargs)

    names = [*(f"{number:03d}" for number in range(300)), "a, b", "line\nfeed"]
    for name in names:
        (tmp_path / name).mkdir()
    location = Location(spark, str(tmp_path))
    client = spark.sparkContext._gateway._gateway_client
    original_send, jvm_calls = client.send_command, []
    monkeypatch.setattr(client, "send_command", spy_send_command)
    assert location.glob("*") == [f"file:{tmp_path}/{name}" for name in names]
    assert (
        0 < len(jvm_calls) < 10
        and location.glob("none*") == location.glob("none") == []
    )


def test_merge_upserts_and_deletes_by_key_and_triggers_compaction(
    table, rows, monkeypatch
):
    monkeypatch.setattr(store, "FEW_MERGES", 3)
    rng, expected = Random(3), {}
    for step in range(6):
        *upsert_keys, deleted_key = rng.sample(["a", "b", "c", "d", None], 3)
        upserts = dict.fromkeys(upsert_keys, step)
        table.merge(rows(upserts), ["key"], delete=rows({deleted_key: 0}))
        expected = {
            key: value
            for key, value in (expected | upserts).items()
            if key != deleted_key
        }
        assert content(table) == sorted(expected.items(), key=str)
        matched_df = table.matching(rows({"a": 0, None: 0}), ["key"])
        assert dict(matched_df.collect()) == {
            key: expected[key] for key in expected.keys() & {"a", None}
        }
    assert len(table.superseded()) == 4


def test_failed_write_leaves_table_unchanged(table, rows):
    table.replace(rows({"a": 1}))
    failing_df = rows({"a": 2}).withColumn("value", F.raise_error("lost").cast("int"))
    with pytest.raises(Exception, match="lost"):
        table.merge(failing_df, ["key"])
    table.replace(rows({"half": 0}))
    max(Path(table.path).glob("*/_SUCCESS")).unlink()
    assert content(table) == [("a", 1)]
    table.merge(rows({"b": 2}), ["key"])
    assert content(table) == [("a", 1), ("b", 2)]


def test_read_table_resolves_names_from_directories_and_catalog(
    spark, warehouse, table, rows
):
    table.replace(rows({"stored": 1}))
    rows({"plain": 2}).write.parquet(warehouse.path("plain"))
    rows({"viewed": 3}).createOrReplaceGlobalTempView("viewed")
    assert read_table(spark, warehouse.root, "things").collect() == [("stored", 1)]
    assert read_table(spark, warehouse.root, "plain").collect() == [("plain", 2)]
    assert read_table(spark, "catalog:global_temp", "viewed").collect() == [
        ("viewed", 3)
    ]


def test_temporary_folder_is_created_in_checkpoint_dir_and_cleaned_up(spark):
    with scratch.temporary_folder(spark, "trial") as temp_dir:
        path = Path(temp_dir.removeprefix("file:"))
        assert scratch.materialize_to_parquet(spark.range(3), temp_dir).count() == 3
        assert path.parent == Path(
            scratch.get_checkpoint_dir(spark).removeprefix("file:")
        )
    assert not path.exists()


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
