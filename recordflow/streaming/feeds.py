"""Streaming ingestion of a feed's files into its landing, versions and works tables."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from recordflow.operators.expectations import build_failure_counts
from recordflow.plans.works import Feed
from recordflow.plans.works.upkeep import append_versions, upsert_works
from recordflow.session import default_settings
from recordflow.sources.deliveries import SMALL_FILE_SETTINGS, stream_raw_files
from recordflow.sources.formats import is_record
from recordflow.sources.store import Warehouse
from recordflow.streaming.metrics import FAILURES, WARNINGS
from recordflow.streaming.runner import StreamStage, Streams, await_stages
from recordflow.streaming.watermark import start_watermarked_versions_stream


def run_feed(
    feed: Feed, folder: str, streams: Streams, watermark: timedelta | None = None
) -> dict[str, int]:
    """Ingest the new files in `folder` into the landing, versions and works tables.

    Files are parsed once, into the landing table, which the other two stages stream from. Returns
    the number of records dropped for a missing key, keyed by the rule name.
    """
    warehouse = streams.warehouse
    with default_settings(warehouse.spark, SMALL_FILE_SETTINGS):
        landing_stage = start_landing_stream(feed, folder, streams)
        reader = warehouse.spark.readStream.schema(_landing_schema(feed))
        if not streams.pace.interval:
            await_stages(landing_stage)
        records = reader.options(**streams.pace.source_options()).parquet(
            warehouse.path(feed.table("landing"))
        )
        works_stage = start_works_stream(feed, records, streams, origin="landing")
        return await_stages(
            landing_stage,
            works_stage,
            start_versions_stream(feed, records, streams, "landing", watermark),
        )


def start_landing_stream(feed: Feed, folder: str, streams: Streams) -> StreamStage:
    """Append the records of each new file to the landing table, and log corrupt files.

    In addition to its declared fields, each record has a `file_id`, `record_no`, `raw_record` and
    `landed_at` ingestion timestamp.
    """
    if streams.warehouse.table(feed.table("landing")).exists():
        raise ValueError(f"The {feed.name} feed of this warehouse runs on a schedule.")
    split_df = feed.files.cut(
        stream_raw_files(streams.warehouse.spark, folder, streams.pace)
    )
    sample_error = F.min(
        F.concat(F.lit(". For example, "), "file_path", F.lit(" "), "damage")
    )
    warning_message = F.concat(
        F.lit("Damaged files: "), F.count("damage"), sample_error
    ).alias("damaged")
    records = feed.files.parsed(
        split_df.observe(WARNINGS, warning_message).filter(is_record())
    )
    landing_df = records.withColumn("landed_at", F.current_timestamp()).drop(
        "file_path", "damage"
    )
    return streams.append(feed.table("landing"), landing_df)


def read_landing(feed: Feed, warehouse: Warehouse) -> DataFrame:
    """Read the landed records with only their declared fields."""
    return _read_landing_table(feed, warehouse, _landing_schema(feed))


def read_raw_records(feed: Feed, warehouse: Warehouse) -> DataFrame:
    """Read the landed records, including `record_no` and the original `raw_record` text."""
    schema = (
        _landing_schema(feed).add("record_no", "integer").add("raw_record", "string")
    )
    return _read_landing_table(feed, warehouse, schema)


def start_versions_stream(
    feed: Feed,
    records: DataFrame,
    streams: Streams,
    origin: str = "records",
    watermark: timedelta | None = None,
) -> StreamStage:
    """Append new versions, deduplicated against all history. Each `origin` has its own checkpoint.

    With a `watermark`, versions within that duration of the newest one skip the table lookup.
    """
    if watermark is not None:
        return start_watermarked_versions_stream(
            feed, records, streams, watermark, origin
        )
    return streams.each_portion(
        feed.table(f"{origin}_to_versions"),
        records,
        lambda batch_df: append_versions(feed, batch_df, streams.warehouse),
    )


def start_works_stream(
    feed: Feed, records: DataFrame, streams: Streams, origin: str = "records"
) -> StreamStage:
    """Upsert records, in any order, into the works table, and count those with a missing key."""
    return streams.each_portion(
        feed.table(f"{origin}_to_works"),
        records.observe(FAILURES, *build_failure_counts([feed.key_rule()])),
        lambda batch_df: upsert_works(feed, batch_df, streams.warehouse),
    )


def _read_landing_table(
    feed: Feed, warehouse: Warehouse, schema: StructType
) -> DataFrame:
    """Read the landing table, whether it was written by scheduled runs or by a stream."""
    table = warehouse.table(feed.table("landing"))
    if table.exists():
        return table.read().select(schema.names)
    return warehouse.spark.read.schema(schema).parquet(table.path)


def _landing_schema(feed: Feed) -> StructType:
    return feed.files.records_schema().add("landed_at", "timestamp")
