"""Streaming aggregations that monitor the feeds and the harvester, each with its own table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.functions.dates import utc_day
from recordflow.operators.unions import union_all
from recordflow.plans.harvest.reports import RUN_GAP_SECONDS, host
from recordflow.plans.quality.records import arrivals
from recordflow.plans.works import Feed
from recordflow.streaming.runner import StreamStage, Streams, deduplicate_stream

VOLUME_TABLE = "feed_volume"
PROGRESS_TABLE = "harvest_progress"
EPISODES_TABLE = "host_block_episodes"

# Forbidden and Too Many Requests: the HTTP statuses that indicate a host is blocking the harvester.
BLOCKED_STATUS_CODES = (403, 429)

_PRECISE_TIMESTAMP_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def watch_feed_volume(
    records: Mapping[Feed, DataFrame], streams: Streams
) -> StreamStage:
    """Count records, null keys and distinct versions per source and version date."""
    arrivals_df = union_all(arrivals(feed, df) for feed, df in records.items())
    arrivals_df = arrivals_df.drop("landed_at").dropna(subset="version")
    new_versions_df = deduplicate_stream(arrivals_df.dropna(subset="key")).withColumn(
        "is_new", F.lit(True)
    )
    is_record = F.col("is_new").isNull()
    volume_df = (
        union_all([arrivals_df, new_versions_df])
        .groupBy("source", utc_day(F.col("version")).alias("version_day"))
        .agg(
            F.count_if(is_record).alias("records"),
            F.count_if(F.col("key").isNull()).alias("without_key"),
            F.count("is_new").alias("versions"),
        )
    )
    return _start_upsert_stream(
        VOLUME_TABLE, volume_df, ["source", "version_day"], streams
    )


def watch_harvest_progress(results: DataFrame, streams: Streams) -> StreamStage:
    """Count fetches, errors and soft blocks in one-hour windows that slide every 15 minutes."""
    fetches_df = _deduplicate_results(
        results, F.col("error").isNotNull().alias("failed"), "is_soft_block"
    )
    processed_count = F.count("*")
    error_count = F.count_if("failed")
    windowed_df = fetches_df.groupBy(
        F.window("last_harvested", "1 hour", "15 minutes")
    ).agg(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        processed_count.alias("processed"),
        error_count.alias("errors"),
        F.count_if("is_soft_block").alias("soft_blocks"),
        (100 * error_count / processed_count).alias("error_pct"),
    )
    return _start_upsert_stream(
        PROGRESS_TABLE, windowed_df.drop("window"), ["window_start"], streams
    )


def watch_block_episodes(results: DataFrame, streams: Streams) -> StreamStage:
    """Group each host's blocked requests into episodes using session windows.

    A late result can merge two episodes, so the table is overwritten after each micro-batch. It
    stays small: a host has at most one episode per session gap, regardless of request volume.
    """
    is_blocked = F.col("is_soft_block") | F.col("code").isin(*BLOCKED_STATUS_CODES)
    blocked_df = _deduplicate_results(
        results.filter(is_blocked & host().isNotNull()), host()
    )
    episode_window = F.session_window("last_harvested", f"{RUN_GAP_SECONDS} seconds")
    episodes_df = blocked_df.groupBy("host", episode_window).agg(
        F.min("last_harvested").alias("episode_start"),
        F.max("last_harvested").alias("episode_end"),
        F.count("*").alias("refusals"),
    )
    table = streams.warehouse.table(EPISODES_TABLE)
    episodes_df = episodes_df.drop("session_window")
    return streams.each_portion(
        EPISODES_TABLE, episodes_df, table.replace, mode="complete"
    )


def _deduplicate_results(results: DataFrame, *columns: Column | str) -> DataFrame:
    """Deduplicate timestamped results, keeping only the timestamp, `columns` and a row hash in state."""
    # Adding zero normalises -0.0 to 0.0, so that equal values hash the same.
    row_struct = F.struct("*").withField("elapsed", F.col("elapsed") + 0.0)
    digest = F.unhex(F.md5(F.to_json(row_struct, _PRECISE_TIMESTAMP_OPTIONS))).alias(
        "digest"
    )
    timestamped_df = results.dropna(subset="last_harvested")
    return deduplicate_stream(timestamped_df.select(digest, "last_harvested", *columns))


def _start_upsert_stream(
    name: str, aggregated_df: DataFrame, keys: Sequence[str], streams: Streams
) -> StreamStage:
    table = streams.warehouse.table(name)
    return streams.each_portion(
        name, aggregated_df, lambda batch_df: table.merge(batch_df, keys), mode="update"
    )
