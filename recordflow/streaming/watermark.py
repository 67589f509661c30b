"""Deduplicate record versions with bounded state, for continuously running feeds.

Most duplicates arrive within days of their version time. Spark's state store tracks only those
recent versions and evicts them as the watermark advances. A recent version that is not in the state
is therefore new, and is appended without a lookup in the target table.

On its own, a watermark would silently drop all older records. Here only narrow (key, version) pairs
go through the stateful operator, while the full records bypass it. Late and undated records are
checked against the target table, so the result is the same as without a watermark.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.functions.dates import utc_midnight
from recordflow.operators.joins import semi_join
from recordflow.operators.unions import union_all
from recordflow.plans.works import Feed
from recordflow.plans.works.upkeep import load_versions, unstored, versions_table
from recordflow.scratch import temporary_folder, materialize_to_parquet
from recordflow.sources.store import Table
from recordflow.streaming.runner import StreamStage, Streams, deduplicate_before_shuffle


def start_watermarked_versions_stream(
    feed: Feed,
    records: DataFrame,
    streams: Streams,
    delay: timedelta,
    origin: str = "records",
) -> StreamStage:
    """Start a stream that appends new versions, keeping state for those within `delay` of the latest."""
    seconds = int(delay.total_seconds())
    dedup_keys = [feed.key_name, feed.version_name]
    keys_df = records.select(feed.key(), feed.version(), feed.version_time()).toDF(
        *dedup_keys, "time"
    )
    watermarked_df = deduplicate_before_shuffle(
        keys_df.dropna(subset="time")
    ).withWatermark("time", f"{seconds} seconds")
    first_seen_df = watermarked_df.dropDuplicatesWithinWatermark(dedup_keys).select(
        F.struct(*dedup_keys).alias("first")
    )
    combined_df = union_all(
        [records.select(F.struct("*").alias("record")), first_seen_df]
    )
    deduplicator = _VersionDeduplicator(
        feed, versions_table(feed, streams.warehouse), seconds
    )
    return streams.each_portion(
        feed.table(f"{origin}_to_recent_versions"), combined_df, deduplicator.append
    )


class _VersionDeduplicator:
    """Tracks which versions can be deduplicated from streaming state alone. Times are epoch microseconds.

    Those versions must be later than Spark's watermark, which never exceeds the latest version minus
    the delay. They must also be later than everything stored when the stream started, since another
    job, or this one before a restart, may have written versions that are missing from the state.
    """

    def __init__(self, feed: Feed, table: Table, seconds: int):
        self._feed = feed
        self._table = table
        self._delay = seconds * 10**6
        self._floor = self._newest = (
            self._latest_in(table.read())[1] if table.exists() else 0
        )

    def append(self, portion: DataFrame) -> None:
        feed = self._feed
        table = self._table
        dedup_keys = [self._feed.key_name, self._feed.version_name]
        if not table.exists():
            # Every version is new, so a single pass over the batch is enough. It also populates the state.
            load_versions(feed, _unpack_records(portion), table)
            self._newest = self._latest_in(table.read())[1]
            return
        with temporary_folder(table.spark, "recent") as temp_dir:
            portion = materialize_to_parquet(portion, temp_dir)
            versions_df = materialize_to_parquet(
                feed.versions(_unpack_records(portion)), temp_dir
            )
            version_count, latest_time = self._latest_in(versions_df)
            if version_count:
                cutoff_time = max(self._floor, self._newest - self._delay)
                is_recent = (self._time_in(versions_df) > cutoff_time).eqNullSafe(True)
                first_seen_df = portion.dropna(subset="first").select("first.*")
                new_recent_df = semi_join(
                    versions_df.filter(is_recent), first_seen_df, dedup_keys
                )
                table.append(
                    new_recent_df.union(
                        unstored(feed, versions_df.filter(~is_recent), table)
                    )
                )
        self._newest = max(self._newest, latest_time)

    def _time_in(self, versions_df: DataFrame) -> Column:
        version_col = F.col(self._feed.version_name)
        is_date = dict(versions_df.dtypes)[self._feed.version_name] == "date"
        return F.unix_micros(utc_midnight(version_col) if is_date else version_col)

    def _latest_in(self, versions_df: DataFrame) -> tuple[int, int]:
        """Return the version count and the latest version time, floored at 0 (Spark's initial watermark)."""
        latest_time = F.greatest(F.max(self._time_in(versions_df)), F.lit(0))
        return versions_df.agg(F.count("*"), latest_time).first()


def _unpack_records(portion: DataFrame) -> DataFrame:
    return portion.dropna(subset="record").select("record.*")
