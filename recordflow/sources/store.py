"""Versioned tables on plain Parquet, with overwrite, append and merge support.

Each write goes to a new numbered subdirectory and is committed by its `_SUCCESS` marker. Nothing is
modified in place, so writes are atomic: an interrupted job leaves the table unchanged, and readers
never see a partial write. A table supports only one writer at a time.

Tables with a lookup key are laid out so that a batch of keys can be looked up without a full scan;
see `layout`. They are rewritten with more buckets whenever they outgrow their bucket count.
"""

import re
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from recordflow.operators.joins import semi_join
from recordflow.operators.sieve import HashPrefilter
from recordflow.operators.unions import union_all
from recordflow.scratch import COMPRESSION, checkpointed, create_session_dir
from recordflow.sources.filesystem import Location
from recordflow.sources.layout import (
    BUCKET,
    MONTH,
    SLOT,
    PrepartitionedLayout,
    Layout,
    Probe,
)

# Merges write only changed rows, but every read must apply them and every lookup must open every
# append. Compact once FEW_MERGES or more deltas total a quarter of the base size, or at MANY_MERGES.
FEW_MERGES = 8
MANY_MERGES = 256
HEAVY_SHARE = 0.25
# Number of times a table may double in size before it is rewritten with more buckets.
EXTRA_PARTITION_BITS = 2
# From this size, merges may have too many keys to broadcast, so full scans use a hash prefilter.
SIEVE_FROM_BYTES = 2**22

RowFilter = Callable[[DataFrame], DataFrame]

_WHOLE = "whole"
_COMPACTED = "compacted"
_APPENDED = "appended"
_MERGED = "merged"
_NUMBER, _DELETED = "_write_number", "_deleted"
_PART_NAME = re.compile(
    rf"(\d+)-({_WHOLE}|{_COMPACTED}|{_APPENDED}|{_MERGED})(?:-([\w.-]+))?"
)


@dataclass(frozen=True)
class _Part:
    path: str
    number: int
    kind: str
    tag: str | None


class Table:
    """A versioned Parquet table at `path`. Do not mix `append` and `merge` on the same table.

    `lookup_key` is a SQL expression over the columns used for merges or lookups, and `month_of` is
    one of its fields to partition by month. Both take effect on full rewrites; incremental writes
    follow the stored layout.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        lookup_key: str | None = None,
        month_of: str = "",
    ):
        self.spark = spark
        self.path = path
        self.lookup_key = lookup_key
        self._layout = Layout(lookup_key, month_of) if lookup_key else None
        self._base: tuple[_Part, DataFrame] | None = None

    def exists(self) -> bool:
        return bool(self._parts())

    def read(
        self, row_filter: RowFilter = lambda df: df, near: DataFrame | None = None
    ) -> DataFrame:
        """Return a snapshot of the table. Later writes do not affect the returned DataFrame.

        `row_filter` applies a filter or semi join. It runs before rows superseded by later merges
        are removed, so the rows it drops are never shuffled for that step. `near` is an optional
        single-column DataFrame of lookup keys; rows with other keys may be skipped.

        Very large key sets are looked up in batches, each materialized before the next is planned,
        so that each key still reads one page rather than its whole bucket.
        """
        layout = None if near is None else self._stored_layout(self._live_parts()[0])
        key_batches = layout.turns(near) if layout else [None]
        if len(key_batches) == 1:
            return self._read(row_filter, key_batches[0])

        def filter_by_keys(keys: DataFrame, df: DataFrame) -> DataFrame:
            keyed_df = df.withColumn("_sought", F.expr(layout.key))
            return semi_join(keyed_df, keys.toDF("_sought"), ["_sought"]).drop(
                "_sought"
            )

        batch_dfs = [
            checkpointed(self._read(partial(filter_by_keys, keys), keys))
            for keys in key_batches
        ]
        return row_filter(union_all(batch_dfs))

    def matching(self, lookup_df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Semi-join the table with `lookup_df` on `columns`, which must form the lookup key."""
        lookup_keys = self.keys_of(lookup_df.select(*columns))
        return self.read(lambda df: semi_join(df, lookup_df, columns), lookup_keys)

    def keys_of(self, df: DataFrame) -> DataFrame | None:
        """Return the lookup key of each row in `df`, or None if the table has no lookup key."""
        layout = self._stored_layout(self._live_parts()[0])
        return df.selectExpr(layout.key) if layout else None

    def replace(self, df: DataFrame, dealt: bool = False) -> str:
        """Overwrite the table with `df` and return the output directory.

        Set `dealt` to skip the shuffle if `df` is already partitioned by lookup key; see `dealing`.
        """
        return self._write(
            df, _WHOLE, _get_write_layout(self._sized(self._layout), dealt)
        )

    def append(self, df: DataFrame, tag: str | None = None) -> DataFrame:
        """Append `df` and return the stored rows. Idempotent: reusing a `tag` writes nothing."""
        existing_df = self.appended(tag) if tag else None
        if existing_df is not None:
            return existing_df
        data_parts, _ = self._live_parts()
        layout = self._stored_layout(data_parts) if data_parts else self._layout
        path = self._write(df, f"{_APPENDED}-{tag}" if tag else _APPENDED, layout)
        if layout and self._is_cluttered():
            self.compact()
        return self.spark.read.schema(df.schema).parquet(path)

    def appended(self, tag: str) -> DataFrame | None:
        """Return the rows appended under `tag`, or None if there is no such append."""
        parts = [part for part in self._parts() if part.tag == tag]
        return _filter_and_drop_layout_columns(self._scan(parts)) if parts else None

    def version(self) -> int:
        """Return the latest committed version, or 0 if there is none."""
        return max((part.number for part in self._parts()), default=0)

    def last_write(self) -> DataFrame:
        """Return the rows of the latest append or full rewrite, whichever is newer."""
        return _filter_and_drop_layout_columns(self._scan(self._live_parts()[0][-1:]))

    def appended_since(self, version: int) -> DataFrame:
        parts = [
            part
            for part in self._parts()
            if part.kind == _APPENDED and part.number > version
        ]
        return (
            _filter_and_drop_layout_columns(self._scan(parts))
            if parts
            else self.read().limit(0)
        )

    def merge(
        self,
        df: DataFrame,
        keys: Sequence[str],
        delete: DataFrame | None = None,
        dealt: bool = False,
    ) -> None:
        """Atomically upsert `df` on `keys` and remove the keys in `delete`.

        Each key may appear only once. Creates the table if it does not exist.
        """
        data_parts, _ = self._live_parts()
        if not data_parts:
            self.replace(df, dealt)
            return
        changes_df = df.withColumn(_DELETED, F.lit(False))
        if delete is not None:
            changes_df = union_all(
                [changes_df, delete.select(*keys, F.lit(True).alias(_DELETED))]
            )
        changes_df = changes_df.select(
            *df.columns, *_merge_metadata_columns(keys, self._next_number())
        )
        self._write(
            changes_df,
            _MERGED,
            _get_write_layout(self._stored_layout(data_parts), dealt),
        )
        if self._is_cluttered():
            self.compact()

    def compact(self) -> None:
        """Rewrite the table as a single part without changing its rows."""
        layout = self._layout or self._stored_layout(self._live_parts()[0])
        self._write(self.read(), _COMPACTED, self._sized(layout))

    def tidy(self) -> None:
        """Compact the table if appends have fragmented it. Tables with a lookup key auto-compact."""
        if len(self._live_parts()[0]) > FEW_MERGES and self._is_cluttered():
            self.compact()

    def superseded(self) -> list[str]:
        """Return directories that new readers no longer need, for a retention policy to delete."""
        data_parts, _ = self._live_parts()
        parts = self._parts(finished_only=False)
        return [
            part.path
            for part in parts
            if data_parts and part.number < data_parts[0].number
        ]

    def first_write(self) -> int:
        """Return the earliest version from which the table's content can still be replayed."""
        existing_versions = {part.number for part in self._parts(finished_only=False)}
        first_version = 1
        for part in self._parts():
            has_history_gap = (
                part.kind == _COMPACTED
                and not existing_versions.issuperset(range(first_version, part.number))
            )
            if part.kind == _WHOLE or has_history_gap:
                first_version = part.number
        return first_version

    def stream(self, reader: DataStreamReader, first: int) -> DataFrame:
        """Stream the rows of version `first` and of later committed overwrites and appends."""
        path_glob = f"{self.path}/{{{first:010d}-*,*-{_WHOLE},*-{_APPENDED}*}}"
        df = reader.schema(self.read().schema).parquet(
            path_glob, recursiveFileLookup=True
        )
        uncommitted_parts = set(self._parts(finished_only=False)) - set(self._parts())
        version_regex = r"/(\d+)-[^/]*/(?:_\w+=-?\d+/)*[^/]*\z"
        version = F.regexp_extract("_metadata.file_path", version_regex, 1).cast(
            "bigint"
        )
        return df.filter(
            (version >= first)
            & ~version.isin([part.number for part in uncommitted_parts])
        )

    def _read(self, row_filter: RowFilter, near: DataFrame | None) -> DataFrame:
        data_parts, merge_parts = self._live_parts()
        if not data_parts:
            raise FileNotFoundError(f"No table has been written to {self.path}.")
        layout = self._stored_layout(data_parts)
        base_df = self._scan_base(data_parts[0])
        probe = layout.probe(near) if layout and near is not None else None
        df = _filter_and_drop_layout_columns(base_df, probe)
        if append_paths := [part.path for part in data_parts[1:]]:
            appended_df = self.spark.read.schema(base_df.drop(BUCKET).schema).parquet(
                *append_paths
            )
            df = df.union(_filter_and_drop_layout_columns(appended_df, probe))
        if not merge_parts:
            return row_filter(df)

        changes_df = _filter_and_drop_layout_columns(self._scan(merge_parts), probe)
        keys = changes_df.schema[_DELETED].metadata["keys"]
        upserts_df = changes_df.filter(~F.col(_DELETED)).drop(_DELETED)
        all_versions_df = row_filter(
            union_all([df.withColumn(_NUMBER, F.lit(0)), upserts_df])
        )
        changed_keys_df = changes_df.select(
            F.struct(*keys).alias("_key"), F.col(_NUMBER).alias("_later")
        )
        is_superseded = (F.struct(*keys) == F.col("_key")) & (
            F.col(_NUMBER) < F.col("_later")
        )
        if probe or self._size(merge_parts) < SIEVE_FROM_BYTES:
            return all_versions_df.join(
                changed_keys_df, is_superseded, "left_anti"
            ).drop(_NUMBER)
        key_hash = F.xxhash64(
            *(F.col(key).cast(all_versions_df.schema[key].dataType) for key in keys)
        )
        prefilter = HashPrefilter(changes_df.select(key_hash))
        older_row_hash = F.when(F.col(_NUMBER) < merge_parts[-1].number, key_hash)
        retained_df = prefilter.suspects(all_versions_df, older_row_hash).join(
            changed_keys_df, is_superseded, "left_anti"
        )
        return (
            prefilter.cleared(all_versions_df, older_row_hash)
            .union(retained_df)
            .drop(_NUMBER)
        )

    def _parts(self, finished_only: bool = True) -> list[_Part]:
        globbed_paths = Location(self.spark, self.path).glob(
            "*/_SUCCESS" if finished_only else "*"
        )
        paths = [path.removesuffix("/_SUCCESS") for path in globbed_paths]
        matches = {
            path: _PART_NAME.fullmatch(path.rpartition("/")[2]) for path in paths
        }
        return [
            _Part(path, int(match[1]), match[2], match[3])
            for path, match in matches.items()
            if match
        ]

    def _live_parts(self) -> tuple[list[_Part], list[_Part]]:
        parts = self._parts()
        base_version = max(
            (part.number for part in parts if part.kind in (_WHOLE, _COMPACTED)),
            default=0,
        )
        live_parts = [part for part in parts if part.number >= base_version]
        merge_parts = [part for part in live_parts if part.kind == _MERGED]
        return [part for part in live_parts if part.kind != _MERGED], merge_parts

    def _stored_layout(self, data_parts: list[_Part]) -> Layout | None:
        return (
            Layout.stored_in(self._scan_base(data_parts[0]).schema)
            if data_parts
            else None
        )

    def _sized(self, layout: Layout | None) -> Layout | None:
        """Return the layout with enough buckets for the table's current size."""
        data_parts, merge_parts = self._live_parts()
        if not layout or not data_parts:
            return layout
        month_dirs = (
            Location(self.spark, data_parts[0].path).glob(f"{MONTH}=*")
            if layout.month_of
            else []
        )
        return layout.sized_for(
            self._size(data_parts + merge_parts) / max(len(month_dirs), 1)
        )

    def _is_cluttered(self) -> bool:
        (base_part, *append_parts), merge_parts = self._live_parts()
        delta_parts = append_parts + merge_parts
        layout = self._stored_layout([base_part])
        if layout and self._sized(layout).bits > layout.bits + EXTRA_PARTITION_BITS:
            return True
        if len(delta_parts) < FEW_MERGES:
            return False
        return len(delta_parts) >= MANY_MERGES or self._size(
            delta_parts
        ) >= HEAVY_SHARE * self._size([base_part])

    def _size(self, parts: list[_Part]) -> int:
        return sum(Location(self.spark, part.path).size() for part in parts)

    def _next_number(self) -> int:
        return 1 + max(
            (part.number for part in self._parts(finished_only=False)), default=0
        )

    def _scan(self, parts: list[_Part]) -> DataFrame:
        return self.spark.read.parquet(*(part.path for part in parts))

    def _scan_base(self, part: _Part) -> DataFrame:
        """Scan the large base part, reusing its file listing since committed parts are immutable."""
        if self._base is None or self._base[0] != part:
            self._base = part, self._scan([part])
        return self._base[1]

    def _write(self, df: DataFrame, label: str, layout: Layout | None) -> str:
        part_name = f"{self._next_number():010d}-{label}"
        if not _PART_NAME.fullmatch(part_name):
            raise ValueError(
                f"A tag may hold only letters, digits, '_', '.' and '-': {label!r}"
            )
        path = f"{self.path}/{part_name}"
        is_append = label.startswith(_APPENDED)
        writer = (
            layout.writer(df, label in (_WHOLE, _COMPACTED)) if layout else df.write
        )
        writer.option("compression", COMPRESSION)
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False)
        # Streams watch for appends, so stage them in a hidden directory and rename when complete.
        target = Location(
            self.spark, f"{self.path}/_{uuid.uuid4().hex}" if is_append else path
        )
        writer.parquet(target.uri)
        if layout and not target.glob(f"{{part-,{MONTH}=,{BUCKET}=}}*"):
            # An empty partitioned write produces no files, so add one to preserve the schema.
            layout.writer(df.limit(0), partitioned=False).parquet(target.uri, "append")
        if is_append:
            target.rename(path)
        Location(self.spark, f"{path}/_SUCCESS").touch()
        return path


def _filter_and_drop_layout_columns(
    df: DataFrame, probe: Probe | None = None
) -> DataFrame:
    """Apply the probe's filter, if given, and drop the layout columns."""
    return (probe.narrow(df) if probe else df).drop(SLOT, BUCKET, MONTH)


def _get_write_layout(layout: Layout | None, dealt: bool) -> Layout | None:
    return (
        PrepartitionedLayout(layout.key, layout.month_of, layout.bits)
        if layout and dealt
        else layout
    )


def _merge_metadata_columns(keys: Sequence[str], number: int) -> list[Column]:
    """Return the merge-on-read columns: the version, and a delete flag with the keys as metadata."""
    return [
        F.lit(number).cast("bigint").alias(_NUMBER),
        F.col(_DELETED).alias(_DELETED, metadata={"keys": list(keys)}),
    ]


class Warehouse:
    """A directory of named tables and the checkpoints of the streams that write to them."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    @classmethod
    def for_session(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse on shared storage that lasts until the application ends."""
        return cls(spark, create_session_dir(spark, "warehouse"))

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def table(
        self, name: str, lookup_key: str | None = None, month_of: str = ""
    ) -> Table:
        return Table(self.spark, self.path(name), lookup_key, month_of)

    def section(self, name: str) -> "Warehouse":
        """Return a nested warehouse for a job's private tables."""
        return Warehouse(self.spark, self.path(name))

    def progress_of(self, stream_name: str) -> str:
        """Return the checkpoint location from which a stream resumes."""
        return f"{self.root}/streams/{stream_name}"
