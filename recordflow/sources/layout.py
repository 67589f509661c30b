"""Parquet layout for keyed tables, optimized for data skipping on key lookups.

Rows are sorted by a hash of their key, called the slot. A lookup filters on the slots of its keys,
which lets standard Spark and Parquet skip data at three levels:

* Partition pruning: each bucket holds a range of slots, and larger tables have more buckets.
* Bloom filters: row groups that contain none of the requested slots are skipped.
* Page index: min/max slot statistics limit the read to one small page per key.

Lookup I/O therefore scales with the number of keys rather than the table size. When there are
enough keys to hit most pages, a hash prefilter still drops non-matching rows before any shuffle.
"""

import math
from dataclasses import asdict, dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, DataFrameWriter, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from recordflow.functions.dates import utc_day
from recordflow.operators.sieve import HashPrefilter
from recordflow.scratch import checkpointed
from recordflow.session import get_target_parallelism

SLOT, BUCKET, MONTH = "_slot", "_bucket", "_month"
SLOT_BITS, FOLDER_BYTES = 48, 2**27
# Parquet only skips pages for short IN lists, so longer lists are split across several scans.
# With more keys than these scans cover, most pages in a bucket contain a match anyway.
KEYS_PER_SCAN, SCANS_PER_FOLDER = 256, 8
# Maximum number of slots collected to the driver at once. Larger lookups run in batches.
MOST_KEYS = 2**16

_PARQUET_OPTIONS = {
    "parquet.page.row.count.limit": 128,
    "parquet.block.row.count.limit": 2**18,
    "parquet.bloom.filter.adaptive.enabled": True,
    f"parquet.bloom.filter.enabled#{SLOT}": True,
    f"parquet.bloom.filter.candidates.number#{SLOT}": 10,
    f"parquet.bloom.filter.fpp#{SLOT}": 0.0001,
}
# IN lists above this threshold are pushed down as a set; the page index uses only its min and max.
_IN_FILTER_THRESHOLD_SETTING = "spark.sql.parquet.pushdown.inFilterThreshold"


@dataclass(frozen=True)
class Layout:
    """Hash-partitions a table into `2 ** bits` buckets by the SQL expression `key`.

    If the key is a struct, `month_of` may name one of its date or timestamp fields. The table is
    then partitioned by that field's UTC month first, and by bucket within each month.
    """

    key: str
    month_of: str = ""
    bits: int = 0

    @classmethod
    def stored_in(cls, schema: StructType) -> "Layout | None":
        metadata = schema[SLOT].metadata if SLOT in schema.names else {}
        return cls(**metadata) if "bits" in metadata else None

    def sized_for(self, size: float) -> "Layout":
        """Return a copy with enough buckets for a table, or month partition, of `size` bytes."""
        return replace(self, bits=math.ceil(math.log2(max(size / FOLDER_BYTES, 1))))

    def writer(self, df: DataFrame, partitioned: bool) -> DataFrameWriter:
        """Return a writer that sorts rows by slot. Prefer `partitioned=False` for small writes."""
        layout_df = df.select("*", *self._places(df, F.expr(self.key)))
        tasks = max(
            get_target_parallelism(df.sparkSession), 2**self.bits if partitioned else 1
        )
        repartitioned_df = self._deal(layout_df, tasks)
        if not partitioned:
            return (
                repartitioned_df.drop(BUCKET)
                .sortWithinPartitions(SLOT)
                .write.options(**_PARQUET_OPTIONS)
            )
        partition_cols = [
            name for name in (MONTH, BUCKET) if name in repartitioned_df.columns
        ]
        writer = repartitioned_df.sortWithinPartitions(
            *partition_cols, SLOT
        ).write.partitionBy(*partition_cols)
        return writer.options(**_PARQUET_OPTIONS)

    def probe(self, keys: DataFrame) -> "Probe":
        """Build the data-skipping filter for a single-column DataFrame of lookup keys."""
        keys = keys.toDF("key")
        locations_df = keys.select(self._places(keys, F.col("key"))).distinct()
        max_keys = min(self._keys_worth_seeking(), MOST_KEYS)
        locations = locations_df.take(max_keys + 1)
        if len(locations) > max_keys:
            prefilter = HashPrefilter(keys.select(_slot(F.col("key"))))
            return Probe(locations_df.drop(SLOT).distinct().collect(), prefilter)
        return Probe(sorted(locations))

    def turns(self, keys: DataFrame) -> list[DataFrame]:
        """Split a column of lookup keys by slot range into batches that each fit one `probe`.

        Each range maps to its own buckets, so the batches together read no more than one lookup.
        """
        if self._keys_worth_seeking() <= MOST_KEYS:
            return [keys]
        distinct_keys = checkpointed(keys.toDF("key").distinct())
        if (
            not MOST_KEYS
            < (key_count := distinct_keys.count())
            <= self._keys_worth_seeking()
        ):
            return [distinct_keys]
        # Slots are uniformly distributed; the 25% headroom allows for random skew between ranges.
        num_batches = math.ceil(1.25 * key_count / MOST_KEYS)
        batch_id = F.floor(_slot(F.col("key")) / 2**SLOT_BITS * num_batches)
        return [distinct_keys.filter(batch_id == i) for i in range(num_batches)]

    def _deal(self, df: DataFrame, tasks: int) -> DataFrame:
        ranged_df = df.withColumn("_range", slot_range(F.expr(self.key), tasks))
        return ranged_df.hint("rebalance", tasks, "_range").drop("_range")

    def _keys_worth_seeking(self) -> int:
        return KEYS_PER_SCAN * SCANS_PER_FOLDER << self.bits

    def _places(self, df: DataFrame, key: Column) -> list[Column]:
        slot = _slot(key)
        bucket = F.shiftright(slot, SLOT_BITS - self.bits).cast("int")
        layout_cols = [slot.alias(SLOT, metadata=asdict(self)), bucket.alias(BUCKET)]
        if self.month_of:
            time_col = key[self.month_of]
            day = (
                time_col
                if df.select(time_col).dtypes[0][1] == "date"
                else utc_day(time_col)
            )
            layout_cols.append(
                F.coalesce(F.year(day) * 100 + F.month(day), F.lit(0)).alias(MONTH)
            )
        return layout_cols


class PrepartitionedLayout(Layout):
    """A layout that skips the write shuffle for rows already partitioned by slot range."""

    def _deal(self, df: DataFrame, tasks: int) -> DataFrame:
        return df


@dataclass(frozen=True)
class Probe:
    """A lookup filter: sorted slots with their partitions, or partitions and a hash prefilter."""

    places: list[Row]
    sieve: HashPrefilter | None = None

    def narrow(self, df: DataFrame) -> DataFrame:
        """Filter stored rows to candidates for the lookup. False positives may remain."""
        if not self.places:
            return df.limit(0)
        num_buckets = (
            len({location[BUCKET] for location in self.places})
            if BUCKET in df.columns
            else 1
        )
        offsets = range(0, len(self.places), KEYS_PER_SCAN)
        if SLOT not in self.places[0] or len(offsets) > SCANS_PER_FOLDER * num_buckets:
            pruned_df = _filter_by_values(df, self.places, (MONTH, BUCKET))
            return (
                self.sieve.suspects(pruned_df, F.col(SLOT)) if self.sieve else pruned_df
            )
        if int(df.sparkSession.conf.get(_IN_FILTER_THRESHOLD_SETTING)) < KEYS_PER_SCAN:
            df.sparkSession.conf.set(_IN_FILTER_THRESHOLD_SETTING, KEYS_PER_SCAN)
        chunks = (self.places[offset : offset + KEYS_PER_SCAN] for offset in offsets)
        scans = (
            _filter_by_values(df, chunk, (MONTH, BUCKET, SLOT)) for chunk in chunks
        )
        return reduce(lambda left, right: left.union(right), scans)


def slot_range(key: Column, min_ranges: int) -> Column:
    """Return the range ID of a key's slot. Slots are uniform, so no sampling is needed."""
    return F.shiftright(_slot(key), SLOT_BITS - min_ranges.bit_length())


def _slot(key: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(key), 64 - SLOT_BITS)


def _filter_by_values(
    df: DataFrame, locations: list[Row], names: tuple[str, ...]
) -> DataFrame:
    values_by_col = {
        name: {location[name] for location in locations}
        for name in names
        if name in df.columns
    }
    predicates = (
        f"{name} IN ({', '.join(map(str, sorted(values_by_col[name])))})"
        for name in values_by_col
    )
    return df.filter(" AND ".join(predicates) or "true")
