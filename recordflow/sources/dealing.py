"""Deduplicate and join within the shuffle that partitions a keyed table for writing.

The table layout partitions rows by slot range, which co-locates all rows with the same lookup key.
A job can run its final step in those same tasks, so full rows are shuffled once instead of twice.
Write the results of these functions with `dealt=True` to mark them as pre-partitioned.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordflow.operators.ranking import best_per_key
from recordflow.operators.unions import union_all
from recordflow.session import get_target_parallelism
from recordflow.sources.layout import slot_range

# Ranges are hash-partitioned across tasks, so several per task are needed to balance the load.
RANGES_PER_TASK = 8

_RANGE = "_range"
_KEY = "_lookup_key"
_ROW = "_row"
_PARTNER = "_partner"


def dealt_best(
    rows: DataFrame,
    keys: Sequence[Column | str],
    order: Sequence[Column | str],
    names: Sequence[str],
    lookup_key: str,
) -> DataFrame:
    """Return the top-ranked row per key, like `best_per_key`, partitioned by `lookup_key`.

    `lookup_key` is a SQL expression that refers to the flat `keys` by their aliases in `names`.
    """
    key_columns = [f"_key{i}" for i in range(len(keys))]
    keyed = rows.select("*", *keys).toDF(*rows.columns, *key_columns)
    # Deduplicate map-side before the shuffle so that a hot key cannot overload a single task.
    candidates = _deduplicate_within_batches(
        keyed.sortWithinPartitions(*key_columns, *order), key_columns
    )
    partitioned = _repartition_by_slot_range(
        candidates.withColumns(dict(zip(names, map(F.col, key_columns)))),
        F.expr(lookup_key),
    )
    return best_per_key(partitioned, [_RANGE, *key_columns], order).select(
        *rows.columns
    )


def dealt_left_join(
    left: DataFrame, right: DataFrame, on: str, left_key: Column, right_key: Column
) -> DataFrame:
    """Left join two DataFrames, partitioning the result by lookup key.

    Assumes few rows per lookup key. Matching rows must have the same lookup key.
    """
    sides = [
        left.select(left_key.alias(_KEY), on, F.struct("*").alias(_ROW)),
        right.dropna(subset=on).select(
            right_key.alias(_KEY), on, F.struct(*right.drop(on).columns).alias(_PARTNER)
        ),
    ]
    right_matches = F.collect_list(_PARTNER).over(Window.partitionBy(_RANGE, _KEY, on))
    cogrouped = (
        _repartition_by_slot_range(union_all(sides), F.col(_KEY))
        .withColumn(_PARTNER, right_matches)
        .dropna(subset=_ROW)
    )
    joined = cogrouped.select(_ROW, F.explode_outer(_PARTNER).alias(_PARTNER))
    return joined.select(f"{_ROW}.*", f"{_PARTNER}.*")


def _repartition_by_slot_range(rows: DataFrame, key: Column) -> DataFrame:
    num_ranges = RANGES_PER_TASK * get_target_parallelism(rows.sparkSession)
    return rows.withColumn(_RANGE, slot_range(key, num_ranges)).repartition(_RANGE)


def _deduplicate_within_batches(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Keep the first row per key within each Arrow batch."""

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_indices = pa.array(range(batch.num_rows), pa.int64())
            indexed = pa.table(batch.select(keys)).append_column("place", row_indices)
            first_indices = indexed.group_by(keys, use_threads=False).aggregate(
                [("place", "min")]
            )
            yield batch.take(first_indices["place_min"].combine_chunks())

    return rows.mapInArrow(deduplicate, rows.schema.toNullable())
