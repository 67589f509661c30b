"""Select the top N rows per key or across a whole table."""

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordflow.scratch import checkpointed

SAMPLED_BELOW_CUTOFF = 200

_RANK = "_rank"


def best_per_key(
    rows: DataFrame,
    keys: Sequence[Column | str],
    order: Sequence[Column | str],
    count: int = 1,
) -> DataFrame:
    """Return the first `count` rows per key by `order`. Null keys form their own group.

    Spark plans this as a window group limit on both sides of the shuffle, so each task emits at
    most `count` rows per key regardless of skew. This applies up to a `count` of
    `spark.sql.optimizer.windowGroupLimitThreshold` (1,000 by default). Above that, prefilter rows.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(_RANK, rank).filter(F.col(_RANK) <= count).drop(_RANK)


def iter_distinct_sorted(values_df: DataFrame) -> Iterator:
    """Lazily yield the distinct non-null values of a single-column DataFrame in ascending order."""
    distinct_df = remaining_df = checkpointed(values_df.toDF("value").distinct())
    while (value := remaining_df.agg(F.min("value")).first()[0]) is not None:
        yield value
        remaining_df = distinct_df.filter(F.col("value") > F.lit(value))


def take_lowest_by_key(rows: DataFrame, key: str, count: int) -> DataFrame:
    """Return the `count` rows with the lowest unique `key`. Scans `rows` several times.

    A plain sort and limit sends `count` rows from every task to a single task. To avoid that, a
    cutoff with about 2 * `count` keys below it is estimated from a sample, and applied as a
    prefilter if it leaves enough rows.
    """
    if rows.count() <= count:
        return rows
    stride = 2 * count // SAMPLED_BELOW_CUTOFF
    if stride > 1:
        sample_df = rows.filter(F.pmod(F.xxhash64(key), F.lit(stride)) == 0).select(key)
        cutoff = (
            sample_df.orderBy(key)
            .limit(SAMPLED_BELOW_CUTOFF)
            .agg(F.max(key))
            .first()[0]
        )
        filtered_df = rows.filter(F.col(key) <= F.lit(cutoff))
        if filtered_df.count() >= count:
            rows = filtered_df
    return rows.orderBy(key).limit(count)
