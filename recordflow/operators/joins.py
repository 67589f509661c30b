"""Joins that handle data skew caused by hot keys or null keys."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_JOIN_HASH = "_route"


def skew_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    salt_cols: Sequence[str] = ("*",),
) -> DataFrame:
    """Run an inner, left, semi or anti equi-join on `keys`, splitting hot keys across tasks.

    Both sides are joined on a hash of the keys in addition to the keys. This has three effects:

    * Left rows with a null key, which can never match, are partitioned by `salt_cols` instead.
    * Each side gets its own shuffle, which adaptive query execution needs to split a skewed
      partition. It cannot do so when a side comes directly from an aggregation on the same keys.
    * Sorting compares integers instead of strings with long common prefixes, such as DOIs.

    An inner join may be skewed on either side. For other join types, reduce `right` to a few rows
    per key first.
    """
    left_hash = key_hash = F.xxhash64(*keys)
    if how in ("left", "left_anti"):
        has_key = reduce(and_, (F.col(key).isNotNull() for key in keys))
        left_hash = F.when(has_key, key_hash).otherwise(F.xxhash64(*salt_cols))
    hashed_left = left.withColumn(_JOIN_HASH, left_hash)
    return hashed_left.join(
        right.withColumn(_JOIN_HASH, key_hash), [_JOIN_HASH, *keys], how
    ).drop(_JOIN_HASH)


def semi_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of `left` whose keys occur in `right`, using null-safe equality."""
    return _null_safe_filter_join(left, right, keys, "left_semi")


def anti_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of `left` whose keys do not occur in `right`, using null-safe equality."""
    return _null_safe_filter_join(left, right, keys, "left_anti")


def anti_join_history(
    batch_df: DataFrame, history_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run an `anti_join` optimized for a small incremental batch against a large history.

    The history is first filtered to the batch's keys. If those are small enough to broadcast,
    Spark filters during the scan; otherwise it shuffles the history's distinct keys.
    """
    return anti_join(
        batch_df, semi_join(history_df.select(*keys).distinct(), batch_df, keys), keys
    )


def _null_safe_filter_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    right_keys = right.select(*(F.col(key).alias(f"_other_{key}") for key in keys))
    return left.join(
        right_keys, [F.col(key).eqNullSafe(F.col(f"_other_{key}")) for key in keys], how
    )
