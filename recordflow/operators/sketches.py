"""Approximate aggregations using fixed-size sketches built per task.

Sketches are first merged in groups, so that no single task has to merge all of them.
"""

import math
from collections.abc import Mapping
from itertools import combinations

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from recordflow.operators.unions import union_with_label
from recordflow.scratch import checkpointed

# A theta sketch with 2^14 entries is exact up to that cardinality and within about 1% above it.
THETA_LG_NOM_ENTRIES = 14
# With this many counters per 1/min_support, the frequency error is below min_support / 4.
COUNTERS_PER_HITTER = 20
MERGE_GROUPS = 256


def find_heavy_hitters(items_df: DataFrame, min_support: float) -> DataFrame:
    """Return the frequent values of a single column as `item`, `estimate` and the exact `total`.

    Every non-null value with a relative frequency of at least `min_support` is reported, and none
    below half of that. Only sketches are shuffled, not the long tail of rare values.
    """
    num_counters = math.ceil(COUNTERS_PER_HITTER / min_support)
    top_k = F.call_function(
        "approx_top_k", F.col("item"), F.lit(num_counters // 2), F.lit(num_counters)
    )
    groups = _group_for_partial_merge(items_df.toDF("item").dropna())
    summaries = checkpointed(groups.agg(top_k.alias("top"), F.count("*").alias("rows")))
    total = summaries.agg(F.sum("rows")).first()[0] or 0
    return (
        summaries.select(F.inline("top"))
        .groupBy("item")
        .agg(
            F.sum("count").alias("estimate"), F.lit(total).cast("bigint").alias("total")
        )
        .filter(F.col("estimate") >= 0.75 * min_support * total)
    )


def estimate_overlaps(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Estimate pairwise distinct-value overlap among a few named single-column DataFrames.

    Returns `name_a` and `name_b` in alphabetical order, with the distinct count estimates `in_a`,
    `in_b`, `in_either` and `in_both`. Each DataFrame is scanned once, and nulls are ignored.
    """
    values_df = union_with_label(
        {name: df.toDF("value") for name, df in datasets.items()}, "name"
    ).dropna()
    partial_sketch = F.theta_sketch_agg(
        F.xxhash64("value"), THETA_LG_NOM_ENTRIES
    ).alias("part")
    partials_df = _group_for_partial_merge(values_df, "name").agg(partial_sketch)

    def merge_sketches(name: str) -> Column:
        dataset_sketch = F.when(F.col("name") == name, F.col("part"))
        return F.theta_union_agg(dataset_sketch, THETA_LG_NOM_ENTRIES).alias(name)

    def estimate_pair(name_a: str, name_b: str) -> Column:
        union_sketch = F.theta_union(name_a, name_b, THETA_LG_NOM_ENTRIES)
        sketches = [name_a, name_b, union_sketch, F.theta_intersection(name_a, name_b)]
        return F.struct(
            F.lit(name_a), F.lit(name_b), *map(F.theta_sketch_estimate, sketches)
        )

    pairs = F.array(
        *(
            estimate_pair(name_a, name_b)
            for name_a, name_b in combinations(sorted(datasets), 2)
        )
    )
    columns = ("name_a", "name_b", "in_a", "in_b", "in_either", "in_both")
    return partials_df.agg(*map(merge_sketches, datasets)).select(
        F.inline(pairs).alias(*columns)
    )


def _group_for_partial_merge(df: DataFrame, *keys: str) -> GroupedData:
    return df.withColumn("_group", F.spark_partition_id() % MERGE_GROUPS).groupBy(
        "_group", *keys
    )
