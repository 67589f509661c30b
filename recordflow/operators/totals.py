"""Running totals over a whole table, without moving all rows into a single partition."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordflow.scratch import materialize_to_parquet

_RANGE, _OFFSETS = "_range", "_offsets"


def add_prefix_sums(
    df: DataFrame,
    order_by: Sequence[Column | str],
    amounts: Mapping[str, Column],
    temp_dir: str | None = None,
) -> DataFrame:
    """Add a column per entry of `amounts` with its sum over all preceding rows by `order_by`.

    The rows are range-partitioned and materialized under `temp_dir`, which pins the boundaries.
    Each partition's sums are then offset by the total of the preceding ones. `df` is read twice.
    """
    partitioned = df.repartitionByRange(*order_by).withColumn(
        _RANGE, F.spark_partition_id()
    )
    staged = materialize_to_parquet(partitioned, temp_dir)
    sums = staged.groupBy(_RANGE).agg(
        *(F.sum(amounts[name]).alias(name) for name in amounts)
    )
    offset_cols = (
        _sum_preceding(F.col(name), Window.orderBy(_RANGE)).alias(name)
        for name in amounts
    )
    # Safe to broadcast: one row per shuffle partition, regardless of the input size.
    offsets = F.broadcast(sums.select(_RANGE, F.struct(*offset_cols).alias(_OFFSETS)))

    partition_window = Window.partitionBy(_RANGE).orderBy(*order_by)
    totals = {
        name: F.col(_OFFSETS)[name] + _sum_preceding(amount, partition_window)
        for name, amount in amounts.items()
    }
    return staged.join(offsets, _RANGE).withColumns(totals).drop(_RANGE, _OFFSETS)


def _sum_preceding(amount: Column, window) -> Column:
    preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(amount).over(preceding_rows), F.lit(0))
