"""Time-ordered window operations that avoid putting all of a key's rows in one window partition.

Each key's timeline is split into slices. Rows are sorted only within their slice, and a second
window runs over one summary row per slice. Slices are range partitions with equal row counts, so a
hot key is spread across many tasks even if a bulk load gave its rows nearly identical timestamps.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from recordflow.functions.dates import epoch_period_index, seconds_between
from recordflow.scratch import checkpointed

_SLICE = "_slice"


def add_lag_lead_columns(
    df: DataFrame, keys: Sequence[str], time_col: str, value_col: str
) -> DataFrame:
    """Add each row's 1-based `position`, the `previous` row's value and the `next_time`.

    Keys, timestamps and values must be non-null, and timestamps must be unique per key.
    """
    sliced_df, slice_window, key_window = _slice(df, keys, time_col)
    summaries = sliced_df.groupBy(*keys, _SLICE).agg(
        F.count("*").alias("_rows"),
        F.min(time_col).alias("_first_time"),
        F.max_by(value_col, time_col).alias("_last_value"),
    )
    boundaries = summaries.select(
        *keys,
        _SLICE,
        F.coalesce(
            F.sum("_rows").over(_preceding_rows_frame(key_window)), F.lit(0)
        ).alias("_rows_before"),
        F.lag("_last_value").over(key_window).alias("_value_before"),
        F.lead("_first_time").over(key_window).alias("_time_after"),
    )
    return sliced_df.join(boundaries, [*keys, _SLICE]).select(
        *df.columns,
        (F.col("_rows_before") + F.row_number().over(slice_window)).alias("position"),
        F.coalesce(F.lag(value_col).over(slice_window), "_value_before").alias(
            "previous"
        ),
        F.coalesce(F.lead(time_col).over(slice_window), "_time_after").alias(
            "next_time"
        ),
    )


def greatest_before(
    df: DataFrame, keys: Sequence[str], time_col: str, value_col: str
) -> DataFrame:
    """Return the maximum strictly earlier value per key and timestamp as `greatest_before`.

    Keys and timestamps must be non-null.
    """
    max_per_timestamp = df.groupBy(*keys, time_col).agg(
        F.max(value_col).alias(value_col)
    )
    sliced_df, slice_window, key_window = _slice(max_per_timestamp, keys, time_col)
    summaries = sliced_df.groupBy(*keys, _SLICE).agg(F.max(value_col).alias(value_col))
    boundaries = summaries.select(
        *keys,
        _SLICE,
        F.max(value_col).over(_preceding_rows_frame(key_window)).alias("_earlier"),
    )
    running_max = F.greatest(
        F.max(value_col).over(_preceding_rows_frame(slice_window)), "_earlier"
    )
    joined_df = sliced_df.join(boundaries, [*keys, _SLICE])
    return joined_df.select(*keys, time_col, running_max.alias("greatest_before"))


def sessions(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap_seconds: int,
    measures: Mapping[str, Callable[[str], Column]],
) -> DataFrame:
    """Sessionize rows by key, returning one row per session with its `start` and `end`.

    A gap longer than `gap_seconds` starts a new session. `measures` maps columns to aggregates
    that can be reapplied to partial results, such as `F.sum` and `F.max`. Rows in the same slice
    of `gap_seconds` always share a session, so they are pre-aggregated and only slices are sorted.
    """
    aggregates = [aggregate(name).alias(name) for name, aggregate in measures.items()]
    slices_df = df.groupBy(
        *keys, epoch_period_index(F.col(time_col), gap_seconds).alias(_SLICE)
    ).agg(F.min(time_col).alias("start"), F.max(time_col).alias("end"), *aggregates)
    key_window = Window.partitionBy(*keys).orderBy(_SLICE)
    gap = seconds_between(F.lag("end").over(key_window), F.col("start"))
    sessionized_df = slices_df.withColumn("_opens", gap > gap_seconds).withColumn(
        "_session", F.count(F.when(F.col("_opens"), 1)).over(key_window)
    )
    bounds = [F.min("start").alias("start"), F.max("end").alias("end")]
    return (
        sessionized_df.groupBy(*keys, "_session")
        .agg(*bounds, *aggregates)
        .drop("_session")
    )


def _slice(
    df: DataFrame, keys: Sequence[str], time_col: str
) -> tuple[DataFrame, WindowSpec, WindowSpec]:
    """Return the rows with a slice ID, the window within a slice and the window across slices."""
    partitioned_df = df.repartitionByRange(*keys, time_col)
    sliced_df = checkpointed(partitioned_df.withColumn(_SLICE, F.spark_partition_id()))
    slice_window = Window.partitionBy(*keys, _SLICE).orderBy(time_col)
    return sliced_df, slice_window, Window.partitionBy(*keys).orderBy(_SLICE)


def _preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
