"""Explode a map column into rows or flatten it into columns."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

MAX_COLUMNS = 10_000


def map_to_rows(
    df: DataFrame, column: str, key_name: str, value_name: str
) -> DataFrame:
    """Explode a map to one row per entry, keeping other columns. Null or empty maps yield no rows."""
    return df.select("*", F.explode(column).alias(key_name, value_name)).drop(column)


def extract_typed_columns(
    map_col: Column, fields: Iterable[StructField]
) -> list[Column]:
    """Extract one typed column per field; null if the key is missing or the cast fails."""
    return [
        map_col[field.name].try_cast(field.dataType).alias(field.name)
        for field in fields
    ]


def map_to_columns(
    df: DataFrame, column: str, most_columns: int = MAX_COLUMNS
) -> DataFrame:
    """Replace a map with one column per distinct key, in key order.

    Spark column names are case-insensitive, so a key that collides with an existing name gets a
    numeric suffix, as in `server_2`. Raises `ValueError` for more than `most_columns` keys; use
    `map_to_rows` in that case.
    """
    distinct_keys = df.select(F.explode(F.map_keys(column))).distinct()
    keys = sorted(key for (key,) in distinct_keys.take(most_columns + 1))
    if len(keys) > most_columns:
        raise ValueError(
            f"{column} has over {most_columns} distinct keys, too many for columns."
        )

    used_names = {name.lower() for name in df.columns}
    value_cols = []
    for key in keys:
        name, suffix = str(key), 1
        while not name or name.lower() in used_names:
            suffix += 1
            name = f"{key}_{suffix}"
        used_names.add(name.lower())
        value_cols.append(F.col(column)[key].alias(name))
    return df.select("*", *value_cols).drop(column)
