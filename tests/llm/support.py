"""Helpers for building small test corpora with edge-case rows. All text is synthetic."""

import random
import re

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import to_dicts

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {
    "aa": "ka lo mi nu pa ta ko".split(),
    "bb": "sch ver ung keit öl zü ach".split(),
    "cc": "eau que ré ment aux çon vi".split(),
}
# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMN_NAMES = """overlap _overlap findings scan prediction row digest shard bucket size document tie
    place draw position rank _rank _route _range weight epoch group vector score spans lang_pred
    notices n_words leader tree serial width block proof found""".split()


def generate_text(seed, num_words: int, lang: str = "aa") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        for _ in range(num_words)
    )


def split_words(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def edit_distance(source, target) -> int:
    """Compute the Levenshtein distance by filling the full dynamic programming matrix row by row."""
    offsets = row = np.arange(len(target) + 1)
    for item in source:
        from_previous_row = np.minimum(
            row[1:] + 1, row[:-1] + (np.asarray(target) != item)
        )
        row = (
            np.minimum.accumulate(np.append(row[0] + 1, from_previous_row) - offsets)
            + offsets
        )
    return row[-1]


def documents(spark, rows, clashing: bool = True):
    """Build a documents DataFrame from texts (assigned IDs 0, 1, ...) or (doc_id, text, lang, source) tuples."""
    keyed_rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    padded_rows = [
        (*row, *[None] * (4 - len(row)), len(row[1] or "")) for row in keyed_rows
    ]
    df = create_df(spark, padded_rows, DOCUMENTS_SCHEMA)
    conflicting_cols = (f"7 AS {name}" for name in CONFLICTING_COLUMN_NAMES if clashing)
    return df.selectExpr("*", *conflicting_cols)


def create_df(spark, rows: list[tuple], schema: str):
    arrow_schema = spark.createDataFrame([], schema).limit(0).toArrow().schema
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(table).coalesce(2)


def write_data_dir(path, **tables) -> str:
    for name, df in tables.items():
        pq.write_table(df.toArrow(), path / f"{name}.parquet")
    return str(path)


def index_by_id(rows, key: str = "doc_id") -> dict:
    return {row[key]: row for row in to_dicts(rows)}
