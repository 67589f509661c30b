"""Helpers for running Python UDFs over size-bounded slices of text and for word tokenisation."""

import pickle
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from recordflow.llm.arrays import (
    lengths_to_offsets,
    pack_binary,
    find_run_offsets,
    find_true_runs,
    unpack,
)

SLICE_BYTES = 2**21

# Lower-cases A to Z and maps non-alphanumeric ASCII characters to spaces.
_CASE_FOLD_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()


def sanitise_text(column: str = "text") -> Column:
    """Make a text column safe for Python: null becomes empty and invalid UTF-8 becomes U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name, based on `name`, that does not collide with any in `df`."""
    existing_columns = {column.lower() for column in df.columns}
    while name in existing_columns:
        name = f"_{name}"
    return name


def iter_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a batch into slices of whole texts, each at most `slice_bytes` bytes plus one text."""
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    return (
        slice(start, end)
        for start, end in pairwise(find_run_offsets(offsets // slice_bytes).tolist())
    )


def make_text_udf(
    func: Callable[..., pa.Array | list],
    return_type: pa.DataType,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls `func` on slices of a text column and any extra columns."""

    def apply(*columns: pa.Array) -> pa.Array:
        sliced_args = (
            [column[chunk] for column in columns]
            for chunk in iter_slices(columns[0], slice_bytes)
        )
        results = [pa.array(func(*args), return_type) for args in sliced_args]
        return pa.chunked_array(results, return_type).combine_chunks()

    # Mark as nondeterministic, or Spark inlines the UDF into every filter on its result and
    # evaluates it twice.
    return F.arrow_udf(apply, from_arrow_type(return_type)).asNondeterministic()


def broadcast_with_code(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a bounded-size object with its code, which need not be installed on executors."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(model))


@dataclass(frozen=True)
class _CloudpickleWrapper:
    model: object

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self.model),)


class Words:
    """A batch of texts split into words: runs of ASCII letters, digits and non-ASCII characters.

    `values` is a flat array of all words, with A to Z lower-cased. The words of text `i` are
    `values[bounds[i]:bounds[i + 1]]`.
    """

    def __init__(self, texts: pa.Array):
        content, self._text_bounds = unpack(
            pc.binary_join_element_wise(texts.cast("str"), "", " ")
        )
        normalised = content.tobytes().translate(_CASE_FOLD_TABLE)
        self._bytes = np.frombuffer(normalised, np.uint8)
        self._starts, self._ends = find_true_runs(self._bytes != ord(" "))
        word_bytes = np.frombuffer(normalised.translate(None, b" "), np.uint8)
        self.values = pack_binary(
            word_bytes, lengths_to_offsets(self._ends - self._starts)
        ).view(pa.string())
        self.bounds = np.searchsorted(self._starts, self._text_bounds)
        self.counts = np.diff(self.bounds)

    def locate(
        self, text_idx: int, spans: Iterable[tuple[int, int]]
    ) -> list[tuple[int, int]]:
        """Convert word spans in one text to code point spans. End offsets are exclusive."""
        start, end = (
            np.array(list(spans), np.int64).reshape(-1, 2) + self.bounds[text_idx]
        ).T
        text_start, text_end = self._text_bounds[text_idx : text_idx + 2]
        offsets = (
            np.column_stack([self._starts[start], self._ends[end - 1]]) - text_start
        )
        continuations = np.flatnonzero(self._bytes[text_start:text_end] >> 6 == 0b10)
        return list(
            map(tuple, (offsets - np.searchsorted(continuations, offsets)).tolist())
        )


def replace_spans(text: str, spans: Iterable[tuple[int, int, str]]) -> str:
    """Replace each `(start, end, replacement)`. Overlapping spans share the first replacement."""
    parts, cursor = [], 0
    for start, end, replacement in sorted(spans, key=lambda span: (span[0], -span[1])):
        if start >= cursor:
            parts += [text[cursor:start], replacement]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
