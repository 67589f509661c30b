"""Helpers for array columns that may be null, be empty or contain nulls."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_item(items: Column | str) -> Column:
    """Return the first element, or null if there is none."""
    return F.get(items, 0)


def find_first(items: Column | str, predicate: Callable[[Column], Column]) -> Column:
    """Return the first element that satisfies `predicate`, or null if there is none."""
    return first_item(F.filter(items, predicate))


def clean_distinct(texts: Column | str) -> Column:
    """Remove duplicates, nulls and blank strings, preserving order."""
    return F.array_distinct(F.filter(texts, lambda text: F.trim(text) != ""))


def flat_map(items: Column | str, func: Callable[[Column], Column]) -> Column:
    """Map each element to an array with `func` and flatten the results, dropping nulls."""
    return F.array_compact(F.flatten(F.array_compact(F.transform(items, func))))


def join_non_null(texts: Column | str, separator: str) -> Column:
    """Join the non-null strings with `separator`, or return null if there are none."""
    return F.when(
        F.exists(texts, lambda text: text.isNotNull()), F.array_join(texts, separator)
    )


def evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(expr)`, evaluating an expensive `expr` once however often `func` uses it."""
    return first_item(F.transform(F.array(expr), func))
