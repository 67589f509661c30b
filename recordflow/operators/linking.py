"""Multi-pass record linkage between two sources, with survivorship and completeness scoring."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.operators.joins import skew_join
from recordflow.operators.unions import union_all
from recordflow.scratch import checkpointed

_KEY, _IS_LEFT = "_link_key", "_is_left"

# Left-joins two DataFrames on the named column.
LeftJoin = Callable[[DataFrame, DataFrame, str], DataFrame]


@dataclass(frozen=True)
class MatchPass:
    """A linkage pass that matches records on equal keys. Records with a null key are skipped."""

    name: str
    left_key: Column
    right_key: Column


def link_in_passes(
    left: DataFrame,
    right: DataFrame,
    passes: Sequence[MatchPass],
    unmatched_label: str,
    prune_left: Callable[[DataFrame, str], DataFrame] | None = None,
) -> DataFrame:
    """Link two sources in successive passes, excluding matched records from later passes.

    The result has the columns of both sides, whose names must not overlap, plus `match_type`. It
    has one row per matched pair, labelled with the pass name, and one per unmatched record,
    labelled `unmatched_label`. Rows are shuffled in every pass, so supply only IDs and keys and
    join the payload afterwards.

    A key shared by m left and n right records produces m * n pairs. If only the best pair is
    needed, supply `prune_left(left_df, key_col)` to keep the few left candidates per key that
    could be in it. Pruned records still count as matched, but their pairs are never generated.
    """
    unmatched_df = union_all(
        side.withColumn(_IS_LEFT, F.lit(side is left)) for side in (left, right)
    )
    is_left = F.col(_IS_LEFT)
    results = []
    for match_pass in passes:
        match_key = F.when(is_left, match_pass.left_key).otherwise(match_pass.right_key)
        keyed_df = checkpointed(unmatched_df.withColumn(_KEY, match_key))
        eligible_df = keyed_df.filter(F.col(_KEY).isNotNull())

        left_df = eligible_df.filter(is_left).select(_KEY, *left.columns)
        right_df = eligible_df.filter(~is_left).select(_KEY, *right.columns)
        pairs = skew_join(
            prune_left(left_df, _KEY) if prune_left else left_df, right_df, [_KEY]
        )
        results.append(
            pairs.drop(_KEY).withColumn("match_type", F.lit(match_pass.name))
        )

        key_coverage = eligible_df.groupBy(_KEY).agg(
            (F.min(is_left) != F.max(is_left)).alias("both")
        )
        unmatched_df = skew_join(
            keyed_df, key_coverage.filter(F.col("both")), [_KEY], "left_anti"
        ).drop(_KEY)
    results.append(
        unmatched_df.drop(_IS_LEFT).withColumn("match_type", F.lit(unmatched_label))
    )
    return union_all(results)


def apply_survivorship(
    links: DataFrame,
    sources: Mapping[str, DataFrame],
    join_overrides: Mapping[str, LeftJoin] | None = None,
) -> DataFrame:
    """Add the source fields to each link, taking the first non-null value in priority order.

    `sources` maps each ID column of `links` to a table with one row per ID, highest priority first.
    `join_overrides` optionally maps an ID column to a custom left join.
    """

    def default_join(left: DataFrame, right: DataFrame, on: str) -> DataFrame:
        return skew_join(left, right, [on], "left", list(sources))

    candidate_cols: dict[str, list[str]] = {}
    joined_df = links
    for id_col, source_df in sources.items():
        aliases = {
            name: f"_{id_col}_{name}" for name in source_df.columns if name != id_col
        }
        for name, alias in aliases.items():
            candidate_cols.setdefault(name, []).append(alias)
        join = (join_overrides or {}).get(id_col, default_join)
        joined_df = join(joined_df, source_df.withColumnsRenamed(aliases), id_col)
    merged_cols = (
        F.coalesce(*columns).alias(name) for name, columns in candidate_cols.items()
    )
    return joined_df.select(*links.columns, *merged_cols)


@dataclass(frozen=True)
class CompletenessScorer:
    """Scores records by awarding points for each non-null field.

    A record's populated fields are encoded as a bitmask. A merged record has every field that
    either input has, so it can be scored from the two masks without shuffling any payload.
    """

    points: Mapping[str, int]

    def mask(self, fields: Mapping[str, Column]) -> Column:
        """Build the bitmask of non-null fields. A field missing from `fields` counts as null."""
        bits = ((bit, name) for bit, name in enumerate(self.points) if name in fields)
        return sum(fields[name].isNotNull().cast("int") * 2**bit for bit, name in bits)

    def score(self, *masks: Column) -> Column:
        """Score the bitwise OR of the given masks, treating a null mask as 0."""
        non_null_masks = (F.coalesce(mask, F.lit(0)) for mask in masks)
        combined_mask = reduce(lambda acc, mask: acc.bitwiseOR(mask), non_null_masks)
        bits = enumerate(self.points.values())
        return sum(
            F.bit_get(combined_mask, F.lit(bit)).cast("int") * points
            for bit, points in bits
        )

    def of_row(self) -> Column:
        """Score a row that has a column for each field."""
        return self.score(self.mask({name: F.col(name) for name in self.points}))
