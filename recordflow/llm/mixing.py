"""Mix sources to target weights using weighted fair queueing (Demers, Keshav and Shenker 1989).

Each source is a queue of shuffled documents. A document's virtual finish time is its source's
cumulative token count, including the document, divided by the source's target. When sorted by
finish time, any contiguous range of the mix has the target proportions, so the mix can be truncated
at the budget. Only ids and sizes are sorted, and range partitioning spreads a large source over
many tasks.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.llm.texts import unique_column_name
from recordflow.operators.joins import skew_join
from recordflow.operators.totals import add_prefix_sums
from recordflow.scratch import create_session_dir, materialize_to_parquet


@dataclass(frozen=True)
class MixPlan:
    """A data mixing plan, keyed by `document`: a struct of doc_id, source and draw (a seeded hash).

    `sizes` holds the `size` of each input row. `targets` holds the `source_size` and `target` of
    each `source`. `schedule` has one row per occurrence of a document in the mix, with its
    zero-based `position`, its `epoch` and its virtual `finish` time.
    """

    sizes: DataFrame
    targets: DataFrame
    schedule: DataFrame
    seed: int

    def shares(self) -> DataFrame:
        """Return each input row's `doc_id`, `size`, `source_size`, `target`, `taken` and `source`."""
        use_counts = self.schedule.groupBy("document").agg(F.count("*").alias("uses"))
        joined = _join_sources(
            skew_join(self.sizes, use_counts, ["document"], "left"), self.targets
        )
        sampled_tokens = (F.col("size") * F.coalesce("uses", F.lit(0))).alias("taken")
        return joined.select(
            "document.doc_id", "size", "source_size", "target", sampled_tokens, "source"
        )

    def take(self, docs: DataFrame, position_column: str | None = None) -> DataFrame:
        """Return one row of `docs` per scheduled occurrence, adding `position_column` if given."""
        keyed_docs = docs.select(_document_key(self.seed), F.struct("*").alias("row"))
        scheduled = skew_join(
            keyed_docs, self.schedule.select("document", "position"), ["document"]
        )
        columns = {name: F.col("row")[name] for name in docs.columns}
        if position_column:
            columns[position_column] = F.col("position")
        return scheduled.select(
            *(column.alias(name) for name, column in columns.items())
        )

    def take_in_order(self, docs: DataFrame) -> DataFrame:
        """Return the rows of `take` sorted in mix order, without adding a column."""
        position_column = unique_column_name(docs, "position")
        return (
            self.take(docs, position_column)
            .orderBy(position_column)
            .drop(position_column)
        )


def plan_mix(
    docs: DataFrame,
    weight: Column,
    budget_share: float = 1.0,
    max_epochs: float = 1.0,
    size: Column | None = None,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of `docs` (doc_id, source, text) with a budget of `budget_share` of their tokens.

    `size` is a document's token count; by default, text is split on ASCII whitespace. `weight` is
    an expression over `source`, `source_size` and `source_rank`, the zero-based rank in code point
    order. The budget is allocated to sources by weight. Each target is capped at `max_epochs` times
    the source's size, and the excess is redistributed to the other sources by weight. Each source
    meets its target to within one document, and the mix never exceeds the budget.

    Null is treated as a separate source and ranks last. Documents without tokens, including null
    texts, and sources without a positive weight are never sampled. Rows with the same id, source
    and text are sampled together. Ties in finish time are broken by a hash of the document, so the
    mix is deterministic given the rows and `seed`. An empty table gives an empty mix. Other columns
    are ignored.
    """
    if budget_share < 0 or max_epochs <= 0:
        raise ValueError(
            "The budget must not be negative, and the epochs must be positive."
        )
    scratch_dir = create_session_dir(docs.sparkSession, "mix")
    token_count = (
        F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")) if size is None else size
    )
    token_count = F.greatest(token_count.cast("long"), F.lit(0)).alias("size")
    sizes = materialize_to_parquet(
        docs.select(_document_key(seed), token_count), scratch_dir
    )
    doc_sizes = sizes.groupBy("document").agg(F.sum("size").alias("size"))
    sources, budget = _compute_source_targets(
        sizes, weight, budget_share, max_epochs, scratch_dir
    )

    queue_sort_keys = [
        F.asc_nulls_last("document.source"),
        "document.draw",
        "document.doc_id",
    ]
    queues = add_prefix_sums(
        doc_sizes.filter("size > 0"),
        queue_sort_keys,
        {"before": F.col("size")},
        scratch_dir,
    )
    epochs = F.explode(F.sequence(F.lit(0), F.lit(math.ceil(max_epochs) - 1)))
    tokens_before = (
        F.col("epoch") * F.col("source_size") + F.col("before") - F.col("source_offset")
    )
    finish_time = ((tokens_before + F.col("size")) / F.col("target")).alias("finish")
    candidates = _join_sources(queues, sources).withColumn("epoch", epochs)
    eligible = candidates.filter(tokens_before < F.col("target")).select(
        "document", "size", "epoch", finish_time
    )

    sort_keys = ["finish", "document.draw", "document", "epoch"]
    sum_columns = {"position": F.lit(1), "before": F.col("size")}
    interleaved = add_prefix_sums(
        materialize_to_parquet(eligible, scratch_dir),
        sort_keys,
        sum_columns,
        scratch_dir,
    )
    schedule = interleaved.filter(F.col("before") + F.col("size") <= budget).drop(
        "before", "size"
    )
    return MixPlan(
        sizes, sources.select("source", "source_size", "target"), schedule, seed
    )


def _document_key(seed: int) -> Column:
    shuffle_key = F.xxhash64(F.lit(seed), "doc_id", "source", "text").alias("draw")
    source = F.col("source").cast("string").alias("source")
    return F.struct("doc_id", source, shuffle_key).alias("document")


def _join_sources(df: DataFrame, sources: DataFrame) -> DataFrame:
    return df.join(sources, F.col("document.source").eqNullSafe(F.col("source")))


def _compute_source_targets(
    sizes: DataFrame,
    weight: Column,
    budget_share: float,
    max_epochs: float,
    scratch_dir: str,
) -> tuple[DataFrame, float]:
    """Return the sources with their token targets, and the total token budget.

    Targets are found by water-filling: each is `min(cap, weight * level)` for one common level.
    Sources are sorted in the order they reach their caps, and each gives a candidate level by
    assuming that only the sources before it are capped. No candidate is too high and one is exact,
    so the level is their maximum.
    """
    totals = sizes.groupBy("document.source").agg(F.sum("size").alias("source_size"))
    sum_columns = {"source_rank": F.lit(1), "source_offset": F.col("source_size")}
    ranked = add_prefix_sums(
        totals, [F.asc_nulls_last("source")], sum_columns, scratch_dir
    )
    # Use decimals so that sums do not depend on the order of addition.
    decimal_weight = F.greatest(weight.cast("decimal(27, 12)"), F.lit(0))
    sources = materialize_to_parquet(
        ranked.withColumn("weight", decimal_weight), scratch_dir
    )
    total_size, total_weight = sources.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()
    budget = budget_share * (total_size or 0)

    sort_keys = [F.try_divide(F.col("source_size").cast("double"), "weight"), "source"]
    sum_columns = {
        "capped_size": F.col("source_size"),
        "capped_weight": F.col("weight"),
    }
    candidates = add_prefix_sums(
        sources.filter("weight > 0"), sort_keys, sum_columns, scratch_dir
    )
    remaining_budget = budget - max_epochs * F.col("capped_size").cast("double")
    uncapped_weight = (total_weight or 0) - F.col("capped_weight")
    level = (
        candidates.agg(F.max(F.try_divide(remaining_budget, uncapped_weight))).first()[
            0
        ]
        or 0.0
    )
    target = F.least(
        F.col("weight").cast("double") * level, max_epochs * F.col("source_size")
    )
    return sources.withColumn("target", target), budget
