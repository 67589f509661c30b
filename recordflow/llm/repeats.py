"""Exact substring deduplication: use suffix arrays to remove passages seen in an earlier document.

A window is a fixed number of consecutive bytes. Documents are hash-partitioned into shards of
bounded size, and processing alternates between shards and an equal number of window buckets:

1. Shards emit their anchor fingerprints, and buckets return those that occur more than once.
   A window with a unique anchor can't be a duplicate, so most text never needs sorting.
2. Each shard builds a suffix array of the remaining text, whose LCP array identifies duplicate
   windows within the shard. First occurrences are sent in sorted runs to their anchor's bucket.
3. Each bucket merges the shards' runs by binary search to find duplicates across shards.
4. Each shard removes the duplicate spans.

Fingerprints are only used for filtering and routing; matches are verified on the bytes. A run
encodes its windows as overlapping text segments, at about four bytes per window. Shards are never
compared pairwise, so cost is linear in corpus size, and a passage that occurs in every document
counts once per shard. With many shards, messages are batched through relays so that each shuffled
row still holds many of them.
"""

import math
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from recordflow.llm import anchors
from recordflow.llm.parcels import ENVELOPE_SCHEMA, RelayRouter
from recordflow.llm.repeat_steps import (
    RESPONSE_SCHEMA,
    MATCH_SCHEMA,
    MAX_DOC_ID,
    REPORT_SCHEMA,
    RESULT_SCHEMA,
    RUN_SCHEMA,
    RepeatSearch,
    Shard,
)
from recordflow.operators.joins import skew_join
from recordflow.operators.ranking import best_per_key
from recordflow.scratch import temporary_folder, materialize_to_parquet

WINDOW_BYTES = 50
# A task can need up to 100 times this much memory if all of its text is duplicated.
SHARD_BYTES = 2**22
# Skew threshold: windows whose anchor count exceeds this are bucketed by their own fingerprint.
CROWD = 2**14
# Up to this many shards, messages are large enough that batching via a second shuffle isn't needed.
MAX_DIRECT_SHARDS = 2**14

# Per-row overhead added to the text length when sizing shards.
_ROW_OVERHEAD_BYTES = 16


def remove_repeated_passages(
    docs: DataFrame,
    window: int = WINDOW_BYTES,
    shard_bytes: int = SHARD_BYTES,
    skew_threshold: int = CROWD,
    direct_shards: int = MAX_DIRECT_SHARDS,
) -> DataFrame:
    """Remove every `window`-byte substring that also occurs in a document with a smaller id.

    Returns each row's `doc_id`, the UTF-8 length `n_bytes` of its `text`, the maximal removed
    `spans` as byte offsets with exclusive ends, and the `kept` bytes, which may be cut in the
    middle of a character. Windows never cross document boundaries and are matched against the
    original input, so the first occurrence is retained. The result does not depend on
    `shard_bytes`, `skew_threshold` or `direct_shards`.

    Null text is treated as empty. Rows that share an id, however many, are not deduplicated
    against each other, and a null id sorts last. Empty input returns no rows, and other columns
    are ignored.
    """
    if not anchors.SHORTEST_WINDOW <= window <= anchors.LONGEST_WINDOW:
        raise ValueError(
            f"A window has {anchors.SHORTEST_WINDOW} to {anchors.LONGEST_WINDOW} bytes."
        )
    text_bytes = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    texts = docs.select(F.col("doc_id").cast("long"), text_bytes.alias("text"))
    with temporary_folder(docs.sparkSession, "digests") as folder:
        digest = F.unhex(F.sha2("text", 256)).alias("digest")
        row_size = (F.length("text") + _ROW_OVERHEAD_BYTES).alias("size")
        digests = materialize_to_parquet(
            texts.select("doc_id", digest, row_size, _shard_hash().alias("draw")),
            folder,
        )
        duplicates, (total_bytes, max_skew_bytes) = _find_exact_duplicates(
            digests
        ), _weights(digests)
    search = RepeatSearch(
        window, max(math.ceil(total_bytes / shard_bytes), 1), skew_threshold
    )
    use_relay = search.shards > direct_shards
    if max_skew_bytes <= shard_bytes:
        return _run_repeat_search(texts, duplicates, search, use_relay)

    # Identical rows always hash to the same shard, so search them once and join the result back.
    keyed_df = texts.withColumn("row", F.concat_ws(":", "doc_id", F.sha2("text", 256)))
    distinct_df = materialize_to_parquet(best_per_key(keyed_df, ["row"], ["row"]))
    results = _run_repeat_search(distinct_df, duplicates.distinct(), search, use_relay)
    return skew_join(keyed_df.select("row"), results, ["row"]).drop("row")


def _run_repeat_search(
    texts: DataFrame, duplicates: DataFrame, search: RepeatSearch, use_relay: bool
) -> DataFrame:
    """Return the result for each row of `texts`, followed by its columns other than id and text."""

    def assign_shard(row_hash: Column) -> Column:
        return F.pmod(row_hash, F.lit(search.shards)).alias("shard")

    # Spark shuffles the texts once and reads the shuffle output three times.
    by_shard = texts.select("*", assign_shard(_shard_hash())).groupBy("shard")
    duplicates = duplicates.select(
        assign_shard(F.col("draw")), _rank().alias("copy"), "digest"
    )

    def apply_per_shard(
        step: Callable, schema: pa.Schema, messages: DataFrame | None
    ) -> DataFrame:
        side_input = (
            duplicates if messages is None else duplicates.unionByName(messages, True)
        )
        return by_shard.cogroup(side_input.groupBy("shard")).applyInArrow(
            lambda rows, side_rows: step(
                Shard(rows, side_rows, search.window), side_rows
            ),
            from_arrow_schema(schema),
        )

    def apply_per_bucket(
        step: Callable, schema: pa.Schema, messages: DataFrame
    ) -> DataFrame:
        by_bucket = messages.groupBy("bucket")
        return by_bucket.applyInArrow(
            lambda rows: step(rows), from_arrow_schema(schema)
        )

    messages = inbound = None
    for apply_step, step, schema, destination_col in (
        (apply_per_shard, search.report_anchors, REPORT_SCHEMA, "bucket"),
        (apply_per_bucket, search.count_anchors, RESPONSE_SCHEMA, "shard"),
        (apply_per_shard, search.sort_windows, RUN_SCHEMA, "bucket"),
        (apply_per_bucket, search.merge_windows, MATCH_SCHEMA, "shard"),
    ):
        if use_relay:
            outbound = RelayRouter(schema, destination_col, search.shards)
            messages = outbound.forward(
                apply_step(
                    _wrap_with_relay(step, inbound, outbound), ENVELOPE_SCHEMA, messages
                )
            )
            inbound = outbound
        else:
            messages = apply_step(step, schema, messages)
    passthrough_schema = to_arrow_schema(texts.drop("doc_id", "text").schema)
    return apply_per_shard(
        _wrap_with_relay(search.cut, inbound),
        pa.schema([*RESULT_SCHEMA, *passthrough_schema]),
        messages,
    )


def _wrap_with_relay(
    step: Callable, inbound: RelayRouter | None, outbound: RelayRouter | None = None
) -> Callable:
    """Wrap `step` to unpack its last argument via `inbound` and pack its result via `outbound`."""

    def wrapped(*args) -> pa.Table:
        *leading_args, messages = args
        result = step(*leading_args, inbound.open(messages) if inbound else messages)
        return outbound.post(result) if outbound else result

    return wrapped


def _rank() -> Column:
    return F.coalesce("doc_id", F.lit(MAX_DOC_ID))


def _shard_hash() -> Column:
    """Return the shard partitioning hash. It includes the text because many rows may share an id."""
    return F.xxhash64("doc_id", "text")


def _find_exact_duplicates(digests: DataFrame) -> DataFrame:
    """Return rows whose full text duplicates an earlier document's, so they can skip the search."""
    digest_stats = digests.groupBy("digest").agg(
        F.min(_rank()).alias("first"), F.count("*").alias("n")
    )
    repeated_df = skew_join(digests, digest_stats.where("n > 1"), ["digest"])
    return materialize_to_parquet(
        repeated_df.where(_rank() > F.col("first")).select("doc_id", "digest", "draw")
    )


def _weights(digests: DataFrame) -> tuple[int, int]:
    """Return the total size in bytes and the most bytes one row's duplicates add to its shard."""
    sizes_by_hash = digests.groupBy("draw").agg(
        F.sum("size").alias("size"), F.max("size").alias("own")
    )
    total_bytes, max_skew_bytes = sizes_by_hash.agg(
        F.sum("size"), F.max(F.col("size") - F.col("own"))
    ).first()
    return total_bytes or 0, max_skew_bytes or 0
