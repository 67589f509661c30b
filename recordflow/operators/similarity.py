"""Find near-duplicate texts across two large datasets without an all-pairs comparison.

Texts are compared by the Jaccard similarity of their four-character shingles. Locality-sensitive
hashing (LSH) of banded MinHash signatures puts similar texts in the same bucket (Broder 1997; Indyk
and Motwani 1998). Exact similarity is computed only for left-right pairs that share a bucket.

Templated texts create oversized buckets without being similar enough to match. These are paired by
prefix filtering on their rarest shingles instead, which misses no similar pair.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordflow.operators.joins import skew_join
from recordflow.operators.unions import union_with_label
from recordflow.scratch import checkpointed

SHINGLE_LENGTH = 4
# With eight hashes per band, texts with a similarity of 0.1 collide once in 10^8 bands.
HASHES_PER_BAND = 8
# False negative rate for a pair exactly at the threshold. It is far lower for more similar pairs.
MISS_RATE = 1e-4
# A bucket with more left texts than this is oversized and falls back to prefix filtering.
CROWD = 32

_EPSILON = 1e-9
_SEED = 20240601
_TEXT_BATCH_SIZE = 512


def pieces(text: Column, length: int = SHINGLE_LENGTH) -> Column:
    """Return the distinct shingles of `length` consecutive code points."""
    return F.array_distinct(
        F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{length}}}))."), 1)
    )


def jaccard_similarity(first: Column, other: Column) -> Column:
    """Return the intersection size of two arrays over their union size; null if both are empty."""
    intersection_size = F.array_size(F.array_intersect(first, other))
    return F.try_divide(intersection_size, F.array_size(F.array_union(first, other)))


def find_similar_texts(
    left: DataFrame, right: DataFrame, threshold: float
) -> DataFrame:
    """Return distinct pairs of `left` and `right` texts with `similarity` of at least `threshold`.

    Each input is a single text column. Texts are deduplicated before comparison.
    """
    if not 0.5 <= threshold < 1:
        raise ValueError("The threshold must be at least 0.5 and less than 1.")
    combined_df = union_with_label(
        {"left": left.toDF("text"), "right": right.toDF("text")}, "side"
    )
    # Candidate generation uses a hash in place of the text. If two texts collide, both go through
    # the exact comparison, so a collision cannot produce a false match.
    distinct_df = combined_df.filter(F.length("text") >= SHINGLE_LENGTH).distinct()
    texts = checkpointed(distinct_df.withColumn("id", F.xxhash64("text")))

    pairs = _generate_candidate_pairs(texts, threshold).distinct()
    for side in ("left", "right"):
        side_texts = _select_side(texts, side).select(
            f"{side}_id", F.col("text").alias(side)
        )
        pairs = skew_join(pairs, side_texts, [f"{side}_id"])
    similarity = jaccard_similarity(
        pieces(F.col("left")), pieces(F.col("right"))
    ).alias("similarity")
    return pairs.select("left", "right", similarity).filter(
        F.col("similarity") >= threshold
    )


def _generate_candidate_pairs(texts: DataFrame, threshold: float) -> DataFrame:
    num_bands = math.ceil(
        math.log(MISS_RATE) / math.log(1 - threshold**HASHES_PER_BAND)
    )

    @F.arrow_udf("array<bigint>")
    def compute_buckets(values: pa.Array) -> pa.Array:
        return _compute_lsh_buckets(num_bands, values)

    bucketed_df = checkpointed(
        texts.select("side", "id", compute_buckets("text").alias("buckets"))
    )
    entries = bucketed_df.select("side", "id", F.explode("buckets").alias("bucket"))
    bucket_sizes = _select_side(entries, "left").groupBy("bucket").count()
    oversized_buckets = checkpointed(bucket_sizes.filter(F.col("count") > CROWD))
    if oversized_buckets.isEmpty():
        return _join_candidates(entries, entries, "bucket")

    fallback_ids = (
        skew_join(entries, oversized_buckets, ["bucket"], "left_semi")
        .select("side", "id")
        .distinct()
    )
    fallback_texts = texts.join(fallback_ids, ["side", "id"], "left_semi")
    regular_entries = skew_join(entries, oversized_buckets, ["bucket"], "left_anti")
    return _join_candidates(regular_entries, entries, "bucket").union(
        _generate_prefix_filter_pairs(fallback_texts, threshold)
    )


def _generate_prefix_filter_pairs(texts: DataFrame, threshold: float) -> DataFrame:
    """Generate candidates that include every similar pair, by prefix filtering (Xiao et al. 2008).

    Similar texts differ in only a few shingles, so with shingles sorted from rare to common their
    prefixes must overlap. The shorter text of a pair needs an even shorter prefix.
    """
    shingles = texts.select(
        "side", "id", F.explode(pieces(F.col("text"))).alias("piece")
    )
    text_window = Window.partitionBy("side", "id")
    rank = F.row_number().over(text_window.orderBy("count", "piece")) - 1
    num_shingles = F.count("*").over(text_window)
    counted_df = skew_join(shingles, shingles.groupBy("piece").count(), ["piece"])
    ranked_df = checkpointed(
        counted_df.select(
            *shingles.columns, ((num_shingles - rank) / num_shingles).alias("remaining")
        )
    )

    probe_prefix = ranked_df.filter(F.col("remaining") >= threshold - _EPSILON)
    index_prefix = ranked_df.filter(
        F.col("remaining") >= 2 * threshold / (1 + threshold) - _EPSILON
    )
    return _join_candidates(probe_prefix, index_prefix, "piece").union(
        _join_candidates(index_prefix, probe_prefix, "piece")
    )


def _join_candidates(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    # Force a sort-merge join over a broadcast: Spark's size estimates ignore the many keys per text.
    joined_df = skew_join(
        _select_side(left, "left").hint("merge"), _select_side(right, "right"), [key]
    )
    return joined_df.select("left_id", "right_id")


def _select_side(df: DataFrame, side: str) -> DataFrame:
    return (
        df.filter(F.col("side") == side)
        .drop("side")
        .withColumnRenamed("id", f"{side}_id")
    )


def _compute_lsh_buckets(num_bands: int, texts: pa.Array) -> pa.Array:
    """Compute one LSH bucket per band for each text."""
    rng = np.random.default_rng(_SEED)
    multipliers = (
        rng.integers(2**32, size=(num_bands, HASHES_PER_BAND), dtype=np.uint32) | 1
    )
    buckets = np.zeros((len(texts), num_bands), np.uint64)
    for batch_start in range(0, len(texts), _TEXT_BATCH_SIZE):
        batch = slice(batch_start, batch_start + _TEXT_BATCH_SIZE)
        hashes, text_offsets = _hash_shingles(texts[batch].to_pylist())
        for band, band_multipliers in enumerate(multipliers):
            minhashes = np.minimum.reduceat(
                band_multipliers[:, None] * hashes, text_offsets, axis=1
            )
            buckets[batch, band] = _splitmix64_finalise(
                minhashes.astype(np.uint64)
            ).sum(axis=0)
    offsets = np.arange(0, buckets.size + 1, num_bands, dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, buckets.ravel().view(np.int64))


def _hash_shingles(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated shingle hashes of all texts and each text's start offset."""
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32).astype(
        np.uint64
    )
    shingle_counts = np.array([len(text) - SHINGLE_LENGTH + 1 for text in texts])
    skipped = np.repeat(np.arange(len(texts)) * (SHINGLE_LENGTH - 1), shingle_counts)
    positions = np.arange(shingle_counts.sum()) + skipped
    hashes = np.zeros(len(positions), np.uint64)
    for offset in range(SHINGLE_LENGTH):
        hashes = _splitmix64_finalise(hashes + code_points[positions + offset])
    return hashes.astype(np.uint32), np.cumsum(shingle_counts) - shingle_counts


def _splitmix64_finalise(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser (Steele, Lea and Flood 2014)."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
