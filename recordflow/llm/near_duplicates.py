"""Cluster near-duplicate documents with Order MinHash and banded alignment.

Texts that share an LSH bucket are candidate pairs, and alignment alone decides which pairs become
edges. Clusters are the connected components of that graph, but most pairs are never generated:

1. Exact duplicates are represented by the document with the smallest id.
2. Each text is aligned with its pivot, the text that comes first in most of its buckets. This
   connects nearly all of a large cluster in linear time.
3. Only buckets that still contain several groups are processed further. Buckets with the same
   leader group form one neighbourhood, so a text is shuffled once rather than once per bucket.
4. In hot neighbourhoods, such as those caused by a common passage, texts are pruned if they have
   more unique bigrams than the allowed edits could account for.
5. Texts outside the leader group are compared with all others, in tiles of bounded size.

Every filter is a bound derived from the edit distance limit, so no bucket is capped and no edge
between candidates is lost.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.llm import order_minhash
from recordflow.llm.alignment import (
    ROUNDING_TOLERANCE,
    are_similar,
    find_spanning_edges,
)
from recordflow.llm.arrays import lengths_to_offsets, pack_binary, unpack
from recordflow.llm.texts import make_text_udf, sanitise_text
from recordflow.operators.graphs import add_component_id
from recordflow.operators.joins import skew_join
from recordflow.operators.ranking import best_per_key
from recordflow.scratch import temporary_folder, materialize_to_parquet

# Number of texts per tile side. Every `WORDS_PER_SEAT` words of a text count as one extra text.
TILE, WORDS_PER_SEAT = 2048, 512
# Bigram pruning saves more than it costs in neighbourhoods larger than this many tiles.
HOT_BUCKET_TILES = 4
# Minimum fraction of buckets a text must share with its pivot to be aligned with it up front.
SPOKE_FRACTION = 1 / 16

_SLICE_BYTES = 2**19
_EDGE_SCHEMA = pa.schema({"source": pa.int64(), "target": pa.int64()})


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold for near duplicates, and LSH parameters for candidate generation.

    Similarity is `1 - word edit distance / longer length` and must be at least `threshold`.
    A sketch has `functions` buckets, each hashing `samples` shingles of `width` words. With the
    defaults, recall is 99% when 15% of words are replaced at random, and about 90% when 20% are.
    Contiguous edits break fewer shingles; editing every fifth word would break all of them.
    """

    threshold: float = 0.8
    width: int = 5
    functions: int = 64
    samples: int = 2

    def __post_init__(self):
        if (
            not 0.5 <= self.threshold <= 1
            or min(self.width, self.functions, self.samples) < 1
        ):
            raise ValueError(
                f"The threshold must be 0.5 to 1 and the rest positive: {self}"
            )

    def buckets(self, texts: pa.Array) -> pa.Array:
        words = order_minhash.hash_words(texts)
        shingles, offsets = order_minhash.hash_labelled_shingles(*words, self.width)
        buckets = order_minhash.compute_lsh_buckets(
            shingles, np.unique(offsets), self.functions, self.samples
        )
        return _to_list_array(
            buckets.ravel(), lengths_to_offsets((np.diff(offsets) > 0) * self.functions)
        )

    def verify(self, left: pa.Array, right: pa.Array) -> list[bool]:
        return [
            are_similar(*pair, self.threshold)
            for pair in zip(_unpack_word_hashes(left), _unpack_word_hashes(right))
        ]


def find_duplicate_clusters(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig(), tile: int = TILE
) -> DataFrame:
    """Return each distinct `doc_id` with its `class_id`, the smallest id in its connected component.

    Word comparison ignores ASCII case and punctuation. A text without words matches only its exact
    duplicates, and null text is treated as empty. Rows with the same id count as one document, using
    the text with the smallest digest. Rows with a null id are skipped. An empty table gives no rows.
    Other columns are ignored. The result does not depend on `tile`.
    """
    texts = docs.select("doc_id", sanitise_text().alias("text")).filter(
        F.col("doc_id").isNotNull()
    )
    buckets = make_text_udf(config.buckets, pa.list_(pa.int64()), _SLICE_BYTES)("text")
    with temporary_folder(docs.sparkSession, "duplicates") as folder:
        raw_sketches = texts.select(
            "doc_id", _text_digest().alias("digest"), buckets.alias("buckets")
        )
        sketches = materialize_to_parquet(
            best_per_key(raw_sketches, ["doc_id"], ["digest"]), folder
        )
        canonical_docs = materialize_to_parquet(
            sketches.groupBy("digest").agg(F.min("doc_id").alias("doc_id")), folder
        )
        groups = _EdgeBuilder(
            texts, sketches, canonical_docs, config, tile, folder
        ).groups()

        min_ids = groups.groupBy("group").agg(F.min("doc_id").alias("least"))
        clusters = canonical_docs.join(
            skew_join(groups, min_ids, ["group"]), "doc_id", "left"
        )
        digest_clusters = clusters.select(
            "digest", F.coalesce("least", "doc_id").alias("class_id")
        )
        return materialize_to_parquet(
            skew_join(sketches, digest_clusters, ["digest"]).select(
                "doc_id", "class_id"
            )
        )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one unmodified row for the smallest id in each cluster, plus all rows with a null id."""
    duplicates = find_duplicate_clusters(docs, config).filter(
        F.col("doc_id") != F.col("class_id")
    )
    keyed_docs = docs.select(
        "doc_id", _text_digest().alias("digest"), F.struct("*").alias("row")
    )
    unique_by_id = best_per_key(
        keyed_docs.filter(F.col("doc_id").isNotNull()), ["doc_id"], ["digest"]
    )
    deduplicated = unique_by_id.join(
        duplicates.select("doc_id"), "doc_id", "left_anti"
    ).select("row.*")
    return deduplicated.union(docs.filter(F.col("doc_id").isNull()))


def _text_digest() -> Column:
    return F.unhex(F.sha2(sanitise_text(), 256))


def _to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def _pack_word_hashes(texts: pa.Array) -> pa.Array:
    return pack_binary(*order_minhash.hash_words(texts))


def _unpack_word_hashes(packed: pa.Array) -> list[np.ndarray]:
    words, offsets = unpack(packed, np.uint32)
    return np.split(words, offsets[1:-1])


def _hash_bigrams(packed: pa.Array) -> pa.Array:
    bigrams, offsets = order_minhash.hash_labelled_shingles(
        *unpack(packed, np.uint32), width=2
    )
    return _to_list_array(bigrams.view(np.int64), offsets)


def _find_tile_edges(threshold: float, tile: pa.Table) -> pa.Table:
    role_columns = (tile[name].to_numpy() for name in ("group", "asks", "answers"))
    edges = list(
        find_spanning_edges(
            _unpack_word_hashes(tile["words"]), *role_columns, threshold
        )
    )
    return pa.table(
        np.array(edges, np.int64).reshape(-1, 2).T.tolist(), schema=_EDGE_SCHEMA
    )


class _EdgeBuilder:
    """Finds edges between distinct texts that share a bucket, materializing each step in `folder`."""

    def __init__(
        self,
        texts: DataFrame,
        sketches: DataFrame,
        canonical_docs: DataFrame,
        config: SimilarityConfig,
        tile: int,
        folder: str,
    ):
        self.likeness = config
        self.tile = tile
        self.folder = folder
        distinct_sketches = sketches.hint("merge").join(
            canonical_docs, "doc_id", "left_semi"
        )
        entries = distinct_sketches.select(
            "doc_id", F.explode("buckets").alias("bucket")
        )
        pivot = F.min("doc_id").alias("pivot")
        member_count = F.count("*").alias("members")
        shared_buckets = (
            entries.groupBy("bucket")
            .agg(pivot, member_count)
            .filter("members > 1")
            .drop("members")
        )
        self.entries = materialize_to_parquet(
            skew_join(entries.hint("merge"), shared_buckets, ["bucket"]), folder
        )

        candidate_ids = canonical_docs.join(
            self.entries.select("doc_id").distinct(), "doc_id"
        )
        candidate_texts = skew_join(texts.hint("merge"), candidate_ids, ["doc_id"])
        words = make_text_udf(_pack_word_hashes, pa.binary(), _SLICE_BYTES)(
            "text"
        ).alias("words")
        tokenized = candidate_texts.filter(_text_digest() == F.col("digest")).select(
            "doc_id", words
        )
        unique_by_id = best_per_key(tokenized, ["doc_id"], ["doc_id"])
        self.texts = materialize_to_parquet(
            unique_by_id.withColumn("size", F.expr("length(words) div 4")), folder
        )

    def groups(self) -> DataFrame:
        """Return the connected component, as `group`, of each `doc_id` that shares a bucket."""
        singletons = self.texts.select("doc_id", F.col("doc_id").alias("group"))
        groups = self._regrouped(singletons, self._spokes())
        members = self._without_loners(self._neighbourhoods(groups))
        return self._regrouped(groups, self._links_in_tiles(members))

    def _regrouped(self, groups: DataFrame, edges: DataFrame) -> DataFrame:
        edges = materialize_to_parquet(edges, self.folder)
        if edges.isEmpty():
            return groups
        components = add_component_id(groups, "group", edges)
        return materialize_to_parquet(
            components.select("doc_id", F.col("component").alias("group")), self.folder
        )

    def _spokes(self) -> DataFrame:
        pivot_counts = (
            self.entries.filter("pivot != doc_id").groupBy("doc_id", "pivot").count()
        )
        frequent_pivots = pivot_counts.filter(
            F.col("count") >= SPOKE_FRACTION * self.likeness.functions
        )
        best_pivots = best_per_key(
            frequent_pivots, ["doc_id"], [F.desc("count"), "pivot"]
        )
        pairs = best_pivots.selectExpr("doc_id AS target", "pivot AS source")
        for endpoint in pairs.columns:
            pairs = skew_join(
                pairs,
                self.texts.selectExpr(f"doc_id {endpoint}", f"words {endpoint}s"),
                [endpoint],
            )
        is_match = make_text_udf(self.likeness.verify, pa.bool_(), _SLICE_BYTES)(
            "sources", "targets"
        )
        return (
            pairs.withColumn("linked", is_match)
            .filter("linked")
            .select("source", "target")
        )

    def _neighbourhoods(self, groups: DataFrame) -> DataFrame:
        """Return the texts in multi-group buckets, keyed by `leader`, the bucket's largest group."""
        entries = materialize_to_parquet(
            self.entries.join(groups, "doc_id").drop("pivot"), self.folder
        )
        group_sizes = entries.groupBy("bucket", "group").count()
        leader = F.min(F.struct(-F.col("count"), "group"))["group"].alias("leader")
        bucket_leaders = (
            group_sizes.groupBy("bucket")
            .agg(leader, F.count("*").alias("groups"))
            .filter("groups > 1")
        )
        members = (
            skew_join(entries, bucket_leaders, ["bucket"])
            .select("leader", "doc_id", "group")
            .distinct()
        )
        return materialize_to_parquet(
            members.join(self.texts.drop("words"), "doc_id"), self.folder
        )

    def _without_loners(self, members: DataFrame) -> DataFrame:
        """Prune members of hot neighbourhoods that have too many unique bigrams to match another.

        An edit breaks at most two bigrams. Matching a longer text allows more edits, but requires at
        least as many insertions, and each insertion breaks only one bigram.
        """
        neighbourhood_sizes = members.groupBy("leader").count()
        hot_leaders = neighbourhood_sizes.filter(
            F.col("count") > HOT_BUCKET_TILES * self.tile
        )
        if hot_leaders.isEmpty():
            return members
        hot_members = skew_join(members, hot_leaders, ["leader"], "left_semi")
        bigrams = make_text_udf(_hash_bigrams, pa.list_(pa.int64()), _SLICE_BYTES)(
            "words"
        )
        doc_bigrams = self.texts.join(hot_members, "doc_id", "left_semi").select(
            "doc_id", bigrams.alias("pairs")
        )
        by_bigram = doc_bigrams.select(
            "doc_id", F.explode("pairs").alias("pair")
        ).groupBy("pair")
        doc_frequencies = by_bigram.agg(
            F.min("doc_id").alias("doc_id"), F.count("*").alias("holders")
        )
        unique_counts = (
            doc_frequencies.filter("holders = 1")
            .groupBy("doc_id")
            .agg(F.count("*").alias("private"))
        )
        max_unique = 2 * (
            (1 - self.likeness.threshold) * F.col("size") + ROUNDING_TOLERANCE
        )
        unmatchable = hot_members.join(unique_counts, "doc_id").filter(
            F.col("private") > max_unique
        )
        return materialize_to_parquet(
            members.join(unmatchable, ["leader", "doc_id"], "left_anti"), self.folder
        )

    def _links_in_tiles(self, members: DataFrame) -> DataFrame:
        """Find edges with a tiled self-join of each neighbourhood.

        Texts outside the leader group are queries (`asks`), hashed to grid rows. All texts are
        candidates (`answers`), hashed to grid columns.
        """
        is_query = F.col("group") != F.col("leader")
        weight = 1 + F.col("size") / WORDS_PER_SEAT
        grids = members.groupBy("leader").agg(
            F.ceil(F.sum(F.when(is_query, weight)) / self.tile).alias("rows"),
            F.ceil(F.sum(weight) / self.tile).alias("columns"),
        )
        row_index, column_index = (
            F.pmod(F.xxhash64("doc_id"), axis) for axis in ("rows", "columns")
        )

        def map_over_axis(axis: str, func) -> Column:
            return F.transform(F.sequence(F.lit(0).cast("long"), F.col(axis) - 1), func)

        def make_cell(row: Column, column: Column) -> Column:
            return F.struct(row.alias("row"), column.alias("column"))

        candidate_cells = map_over_axis(
            "rows", lambda row: make_cell(row, column_index)
        )
        query_cells = map_over_axis(
            "columns", lambda column: make_cell(row_index, column)
        )
        cells = F.when(is_query, F.array_union(candidate_cells, query_cells)).otherwise(
            candidate_cells
        )
        grid_members = skew_join(members, grids.dropna(), ["leader"])
        grid_members = grid_members.join(self.texts.drop("size"), "doc_id")
        replicated = grid_members.select("*", F.inline(cells)).select(
            "leader",
            "row",
            "column",
            "group",
            "words",
            (is_query & (F.col("row") == row_index)).alias("asks"),
            (F.col("column") == column_index).alias("answers"),
        )
        find_edges = partial(_find_tile_edges, self.likeness.threshold)
        tiles = replicated.groupBy("leader", "row", "column")
        return tiles.applyInArrow(
            lambda tile: find_edges(tile), "source long, target long"
        ).distinct()
