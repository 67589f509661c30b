"""Exact top-k search by inner product, with distributed histogram selection.

Queries and candidates are partitioned into blocks, and each tile (a pair of blocks) is scored with
one matrix multiplication. The score matrix is never shuffled: a tile emits only a histogram per
query. Summing these across tiles identifies the bin that contains the k-th score, and the next pass
subdivides that bin. Once the bin width is one, a final pass selects the candidates that score at
least the k-th score.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordflow.llm.arrays import concat_ranges, find_run_offsets
from recordflow.operators.ranking import best_per_key
from recordflow.scratch import create_session_dir, materialize_to_parquet

NUM_BINS = 256
QUERY_BLOCK, CANDIDATE_BLOCK = 2048, 8192

_QUERY_BATCH_SIZE = 64
_EXCLUDED_SCORE = np.iinfo(np.int64).min


def quantise(vector: Column, scale: float) -> Column:
    """Map each component to `floor(scale * x)`; null if any component is null or non-finite."""
    doubles = vector.cast("array<double>")
    is_finite = F.forall(doubles, lambda x: F.abs(x) < math.inf)
    return F.when(is_finite, F.transform(doubles, lambda x: F.floor(scale * x)))


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    bins: int = NUM_BINS,
    query_block: int = QUERY_BLOCK,
    candidate_block: int = CANDIDATE_BLOCK,
) -> DataFrame:
    """Return up to `k` top candidates per query as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs need an integer `vec_id` and a `vector` of integers. A query never matches the
    candidate with its own id, and ties are broken by the smaller id. Rows with a null id, vector or
    component are dropped. Rows are deduplicated by id, keeping the smallest vector in sort order.
    Shorter vectors are zero-padded. An empty input returns no rows, and other columns are ignored.
    Raises `ValueError` if the vector norms are so large that a score could overflow 64 bits.
    """
    if k < 1 or bins < 2:
        raise ValueError("Ask for at least one result and two bins.")
    scratch_dir = create_session_dir(queries.sparkSession, "search")
    query_side = _Side.of(queries, query_block, scratch_dir)
    candidate_side = _Side.of(candidates, candidate_block, scratch_dir)
    # Upper bound on the absolute score, by the Cauchy-Schwarz inequality.
    score_bound = math.ceil(query_side.longest * candidate_side.longest * (1 + 1e-9))
    if score_bound >= 2**61:
        raise ValueError("The scores of these vectors may not fit into 64 bits.")

    def map_tiles(state_df: DataFrame, reduce: Callable, schema: str) -> DataFrame:
        score_fn = partial(
            _score_tile, reduce, np.float64 if score_bound < 2**53 else np.int64
        )
        query_groups = query_side.deal(state_df, "row", "column", candidate_side.blocks)
        candidate_groups = candidate_side.deal(
            candidate_side.rows, "column", "row", query_side.blocks
        )
        return query_groups.cogroup(candidate_groups).applyInArrow(
            lambda left, right: score_fn(left, right), schema
        )

    # Invariant: each query's k-th score lies in [low, low + width).
    state_df, width = (
        query_side.rows.withColumn("low", F.lit(-score_bound).cast("long")),
        2 * score_bound + 1,
    )
    while width > 1:
        width = -(-width // bins)
        histograms_df = map_tiles(
            state_df,
            partial(_compute_histograms, width, bins, k),
            "vec_id long, bin long, n long",
        )
        narrowed_df = state_df.join(_find_kth_score_bin(histograms_df, k), "vec_id")
        low = (F.col("low") + F.col("bin") * width).alias("low")
        state_df = materialize_to_parquet(
            narrowed_df.select("vec_id", "vector", low), scratch_dir
        )

    matches_df = map_tiles(
        state_df,
        partial(_select_top_k_candidates, k),
        "query_id long, vec_id long, score long",
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return matches_df.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


@dataclass(frozen=True)
class _Side:
    rows: DataFrame
    blocks: int
    longest: float

    @classmethod
    def of(cls, df: DataFrame, block_size: int, scratch_dir: str) -> "_Side":
        df = df.select(
            F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
        )
        valid_df = df.dropna().filter(F.forall("vector", lambda x: x.isNotNull()))
        df = materialize_to_parquet(
            best_per_key(valid_df, ["vec_id"], ["vector"]), scratch_dir
        )
        squared_norm = F.aggregate(
            "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
        )
        count, max_squared_norm = df.agg(F.count("*"), F.max(squared_norm)).first()
        return cls(
            df, max(math.ceil(count / block_size), 1), math.sqrt(max_squared_norm or 0)
        )

    def deal(
        self, df: DataFrame, block_col: str, other_block_col: str, num_other_blocks: int
    ):
        """Hash rows into blocks, replicate them per block of the other side and group by tile."""
        block = (
            F.pmod(F.xxhash64("vec_id"), F.lit(self.blocks))
            .cast("int")
            .alias(block_col)
        )
        other_block = F.explode(
            F.sequence(F.lit(0), F.lit(num_other_blocks - 1))
        ).alias(other_block_col)
        return df.select("*", block, other_block).groupBy("row", "column")


def _find_kth_score_bin(histograms_df: DataFrame, k: int) -> DataFrame:
    """Return each query's lowest non-empty bin that has fewer than `k` scores above it."""
    totals_df = histograms_df.groupBy("vec_id", "bin").agg(F.sum("n").alias("n"))
    count_above = F.sum("n").over(
        Window.partitionBy("vec_id").orderBy(F.desc("bin"))
    ) - F.col("n")
    top_bins_df = totals_df.withColumn("above", count_above).filter(F.col("above") < k)
    return top_bins_df.groupBy("vec_id").agg(F.min("bin").alias("bin"))


@dataclass(frozen=True)
class _ScoreBatch:
    """Score matrix for a batch of queries: one row per query, with candidates sorted by id."""

    query_ids: np.ndarray
    lows: np.ndarray
    candidate_ids: np.ndarray
    values: np.ndarray


def _score_tile(
    reduce: Callable, dtype, queries: pa.Table, candidates: pa.Table
) -> pa.Table:
    return pa.concat_tables(
        pa.table(reduce(batch))
        for batch in _iter_score_batches(queries, candidates, dtype)
    )


def _iter_score_batches(
    queries: pa.Table, candidates: pa.Table, dtype
) -> Iterator[_ScoreBatch]:
    candidates = candidates.sort_by("vec_id")
    query_ids = queries["vec_id"].to_numpy()
    candidate_ids = candidates["vec_id"].to_numpy()
    lower_bounds = queries["low"].to_numpy()[:, None]
    left = _to_matrix(queries["vector"], dtype)
    right = _to_matrix(candidates["vector"], dtype)
    common_dim = min(left.shape[1], right.shape[1])
    for start in range(0, max(len(queries), 1), _QUERY_BATCH_SIZE):
        batch = slice(start, start + _QUERY_BATCH_SIZE)
        scores = (left[batch, :common_dim] @ right[:, :common_dim].T).astype(np.int64)
        scores[query_ids[batch, None] == candidate_ids] = _EXCLUDED_SCORE
        yield _ScoreBatch(query_ids[batch], lower_bounds[batch], candidate_ids, scores)


def _to_matrix(vectors: pa.ChunkedArray, dtype) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=0)), dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


def _compute_histograms(
    width: int, bins: int, k: int, scores: _ScoreBatch
) -> dict[str, np.ndarray]:
    """Return each query's non-empty bins, starting at `low`. Index `bins` is the overflow bin.

    A bin with at least `k` of this tile's scores above it cannot contain the global k-th score, so
    it is omitted.
    """
    slots = (np.maximum(scores.values, scores.lows - 1) - scores.lows) // width
    np.minimum(slots, bins, out=slots)
    slots += 1 + (bins + 2) * np.arange(len(slots))[:, None]
    counts = np.bincount(slots.ravel(), minlength=(bins + 2) * len(slots))
    counts = counts.reshape(-1, bins + 2)[:, 1:]
    count_above = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
    query_idx, bin_idx = np.nonzero((counts > 0) & (count_above < k))
    return {
        "vec_id": scores.query_ids[query_idx],
        "bin": bin_idx,
        "n": counts[query_idx, bin_idx],
    }


def _select_top_k_candidates(k: int, scores: _ScoreBatch) -> dict[str, np.ndarray]:
    """Select candidates above the k-th score, plus up to `k` tied with it, smallest ids first."""
    above = np.nonzero(scores.values > scores.lows)
    tied = np.nonzero(scores.values == scores.lows)
    tie_counts = np.diff(find_run_offsets(tied[0]))
    keep_tied = concat_ranges(np.zeros_like(tie_counts), tie_counts) < k
    query_idx, candidate_idx = (
        np.concatenate([above_idx, tied_idx[keep_tied]])
        for above_idx, tied_idx in zip(above, tied)
    )
    return {
        "query_id": scores.query_ids[query_idx],
        "vec_id": scores.candidate_ids[candidate_idx],
        "score": scores.values[query_idx, candidate_idx],
    }
