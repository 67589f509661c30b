import math
import random

import pytest

from recordflow.llm.queries import top_matches
from recordflow.llm.vector_search import top_k
from tests.llm.support import write_data_dir, create_df
from tests.support import assert_same_rows, run_sql_spec

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def test_sample_matches_sql_spec(spark, sample_dir):
    assert_same_rows(
        top_matches(spark, sample_dir), run_sql_spec("top_matches", sample_dir)
    )


def test_invalid_vectors_are_excluded(spark, tmp_path):
    vectors = [
        [0.5, -0.01],
        None,
        [None, 1.0],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [],
        [1.0],
    ]
    rows = [(20 * i, vector) for i, vector in enumerate([*vectors, [1.0, 2.0, 3.0]])]
    input_dir = write_data_dir(
        tmp_path,
        embeddings=create_df(spark, rows, "vec_id long, embedding array<float>"),
    )
    expected = run_sql_spec("top_matches", input_dir)
    assert len(expected) == 4 * 3
    assert_same_rows(top_matches(spark, input_dir), expected)


@pytest.mark.parametrize(("spread", "bins"), [(2, 3), (10**8, 4096)])
def test_tiled_top_k_with_ties_matches_brute_force(spark, spread, bins):
    rng = random.Random(spread)
    vectors = {
        vec_id: [rng.randint(-spread, spread) for _ in range(3)]
        for vec_id in range(-9, 60)
    }
    vectors |= dict.fromkeys(range(60, 100), [spread, spread, 0])
    df = create_df(
        spark, [*vectors.items(), (3, vectors[3]), (None, [1, 1, 1])], VECTORS_SCHEMA
    )
    df = df.selectExpr("*", "1 AS score", "2 AS row", "3 AS low")
    result_df = top_k(
        df.filter("vec_id % 3 = 0"), df, 7, bins, query_block=12, candidate_block=20
    )

    expected = []
    for query_id in range(-9, 100, 3):
        scores = [
            (-math.sumprod(vectors[query_id], vectors[candidate_id]), candidate_id)
            for candidate_id in vectors
            if candidate_id != query_id
        ]
        expected += [
            (query_id, rank, candidate_id, -neg_score)
            for rank, (neg_score, candidate_id) in enumerate(sorted(scores)[:7], 1)
        ]
    assert sorted(result_df.collect()) == expected


def test_empty_input_or_single_vector_returns_no_rows(spark):
    empty_df = create_df(spark, [], VECTORS_SCHEMA)
    single_df = create_df(spark, [(1, [2])], VECTORS_SCHEMA)
    assert all(
        top_k(*inputs, 3).isEmpty()
        for inputs in [
            (empty_df, single_df),
            (single_df, empty_df),
            (single_df, single_df),
        ]
    )


def test_raises_when_scores_could_overflow(spark):
    large_values_df = create_df(spark, [(1, [2**40]), (2, [2**40])], VECTORS_SCHEMA)
    with pytest.raises(ValueError, match="64 bits"):
        top_k(large_values_df, large_values_df, 1)
