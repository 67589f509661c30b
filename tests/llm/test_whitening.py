import numpy as np
import pytest

from recordflow.llm import whitening
from recordflow.llm.whitening import Whitening, max_covariance_error, whiten
from tests.llm.support import create_df
from tests.support import to_dicts


def embeddings(spark, vectors):
    rows = [
        (None if i % 9 == 0 else i % 50, vector) for i, vector in enumerate(vectors)
    ]
    df = create_df(spark, rows, "vec_id long, embedding array<double>")
    conflicting_columns = "vector row rows block values whitened".split()
    return df.selectExpr("*", *(f"7 AS `{name}`" for name in conflicting_columns))


def collect_column_arrays(df, *names):
    rows = to_dicts(df)
    return [np.array([row[name] for row in rows]) for name in names]


@pytest.fixture(scope="module")
def cloud():
    """Correlated vectors far from the origin; a third are duplicates of a single vector."""
    rng = np.random.default_rng(0)
    points = rng.normal(size=(400, 6)) @ rng.normal(size=(6, 6)) + 1e8
    return np.vstack([points, np.tile(points[0], (200, 1))])


def test_components_match_svd(spark, cloud):
    invalid_vectors = [None, [1.0, None], [float("nan")], [float("-inf")] * 9]
    input_df = embeddings(spark, cloud.tolist() + invalid_vectors)
    model, whitened_df = whiten(input_df, components=4, block_values=60)
    vectors, actual = collect_column_arrays(whitened_df, "embedding", "whitened")
    assert whitened_df.columns == input_df.columns and sorted(
        vectors.tolist()
    ) == sorted(cloud.tolist())

    left_vectors, singular_values, _ = np.linalg.svd(
        vectors - vectors.mean(0), full_matrices=False
    )
    expected = left_vectors[:, :4] * np.sqrt(len(cloud))
    assert actual == pytest.approx(
        expected * np.sign((expected * actual).sum(0)), abs=1e-5
    )
    assert model.explained == pytest.approx(
        (singular_values**2 / (singular_values**2).sum())[:4]
    )
    assert model.count == 600 and max_covariance_error(
        whitened_df
    ) < 1e-9 < max_covariance_error(whitened_df, "embedding")

    restored_model = Whitening.from_rows(model.as_rows(spark))
    (reapplied,) = collect_column_arrays(
        restored_model.apply(embeddings(spark, [[*vectors[0], 5.0]])), "whitened"
    )
    assert reapplied[0] == pytest.approx(actual[0])


def test_both_matrix_products_preserve_input_parallelism(spark, cloud, monkeypatch):
    monkeypatch.setattr(whitening, "TASK_VALUES", cloud.size // 9)
    original_multiply = whitening.BlockMatrix.multiply
    partition_sizes = []

    def spy_multiply(left, right):
        product = original_multiply(left, right)
        partition_sizes.append(product.blocks.glom().map(len).collect())
        return product

    monkeypatch.setattr(whitening.BlockMatrix, "multiply", spy_multiply)
    whiten(embeddings(spark, cloud.tolist()), block_values=60)
    assert len(partition_sizes) == 2
    assert all(
        len(sizes) >= 9 and max(sizes) <= sum(sizes) / 6 for sizes in partition_sizes
    )


def test_handles_tied_eigenvalues_constant_dimensions_and_short_vectors(spark):
    model, whitened_df = whiten(
        embeddings(spark, [[1.0], [-1.0], [0.0, 1.0, 0.0], [0.0, -1.0], []])
    )
    assert model.explained == pytest.approx([0.5, 0.5])
    assert whitened_df.count() == 5 and max_covariance_error(whitened_df) < 1e-12


@pytest.mark.parametrize("vectors", [[], [[]], [[0.1, 0.7]] * 77])
def test_zero_variance_yields_no_components(spark, vectors):
    model, whitened_df = whiten(embeddings(spark, vectors))
    assert [row["whitened"] for row in to_dicts(whitened_df)] == [[]] * len(vectors)
    assert len(model.explained) == 0 and max_covariance_error(whitened_df) == 0
