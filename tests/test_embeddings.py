"""Tests for embeddings against dense NumPy reference implementations."""

import random

import numpy as np
import pytest

from comeback.cleaning.inputs import load_scoring_history
from comeback.embeddings import queries
from comeback.embeddings.matrix import LayoutConfig, open_purchase_matrix
from comeback.embeddings.vectors import sum_batches
from comeback.features.purchases import build_purchase_edges
from comeback.similarity.duckdb_sql import ITEM_COOCCURRENCE
from comeback.sources.files import exists
from tests.compare import rows_of, sql_rows
from tests.shops import make_purchase, write_tables

# Force many small shards and oversized customer baskets, and disable item vector broadcasts.
SMALL_LAYOUT = LayoutConfig(
    shard_purchases=100, shards_per_task=3, basket_items=6, broadcast_bytes=0
)


def load_purchase_edges(spark, data_dir):
    return build_purchase_edges(load_scoring_history(spark, data_dir))


def dense_cooccurrence(data_dir):
    entries = np.array(sql_rows(data_dir, ITEM_COOCCURRENCE))
    items, indices = np.unique(entries[:, :2], return_inverse=True)
    matrix = np.zeros((len(items), len(items)))
    matrix[tuple(indices.T)] = entries[:, 2]
    return items.tolist(), matrix


def cosine_matrix(matrix):
    return matrix / np.sqrt(np.outer(matrix.diagonal(), matrix.diagonal()))


def by_item(df, items):
    rows = sorted(rows_of(df))
    assert [row[0] for row in rows] == items
    return np.array([row[1:] for row in rows])


def exact_principal_components(matrix):
    centred = matrix - matrix.mean(axis=0)
    eigenvalues, eigenvectors = np.linalg.eigh(centred @ centred.T)
    eigenvalues = np.where(eigenvalues > 1e-9, eigenvalues, 0)[::-1] / max(
        len(matrix) - 1, 1
    )
    return np.pad(eigenvalues, (0, 11)), eigenvectors[:, ::-1]


def check_scores(scores, matrix):
    variances, eigenvectors = exact_principal_components(matrix)
    rank = np.count_nonzero(variances[:10])
    assert not scores[:, rank:].any()
    assert np.allclose(scores.mean(axis=0), 0, atol=1e-6)
    covariance = scores.T @ scores / max(len(matrix) - 1, 1)
    assert np.allclose(covariance, np.diag(variances[:10]), rtol=0.005, atol=1e-4)
    for i in range(rank):
        previous_variance = variances[i - 1] if i else np.inf
        if (
            variances[i + 1] < 0.91 * variances[i]
            and variances[i] < 0.91 * previous_variance
        ):
            assert abs(np.corrcoef(scores[:, i], eigenvectors[:, i])[0, 1]) > 0.995


def check_variances(df, matrix):
    variances, _ = exact_principal_components(matrix)
    component_ids, actual_variances, variance_ratios = np.array(sorted(rows_of(df))).T
    assert component_ids.tolist() == list(range(1, 11))
    assert np.allclose(actual_variances, variances[:10], rtol=0.005, atol=0)
    assert np.allclose(
        variance_ratios, variances[:10] / (variances.sum() or 1), rtol=0.007, atol=0
    )


def within_cluster_sum_of_squares(points, labels):
    return sum(
        points[labels == k].var(axis=0).sum() * (labels == k).sum() for k in set(labels)
    )


def check_clusters(labels, matrix):
    profiles = cosine_matrix(matrix)
    gram_matrix = profiles @ profiles
    squared_norms = gram_matrix.diagonal()
    affinity = np.exp(
        -0.1 * (np.add.outer(squared_norms, squared_norms) - 2 * gram_matrix)
    )
    sqrt_degrees = np.sqrt(affinity.sum(axis=1))
    points = (
        np.linalg.eigh(affinity / np.outer(sqrt_degrees, sqrt_degrees))[1][:, -3:]
        / sqrt_degrees[:, None]
    )
    best_inertia = np.inf
    rng = np.random.default_rng(0)
    for _ in range(40):
        probabilities = points.var(axis=1) / points.var(axis=1).sum()
        centroids = points[rng.choice(len(points), 3, replace=False, p=probabilities)]
        for _ in range(25):
            assignments = np.linalg.norm(points[:, None] - centroids, axis=2).argmin(
                axis=1
            )
            centroids = np.array(
                [points[assignments == k].mean(axis=0) for k in set(assignments)]
            )
        best_inertia = min(
            best_inertia, within_cluster_sum_of_squares(points, assignments)
        )
    assert set(labels) == {0, 1, 2}
    assert within_cluster_sum_of_squares(points, labels) <= 1.2 * best_inertia + 1e-12
    assert len(
        {(row.tobytes(), k) for row, k in zip(profiles, labels, strict=True)}
    ) == len({row.tobytes() for row in profiles})


def make_disjoint_groups(group_sizes, basket_size):
    """Generate purchases for disjoint item groups, with four customers per item.

    Each customer buys only within their own group.
    """
    rng = random.Random(0)
    return [
        make_purchase(group * 1000 + customer, group * 1000 + item)
        for group, size in enumerate(group_sizes)
        for customer in range(4 * size)
        for item in rng.sample(range(size), basket_size)
    ]


def make_three_groups():
    rng = random.Random(0)
    return [
        make_purchase(customer, customer % 3 * 100 + item)
        for customer in range(300)
        for item in rng.sample(range(20), 8)
    ]


@pytest.mark.parametrize(
    "layout", [LayoutConfig(), LayoutConfig(shard_bytes=1), SMALL_LAYOUT]
)
def test_product_is_exact_in_any_layout(spark, odd_shop, layout):
    items, dense = dense_cooccurrence(odd_shop)
    with open_purchase_matrix(load_purchase_edges(spark, odd_shop), layout) as matrix:
        vectors = matrix.items.selectExpr(
            "goods_id", "array(1D, pmod(goods_id, 7)) AS vector"
        )
        product = by_item(matrix.times_cooccurrence(vectors, 2), items)[:, 0]
        assert (matrix.dealt is None) == (layout is not SMALL_LAYOUT)
    assert (product == dense @ [[1, item % 7] for item in items]).all()


TINY_SHOPS = {
    "one item": [(1, 5), (2, 5)],
    "identical items": [(1, 5), (1, 6), (1, 7), (1, 8)],
    "two profiles": [(1, 5), (1, 6), (2, 7), (2, 8), (2, 9)],
    "three profiles": [(1, 5), (1, 6), (2, 7), (2, 8), (3, 8)],
    "unrelated items": [(i, i) for i in range(70)],
}


def test_sum_batches_merges_partial_sums_across_partitions(spark):
    df = spark.range(0, 100, 1, 40).selectExpr("array(double(id), 1D) AS vector")
    assert sum_batches(df, lambda batch: batch["vector"].sum(axis=0)).tolist() == [
        4950,
        100,
    ]


def test_large_sum_is_collected_once_regardless_of_task_count(spark, monkeypatch):
    df = spark.range(0, 60, 1, 12)
    collected_sizes = []
    original_collect = type(df).collect

    def collect_spy(self):
        rows = original_collect(self)
        collected_sizes.extend(len(row.total) for row in rows)
        return rows

    monkeypatch.setattr(type(df), "collect", collect_spy)
    matrix = np.arange(90_000.0).reshape(300, 300).T
    total = sum_batches(df, lambda batch: matrix * batch["id"].sum())
    assert (total == sum(range(60)) * matrix.ravel()).all()
    assert sum(collected_sizes) == total.nbytes


def test_item_vectors_are_shuffled_once_per_task(spark, odd_shop):
    items, dense = dense_cooccurrence(odd_shop)
    layout = LayoutConfig(shard_purchases=50, shards_per_task=1000)
    with open_purchase_matrix(load_purchase_edges(spark, odd_shop), layout) as matrix:
        assert matrix.tasks == 1 and matrix.shards.count() == len(items)
        vectors = matrix.items.selectExpr(
            "goods_id", "array(1D, pmod(goods_id, 7)) AS vector"
        )
        product = by_item(matrix.times_cooccurrence(vectors, 2), items)[:, 0]
    assert (product == dense @ [[1, item % 7] for item in items]).all()


def test_product_layout_limits_task_count_by_shuffle_cost(spark):
    edges = spark.range(60_000).selectExpr(
        "id % 5000 goods_id", "id DIV 3 customer_id", "1L dates"
    )
    with open_purchase_matrix(edges) as default_matrix, open_purchase_matrix(
        edges, queries.PRODUCT_LAYOUT
    ) as tuned_matrix:
        assert (default_matrix.tasks, tuned_matrix.tasks) == (3, 1)
        assert tuned_matrix.shards.count() == 5000


def test_multi_pass_product_does_not_recompute_input_vectors(spark):
    edges = spark.range(30).selectExpr(
        "id AS goods_id", "id % 10 AS customer_id", "1L AS dates"
    )
    rows_computed = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_computed.add(len(batch))
            yield batch

    with open_purchase_matrix(edges, LayoutConfig(shard_bytes=30 * 2 * 8)) as matrix:
        vectors = matrix.items.selectExpr(
            "goods_id", "array(1D, 2D, 3D, 4D, 5D) AS vector"
        )
        product = matrix.times_cooccurrence(
            vectors.mapInArrow(count_rows, vectors.schema), 5
        )
        assert [row.vector for row in product.collect()] == [[3, 6, 9, 12, 15]] * 30
    assert rows_computed.value == 30
