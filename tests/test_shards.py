"""Tests for exact matrix products on packed shards and bounded shard counts on large catalogues."""

import numpy as np
import pyarrow as pa

from comeback.embeddings import matrix, shards
from comeback.embeddings.vectors import to_table


def test_packed_shard_product_is_exact_regardless_of_item_order():
    rng = np.random.default_rng(0)
    interactions = rng.random((3000, 30)) < 0.05
    interactions[:, 7] = interactions[5] = True
    customers, items = np.nonzero(interactions)
    purchases = pa.table(
        {"goods_id": items - 9, "customer_id": customers, "term_count": items + 1}
    )
    parts = [purchases.filter(customers % 2 == parity) for parity in (0, 1)]
    packed = pa.concat_tables(shards.pack_part((pa.scalar(0),), part) for part in parts)
    vectors = rng.integers(-5, 5, (30, 3)).astype(float)
    permutation = rng.permutation(30)
    vector_table = to_table(
        {"goods_id": permutation - 9, "vector": vectors[permutation]}, "vector binary"
    )
    shard = shards.Shard(packed.rename_columns(["shard", "purchases"]), vector_table)
    assert (
        matrix._cooccurrence_product(shard) == interactions.T @ (interactions @ vectors)
    ).all()


def test_large_catalogue_uses_fewest_shards_that_fit_vectors(spark):
    edges_df = spark.range(4000).selectExpr(
        "id % 2000 goods_id", "id DIV 4 customer_id", "1L dates"
    )
    layout = matrix.LayoutConfig(
        shard_purchases=100, shards_per_task=40, shard_bytes=1600 * 48 * 8
    )
    with matrix.open_purchase_matrix(edges_df, layout) as purchase_matrix:
        shard_sizes = dict(purchase_matrix.shards.groupBy("shard").count().collect())
        assert purchase_matrix.items.filter("buyers = 2 AND reach = 8").count() == 2000
    assert len(shard_sizes) == 2 and max(shard_sizes.values()) <= 1600
    assert (purchase_matrix.item_count, purchase_matrix.customer_count) == (2000, 1000)
