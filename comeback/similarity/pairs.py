"""Shared-buyer counts for item pairs.

*Purchases* are distinct ``(customer_id, goods_id)`` rows; a customer's items are their *basket*.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comeback.functions.aggregates import to_aliased_columns
from comeback.operators.joins import lookup_join, semi_join

BLOCK_ITEMS = 128


def buyer_counts(purchases: DataFrame) -> DataFrame:
    """Count the ``buyers`` of each item."""
    return purchases.groupBy("goods_id").agg(F.count("*").alias("buyers"))


def with_basket_size(purchases: DataFrame) -> DataFrame:
    """Add ``basket_size``, the number of items that the row's customer bought."""
    basket_sizes = purchases.groupBy("customer_id").agg(
        F.count("*").alias("basket_size")
    )
    return lookup_join(purchases, basket_sizes, "customer_id", "inner")


def with_item_columns(pairs: DataFrame, items: DataFrame) -> DataFrame:
    """Left join per-item columns to both sides of each pair, suffixed ``_a`` and ``_b``."""
    for side in "ab":
        renames = {name: f"{name}_{side}" for name in items.columns} | {
            "goods_id": f"item_{side}"
        }
        pairs = lookup_join(pairs, items.withColumnsRenamed(renames), f"item_{side}")
    return pairs


def with_reversed_pairs(pairs: DataFrame) -> DataFrame:
    """Add a row with the ``_a`` and ``_b`` columns swapped for every pair except self-pairs."""
    prefixes = [
        name.removesuffix("_a") for name in pairs.columns if name.endswith("_a")
    ]
    column_swaps = {
        f"{prefix}_{a}": f"{prefix}_{b}" for prefix in prefixes for a, b in ("ab", "ba")
    }
    return (
        pairs.selectExpr("*", "explode(array(false, true)) AS mirrored")
        .filter("NOT mirrored OR item_a <> item_b")
        .selectExpr(
            *(
                f"IF(mirrored, {other}, {name}) AS {name}"
                for name, other in column_swaps.items()
            ),
            f"* EXCEPT ({', '.join(column_swaps)}, mirrored)",
        )
    )


def _count_by_tile(
    purchases: DataFrame, block_expr: str, num_blocks_expr: str
) -> DataFrame:
    """Count each item's pairs with the items in the first ``num_blocks_expr`` blocks of its basket.

    A *tile* is one pair of blocks from one basket. Shuffling by tile distributes a heavy buyer's
    pairs across the cluster and limits each collected array to one block. Pairs are then aggregated
    map-side before the next shuffle.
    """
    aggregations = {
        "low_items": "collect_list(IF(block = low, goods_id, NULL))",
        "high_items": "collect_list(IF(block = high, goods_id, NULL))",
    }
    tiles = (
        purchases.selectExpr("*", f"{block_expr} AS block")
        .selectExpr("*", f"explode(sequence(0, {num_blocks_expr} - 1)) AS partner")
        .selectExpr(
            "*", "least(block, partner) AS low", "greatest(block, partner) AS high"
        )
        .repartition("customer_id", "low", "high")
        .groupBy("customer_id", "low", "high")
        .agg(*to_aliased_columns(aggregations))
    )
    return (
        tiles.selectExpr(
            "low = high AS same_block", "high_items", "explode(low_items) AS one"
        )
        .selectExpr("same_block", "one", "explode(high_items) AS other")
        .filter("NOT same_block OR one <= other")
        .groupBy(
            *to_aliased_columns(
                {"item_a": "least(one, other)", "item_b": "greatest(one, other)"}
            )
        )
        .agg(F.count("*").alias("shared_buyers"))
    )


def pair_counts(purchases: DataFrame, block_size: int = BLOCK_ITEMS) -> DataFrame:
    """Count ``shared_buyers`` over all customers for each co-occurring pair ``item_a <= item_b``."""
    large_baskets = (
        purchases.groupBy("customer_id")
        .agg(F.expr(f"ceil(count(*) / {block_size}) AS blocks"))
        .filter("blocks > 1")
    )
    with_block_counts = lookup_join(purchases, large_baskets, "customer_id").fillna(
        1, ["blocks"]
    )
    return _count_by_tile(
        with_block_counts, "pmod(xxhash64(goods_id), blocks)", "blocks"
    )


def incremental_pair_counts(
    existing_purchases: DataFrame,
    new_purchases: DataFrame,
    block_size: int = BLOCK_ITEMS,
) -> DataFrame:
    """Compute the :func:`pair_counts` delta from adding new purchases to the existing ones.

    The two inputs must be disjoint. New items are assigned to the first blocks of a basket and only
    tiles containing such a block are built, so existing pairs are not recomputed.
    """
    baskets = new_purchases.selectExpr("*", "true AS is_new").unionByName(
        semi_join(existing_purchases, new_purchases.select("customer_id")).selectExpr(
            "*", "false AS is_new"
        )
    )
    aggregations = {
        "new_blocks": f"ceil(count_if(is_new) / {block_size})",
        "known_blocks": f"ceil(count_if(NOT is_new) / {block_size})",
    }
    large_baskets = (
        baskets.groupBy("customer_id")
        .agg(*to_aliased_columns(aggregations))
        .filter("new_blocks > 1 OR known_blocks > 1")
    )
    block_expr = """IF(is_new, pmod(xxhash64(goods_id), new_blocks),
                  new_blocks + pmod(xxhash64(goods_id), known_blocks))"""
    with_block_counts = lookup_join(baskets, large_baskets, "customer_id").fillna(
        1, list(aggregations)
    )
    return _count_by_tile(
        with_block_counts, block_expr, "new_blocks + IF(is_new, known_blocks, 0)"
    )


def overlap_of_pairs(pairs: DataFrame, purchases: DataFrame) -> DataFrame:
    """Add ``buyers_a``, ``buyers_b`` and the exact ``shared_buyers`` to distinct item pairs.

    Only the buyers of the less popular item are expanded, then semi-joined to the purchases of the
    other item. The cost of a pair with a best seller is therefore bounded by its smaller side.
    """
    with_buyer_counts = with_item_columns(pairs, buyer_counts(purchases)).fillna(
        0, ["buyers_a", "buyers_b"]
    )
    keyed_pairs = with_buyer_counts.filter("item_a <> item_b").selectExpr(
        "item_a",
        "item_b",
        "IF(buyers_a <= buyers_b, item_a, item_b) AS smaller",
        "IF(buyers_a <= buyers_b, item_b, item_a) AS goods_id",
    )
    smaller_item_buyers = purchases.withColumnRenamed("goods_id", "smaller")
    candidate_buyers = lookup_join(keyed_pairs, smaller_item_buyers, "smaller", "inner")
    shared_counts = (
        semi_join(candidate_buyers, purchases).groupBy("item_a", "item_b").count()
    )
    return with_buyer_counts.join(
        shared_counts, ["item_a", "item_b"], "left"
    ).selectExpr(
        "* EXCEPT (count)",
        "IF(item_a = item_b, buyers_a, coalesce(count, 0)) AS shared_buyers",
    )
