"""Approximate item similarity search that avoids an all-pairs comparison.

Both searches generate candidate pairs cheaply and then count their shared buyers exactly.
Reported similarities are therefore exact, but some qualifying pairs may be missed.
"""

import numpy as np
from pyspark.sql import DataFrame

from comeback.operators.joins import lookup_join
from comeback.similarity.exact import (
    SIMILARITY_MEASURES,
    NUM_NEIGHBOURS,
    find_nearest_items,
)
from comeback.similarity.pairs import overlap_of_pairs, pair_counts, with_item_columns
from comeback.similarity.resellers import (
    RESELLER_ITEM_THRESHOLD,
    mark_resellers,
    search_blocks,
)
from comeback.sources.scratch import materialize

APPROXIMATION_RATIO = 0.9
_ROUNDING_TOLERANCE = 1e-9


def _sample_candidate_pairs(
    purchases: DataFrame, items: DataFrame, overlap_ratio: float, sample_size: int
) -> DataFrame:
    """Return pairs that share a non-reseller buyer and may reach the required overlap.

    Popular items are downsampled to about ``sample_size`` buyers, using the same hash for all
    items. A sampled pair qualifies if it reaches one sixth of the expected overlap.
    """
    uniform_hash = "xxhash64(customer_id) / pow(2, 64) + 0.5"
    sampled_purchases = (
        lookup_join(purchases.filter("NOT resold"), items, "goods_id", "inner")
        .filter(f"{uniform_hash} <= {sample_size} / buyers")
        .select("customer_id", "goods_id")
    )
    min_overlap = f"""IF(
        greatest(buyers_a, buyers_b) <= {sample_size},
        {overlap_ratio}D * (buyers_a + buyers_b) - least(resellers_a, resellers_b),
        {overlap_ratio}D * (buyers_a + buyers_b) * {sample_size} / greatest(buyers_a, buyers_b) / 6)"""
    pairs = pair_counts(materialize(sampled_purchases)).filter("item_a < item_b")
    size_filter = (
        f"least(buyers_a, buyers_b) >= {overlap_ratio}D * (buyers_a + buyers_b)"
    )
    return with_item_columns(pairs, items).filter(
        f"{size_filter} AND shared_buyers >= {min_overlap}"
    )


def _find_reseller_candidates(
    purchases: DataFrame,
    items: DataFrame,
    overlap_ratio: float,
    threshold: float,
    sample_size: int,
) -> DataFrame | None:
    """Return pairs whose resellers alone reach the required overlap (half if sampling may apply).

    The required overlap is the sum of one term per item. The item with the smaller term needs at
    least twice that many resellers, which prunes items bought mostly by non-resellers.
    """
    term_expr = f"{overlap_ratio}D * buyers / IF(buyers > {threshold * sample_size}, 2, 1) AS value"
    item_terms = items.filter("resellers > 0").selectExpr(
        "goods_id", "resellers", term_expr
    )
    query_items = item_terms.filter("resellers >= 2 * value").selectExpr(
        "*", "2 * value AS key"
    )
    if query_items.isEmpty():
        return None
    candidate_items = item_terms.filter("resellers > value").selectExpr(
        "*", "resellers AS key"
    )

    def meets_min_overlap(
        overlap: np.ndarray, term_a: np.ndarray, term_b: np.ndarray
    ) -> np.ndarray:
        return (term_a <= term_b) & (overlap >= term_a + term_b)

    pairs = search_blocks(
        purchases.filter("resold"),
        query_items,
        candidate_items,
        "highest >= lowest",
        meets_min_overlap,
    )
    return pairs.filter("item_a <> item_b").selectExpr(
        "least(item_a, item_b)", "greatest(item_a, item_b)"
    )


def find_overlapping_items(
    purchases: DataFrame,
    threshold: float = 0.3,
    sample_size: int = 256,
    reseller_items: int = RESELLER_ITEM_THRESHOLD,
) -> DataFrame:
    """Return nearly all pairs ``item_a < item_b`` with ``jaccard`` of at least ``threshold``.

    A qualifying pair shares at least ``threshold / (1 + threshold)`` of its summed buyer counts.
    Pairs can be missed only if an item has more than ``sample_size`` buyers. Baskets larger than
    ``reseller_items`` are counted in full but never expanded into all their pairs.
    """
    purchases, items = mark_resellers(materialize(purchases), reseller_items)
    overlap_ratio = threshold / (1 + threshold) - _ROUNDING_TOLERANCE
    candidates = _sample_candidate_pairs(
        purchases, items, overlap_ratio, sample_size
    ).select("item_a", "item_b")
    if (
        reseller_pairs := _find_reseller_candidates(
            purchases, items, overlap_ratio, threshold, sample_size
        )
    ) is not None:
        candidates = candidates.union(reseller_pairs).distinct()
    return (
        overlap_of_pairs(
            materialize(candidates), purchases.select("customer_id", "goods_id")
        )
        .selectExpr("item_a", "item_b", f"{SIMILARITY_MEASURES['jaccard']} AS jaccard")
        .filter(f"jaccard >= {threshold}")
    )


def find_approx_nearest_items(
    purchases: DataFrame,
    limit: int = NUM_NEIGHBOURS,
    guarantee: float = APPROXIMATION_RATIO,
) -> DataFrame:
    """Return neighbours whose cosine at each rank is at least ``guarantee`` times the optimum.

    Items and blocks are pruned if their upper bound allows no improvement beyond this ratio.
    """
    return find_nearest_items(purchases, limit, guarantee=guarantee).drop(
        "shared_buyers"
    )
