"""Exact item-item similarity based on buyer sets.

Results are sparse: two items without a common buyer have no row.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comeback.operators.gathering import repartition_by_key
from comeback.operators.joins import lookup_join
from comeback.operators.ranking import with_row_number, top_per_group
from comeback.similarity.pairs import (
    with_reversed_pairs,
    buyer_counts,
    overlap_of_pairs,
    pair_counts,
    with_item_columns,
)
from comeback.similarity.resellers import (
    RESELLER_ITEM_THRESHOLD,
    SEARCH_BLOCK_SIZE,
    mark_resellers,
    search_blocks,
)
from comeback.sources.scratch import materialize

NUM_NEIGHBOURS = 10
BEST_SELLER_BUYERS = 10_000
TASK_PAIRS = 1_000_000
_RANKING_SCORE = "double(shared_buyers) * shared_buyers / buyers_b"
SIMILARITY_MEASURES = {
    "cosine": "shared_buyers / sqrt(double(buyers_a) * buyers_b)",
    "jaccard": "shared_buyers / (buyers_a + buyers_b - shared_buyers)",
}


def cooccurrence(purchases: DataFrame) -> DataFrame:
    """Count ``shared_buyers`` for every ordered item pair, including self-pairs."""
    return with_reversed_pairs(pair_counts(purchases))


def similarity(purchases: DataFrame, measure: str) -> DataFrame:
    """Compute the ``cosine`` or ``jaccard`` similarity of every ordered item pair."""
    if measure not in SIMILARITY_MEASURES:
        raise ValueError(
            f"measure must be one of {', '.join(SIMILARITY_MEASURES)}, not {measure!r}"
        )
    pairs = with_item_columns(pair_counts(purchases), buyer_counts(purchases))
    score = F.expr(SIMILARITY_MEASURES[measure]).alias(measure)
    return with_reversed_pairs(pairs.select("item_a", "item_b", score))


def _top_neighbours(pairs: DataFrame, group_key: str, limit: int) -> DataFrame:
    """Return the top ``limit`` pairs per group by cosine, breaking ties by ascending ``item_b``.

    For a fixed item, cosine is monotonic in shared_buyers^2 / buyers_b. This score is a single
    division of two integers, so it preserves ties that rounding in a square root could break.
    """
    return top_per_group(
        pairs, group_key, [F.expr(_RANKING_SCORE).desc(), "item_b"], limit
    )


def _build_baskets(purchases: DataFrame, items: DataFrame) -> DataFrame:
    """Build a ``basket`` array of items and their counts for each customer with multiple items."""
    num_purchases = items.agg(F.sum("buyers")).first()[0] or 0
    return (
        repartition_by_key(
            lookup_join(purchases, items, "goods_id", "inner"),
            "customer_id",
            num_purchases,
        )
        .groupBy("customer_id")
        .agg(F.expr("collect_list(struct(goods_id, buyers, resellers)) AS basket"))
        .filter("size(basket) > 1")
        .select("basket")
    )


def _top_neighbours_in_baskets(baskets: DataFrame, limit: int) -> DataFrame:
    """Find each item's nearest neighbours, counting shared buyers only from the given baskets.

    A basket is shuffled as one row per item, so pairs are generated, counted and ranked within a
    task. Best sellers skip this repartition: their pairs are aggregated map-side instead.
    """
    item_baskets = baskets.selectExpr(
        "inline(basket) AS (item_a, buyers_a, resellers_a)",
        "basket.goods_id AS item_b",
        "basket.buyers AS buyers_b",
    )

    def rank_neighbours(df: DataFrame) -> DataFrame:
        explode_expr = "inline(arrays_zip(item_b, buyers_b))"
        pairs = df.selectExpr("* EXCEPT (item_b, buyers_b)", explode_expr).filter(
            "item_a <> item_b"
        )
        shared_counts = pairs.groupBy(pairs.columns).agg(
            F.count("*").alias("shared_buyers")
        )
        return _top_neighbours(shared_counts, "item_a", limit)

    is_best_seller = F.col("buyers_a") > BEST_SELLER_BUYERS
    num_pairs = (
        baskets.agg(F.expr("sum(bigint(size(basket)) * size(basket))")).first()[0] or 0
    )
    partitioned = repartition_by_key(
        item_baskets.filter(~is_best_seller), "item_a", num_pairs, TASK_PAIRS
    )
    # Sorting before the explode emits pairs in item order, which makes the ranking sort cheap.
    return rank_neighbours(partitioned.sortWithinPartitions("item_a")).union(
        rank_neighbours(item_baskets.filter(is_best_seller))
    )


def _merge_neighbours(
    best: DataFrame, candidates: DataFrame, items: DataFrame, limit: int
) -> DataFrame:
    """Merge two sets of pairs into each item's top neighbours, deduplicating by highest count."""
    pairs = best.select(candidates.columns).union(candidates).filter("item_a <> item_b")
    merged = pairs.groupBy("item_a", "item_b").agg(
        F.max("shared_buyers").alias("shared_buyers")
    )
    return materialize(
        _top_neighbours(with_item_columns(merged, items), "item_a", limit)
    )


def _initial_neighbours(
    best: DataFrame, baskets: DataFrame, resold: DataFrame, items: DataFrame, limit: int
) -> DataFrame:
    """Seed each item's neighbours from non-reseller baskets and its resellers' least popular items.

    Among items that share only one reseller with it, those with the fewest buyers rank highest.
    The result can therefore only miss pairs that share two or more resellers and no other buyer.
    """
    rarest_items = top_per_group(
        lookup_join(resold, items, "goods_id", "inner"),
        "customer_id",
        ["buyers", "goods_id"],
        limit + 1,
    )
    rare_pairs = lookup_join(
        resold,
        rarest_items.selectExpr("customer_id", "goods_id AS item_b"),
        "customer_id",
    )
    # Resellers can only increase a pair's count if both items have reseller purchases.
    basket_pairs = (
        baskets.selectExpr("filter(basket, item -> item.resellers > 0).goods_id AS ids")
        .selectExpr("ids", "explode(ids) AS item_a")
        .selectExpr("item_a", "explode(ids) AS item_b", "1L AS others")
    )
    candidates = (
        basket_pairs.union(rare_pairs.selectExpr("goods_id", "item_b", "0L"))
        .filter("item_a <> item_b")
        .groupBy("item_a", "item_b")
        .agg(F.sum("others").alias("others"))
    )
    shared_counts = overlap_of_pairs(materialize(candidates), resold).selectExpr(
        "item_a", "item_b", "others + shared_buyers AS shared_buyers"
    )
    return _merge_neighbours(best, shared_counts, items, limit)


def _improved(
    best: DataFrame,
    resold: DataFrame,
    items: DataFrame,
    candidates: DataFrame,
    limit: int,
    guarantee: float,
) -> DataFrame:
    """Update each item's ``best`` neighbours with candidates that share multiple resellers with it.

    A candidate must beat the item's threshold (``bar``), derived from the score of its last-ranked
    neighbour. A score from resellers alone cannot exceed the item's reseller count.
    """
    thresholds = best.filter(f"rank = {limit}").selectExpr(
        "item_a AS goods_id", f"{_RANKING_SCORE} / {guarantee**2}D AS bar", "item_b"
    )
    query_items = (
        items.join(thresholds, "goods_id", "left")
        .fillna(0, ["bar"])
        .filter("resellers >= greatest(bar, 2)")
        .selectExpr(
            "goods_id",
            "bar AS value",
            "struct(bar AS closeness, ~item_b AS tie) AS key",
        )
    )

    def select_top_pairs(
        shared_counts: np.ndarray, threshold: np.ndarray, buyers: np.ndarray
    ) -> np.ndarray:
        scores = shared_counts * shared_counts / buyers
        # Keep limit + 1 candidates to allow for the self-pair.
        cutoff = np.sort(scores, axis=1)[:, -limit - 1 :][:, :1]
        above_cutoff = scores > cutoff
        tied = scores == cutoff
        tied &= (
            above_cutoff.sum(axis=1, keepdims=True) + tied.cumsum(axis=1) <= limit + 1
        )
        return (above_cutoff | tied) & (scores >= threshold) & (shared_counts > 1)

    matches = search_blocks(
        resold, query_items, candidates, "highest > lowest", select_top_pairs
    )
    return _merge_neighbours(best, matches, items, limit)


def _refine_with_resellers(
    best: DataFrame, resold: DataFrame, items: DataFrame, limit: int, guarantee: float
) -> DataFrame:
    """Refine the initial neighbours, using items with multiple resellers as candidates.

    A candidate's score is at most resellers^2 / buyers. Candidates are searched in growing batches,
    highest upper bound first, so thresholds rise early and most later candidates are pruned.
    """
    upper_bound = "struct(double(resellers) * resellers / buyers AS closeness, ~goods_id AS tie) AS key"
    candidates = items.filter("resellers > 1").selectExpr(
        "goods_id", "buyers AS value", upper_bound
    )
    candidates = with_row_number(candidates, [F.desc("key")], "turn")
    start, num_candidates = 0, candidates.count()
    while start < num_candidates:
        end = max(4 * start, SEARCH_BLOCK_SIZE)
        batch = candidates.filter(F.col("turn").between(start, end - 1))
        best = _improved(best, resold, items, batch, limit, guarantee)
        start = end
    return best


def find_nearest_items(
    purchases: DataFrame,
    limit: int = NUM_NEIGHBOURS,
    reseller_items: int = RESELLER_ITEM_THRESHOLD,
    guarantee: float = 1.0,
) -> DataFrame:
    """Find each item's nearest neighbours by cosine similarity, excluding the item itself.

    Baskets larger than ``reseller_items`` are fully counted but never exploded into all their pairs.
    At every rank the reported cosine is exact and at least ``guarantee`` times the optimum; a
    ``guarantee`` of 1 makes the search exact.
    """
    purchases, items = mark_resellers(purchases, reseller_items)
    baskets = materialize(_build_baskets(purchases.filter("NOT resold"), items))
    nearest = _top_neighbours_in_baskets(baskets, limit)
    # Neighbours are already final for items with no reseller purchases.
    if not items.filter("resellers > 0").isEmpty():
        nearest = materialize(nearest)
        resold = materialize(
            purchases.filter("resold").select("customer_id", "goods_id")
        )
        best = _initial_neighbours(
            nearest.filter("resellers_a > 0"), baskets, resold, items, limit
        )
        best = _refine_with_resellers(best, resold, items, limit, guarantee)
        nearest = nearest.filter("resellers_a = 0").union(best.select(nearest.columns))
    return nearest.selectExpr(
        "item_a AS goods_id",
        "rank",
        "item_b AS neighbour_id",
        "shared_buyers",
        f"sqrt({_RANKING_SCORE} / buyers_a) AS cosine",
    )


def requested_pairs(requests: DataFrame) -> DataFrame:
    """Deduplicate requested pairs and drop those with a null id. (a, b) and (b, a) are distinct."""
    return requests.select("item_a", "item_b").dropna().distinct()


def buyer_overlap(requests: DataFrame, purchases: DataFrame) -> DataFrame:
    """Compute the sizes of both buyer sets, their intersection and union for each requested pair."""
    return overlap_of_pairs(requested_pairs(requests), purchases).selectExpr(
        "*", "buyers_a + buyers_b - shared_buyers AS combined_buyers"
    )
