"""Tests for blocked pair counting and for approximate algorithms against exact results."""

import random
from collections import Counter, defaultdict
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
import pytest

from comeback.cleaning.inputs import load_scoring_history
from comeback.features.duckdb_sql import CUSTOMER_ITEM_EDGES
from comeback.similarity import (
    approximate,
    corpus,
    duckdb_sql,
    exact,
    queries,
    sketches,
)
from comeback.similarity.pairs import incremental_pair_counts, pair_counts
from comeback.sources import scratch
from tests.compare import assert_same_rows, rows_of, sql_rows

PURCHASES_SCHEMA = "customer_id bigint, goods_id bigint"


def brute_force_counts(purchases):
    baskets = defaultdict(set)
    for customer, item in purchases:
        baskets[customer].add(item)
    return Counter(
        pair
        for items in baskets.values()
        for pair in combinations_with_replacement(sorted(items), 2)
    )


def brute_force_neighbours(purchases, limit):
    counts = brute_force_counts(purchases)
    candidates_by_item = defaultdict(list)
    for (a, b), shared in counts.items():
        for item, neighbour in ((a, b), (b, a)) if a != b else ():
            candidates_by_item[item].append(
                (-(shared**2) / counts[neighbour, neighbour], neighbour, shared)
            )
    return [
        (
            item,
            rank,
            neighbour,
            shared,
            shared / (counts[item, item] * counts[neighbour, neighbour]) ** 0.5,
        )
        for item, candidates in candidates_by_item.items()
        for rank, (_, neighbour, shared) in enumerate(
            sorted(candidates)[:limit], start=1
        )
    ]


def make_purchases_with_resellers(resellers=3):
    rng = random.Random(0)
    regular_purchases = {
        (c, c % 20 * 15 + rng.randrange(15)) for c in range(400) for _ in range(c % 4)
    }
    reseller_purchases = {
        (-c, item)
        for c in range(1, resellers + 1)
        for item in rng.sample(range(400), 200)
    }
    return sorted(regular_purchases | reseller_purchases)


def collect_pair_counts(df):
    return Counter({(a, b): shared for a, b, shared in rows_of(df)})


def assert_errors_within_bounds(errors, p99_bound, max_bound):
    errors = np.abs(errors)
    assert np.mean(errors <= p99_bound) >= 0.99 and np.all(errors <= max_bound)


@pytest.mark.parametrize("block_items", [2, 16, 1000])
def test_pair_counts_do_not_depend_on_block_size(spark, block_items):
    purchases = make_purchases_with_resellers()
    counts_df = pair_counts(
        spark.createDataFrame(purchases, PURCHASES_SCHEMA), block_items
    )
    assert collect_pair_counts(counts_df) == brute_force_counts(purchases)


@pytest.mark.parametrize("block_items", [2, 1000])
def test_incremental_pair_counts_equal_difference_of_full_counts(spark, block_items):
    purchases = make_purchases_with_resellers()
    existing = sorted(set(purchases) - set(purchases[::3]))
    new = purchases[::3]
    delta_df = incremental_pair_counts(
        spark.createDataFrame(existing, PURCHASES_SCHEMA),
        spark.createDataFrame(new, PURCHASES_SCHEMA),
        block_items,
    )
    assert collect_pair_counts(delta_df) == brute_force_counts(
        purchases
    ) - brute_force_counts(existing)


@pytest.mark.parametrize("resellers", [1, 3, 12])
def test_nearest_items_are_exact_with_resellers(spark, resellers):
    purchases = make_purchases_with_resellers(resellers)
    nearest_df = exact.find_nearest_items(
        spark.createDataFrame(purchases, PURCHASES_SCHEMA), 4, reseller_items=50
    )
    assert_same_rows(rows_of(nearest_df), brute_force_neighbours(purchases, 4))


def test_unknown_measure_raises_value_error(spark):
    with pytest.raises(ValueError, match="cosine, jaccard"):
        exact.similarity(spark.createDataFrame([], PURCHASES_SCHEMA), "dice")


@pytest.mark.sample
def test_approx_item_jaccard_meets_min_recall(spark, shop):
    expected = {
        (a, b): j
        for a, b, j in sql_rows(shop, duckdb_sql.ITEM_JACCARD)
        if a < b and j >= 0.3
    }
    actual = rows_of(queries.approx_item_jaccard(spark, shop))
    assert all(expected[a, b] == pytest.approx(jaccard) for a, b, jaccard in actual)
    assert len(actual) == len(set(actual)) >= int(0.95 * len(expected))


def test_sampling_retains_pairs_at_jaccard_threshold(spark):
    # Items 2k and 2k + 1 have 1,300 buyers each and share 600: a Jaccard similarity of exactly 0.3.
    purchases_df = spark.range(100 * 1300).selectExpr(
        "id DIV 2600 * 10000 + id DIV 1300 % 2 * 700 + id % 1300 AS customer_id",
        "id DIV 1300 AS goods_id",
    )
    actual = rows_of(approximate.find_overlapping_items(purchases_df))
    assert sorted(actual) == [(item, item + 1, 0.3) for item in range(0, 100, 2)]


def assert_approximate_neighbours(actual, expected, cosines):
    assert all(
        cosines[item, neighbour] == pytest.approx(score)
        for item, _, neighbour, score in actual
    )
    assert sum(row[-1] for row in actual) >= 0.95 * sum(row[-1] for row in expected)
    neighbours_by_item = defaultdict(list)
    for item, rank, neighbour, score in sorted(actual):
        neighbours_by_item[item].append((-score, neighbour))
        assert rank == len(neighbours_by_item[item]) <= 10 and neighbour != item
    assert all(
        entries == sorted(set(entries)) for entries in neighbours_by_item.values()
    )
    assert set(neighbours_by_item) == {row[0] for row in expected}


def test_approx_nearest_items_are_close_to_exact(spark, shop):
    cosines = {(a, b): score for a, b, score in sql_rows(shop, duckdb_sql.ITEM_COSINE)}
    expected = sql_rows(shop, duckdb_sql.MOST_SIMILAR_ITEMS)
    assert_approximate_neighbours(
        rows_of(queries.approx_similar_items(spark, shop)), expected, cosines
    )


@pytest.mark.parametrize("resellers", [1, 12])
def test_approx_nearest_items_are_close_to_exact_when_resellers_dominate(
    spark, resellers
):
    purchases = make_purchases_with_resellers(resellers)
    cosines = {
        (a, b): score for a, _, b, _, score in brute_force_neighbours(purchases, None)
    }
    nearest_df = approximate.find_approx_nearest_items(
        spark.createDataFrame(purchases, PURCHASES_SCHEMA)
    )
    assert_approximate_neighbours(
        rows_of(nearest_df), brute_force_neighbours(purchases, 10), cosines
    )


def make_random_baskets(spark, num_buyers, basket_size, num_items, own_buyers=0):
    """Generate large random baskets plus `own_buyers` single-item buyers per item.

    Return the purchases DataFrame and the item co-occurrence matrix.
    """
    rng = np.random.default_rng(0)
    interactions = rng.permuted(
        np.tile(np.arange(num_items) < basket_size, (num_buyers, 1)), axis=1
    )
    single_item_buyers = np.arange(num_items * own_buyers)
    pairs = np.vstack(
        [
            np.argwhere(interactions),
            np.column_stack(
                [num_buyers + single_item_buyers, single_item_buyers % num_items]
            ),
        ]
    )
    cooccurrence = interactions.T.astype(np.float32) @ interactions
    cooccurrence[np.diag_indices(num_items)] += own_buyers
    return spark.createDataFrame(pd.DataFrame(pairs), PURCHASES_SCHEMA), cooccurrence


@pytest.mark.parametrize("shape", [(40, 2000, 10_000), (100, 1000, 8000)])
def test_approx_nearest_items_meet_error_bound_on_large_catalogue(spark, shape):
    purchases_df, cosines = make_random_baskets(spark, *shape)
    norms = np.sqrt(np.maximum(cosines.diagonal(), 1))
    cosines /= norms
    np.fill_diagonal(cosines, 0)
    cosines.sort(axis=1)
    nearest_pdf = approximate.find_approx_nearest_items(purchases_df).toPandas()
    expected = (
        cosines[nearest_pdf.goods_id, -nearest_pdf["rank"]]
        / norms[nearest_pdf.goods_id]
    )
    assert len(nearest_pdf) == np.count_nonzero(cosines[:, -10:])
    assert (nearest_pdf.cosine >= 0.9 * expected - 1e-6).all()


def test_overlapping_items_have_full_recall_with_resellers(spark):
    purchases = make_purchases_with_resellers(6)
    counts = brute_force_counts(purchases)
    jaccard_scores = [
        (a, b, n / (counts[a, a] + counts[b, b] - n)) for (a, b), n in counts.items()
    ]
    overlaps_df = approximate.find_overlapping_items(
        spark.createDataFrame(purchases, PURCHASES_SCHEMA)
    )
    assert_same_rows(
        rows_of(overlaps_df),
        [(a, b, j) for a, b, j in jaccard_scores if a < b and j >= 0.3],
    )


@pytest.mark.parametrize(
    "search", [exact.find_nearest_items, approximate.find_overlapping_items]
)
def test_pair_count_scales_linearly_with_reseller_basket_size(
    spark, monkeypatch, search
):
    pair_totals = []

    def make_counting_spy(func):
        def wrapper(*args):
            pairs_df = func(*args)
            pair_totals[-1] += pairs_df.count()
            return pairs_df

        return wrapper

    for module in (exact, approximate):
        for name in ("pair_counts", "search_blocks", "overlap_of_pairs"):
            monkeypatch.setattr(module, name, make_counting_spy(getattr(module, name)))
    for basket_size in (200, 400):
        pair_totals.append(0)
        search(
            make_random_baskets(spark, 20, basket_size, 10 * basket_size, own_buyers=5)[
                0
            ]
        )
    assert pair_totals[1] < 2.4 * pair_totals[0] and pair_totals[1] < 20 * 400**2 / 10


def test_concatenated_parts_match_full_buyer_sets_and_documents(spark, odd_shop):
    history_df = load_scoring_history(spark, odd_shop)
    buyer_sets = defaultdict(list)
    documents = defaultdict(list)
    for item, part, buyers, count in sorted(
        rows_of(corpus.buyer_set_parts(history_df, 7))
    ):
        assert len(buyer_sets[item]) == 7 * (part - 1) and count == len(buyers) <= 7
        buyer_sets[item] += buyers
    for item, _, text, word_count in sorted(
        rows_of(corpus.buyer_document_parts(history_df, 7))
    ):
        assert word_count == len(text.split()) <= 7
        documents[item].append(text)
    assert buyer_sets == {
        row[0]: row[1] for row in rows_of(corpus.buyer_sets(history_df))
    }
    full_documents = {
        row[0]: row[1] for row in rows_of(corpus.buyer_documents(history_df))
    }
    assert {
        item: " ".join(texts) for item, texts in documents.items()
    } == full_documents


def test_monthly_buyer_estimates(spark, shop):
    sql = """
        WITH months AS (
            SELECT DISTINCT goods_id, customer_id, date_trunc('month', order_pay_time)::DATE "month"
            FROM order_lines
            WHERE goods_id IS NOT NULL AND customer_id IS NOT NULL AND year(order_pay_time) < 2014)
        SELECT DISTINCT goods_id, month, count(*) OVER (PARTITION BY goods_id, month),
               count(DISTINCT customer_id) OVER (PARTITION BY goods_id ORDER BY month)
        FROM months ORDER BY ALL"""
    expected = sql_rows(shop, sql)
    actual = sorted(rows_of(queries.approx_item_buyers(spark, shop)))
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    counts = np.array([row[2:] for row in expected])
    errors = np.array([row[2:] for row in actual]) - counts
    assert_errors_within_bounds(
        errors, np.maximum(0.05 * counts, 1), np.maximum(0.15 * counts, 3)
    )


def test_overlap_estimates(spark, shop):
    expected = np.array(sorted(sql_rows(shop, duckdb_sql.BUYER_SET_OVERLAP)))
    actual = np.array(sorted(rows_of(queries.approx_buyer_overlap(spark, shop))))
    assert (actual[:, :2] == expected[:, :2]).all() and (
        actual[:, 2] <= actual[:, 3]
    ).all()
    assert_errors_within_bounds(
        actual[:, 2:] - expected[:, 4:], 0.05 * expected[:, 5:], 0.15 * expected[:, 5:]
    )


def test_sketches_of_popular_items_stay_small_and_accurate(spark):
    history_df = spark.range(400_000).selectExpr(
        "id % 2 AS goods_id", "id DIV 2 + id % 2 * 150000"
    )
    sketches_df = sketches.buyer_sketches(history_df.toDF("goods_id", "customer_id"))
    pairs_df = spark.createDataFrame([(0, 1)], "item_a bigint, item_b bigint")
    (estimate,) = sketches.estimate_overlap(pairs_df, sketches_df).collect()
    assert sketches_df.selectExpr("max(length(sketch))").first()[0] < 70_000
    assert estimate.shared_buyers == pytest.approx(50_000, abs=0.03 * 350_000)
    assert estimate.combined_buyers == pytest.approx(350_000, rel=0.03)


def test_loyalty_quantiles_are_within_rank_error_bound(spark, shop):
    measures_by_item = defaultdict(list)
    for _, item, *measures in sql_rows(shop, CUSTOMER_ITEM_EDGES):
        measures_by_item[item].append(measures)
    actual = sorted(rows_of(queries.approx_item_loyalty_quantiles(spark, shop)))
    assert [row[:2] for row in actual] == [
        (i, p) for i in sorted(measures_by_item) for p in (50, 90, 99)
    ]
    for item, percentile, *estimates in actual:
        sorted_measures = np.sort(measures_by_item[item], axis=0)
        n = len(measures_by_item[item])
        within_tolerance = (
            np.abs(np.arange(1, n + 1) - n * percentile / 100) <= 1 + n / 200
        )
        assert (sorted_measures[within_tolerance] == estimates).any(axis=0).all()


def test_only_pairs_of_reseller_items_are_recounted(spark, monkeypatch):
    regular_purchases = [
        (buyer, item) for buyer in range(1, 20) for item in range(buyer, buyer + 3)
    ]
    purchases = [*((0, item) for item in range(8)), *regular_purchases]
    recounted_items = set()
    original_overlap = exact.overlap_of_pairs

    def overlap_spy(pairs_df, reseller_items_df):
        recounted_items.update(*rows_of(pairs_df.select("item_a", "item_b")))
        return original_overlap(pairs_df, reseller_items_df)

    monkeypatch.setattr(exact, "overlap_of_pairs", overlap_spy)
    nearest_df = exact.find_nearest_items(
        spark.createDataFrame(purchases, PURCHASES_SCHEMA), 4, reseller_items=5
    )
    assert_same_rows(rows_of(nearest_df), brute_force_neighbours(purchases, 4))
    assert recounted_items == set(range(8))


def count_shuffled_rows(node):
    """Return the total number of shuffle records written by an executed plan."""
    if node.nodeName() == "AdaptiveSparkPlan":
        return count_shuffled_rows(node.executedPlan())
    if node.nodeName().endswith("QueryStage"):
        return count_shuffled_rows(node.plan())
    children = node.children()
    child_total = sum(
        count_shuffled_rows(children.apply(i)) for i in range(children.size())
    )
    if node.nodeName() != "Exchange":
        return child_total
    return child_total + node.metrics().apply("shuffleRecordsWritten").value()


def test_nearest_items_shuffle_baskets_instead_of_item_pairs(
    spark, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rng = random.Random(0)
    purchases = [
        (buyer, item) for buyer in range(60) for item in rng.sample(range(600), 60)
    ]
    shuffle_row_counts = []
    original_write_table = scratch.write_table

    def write_table_spy(df, path):
        df.collect()
        shuffle_row_counts.append(
            count_shuffled_rows(df._jdf.queryExecution().executedPlan())
        )
        return original_write_table(df, path)

    monkeypatch.setattr(scratch, "write_table", write_table_spy)
    nearest_df = scratch.materialize(
        exact.find_nearest_items(spark.createDataFrame(purchases, PURCHASES_SCHEMA))
    )
    assert_same_rows(rows_of(nearest_df), brute_force_neighbours(purchases, 10))
    assert len(purchases) < sum(shuffle_row_counts) < 10 * len(purchases)


def test_reseller_search_includes_only_reseller_items(spark, monkeypatch):
    regular_purchases = [
        (buyer, item) for buyer in range(2, 20) for item in range(buyer, buyer + 3)
    ]
    purchases = [
        *((buyer, item) for buyer in (0, 1) for item in range(8)),
        *regular_purchases,
    ]
    searched_items = set()
    original_improved = exact._improved

    def improved_spy(top_neighbours_df, *args):
        searched_items.update(*rows_of(top_neighbours_df.select("item_a")))
        return original_improved(top_neighbours_df, *args)

    monkeypatch.setattr(exact, "_improved", improved_spy)
    nearest_df = exact.find_nearest_items(
        spark.createDataFrame(purchases, PURCHASES_SCHEMA), reseller_items=5
    )
    assert_same_rows(rows_of(nearest_df), brute_force_neighbours(purchases, 10))
    assert searched_items == set(range(8))


@pytest.mark.parametrize("resellers", [0, 3])
def test_nearest_items_are_exact_with_best_sellers_and_many_tasks(
    spark, monkeypatch, resellers
):
    monkeypatch.setattr(exact, "BEST_SELLER_BUYERS", 3)
    monkeypatch.setattr(exact, "TASK_PAIRS", 200)
    purchases = make_purchases_with_resellers(resellers)
    nearest_df = exact.find_nearest_items(
        spark.createDataFrame(purchases, PURCHASES_SCHEMA), 4, reseller_items=50
    )
    assert_same_rows(rows_of(nearest_df), brute_force_neighbours(purchases, 4))


@pytest.mark.parametrize("purchases", [[], [(1, 7), (2, 7), (3, 8)]])
def test_items_never_bought_together_have_no_neighbours(spark, purchases):
    assert exact.find_nearest_items(
        spark.createDataFrame(purchases, PURCHASES_SCHEMA)
    ).isEmpty()
