"""Scalability tests: pushdown, no row-level Python UDFs, and data skew handling."""

import contextlib
import io
import re
from functools import partial

import pytest
from pyspark.sql import functions as F

from comeback.cleaning.inputs import load_scoring_history
from comeback.cleaning.lines import clean_lines
from comeback.embeddings.matrix import LayoutConfig, open_purchase_matrix
from comeback.features import grains, rolling
from comeback.features import queries as features
from comeback.features.customers import build_customer_features
from comeback.features.items import build_item_features
from comeback.features.purchases import build_purchase_edges
from comeback.operators.gathering import per_key
from comeback.operators.joins import lookup_join
from comeback.operators.ranking import with_group_row_number, collect_sorted_chunks
from comeback.similarity import queries as similarity
from comeback.similarity.recommend import recommend
from comeback.sources.tables import read_order_lines
from tests.compare import assert_same_rows, rows_of

# Make a few thousand rows behave like a table too large to broadcast or coalesce to one partition.
LARGE_SCALE_CONF = {
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
}


def get_query_plan(df, mode="simple"):
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def get_shuffle_columns(df):
    """Return the input columns of each shuffle in the query plan."""
    return re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", get_query_plan(df, "formatted")
    )


@pytest.fixture
def skewed(spark, configure):
    """Return a DataFrame in which one hot key accounts for a third of the rows."""
    configure(LARGE_SCALE_CONF)
    return spark.range(0, 30_000, 1, 8).selectExpr(
        "IF(id % 3 = 0, 0, id % 999) AS key", "id"
    )


def test_lookup_join_triggers_skew_join_unlike_plain_join(skewed):
    key_counts_df = skewed.groupBy("key").count()

    def uses_skew_join(joined_df):
        totals_df = joined_df.groupBy("key").agg(F.sum("id"), F.max("count"))
        totals_df.collect()
        return "skew=true" in get_query_plan(totals_df)

    assert uses_skew_join(lookup_join(skewed, key_counts_df, "key"))
    assert not uses_skew_join(skewed.join(key_counts_df, "key", "left"))


def test_clean_lines_uses_skew_join_for_hot_order_id(spark, data_root, configure):
    configure(LARGE_SCALE_CONF)
    raw_df = read_order_lines(spark, f"{data_root}/sf0.001").repartition(8)
    skewed_order_id = F.expr("IF(hash(order_id) % 3 = 0, 1, order_id)")
    cleaned_df = clean_lines(raw_df.withColumn("order_id", skewed_order_id))
    cleaned_df.collect()
    assert "skew=true" in get_query_plan(cleaned_df)


def test_group_row_number_splits_hot_key_across_tasks(skewed):
    numbered_df = with_group_row_number(skewed, "key", ["id"], "place")
    assert len(numbered_df.inputFiles()) == 16
    assert (
        numbered_df.where("key = 0 AND place * 3 = id AND group_size = 10000").count()
        == 10_000
    )
    assert numbered_df.where("key > 0 AND place <> id DIV 999").isEmpty()


def test_hot_key_is_sorted_in_chunks(skewed):
    chunks = dict(rows_of(collect_sorted_chunks(skewed, "key", ["id"], "entries.id")))[
        0
    ]
    assert len(chunks) >= 5
    assert [value for chunk in chunks for value in chunk] == list(range(0, 30_000, 3))


def test_feature_query_prunes_columns_and_pushes_down_cutoff(spark, odd_shop):
    plan = get_query_plan(features.customer_recency(spark, odd_shop), "formatted")
    assert "ReadSchema: struct<order_pay_time:timestamp_ntz,customer_id:bigint>" in plan
    assert "LessThan(order_pay_time,2014-01-01T00:00)" in plan


def test_relational_queries_stay_partitioned_and_in_jvm(spark, odd_shop, configure):
    configure(LARGE_SCALE_CONF)
    cleaned_df = clean_lines(read_order_lines(spark, odd_shop))
    for df in (
        build_customer_features(cleaned_df),
        build_item_features(cleaned_df),
        similarity.item_cosine(spark, odd_shop),
        similarity.buyer_set_overlap(spark, odd_shop),
        similarity.most_similar_items(spark, odd_shop),
    ):
        plan = get_query_plan(df)
        for forbidden in ("Python", "Cartesian", "Broadcast", "SinglePartition"):
            assert forbidden not in plan
    assert "row_number(), 10, Partial" in plan


@pytest.mark.parametrize("fits", [True, False])
def test_item_vectors_are_broadcast_only_within_size_threshold(spark, odd_shop, fits):
    layout = LayoutConfig() if fits else LayoutConfig(broadcast_bytes=100)
    with open_purchase_matrix(
        build_purchase_edges(load_scoring_history(spark, odd_shop)), layout
    ) as matrix:
        vectors_df = matrix.items.selectExpr("goods_id", "array(1D) AS vector")
        assert (
            "Broadcast" in get_query_plan(matrix.times_cooccurrence(vectors_df, 1))
        ) == fits


def test_product_without_broadcast_does_not_shuffle_purchases(spark, odd_shop):
    layout = LayoutConfig(shard_purchases=100, shards_per_task=2, broadcast_bytes=0)
    with open_purchase_matrix(
        build_purchase_edges(load_scoring_history(spark, odd_shop)), layout
    ) as matrix:
        vectors_df = matrix.items.selectExpr(
            "goods_id", "array(double(buyers)) AS vector"
        )
        plan = get_query_plan(matrix.times_cooccurrence(vectors_df, 1), "formatted")
    shuffles = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    assert any("vector" in columns for columns in shuffles)
    assert not any("purchases" in columns for columns in shuffles)


def test_per_key_colocates_regular_keys_and_keeps_hot_keys_distributed(skewed):
    input_df = skewed.selectExpr("IF(id % 3 = 1, NULL, key) AS key", "id")
    result = per_key(
        input_df, "key", lambda df: df.withColumn("task", F.spark_partition_id()), 999
    )
    result = result.fillna(-1).toPandas()
    tasks_per_key = result.groupby("key").task.nunique()
    assert sorted(result.id) == list(range(30_000))
    assert tasks_per_key[tasks_per_key > 1].to_dict() == {-1: 8, 0: 8}
    assert result[result.key > 0].task.value_counts().max() <= 999


def test_hot_key_handling_does_not_change_customer_features(
    spark, odd_shop, monkeypatch
):
    history_df = load_scoring_history(spark, odd_shop)
    feature_names = [
        "count",
        "customer_city",
        "freq_goods",
        "user_order_day",
        "monthly_goods_max",
    ]
    expected = rows_of(build_customer_features(history_df, feature_names))
    median_count = sorted(row[1] for row in expected)[len(expected) // 2]
    monkeypatch.setattr(grains, "per_key", partial(per_key, task_rows=median_count))
    assert_same_rows(
        rows_of(build_customer_features(history_df, feature_names)), expected
    )


def test_recommend_does_not_shuffle_between_scoring_and_ranking(spark, skewed):
    purchases_df = skewed.selectExpr("id AS customer_id", "key AS goods_id")
    neighbours_df = spark.range(50).selectExpr(
        "id % 5 goods_id", "id neighbour_id", "0.5D cosine"
    )
    shuffles = get_shuffle_columns(recommend(purchases_df, neighbours_df))
    assert shuffles and not any(
        "score" in columns or "sum" in columns for columns in shuffles
    )


def test_training_sets_count_values_without_extra_shuffle(spark, odd_shop, monkeypatch):
    shuffles = []
    original_materialize = rolling.materialize

    def materialize_spy(df):
        shuffles.extend(get_shuffle_columns(df))
        return original_materialize(df)

    monkeypatch.setattr(rolling, "materialize", materialize_spy)
    features.rolling_cutoff_training_sets(spark, odd_shop)
    assert len(shuffles) == 1 and "count" not in shuffles[0]


def test_customer_frequency_counts_values_without_extra_shuffle(spark, odd_shop):
    shuffles = get_shuffle_columns(features.customer_frequency(spark, odd_shop))
    assert len(shuffles) == 1 and "count" not in shuffles[0]


def test_medium_catalogue_vectors_are_not_broadcast_on_each_pass(spark):
    edges_df = spark.range(2000).selectExpr(
        "id AS goods_id", "id % 500 AS customer_id", "1L AS dates"
    )
    with open_purchase_matrix(edges_df) as matrix:
        vectors_df = matrix.items.selectExpr(
            "goods_id", "array_repeat(1D, 48) AS vector"
        )
        product_df = matrix.times_cooccurrence(vectors_df, 48)
        assert "Broadcast" not in get_query_plan(product_df)
        assert product_df.where("vector = array_repeat(4D, 48)").count() == 2000


def test_hot_key_detection_does_not_count_every_key(skewed, monkeypatch):
    group_counts = []
    original_group_by = type(skewed).groupBy

    def group_by_spy(df, *keys):
        group_counts.append(df.select(*keys).distinct().count())
        return original_group_by(df, *keys)

    monkeypatch.setattr(type(skewed), "groupBy", group_by_spy)
    input_df = skewed.selectExpr("IF(key = 0, 0, id) AS key")
    assert per_key(input_df, "key", lambda df: df, 999).count() == 30_000
    assert group_counts and sum(group_counts) < 10_000
