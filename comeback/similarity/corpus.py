"""A corpus in which each item is a document and its buyers are the tokens.

A customer appears in an item's document once per distinct purchase date. The long-format outputs
(:func:`buyer_sequences`, :func:`term_counts`) have no size limit.
:func:`buyer_sets` and :func:`buyer_documents` export one row per item, so the most popular item
must fit within Spark's 2 GB limit for a single value. Their ``_parts`` variants split the same
content into numbered rows of bounded size.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comeback.features.purchases import get_distinct_purchases, filter_item_lines
from comeback.operators.joins import lookup_join
from comeback.operators.ranking import (
    with_row_number,
    with_group_row_number,
    collect_sorted_chunks,
)

ENTRIES_PER_PART = 10_000
_BUYER_TOKEN_ORDER = ("order_pay_date", "customer_id")


def _buyer_tokens(history: DataFrame) -> DataFrame:
    return filter_item_lines(history).select("goods_id", *_BUYER_TOKEN_ORDER).distinct()


def index_items(history: DataFrame) -> DataFrame:
    """Assign each item a zero-based ``item_index`` in ascending ID order."""
    items = filter_item_lines(history).select("goods_id").distinct()
    return with_row_number(items, ["goods_id"], "item_index")


def buyer_sets(history: DataFrame) -> DataFrame:
    """Return each item's distinct buyers in ascending order, along with the buyer count."""
    purchases = get_distinct_purchases(history)
    return (
        collect_sorted_chunks(
            purchases, "goods_id", ["customer_id"], "entries.customer_id"
        )
        .selectExpr("goods_id", "flatten(pieces) AS goods_userlist")
        .selectExpr("*", "bigint(array_size(goods_userlist)) AS goods_usercount")
    )


def buyer_sequences(history: DataFrame) -> DataFrame:
    """Return each item's tokens as rows, with a one-based ``position`` by date, then customer."""
    numbered = with_group_row_number(
        _buyer_tokens(history), "goods_id", _BUYER_TOKEN_ORDER, "place"
    )
    return numbered.selectExpr("goods_id", "place + 1 AS position", *_BUYER_TOKEN_ORDER)


def buyer_documents(history: DataFrame) -> DataFrame:
    """Return each item's ``document`` of space-separated buyer IDs and token count (``words``)."""
    chunk_expr = """struct(
        array_join(CAST(entries.customer_id AS ARRAY<STRING>), ' ') AS text,
        array_size(entries) AS words)"""
    return collect_sorted_chunks(
        _buyer_tokens(history), "goods_id", _BUYER_TOKEN_ORDER, chunk_expr
    ).selectExpr(
        "goods_id",
        "array_join(pieces.text, ' ') AS document",
        "aggregate(pieces.words, 0L, (total, words) -> total + words) AS words",
    )


def _parts(df: DataFrame, order_by: Sequence[str], part_size: int) -> DataFrame:
    """Split each item's sorted ``customers`` into parts of up to ``part_size``, numbered from 1."""
    customers_expr = "sort_array(collect_list(struct(place, customer_id))).customer_id"
    return (
        with_group_row_number(df, "goods_id", order_by, "place")
        .groupBy("goods_id", F.expr(f"place DIV {part_size} + 1 AS part"))
        .agg(F.expr(customers_expr).alias("customers"))
    )


def buyer_set_parts(history: DataFrame, part_size: int = ENTRIES_PER_PART) -> DataFrame:
    """Return :func:`buyer_sets` in numbered parts; concatenate them to get the full list."""
    return _parts(
        get_distinct_purchases(history), ["customer_id"], part_size
    ).selectExpr(
        "goods_id",
        "part",
        "customers AS goods_userlist",
        "bigint(size(customers)) goods_usercount",
    )


def buyer_document_parts(
    history: DataFrame, part_size: int = ENTRIES_PER_PART
) -> DataFrame:
    """Return :func:`buyer_documents` in numbered parts; join them with spaces for the full text."""
    document_expr = "array_join(CAST(customers AS ARRAY<STRING>), ' ') AS document"
    parts = _parts(_buyer_tokens(history), _BUYER_TOKEN_ORDER, part_size)
    return parts.selectExpr(
        "goods_id", "part", document_expr, "bigint(size(customers)) AS words"
    )


def term_counts(history: DataFrame) -> DataFrame:
    """Count distinct purchase dates per item and buyer as ``term_count``."""
    return (
        _buyer_tokens(history)
        .groupBy("goods_id", "customer_id")
        .agg(F.count("*").alias("term_count"))
    )


def indexed_term_counts(history: DataFrame) -> DataFrame:
    """Return :func:`term_counts` with each customer's dense vocabulary index, ``term_index``."""
    buyers = filter_item_lines(history).select("customer_id").distinct()
    vocabulary = with_row_number(buyers, ["customer_id"], "term_index")
    indexed = lookup_join(term_counts(history), vocabulary, "customer_id", "inner")
    return indexed.select("goods_id", "customer_id", "term_index", "term_count")
