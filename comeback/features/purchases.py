"""The customer-item purchase graph, with purchase counts on each edge."""

from pyspark.sql import DataFrame

from comeback.functions.aggregates import to_aliased_columns
from comeback.functions.calendar import count_distinct_month_days
from comeback.functions.summaries import histogram_windows


def filter_item_lines(history: DataFrame) -> DataFrame:
    """Return the lines with a non-null ``goods_id``."""
    return history.filter("goods_id IS NOT NULL")


def get_distinct_purchases(history: DataFrame) -> DataFrame:
    """Return the distinct (customer, purchased item) pairs."""
    return filter_item_lines(history).select("customer_id", "goods_id").distinct()


def build_purchase_edges(history: DataFrame) -> DataFrame:
    """Count ``lines`` with a non-null id and distinct ``days`` and ``dates`` per customer and item.

    ``days`` ignores the year. A customer's lines with a null ``goods_id`` form a separate edge.
    Materialize the result when several features or embeddings reuse it.
    """
    measures = {
        "lines": "count(order_detail_id)",
        "days": count_distinct_month_days("order_pay_date"),
        "dates": "count(DISTINCT order_pay_date)",
    }
    return history.groupBy("customer_id", "goods_id").agg(*to_aliased_columns(measures))


def build_edge_histogram(edges: DataFrame, key: str) -> DataFrame:
    """Count edges by their ``lines`` and ``days`` values for each customer or item (``key``).

    The histogram stays small even for a best seller, because counts that sum to n have fewer than
    sqrt(2n) + 1 distinct values. Edges with a null ``goods_id`` get zero weight.
    """
    measures = {
        name: f"IF(goods_id IS NULL, NULL, {name})" for name in ("lines", "days")
    }
    return (
        edges.groupBy(key, *to_aliased_columns(measures))
        .agg(*to_aliased_columns({"weight": "count(goods_id)"}))
        .selectExpr(
            "*", *histogram_windows(key, "lines"), *histogram_windows(key, "days")
        )
    )
