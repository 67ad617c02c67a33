"""Item features aggregated from all customers' order lines."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from comeback.features import names as feature_names
from comeback.features.grains import Grain, ValueCountGrain, compute_features
from comeback.features.purchases import (
    build_edge_histogram,
    filter_item_lines,
    build_purchase_edges,
)
from comeback.functions.aggregates import to_aliased_columns
from comeback.functions.summaries import histogram_summary, monthly_summary

_MONTH_DAY_NUMBER = "month * 100 + day(order_pay_date)"
_BUYERS = "sum(weight)"
_REPEAT_BUYERS = "sum(IF(days > 1, weight, NULL))"
_REPEAT_DAYS = "sum(weight * (days - 1))"

_LINE_AGGS = {
    "goods_order_rebuy_day": f"int(min({_MONTH_DAY_NUMBER}) < max({_MONTH_DAY_NUMBER}))",
    # Counts every line with a non-null rating flag, including unrated lines.
    "goods_comment_count": "count(is_customer_rate)",
}

_VALUE_COUNT_AGGS = {
    "goods_day": "count(order_pay_date)",
    "goods_count": "count(order_detail_id)",
}

_MONTHLY_AGGS = {
    **monthly_summary("goods_monthly_count", "lines"),
    **monthly_summary("goods_monthly_user", "buyers"),
}

_BUYER_AGGS = {
    "goods_customer": _BUYERS,
    # Counts all buyers, whether or not they left a rating.
    "goods_comment_user": _BUYERS,
    **histogram_summary("goodsUser_count", "lines"),
    **histogram_summary("goodsUser_day", "days"),
    "goods_rebuy_usercount": _REPEAT_BUYERS,
    "goods_rebuy_usercount_ratio": f"{_REPEAT_BUYERS} / {_BUYERS}",
    "goods_rebuyUser_daycount": _REPEAT_DAYS,
    "goods_rebuyUser_daycount_ratio": f"{_REPEAT_DAYS} / sum(weight * days)",
}


def _aggregate_by_month(history: DataFrame) -> DataFrame:
    measures = {
        "lines": "count(order_detail_id)",
        "buyers": "count(DISTINCT customer_id)",
    }
    return history.groupBy("goods_id", "month").agg(*to_aliased_columns(measures))


def build_item_features(
    history: DataFrame,
    names: Sequence[str] = feature_names.ITEM,
    edges: DataFrame | None = None,
) -> DataFrame:
    """Build the named features per item from a cleaned history; amount repair is not required.

    Pass ``edges`` to reuse the history's purchase edges if they are already materialized.
    """

    def build_item_histogram(lines: DataFrame) -> DataFrame:
        item_edges = (
            build_purchase_edges(lines) if edges is None else filter_item_lines(edges)
        )
        return build_edge_histogram(item_edges, "goods_id")

    grains = (
        Grain(_LINE_AGGS),
        ValueCountGrain(_VALUE_COUNT_AGGS),
        Grain(_MONTHLY_AGGS, _aggregate_by_month),
        Grain(_BUYER_AGGS, build_item_histogram),
    )
    return compute_features(filter_item_lines(history), "goods_id", grains, names)
