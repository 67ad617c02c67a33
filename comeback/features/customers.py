"""Customer features aggregated from each customer's own order lines."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame

from comeback.features import names as feature_names
from comeback.features.grains import Grain, ValueCountGrain, compute_features
from comeback.features.purchases import build_edge_histogram, build_purchase_edges
from comeback.functions.aggregates import (
    count_or_null,
    latest_non_empty,
    to_aliased_columns,
)
from comeback.functions.money import money_sum
from comeback.functions.summaries import histogram_summary, monthly_summary
from comeback.operators.frequencies import most_frequent
from comeback.settings import FEATURE_OPTIONS, FeatureOptions

MAX_GENDERS = 64

_FIRST_DAY = "min(dayofyear(order_pay_date))"
_LAST_DAY = "max(dayofyear(order_pay_date))"
_DATE_COUNT = "count(order_pay_date)"
_GENDER_MODE = most_frequent("customer_gender")

_LINE_AGGS = {
    "count": "count(*)",
    # The suffixes are the opposite of the flag: _0 counts rated lines and _1 unrated ones.
    "is_customer_rate_0": count_or_null("is_customer_rate = 1"),
    "is_customer_rate_1": count_or_null("is_customer_rate = 0"),
    "is_customer_have_discount_count": count_or_null(
        "is_member_actived = 1 AND goods_has_discount = 1"
    ),
    "goods_has_discount_counts": count_or_null("goods_has_discount = 1"),
    "goods_has_not_discount_counts": count_or_null("goods_has_discount = 0"),
    "goods_status_1": count_or_null("goods_status = 1"),
    "goods_status_2": count_or_null("goods_status = 2"),
    "goods_price_max": "max(goods_price)",
    "goods_price_min": "min(goods_price)",
    "goods_price_mean": "avg(goods_price)",
    "user_good_amount_max": "max(order_detail_goods_num)",
    "user_good_amount_min": "min(order_detail_goods_num)",
    "user_good_amount_mean": "avg(order_detail_goods_num)",
    # The order-level discount is repeated on every line, so it is counted once per line.
    "order_total_discount_sum": money_sum("order_total_discount"),
    "order_detail_discount_sum": money_sum("order_detail_discount"),
    "order_pay_dayofyear_max": _LAST_DAY,
    "order_pay_dayofyear_min": _FIRST_DAY,
    "order_pay_dayofyear_gap": f"{_LAST_DAY} - {_FIRST_DAY} + 1",
}

# Separate from _LINE_AGGS because string aggregates force sort-based instead of hash aggregation.
_LATEST_LINE_AGGS = {
    column: latest_non_empty(column) for column in feature_names.LOCATION
}

FAVOURITE_ITEM_AGGS = {
    "freq_goods": most_frequent("goods_id"),
    "favourite_lines": "max(IF(goods_id IS NULL, 0, occurrences))",
}

_VALUE_COUNT_AGGS = {
    **FAVOURITE_ITEM_AGGS,
    "is_member": f"({most_frequent('member_id')} > 0) IS TRUE",
    "usual_gender": _GENDER_MODE,
    "order_status_most": most_frequent("order_status"),
    "order_detail_status_most": most_frequent("order_detail_status"),
    "user_goods_count": "count(goods_id)",
    "user_order_day": _DATE_COUNT,
    "user_order_rebuy_day": f"{_DATE_COUNT} > 1",
    "user_order_count": "count(order_detail_id)",
    # Round to two decimals with integer division so that exact halves always round up.
    "user_order_perday": f"(200 * count(order_detail_id) + {_DATE_COUNT}) DIV (2 * {_DATE_COUNT}) / 1e2",
    "father_order_count": "count(order_id)",
}

_MONTHLY_AGGS = {
    **monthly_summary("monthly_count", "lines"),
    **monthly_summary("monthly_day", "days"),
    **monthly_summary("monthly_goods", "items"),
    # The only standard deviation that is null rather than 0 for a single month.
    "monthly_goods_std": "stddev_samp(items)",
    **monthly_summary("monthly_price", "spend"),
    **monthly_summary("monthly_discount_price", "discount"),
}

_ITEM_AGGS = {
    **histogram_summary("userGoods_count", "lines"),
    **histogram_summary("userGoods_day", "days"),
}

_MONTH_MEASURES = {
    "lines": "count(order_detail_id)",
    "days": "bigint(bit_count(bit_or(shiftleft(1L, day(order_pay_date)))))",
    "items": "count(DISTINCT goods_id)",
    "discount": money_sum("order_total_discount"),
    "spend": money_sum("order_detail_amount"),
}


def _aggregate_by_month(history: DataFrame) -> DataFrame:
    measures = dict(_MONTH_MEASURES)
    if "order_detail_amount" not in history.columns:
        del measures["spend"]
    return history.groupBy("customer_id", "month").agg(*to_aliased_columns(measures))


def get_required_columns(names: Sequence[str], columns: Sequence[str]) -> set[str]:
    """Return the history columns the named features may depend on, or all columns if unknown."""
    known_aggs = _LINE_AGGS | _LATEST_LINE_AGGS | _VALUE_COUNT_AGGS | _MONTHLY_AGGS
    if not names or not known_aggs.keys() >= set(names):
        return set(columns)
    tokens = re.findall(r"\w+", " ".join(known_aggs[name] for name in names))
    expanded_sql = " ".join(_MONTH_MEASURES.get(token, token) for token in tokens)
    return {"customer_id", "month", *re.findall(r"\w+", expanded_sql)}.intersection(
        columns
    )


def build_customer_features(
    history: DataFrame,
    names: Sequence[str] | None = None,
    options: FeatureOptions = FEATURE_OPTIONS,
    edges: DataFrame | None = None,
) -> DataFrame:
    """Build the named features (all by default) from a cleaned history, one row per customer.

    Amounts only need to have been repaired if monthly spend features are requested.
    Pass ``edges`` to reuse the history's purchase edges if they are already materialized.
    """
    anchor_day = (
        options.recency_anchor.timetuple().tm_yday if options.recency_anchor else 365
    )
    gender_aggs = {
        feature_names.gender_column(code): f"int({_GENDER_MODE} = {code})"
        for code in options.genders
    }

    def build_customer_histogram(lines: DataFrame) -> DataFrame:
        return build_edge_histogram(
            build_purchase_edges(lines) if edges is None else edges, "customer_id"
        )

    grains = (
        Grain(_LINE_AGGS | {"order_pay_date_last": f"{anchor_day} - {_LAST_DAY} + 1"}),
        Grain(_LATEST_LINE_AGGS),
        ValueCountGrain(_VALUE_COUNT_AGGS | gender_aggs),
        Grain(_MONTHLY_AGGS, _aggregate_by_month),
        Grain(_ITEM_AGGS, build_customer_histogram),
    )
    selected_names = names or feature_names.with_genders(
        feature_names.CUSTOMER, options.genders
    )
    return compute_features(
        history, "customer_id", grains, selected_names, small_groups=True
    )


def collect_gender_codes(history: DataFrame) -> tuple[int, ...]:
    """Collect each customer's most frequent gender code, deduplicated and sorted."""
    distinct_genders = (
        build_customer_features(history, ["usual_gender"])
        .select("usual_gender")
        .distinct()
    )
    codes = tuple(sorted(code for (code,) in distinct_genders.take(MAX_GENDERS + 1)))
    if len(codes) > MAX_GENDERS:
        raise ValueError(
            f"more than {MAX_GENDERS} gender codes; the column holds something else"
        )
    return codes
