"""Monthly cohort analysis of first-time buyers."""

from datetime import date, timedelta

from pyspark.sql import DataFrame

from comeback.cleaning.snapshots import filter_before_cutoff
from comeback.functions.aggregates import to_aliased_columns
from comeback.functions.money import money_sum
from comeback.sources.scratch import materialize


def build_cohort_table(cleaned: DataFrame, cutoff: date) -> DataFrame:
    """Build one row per ``cohort_month`` and ``months_later`` up to the cutoff, with no gaps.

    ``customers`` is the cohort size, ``active`` counts those who bought in the month and ``amount``
    is their spend. ``returned`` counts those who had bought on a second date by the month's end.
    """
    month_key = {"month": "trunc(order_pay_date, 'month')"}
    monthly_aggs = {
        "twice": "min(order_pay_date) < max(order_pay_date)",
        "amount": money_sum("order_detail_amount"),
    }
    customer_window = "OVER (PARTITION BY customer_id ORDER BY month)"
    customer_months = (
        filter_before_cutoff(cleaned, cutoff)
        .groupBy("customer_id", *to_aliased_columns(month_key))
        .agg(*to_aliased_columns(monthly_aggs))
        .selectExpr(
            f"first(month) {customer_window} AS cohort_month",
            "month",
            f"row_number() {customer_window} = IF(first(twice) {customer_window}, 1, 2) AS comes_back",
            "amount",
        )
    )
    cohort_aggs = {
        "active": "count(*)",
        "back": "count_if(comes_back)",
        "amount": money_sum("amount"),
    }
    activity = materialize(
        customer_months.groupBy("cohort_month", "month").agg(
            *to_aliased_columns(cohort_aggs)
        )
    )
    months_expr = (
        f"sequence(cohort_month, DATE '{cutoff - timedelta(1)}', INTERVAL 1 MONTH)"
    )
    month_spine = activity.filter("month = cohort_month").selectExpr(
        "cohort_month",
        "active AS customers",
        f"posexplode({months_expr}) AS (months_later, month)",
    )
    cumulative_returned = "sum(back) OVER (PARTITION BY cohort_month ORDER BY month)"
    return (
        month_spine.join(activity, ["cohort_month", "month"], "left")
        .fillna(0, list(cohort_aggs))
        .selectExpr(
            "cohort_month",
            "months_later",
            "customers",
            "active",
            f"{cumulative_returned} AS returned",
            f"{cumulative_returned} / customers AS repurchase_rate",
            "amount",
        )
    )
