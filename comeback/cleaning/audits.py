"""Data-quality reports on the raw order log and on the changes made by cleaning.

Every report takes standardized lines: all raw rows, with missing values normalized to null.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comeback.cleaning.repair import MISSING_AMOUNT, ZERO_PAYMENT, with_repairs
from comeback.functions.aggregates import to_aliased_columns
from comeback.functions.money import to_cents, money_sum
from comeback.operators.frequencies import value_counts
from comeback.operators.joins import lookup_join, semi_join

DEFECTS = {
    "missing_customer": "customer_id IS NULL",
    "missing_gender": "customer_gender IS NULL",
    "missing_pay_time": "order_pay_time IS NULL",
    "missing_amount": MISSING_AMOUNT,
    "missing_payment": "order_detail_payment IS NULL",
    "zero_amount": "order_detail_amount = 0 AND order_amount > 0",
    "zero_payment": "order_detail_payment = 0 AND order_total_payment > 0",
    "negative_discount": "order_detail_discount < 0",
}

# Columns that should hold the same value on all lines of an order.
ORDER_LEVEL_COLUMNS = (
    "customer_id",
    "order_pay_time",
    "order_amount",
    "order_total_payment",
    "order_total_discount",
    "order_status",
)


def compute_defect_rates(lines: DataFrame) -> DataFrame:
    """Return the count and fraction of lines affected by each known defect."""
    count_exprs = {
        defect: f"count_if({condition})" for defect, condition in DEFECTS.items()
    }
    return (
        lines.agg(*to_aliased_columns({"total": "count(*)", **count_exprs}))
        .unpivot("total", list(DEFECTS), "defect", "lines")
        .selectExpr("defect", "lines", "try_divide(lines, total) AS share")
    )


def find_lines_to_repair(lines: DataFrame) -> DataFrame:
    """Return the lines that need repair, with one row per line and flag."""
    flags_expr = f"""array(
        IF({MISSING_AMOUNT}, 'missing_amount', NULL), IF({ZERO_PAYMENT}, 'zero_payment', NULL))"""
    return (
        lines.filter(f"{MISSING_AMOUNT} OR {ZERO_PAYMENT}")
        .selectExpr(
            f"explode({flags_expr}) AS flag",
            "order_detail_id",
            "order_id",
            "order_detail_amount",
            "order_detail_payment",
            "order_amount",
            "order_total_payment",
        )
        .filter("flag IS NOT NULL")
    )


def build_repair_log(lines: DataFrame) -> DataFrame:
    """Return old and new values where the repair changes an amount or payment by a cent or more."""
    is_changed = " OR ".join(
        f"{to_cents(f'old_{field}')} IS DISTINCT FROM {to_cents(f'new_{field}')}"
        for field in ("amount", "payment")
    )
    return (
        with_repairs(lines)
        .filter("last_pass IS NOT NULL")
        .selectExpr(
            "order_detail_id",
            "order_id",
            "order_detail_amount AS old_amount",
            "order_detail_payment AS old_payment",
            "new_amount",
            "new_payment",
            "last_pass",
        )
        .filter(is_changed)
    )


def reconcile_order_totals(lines: DataFrame) -> DataFrame:
    """Compare each order's total with the sum of its repaired lines, allowing one cent per line."""
    agg_exprs = {
        "lines": "count(*)",
        "order_amount": "max(order_amount)",
        "raw_sum": money_sum("order_detail_amount"),
        "repaired_sum": money_sum("new_amount"),
    }
    diff_cents = f"({to_cents('repaired_sum')} - {to_cents('order_amount')})"
    verdict_expr = f"""
        CASE
            WHEN order_amount IS NULL THEN 'unknown'
            WHEN abs({diff_cents}) <= lines THEN 'balanced'
            WHEN {diff_cents} > 0 THEN 'over'
            ELSE 'under'
        END"""
    return (
        with_repairs(lines.filter("order_id IS NOT NULL"))
        .groupBy("order_id")
        .agg(*to_aliased_columns(agg_exprs))
        .selectExpr("*", f"{verdict_expr} AS verdict")
    )


def find_negative_discounts(lines: DataFrame) -> DataFrame:
    """Return lines with a negative discount, with columns that help confirm a sign error.

    Cleaning flips the sign because such a line is usually the only one in its order, and its
    discount is the negation of the order-level discount.
    """
    order_sizes = (
        lines.filter("order_id IS NOT NULL")
        .groupBy("order_id")
        .agg(
            *to_aliased_columns(
                {"order_rows": "count(*)", "lowest": "min(order_detail_discount)"}
            )
        )
        .filter("lowest < 0")
    )
    return lookup_join(
        lines.filter(DEFECTS["negative_discount"]), order_sizes, "order_id"
    ).selectExpr(
        "order_detail_id",
        "order_id",
        "order_detail_discount",
        "-order_detail_discount AS fixed_discount",
        "order_rows",
        "order_total_discount <=> -order_detail_discount AS mirrors_total",
    )


def find_order_conflicts(lines: DataFrame) -> DataFrame:
    """Return one row per order and order-level column that has conflicting values across lines.

    A min/max comparison finds the few conflicting orders first, so distinct values are counted
    only for those orders.
    """
    has_conflict = " OR ".join(
        f"min({name}) <> max({name})" for name in ORDER_LEVEL_COLUMNS
    )
    conflicting_orders = (
        lines.filter("order_id IS NOT NULL")
        .groupBy("order_id")
        .agg(*to_aliased_columns({"lines": "count(*)", "disagree": has_conflict}))
        .filter("disagree")
    )
    line_count_agg = {"lines": "max(lines)"}
    frequencies = value_counts(
        lookup_join(lines, conflicting_orders, "order_id", "inner"),
        "order_id",
        ORDER_LEVEL_COLUMNS,
        line_count_agg,
    )
    return (
        frequencies.groupBy("order_id")
        .agg(
            *to_aliased_columns(
                line_count_agg
                | {name: f"count({name})" for name in ORDER_LEVEL_COLUMNS}
            )
        )
        .unpivot(
            ["order_id", "lines"],
            list(ORDER_LEVEL_COLUMNS),
            "column_name",
            "distinct_values",
        )
        .filter("distinct_values > 1")
        .select("order_id", "column_name", "distinct_values", "lines")
    )


def find_duplicate_line_ids(lines: DataFrame) -> DataFrame:
    """Return duplicate line ids with total (``copies``) and distinct (``versions``) row counts.

    Ids are counted first, so full rows are compared only for duplicate ids.
    """
    id_counts = (
        lines.select("order_detail_id").dropna().groupBy("order_detail_id").count()
    )
    return (
        semi_join(lines, id_counts.filter("count > 1").drop("count"))
        .groupBy(*lines.columns)
        .count()
        .groupBy("order_detail_id")
        .agg(F.sum("count").alias("copies"), F.count("*").alias("versions"))
    )
