"""Imputation of missing line amounts from order totals.

The repair has two passes. Pass 1 flags lines with a null amount. Pass 2 runs on that result and
flags lines with a zero payment whose order-level payment is not zero. Each pass divides the order's
totals by its number of flagged lines, and these shares overwrite the amount and payment on *all* of
its lines. The lines of a partially flagged order therefore sum to more than its total, which
:func:`comeback.cleaning.audits.reconcile_order_totals` reports.

Both passes are computed from the flagged lines and applied in a single join. Pass 1 gives every
line of an order the same payment, so pass 2 has only three cases: the original payments, no zero
payments, or all zero payments. Only the last case, which is rare, needs the order's other lines.

All functions in this module expect NaN to have been replaced with null.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comeback.functions.aggregates import to_aliased_columns
from comeback.functions.money import mean_share
from comeback.operators.joins import lookup_join
from comeback.operators.sieves import sparse_lookup_join
from comeback.sources.scratch import materialize

MISSING_AMOUNT = "order_detail_amount IS NULL"
_NOT_FREE = "order_total_payment IS DISTINCT FROM 0"
ZERO_PAYMENT = f"order_detail_payment = 0 AND {_NOT_FREE}"


def _shares_expr(condition: str) -> str:
    """Build the aggregate of an order's shares over lines matching ``condition``; null if none do."""
    flagged_count = f"count_if({condition} AND order_detail_id IS NOT NULL)"
    amount = mean_share(f"IF({condition}, order_amount, NULL)", flagged_count)
    payment = mean_share(f"IF({condition}, order_total_payment, NULL)", flagged_count)
    fields = f"{flagged_count} AS flagged_lines, {amount} AS amount_share, {payment} AS payment_share"
    return f"IF(bool_or({condition}), struct({fields}), NULL)"


def _compute_shares_by_pass(lines: DataFrame) -> DataFrame:
    """Compute the ``first_pass`` and ``second_pass`` shares of each order that needs repair.

    Each column is null if its pass does not flag the order.
    """
    keyed_lines = lines.filter("order_id IS NOT NULL")
    share_exprs = {
        "first_pass": _shares_expr(MISSING_AMOUNT),
        "as_stored": _shares_expr(ZERO_PAYMENT),
    }
    flagged_lines = keyed_lines.filter(f"{MISSING_AMOUNT} OR {ZERO_PAYMENT}")
    flagged_orders = materialize(
        flagged_lines.groupBy("order_id").agg(*to_aliased_columns(share_exprs))
    )
    all_payments_zero = (
        "first_pass.amount_share IS NOT NULL AND first_pass.payment_share <=> 0"
    )
    resolved_orders = flagged_orders.filter(f"NOT ({all_payments_zero})").selectExpr(
        "order_id",
        "first_pass",
        "IF(isnull(first_pass.amount_share), as_stored, NULL) second_pass",
    )
    zero_payment_orders = flagged_orders.filter(all_payments_zero).select(
        "order_id", "first_pass"
    )
    lines_by_order = lookup_join(
        keyed_lines, zero_payment_orders, "order_id", "inner"
    ).groupBy("order_id")
    return resolved_orders.union(
        zero_payment_orders.join(
            lines_by_order.agg(
                *to_aliased_columns({"second_pass": _shares_expr(_NOT_FREE)})
            ),
            "order_id",
        )
    )


def compute_order_shares(lines: DataFrame) -> DataFrame:
    """Return one row per repair pass and flagged order, with the order's per-line shares."""
    return (
        _compute_shares_by_pass(lines)
        .selectExpr(
            "order_id",
            "stack(2, 1, first_pass, 2, second_pass) AS (repair_pass, shares)",
        )
        .filter("shares IS NOT NULL")
        .select("repair_pass", "order_id", "shares.*")
    )


def with_repairs(
    lines: DataFrame, complete_orders: DataFrame | None = None
) -> DataFrame:
    """Add ``new_amount``, ``new_payment`` and ``last_pass`` (null for unrepaired lines).

    If ``lines`` contains partial orders, ``complete_orders`` must contain all of their lines.
    """
    repairs = materialize(
        _compute_shares_by_pass(lines if complete_orders is None else complete_orders)
        .selectExpr("*", "IF(second_pass.amount_share IS NULL, 1, 2) AS last_pass")
        .selectExpr(
            "order_id",
            "last_pass",
            "IF(last_pass = 1, first_pass, second_pass) AS shares",
        )
    )
    is_repaired = "shares.amount_share IS NOT NULL"
    return sparse_lookup_join(lines, repairs, ["order_id"]).selectExpr(
        *lines.columns,
        f"IF({is_repaired}, shares.amount_share, order_detail_amount) AS new_amount",
        f"IF({is_repaired}, shares.payment_share, order_detail_payment) AS new_payment",
        f"IF({is_repaired}, last_pass, NULL) AS last_pass",
    )


def repair_amounts(
    lines: DataFrame, complete_orders: DataFrame | None = None
) -> DataFrame:
    """Repair line amounts and payments, preserving the input rows and columns."""
    repaired_columns = {
        "order_detail_amount": F.col("new_amount"),
        "order_detail_payment": F.col("new_payment"),
    }
    return (
        with_repairs(lines, complete_orders)
        .withColumns(repaired_columns)
        .selectExpr(*lines.columns)
    )
