"""Standardization and cleaning of raw order lines."""

from pyspark.sql import DataFrame

from comeback.cleaning.repair import repair_amounts
from comeback.functions import calendar
from comeback.operators.joins import semi_join
from comeback.schema import ORDER_LINE, require_columns

_NAN_TO_NULL_TEMPLATES = {"double": "nanvl({}, NULL)"}
_MISSING_TO_NULL_TEMPLATES = {**_NAN_TO_NULL_TEMPLATES, "string": "nullif({}, '')"}

_LINE_CLEANING_EXPRS = {
    "order_detail_discount": "abs(order_detail_discount)",
    "customer_gender": "coalesce(customer_gender, 0)",
    "order_pay_date": calendar.PAY_DATE,
    "month": calendar.MONTH,
    "month_day": calendar.MONTH_DAY,
}


def _transform_columns_by_type(df: DataFrame, templates: dict[str, str]) -> DataFrame:
    return df.selectExpr(
        *(
            f"{templates.get(dtype, '{}').format(name)} AS {name}"
            for name, dtype in df.dtypes
        )
    )


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null. Spark sorts NaN above every number and propagates it through sums."""
    return _transform_columns_by_type(df, _NAN_TO_NULL_TEMPLATES)


def standardize(raw_lines: DataFrame) -> DataFrame:
    """Validate the order-line columns and normalize NaN and empty strings to null."""
    return _transform_columns_by_type(
        require_columns(raw_lines, ORDER_LINE), _MISSING_TO_NULL_TEMPLATES
    )


def _apply_line_cleaning_rules(lines: DataFrame) -> DataFrame:
    column_exprs = {name: name for name in ORDER_LINE} | _LINE_CLEANING_EXPRS
    return lines.filter("customer_id IS NOT NULL").selectExpr(
        *(f"{expr} AS {name}" for name, expr in column_exprs.items())
    )


def clean_lines(raw_lines: DataFrame) -> DataFrame:
    """Clean the order log.

    Amounts are repaired first, because lines without a customer id count towards their order's
    shares. Those lines are then dropped, negative line discounts are made positive, a null gender
    is filled with 0, and ``order_pay_date``, ``month`` and ``month_day`` are added. Rows are not
    deduplicated.
    """
    return _apply_line_cleaning_rules(repair_amounts(standardize(raw_lines)))


def clean_lines_subset(subset: DataFrame, order_log: DataFrame) -> DataFrame:
    """Clean a subset of the raw ``order_log``, giving those rows the same result as a full run."""
    complete_orders = semi_join(order_log, subset.select("order_id").dropna())
    return _apply_line_cleaning_rules(
        repair_amounts(standardize(subset), standardize(complete_orders))
    )


def preprocess_lines(raw_lines: DataFrame) -> DataFrame:
    """Clean lines like :func:`clean_lines`, but skip the amount repair and its shuffle.

    For jobs that do not need line amounts. The two unrepaired columns are dropped so they cannot
    be used by mistake.
    """
    return _apply_line_cleaning_rules(standardize(raw_lines)).drop(
        "order_detail_amount", "order_detail_payment"
    )
