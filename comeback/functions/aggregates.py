"""Aggregate expressions shared across features."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_aliased_columns(expressions: Mapping[str, str]) -> list[Column]:
    """Convert ``{name: SQL expression}`` to aliased columns."""
    return [F.expr(f"{sql} AS `{name}`") for name, sql in expressions.items()]


def count_or_null(condition: str) -> str:
    """Build an aggregate that counts matching rows, returning null instead of 0."""
    return f"nullif(count_if({condition}), 0)"


def latest_non_empty(column: str) -> str:
    """Build an aggregate that returns the latest non-empty value of a string column.

    Lines are ordered by pay time, then line id, then the value, so the result is deterministic.
    """
    sort_key = f"struct(order_pay_time, order_detail_id, {column} AS text)"
    return f"max(IF({column} <> '', {sort_key}, NULL)).text"
