"""Calendar keys and date filters on ``order_pay_time``.

Month and month-day keys ignore the year, so 3 July 2012 and 3 July 2013 have the same key.
Features built on them assume about one year of history.
"""

from collections.abc import Iterable
from datetime import date

PAY_DATE = "CAST(order_pay_time AS DATE)"
MONTH = "month(order_pay_time)"
MONTH_DAY = "concat(month(order_pay_time), '_', day(order_pay_time))"


def paid_before(day: date) -> str:
    """Build a predicate for payments before ``day``, using the raw column to allow pushdown."""
    return f"order_pay_time < TIMESTAMP_NTZ '{day.isoformat()}'"


def paid_from(day: date) -> str:
    """Build a predicate for payments on or after ``day``."""
    return f"order_pay_time >= TIMESTAMP_NTZ '{day.isoformat()}'"


def month_day_masks(date_col: str) -> list[str]:
    """Encode a date's month and day as one bit across six 64-bit masks, one per pair of months."""
    bit = f"shiftleft(1L, month({date_col}) % 2 * 31 + day({date_col}))"
    return [
        f"IF((month({date_col}) - 1) DIV 2 = {pair}, {bit}, 0L)" for pair in range(6)
    ]


def count_distinct_bits(masks: Iterable[str]) -> str:
    """Build an aggregate that counts the mask bits set in at least one row."""
    return (
        f"CAST({' + '.join(f'bit_count(bit_or({mask}))' for mask in masks)} AS BIGINT)"
    )


def count_distinct_month_days(date_col: str) -> str:
    """Build an aggregate that counts distinct (month, day of month) pairs in a date column.

    Each pair of months uses one 64-bit mask. Unlike ``count(DISTINCT ...)``, the masks are combined
    map-side and need no extra shuffle.
    """
    return count_distinct_bits(month_day_masks(date_col))
