"""Decimal arithmetic on monetary amounts stored as doubles.

Amounts are scaled to integer micros (millionths) before summing. Doubles represent integers exactly
up to 2**53, so sums are independent of row order and half cents are exact. Beyond that limit (nine
billion currency units in one group), a sum loses precision instead of overflowing.
"""


def _to_micros(amount: str) -> str:
    return f"rint({amount} * 1e6)"


def money_sum(amount: str) -> str:
    """Build an aggregate for the decimal sum of non-null amounts, or 0 if there are none."""
    residual = f"nanvl({amount} - {_to_micros(amount)} / 1e6, 0)"
    return f"coalesce(sum({_to_micros(amount)}) / 1e6 + sum({residual}), 0)"


def to_cents(amount: str) -> str:
    """Build an expression converting an amount to whole cents, rounding half away from zero."""
    return f"round({_to_micros(amount)} / 1e4)"


def mean_share(amount: str, num_shares: str) -> str:
    """Build an aggregate for the mean amount divided by ``num_shares``, rounded to the cent.

    Rounds half away from zero. The result is null if all amounts are null or ``num_shares`` is 0.
    """
    divisor = f"1e4 * count({amount}) * {num_shares}"
    return f"(round(try_divide(sum({_to_micros(amount)}), {divisor})) / 1e2)"
