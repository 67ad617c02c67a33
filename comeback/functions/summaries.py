"""Named aggregates for the mean, maximum, exact median and sample standard deviation.

For an even count, the median is the mean of the two middle values. The standard deviation is
exactly 0 for a single value or when all values are equal.
"""

_STATISTICS = ("mean", "max", "median", "std")


def summary_names(*prefixes: str) -> tuple[str, ...]:
    """Return the four output column names for each prefix, in order."""
    return tuple(
        f"{prefix}_{statistic}" for prefix in prefixes for statistic in _STATISTICS
    )


def _summary_exprs(
    prefix: str, value: str, mean: str, median: str, stddev: str
) -> dict[str, str]:
    safe_stddev = f"IF(min({value}) = max({value}), 0D, {stddev})"
    return dict(
        zip(
            summary_names(prefix),
            (mean, f"max({value})", median, safe_stddev),
            strict=True,
        )
    )


def monthly_summary(prefix: str, value: str) -> dict[str, str]:
    """Build summary aggregates for a group with one row per month.

    A group has at most twelve values, so they are collected and sorted to find the median.
    """
    sorted_values = f"sort_array(collect_list({value}))"
    n = f"int(count({value}))"
    middle_sum = (
        f"{sorted_values}[shiftright({n} - 1, 1)] + {sorted_values}[shiftright({n}, 1)]"
    )
    return _summary_exprs(
        prefix, value, f"avg({value})", f"({middle_sum}) / 2", f"stddev_samp({value})"
    )


def histogram_windows(key: str, value: str) -> list[str]:
    """Build the window columns that :func:`histogram_summary` needs in addition to ``weight``."""
    window = f"PARTITION BY {key} ORDER BY {value}"
    full_frame = (
        f"OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    )
    return [
        f"2 * sum(weight) OVER ({window}) - sum(weight) {full_frame} AS {value}_past_middle",
        f"try_divide(sum(weight * {value}) {full_frame}, sum(weight) {full_frame}) AS {value}_mean",
    ]


def histogram_summary(prefix: str, value: str) -> dict[str, str]:
    """Build summary aggregates for a group of any size from its histogram.

    The histogram has one row per value, with its frequency in ``weight``.
    """
    lower, upper = (
        f"min(IF({value}_past_middle {op} 0, {value}, NULL))" for op in (">=", ">")
    )
    sum_of_squares = f"sum(weight * pow({value} - {value}_mean, 2))"
    stddev = f"sqrt(try_divide({sum_of_squares}, sum(weight) - 1))"
    return _summary_exprs(
        prefix, value, f"max({value}_mean)", f"({lower} + {upper}) / 2", stddev
    )
