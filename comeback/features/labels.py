"""Target labels: whether a customer purchased again after the cutoff."""

import logging
from datetime import date, timedelta

from pyspark.sql import DataFrame

from comeback.functions.aggregates import to_aliased_columns
from comeback.functions.calendar import paid_before, paid_from

log = logging.getLogger(__name__)


def label_customers(
    lines: DataFrame, cutoff: date, horizon_days: int | None = None
) -> DataFrame:
    """Return one row per customer who paid before the cutoff, with ``label`` 1 if they paid again.

    Any line paid on or after the cutoff counts, regardless of status or amount. ``horizon_days``
    limits the label window.
    """
    eligible_lines = lines.filter("customer_id IS NOT NULL")
    if horizon_days is not None:
        eligible_lines = eligible_lines.filter(
            paid_before(cutoff + timedelta(horizon_days))
        )
    aggs = {
        "seen": f"bool_or({paid_before(cutoff)})",
        "label": f"int(bool_or({paid_from(cutoff)}))",
    }
    return (
        eligible_lines.groupBy("customer_id")
        .agg(*to_aliased_columns(aggs))
        .filter("seen")
        .drop("seen")
    )


def with_label(
    customers: DataFrame,
    lines: DataFrame,
    cutoff: date,
    horizon_days: int | None = None,
) -> DataFrame:
    """Add ``label`` to a table of the customers who paid before the cutoff."""
    return customers.join(label_customers(lines, cutoff, horizon_days), "customer_id")


def report_label_balance(labelled: DataFrame) -> tuple[int, float | None]:
    """Log and return the number of labelled customers and the positive rate."""
    num_customers, positive_rate = labelled.selectExpr("count(*)", "avg(label)").first()
    log.info("%d labelled customers, positive rate %s", num_customers, positive_rate)
    return num_customers, positive_rate
