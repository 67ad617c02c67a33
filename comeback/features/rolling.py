"""Point-in-time training sets for multiple cutoffs, built in one pass over the order log."""

from collections.abc import Sequence
from datetime import date, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame

from comeback.cleaning.snapshots import filter_before_cutoff
from comeback.functions.aggregates import to_aliased_columns
from comeback.functions.calendar import paid_before
from comeback.operators.concurrency import run_concurrently
from comeback.operators.frequencies import most_frequent, value_counts
from comeback.operators.gathering import per_key
from comeback.sources.scratch import materialize
from comeback.sources.tables import table_path, write_table

MONTHLY_CUTOFFS = tuple(date(2013, month, 4) for month in (4, 5, 6, 7))
LABEL_DAYS = 180


def _cutoff_column_name(cutoff: date) -> str:
    return f"before_{cutoff:%Y%m%d}"


def _training_row_expr(cutoff: date, label_days: int) -> str:
    """Build SQL aggregating a customer's value counts into a feature/label struct at a cutoff."""
    count_col = _cutoff_column_name(cutoff)
    label_start = f"DATE '{cutoff}'"
    label_end = f"DATE '{cutoff + timedelta(label_days - 1)}'"
    pre_cutoff_date = f"IF({count_col} > 0, order_pay_date, NULL)"
    return f"""struct(
        {label_start} AS cutoff,
        customer_id,
        sum(IF(order_pay_date IS NULL, 0, {count_col})) AS count,
        count({pre_cutoff_date}) AS user_order_day,
        count(IF({count_col} > 0, order_id, NULL)) AS father_order_count,
        {most_frequent("goods_id", count_col)} AS freq_goods,
        datediff({label_start}, max({pre_cutoff_date})) AS days_since_last,
        int(bool_or(order_pay_date BETWEEN {label_start} AND {label_end})) AS label)"""


def store_training_sets(
    lines: DataFrame,
    output_dir: str,
    cutoffs: Sequence[date] = MONTHLY_CUTOFFS,
    label_days: int = LABEL_DAYS,
) -> DataFrame:
    """Write one training set per cutoff from preprocessed order lines and return their union.

    Each cutoff is written to its own table, so a rerun overwrites only the requested cutoffs. To
    avoid duplicating lines, every date, order and item gets one count column per cutoff.
    """
    cutoffs = sorted(set(cutoffs))
    relevant_lines = filter_before_cutoff(lines, cutoffs[-1] + timedelta(label_days))
    count_aggs = {
        _cutoff_column_name(cutoff): f"count_if({paid_before(cutoff)})"
        for cutoff in cutoffs
    }
    row_aggs = {
        _cutoff_column_name(cutoff): _training_row_expr(cutoff, label_days)
        for cutoff in cutoffs
    }

    def aggregate_by_customer(history: DataFrame) -> DataFrame:
        columns = ["order_pay_date", "order_id", "goods_id"]
        counts = value_counts(history, "customer_id", columns, count_aggs)
        return counts.groupBy("customer_id").agg(*to_aliased_columns(row_aggs))

    customers = materialize(
        per_key(relevant_lines, "customer_id", aggregate_by_customer)
    )

    def write_training_set(cutoff: date) -> DataFrame:
        training_set = customers.select(f"{_cutoff_column_name(cutoff)}.*").filter(
            "count > 0"
        )
        return write_table(
            training_set, table_path(output_dir, f"training_set_{cutoff}")
        )

    training_sets = run_concurrently(
        lines.sparkSession, *(partial(write_training_set, cutoff) for cutoff in cutoffs)
    )
    return reduce(DataFrame.unionByName, training_sets)
