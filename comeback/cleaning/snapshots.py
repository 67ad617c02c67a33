"""Point-in-time snapshots of the order log. Lines with a null pay time are always excluded."""

from datetime import date, timedelta

from pyspark.sql import DataFrame

from comeback.functions.aggregates import to_aliased_columns
from comeback.functions.calendar import paid_before, paid_from
from comeback.functions.money import money_sum
from comeback.settings import CUTOFFS, Cutoffs

SNAPSHOTS = ("train_history", "label_window", "score_history")


def filter_before_cutoff(lines: DataFrame, cutoff: date) -> DataFrame:
    """Return the lines paid before the start of the cutoff date."""
    return lines.filter(paid_before(cutoff))


def label_window(lines: DataFrame, cutoff: date, days: int | None = None) -> DataFrame:
    """Return the lines paid on or after the cutoff date, within a window of ``days`` if given."""
    lines_from_cutoff = lines.filter(paid_from(cutoff))
    return (
        lines_from_cutoff
        if days is None
        else lines_from_cutoff.filter(paid_before(cutoff + timedelta(days)))
    )


def store_snapshots(
    cleaned_lines: DataFrame, path: str, cutoffs: Cutoffs = CUTOFFS
) -> DataFrame:
    """Overwrite the table at ``path`` with both histories and the label window, and return it.

    Each snapshot is one partition, such as ``snapshot=train_history``. One pass writes all three.
    """
    conditions = (
        paid_before(cutoffs.train),
        paid_from(cutoffs.train),
        paid_before(cutoffs.score),
    )
    name_exprs = (
        f"IF({condition}, '{name}', NULL)"
        for name, condition in zip(SNAPSHOTS, conditions, strict=True)
    )
    snapshots = cleaned_lines.selectExpr(
        "*", f"explode(array({', '.join(name_exprs)})) AS snapshot"
    )
    snapshots.filter("snapshot IS NOT NULL").write.option(
        "partitionOverwriteMode", "static"
    ).parquet(path, mode="overwrite", partitionBy="snapshot")
    return cleaned_lines.sparkSession.read.schema(snapshots.schema).parquet(path)


def describe_snapshots(snapshots: DataFrame) -> DataFrame:
    """Summarize the lines, customers, amount and time range of each snapshot, even if empty."""
    agg_exprs = {
        "lines": "count(*)",
        "customers": "count(DISTINCT customer_id)",
        "amount": money_sum("order_detail_amount"),
        "first_paid": "min(order_pay_time)",
        "last_paid": "max(order_pay_time)",
    }
    snapshot_names = snapshots.sparkSession.sql(
        f"SELECT explode(array{SNAPSHOTS}) AS snapshot"
    )
    return snapshot_names.join(
        snapshots.groupBy("snapshot").agg(*to_aliased_columns(agg_exprs)),
        "snapshot",
        "left",
    ).fillna(0)
