"""Incremental jobs over a data directory. Reruns against the same output are idempotent."""

from pyspark.sql import DataFrame, SparkSession

from comeback.cleaning.inputs import load_scoring_history
from comeback.cleaning.snapshots import filter_before_cutoff, label_window
from comeback.incremental.cooccurrence import CooccurrenceStore
from comeback.incremental.features import CustomerFeatureStore
from comeback.incremental.order_log import OrderLog
from comeback.settings import CUTOFFS
from comeback.sources.scratch import resolve_state_folder
from comeback.sources.tables import read_order_lines, read_table


def merge_order_line_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Create the order log, upsert corrections and late-arriving lines, and return the result."""
    order_log = OrderLog(spark, f"{resolve_state_folder(spark, output_dir)}/order_log")
    order_log.create(read_order_lines(spark, data_dir))
    order_log.apply(read_table(spark, data_dir, "order_line_changes"))
    return order_log.lines.read().drop("changed_at")


def refresh_customer_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store customer features, apply the corrections, and refresh the affected customers."""
    state_dir = resolve_state_folder(spark, output_dir)
    order_log = OrderLog(spark, f"{state_dir}/order_log")
    store = CustomerFeatureStore(spark, f"{state_dir}/customer_features")
    order_log.create(read_order_lines(spark, data_dir))
    store.refresh(order_log)
    order_log.apply(read_table(spark, data_dir, "order_line_changes"))
    store.refresh(order_log)
    previous_counts = store.table.read(0).selectExpr(
        "customer_id", "count AS previous_count"
    )
    return store.table.read().join(previous_counts, "customer_id", "left")


def advance_item_cooccurrence(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store pair counts at the training cutoff, then update them up to the scoring cutoff."""
    history = load_scoring_history(spark, data_dir)
    store = CooccurrenceStore(spark, resolve_state_folder(spark, output_dir))
    store.add(filter_before_cutoff(history, CUTOFFS.train))
    store.add(label_window(history, CUTOFFS.train))
    return store.growth_since(0)
