"""Cleaning jobs and data-quality reports that read from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from comeback.cleaning import audits, repair
from comeback.cleaning.lines import clean_lines, standardize
from comeback.cleaning.snapshots import describe_snapshots, store_snapshots
from comeback.settings import CUTOFFS, Cutoffs
from comeback.sources.scratch import resolve_output_folder
from comeback.sources.tables import read_order_lines, table_path, write_table


def _load_standardized_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return standardize(read_order_lines(spark, data_dir))


def clean_order_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the order log and write the ``cleaned_lines`` table, overwriting any previous run."""
    cleaned_lines = clean_lines(read_order_lines(spark, data_dir))
    output_path = resolve_output_folder(spark, "clean", data_dir, output_dir)
    return write_table(cleaned_lines, table_path(output_path, "cleaned_lines"))


def cut_snapshots(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoffs: Cutoffs = CUTOFFS,
) -> DataFrame:
    """Write the training history, label window and scoring history, and summarize each."""
    cleaned_lines = clean_lines(read_order_lines(spark, data_dir))
    path = table_path(
        resolve_output_folder(spark, "cut", data_dir, output_dir), "snapshots"
    )
    return describe_snapshots(store_snapshots(cleaned_lines, path, cutoffs))


def order_line_defect_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each known defect occurs in the raw log."""
    return audits.compute_defect_rates(_load_standardized_lines(spark, data_dir))


def flagged_amount_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw lines that need repair because of a missing amount or zero payment."""
    return audits.find_lines_to_repair(_load_standardized_lines(spark, data_dir))


def order_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-line amount and payment shares for each flagged order and repair pass."""
    return repair.compute_order_shares(_load_standardized_lines(spark, data_dir))


def amount_repair_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every line changed by the repair, with its old and new values."""
    return audits.build_repair_log(_load_standardized_lines(spark, data_dir))


def order_total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each order's total with the sum of its lines to find over- or understated orders."""
    return audits.reconcile_order_totals(_load_standardized_lines(spark, data_dir))


def negative_discount_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report negative line discounts and whether each is the negation of its order's discount."""
    return audits.find_negative_discounts(_load_standardized_lines(spark, data_dir))


def conflicting_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orders whose lines have conflicting values in an order-level column."""
    return audits.find_order_conflicts(_load_standardized_lines(spark, data_dir))


def repeated_line_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate line ids, covering both exact duplicates and conflicting versions."""
    return audits.find_duplicate_line_ids(_load_standardized_lines(spark, data_dir))
