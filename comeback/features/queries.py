"""Feature, label and category encoding queries over a data directory.

Unless stated otherwise, each query uses the order history before the scoring cutoff.
"""

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from comeback.cleaning.inputs import (
    load_scoring_history,
    materialize_cleaned_lines,
    load_preprocessed_lines,
)
from comeback.cleaning.lines import clean_lines
from comeback.cleaning.snapshots import filter_before_cutoff
from comeback.features import names, reports, rolling
from comeback.features.cohorts import build_cohort_table
from comeback.features.customers import build_customer_features
from comeback.features.items import build_item_features
from comeback.features.labels import label_customers, report_label_balance
from comeback.features.purchases import filter_item_lines, build_purchase_edges
from comeback.operators.concurrency import run_concurrently
from comeback.settings import CUTOFFS
from comeback.sources.scratch import materialize, resolve_output_folder
from comeback.sources.tables import read_order_lines, table_path, write_table


def _build_at_both_cutoffs(
    spark: SparkSession, build: Callable[[date], Any]
) -> list[Any]:
    return run_concurrently(
        spark, partial(build, CUTOFFS.train), partial(build, CUTOFFS.score)
    )


def _union_snapshots(train_df: DataFrame, score_df: DataFrame) -> DataFrame:
    return train_df.selectExpr("'train' AS snapshot", "*").unionByName(
        score_df.selectExpr("'score' AS snapshot", "*"), allowMissingColumns=True
    )


def customer_membership_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's order line count, membership and one-hot encoded gender."""
    return build_customer_features(
        load_scoring_history(spark, data_dir), names.MEMBERSHIP_GENDER
    )


def customer_last_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's latest known province and city, resolved independently."""
    return build_customer_features(
        load_scoring_history(spark, data_dir), names.LOCATION
    )


def customer_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each customer's lines by rating, discount and item status; zero counts are null."""
    return build_customer_features(
        load_scoring_history(spark, data_dir), names.LINE_COUNTS
    )


def customer_price_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the max, min and mean price and quantity over each customer's order lines."""
    return build_customer_features(
        load_scoring_history(spark, data_dir), names.PRICE_QUANTITY
    )


def customer_discount_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's total order discount and total sign-corrected line discount."""
    return build_customer_features(
        load_scoring_history(spark, data_dir), names.DISCOUNT_TOTALS
    )


def customer_usual_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's most frequent order status and line status."""
    return build_customer_features(
        load_scoring_history(spark, data_dir), names.MOST_FREQUENT_STATUS
    )


def customer_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's first and last active day of year, their span and days to year end."""
    return build_customer_features(load_scoring_history(spark, data_dir), names.RECENCY)


def customer_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each customer's distinct items, dates, lines and orders, plus lines per date."""
    return build_customer_features(
        load_scoring_history(spark, data_dir), names.FREQUENCY
    )


def customer_favourite_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's top item by line count, used as the join key for item features."""
    return build_customer_features(
        load_scoring_history(spark, data_dir), ["freq_goods", "favourite_lines"]
    )


def customer_monthly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise line, day and item counts over each customer's active months."""
    return build_customer_features(
        load_scoring_history(spark, data_dir), names.MONTHLY_ACTIVITY
    )


def customer_monthly_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each customer's monthly spend using the cleaned line amounts."""
    history = filter_before_cutoff(
        clean_lines(read_order_lines(spark, data_dir)), CUTOFFS.score
    )
    return build_customer_features(history, names.MONTHLY_SPEND)


def customer_monthly_discount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each customer's monthly order discounts."""
    return build_customer_features(
        load_scoring_history(spark, data_dir), names.MONTHLY_DISCOUNT
    )


def customer_item_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the purchase graph's edges, with line and day counts per customer-item pair."""
    return build_purchase_edges(
        filter_item_lines(load_scoring_history(spark, data_dir))
    ).drop("dates")


def customer_item_loyalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise per-item line and day counts for each customer with at least one item."""
    return build_customer_features(
        filter_item_lines(load_scoring_history(spark, data_dir)), names.ITEM_LOYALTY
    )


def item_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's distinct buyer, date and line counts, multi-day sales flag and ratings."""
    return build_item_features(load_scoring_history(spark, data_dir), names.REACH)


def item_monthly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each item's line and buyer counts over the months in which it sold."""
    return build_item_features(
        load_scoring_history(spark, data_dir), names.MONTHLY_SALES
    )


def item_buyer_loyalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise per-buyer line and day counts for each item."""
    return build_item_features(
        load_scoring_history(spark, data_dir), names.BUYER_LOYALTY
    )


def item_repeat_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's count of buyers who repurchased on a later day and its repeat-day rate."""
    return build_item_features(
        load_scoring_history(spark, data_dir), names.REPEAT_PURCHASES
    )


def repurchase_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label whether customers known at the training cutoff repurchased; log the positive rate."""
    labels = materialize(
        label_customers(read_order_lines(spark, data_dir), CUTOFFS.train)
    )
    report_label_balance(labels)
    return labels


def repurchase_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training customer's activity, favourite item, its repurchase rate and label."""
    return reports.build_overview(
        load_preprocessed_lines(spark, data_dir), CUTOFFS.train
    )


def repurchase_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the training repurchase rate by province, membership and prior repeat purchases."""
    return reports.compute_segment_rates(
        load_preprocessed_lines(spark, data_dir), CUTOFFS.train
    )


def repurchase_rate_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative repurchase rate at each horizon, to help choose a label window."""
    return reports.compute_horizon_rates(
        load_preprocessed_lines(spark, data_dir), CUTOFFS.train
    )


def rolling_cutoff_training_sets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoffs: Sequence[date] = rolling.MONTHLY_CUTOFFS,
) -> DataFrame:
    """Write point-in-time features and 180-day labels for multiple cutoffs."""
    output_path = resolve_output_folder(spark, "training-sets", data_dir, output_dir)
    return rolling.store_training_sets(
        load_preprocessed_lines(spark, data_dir), output_path, cutoffs
    )


def repurchase_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly activity, retention and spend for each first-purchase-month cohort."""
    return build_cohort_table(
        clean_lines(read_order_lines(spark, data_dir)), CUTOFFS.score
    )
