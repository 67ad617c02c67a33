"""Diagnostic reports on the training data."""

from collections.abc import Sequence
from datetime import date
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame

from comeback.cleaning.snapshots import filter_before_cutoff
from comeback.embeddings.vectors import Batch, sum_batches
from comeback.features import names
from comeback.features.customers import build_customer_features
from comeback.features.encoding import CODE_COLUMNS, UNKNOWN_PLACE
from comeback.features.items import build_item_features
from comeback.features.labels import with_label
from comeback.features.table import FeatureParts, with_favourite_item
from comeback.functions.aggregates import to_aliased_columns
from comeback.functions.calendar import paid_before, paid_from

HORIZONS = (7, 14, 30, 60, 90, 120, 150, 180)

# Category codes and embeddings are fitted per snapshot, so their values are not comparable.
COMPARABLE_FEATURES = tuple(
    name for name in (*names.CUSTOMER, *names.ITEM) if name not in CODE_COLUMNS
)


def build_overview(lines: DataFrame, cutoff: date) -> DataFrame:
    """Return each customer's activity, favourite item, its repurchase rate and label at cutoff."""
    history = filter_before_cutoff(lines, cutoff)
    customers = build_customer_features(
        history, ["count", "user_order_day", "order_pay_date_last", "freq_goods"]
    )
    items = build_item_features(
        history,
        ["goods_customer", "goods_rebuy_usercount", "goods_rebuy_usercount_ratio"],
    )
    labelled = with_favourite_item(with_label(customers, lines, cutoff), items)
    return labelled.selectExpr("* EXCEPT (label)", "label")


def compute_segment_rates(lines: DataFrame, cutoff: date) -> DataFrame:
    """Compute the repurchase rate by province, membership and prior repeat purchases."""
    segment_cols = ["customer_province", "is_member", "user_order_rebuy_day"]
    customers = build_customer_features(
        filter_before_cutoff(lines, cutoff), segment_cols
    )
    aggs = {
        "customers": "count(*)",
        "returned": "sum(label)",
        "repurchase_rate": "avg(label)",
    }
    return (
        with_label(customers, lines, cutoff)
        .fillna(UNKNOWN_PLACE, ["customer_province"])
        .groupBy(*segment_cols)
        .agg(*to_aliased_columns(aggs))
    )


def compute_horizon_rates(
    lines: DataFrame, cutoff: date, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Compute the repurchase rate within each horizon (in days) for customers known at the cutoff.

    ``share_of_returns`` is the fraction of all eventual repurchasers captured by the horizon, which
    shows how many positives a label window of that length would miss.
    """
    first_repurchase = f"min(IF({paid_from(cutoff)}, order_pay_date, NULL))"
    customer_aggs = {
        "seen": f"bool_or({paid_before(cutoff)})",
        "wait": f"datediff({first_repurchase}, DATE '{cutoff}')",
    }
    counts = (
        f"struct({n} AS horizon_days, count_if(wait < {n}) AS returned)"
        for n in horizons
    )
    totals = {
        "customers": "count(*)",
        "ever": "count(wait)",
        "by": f"array({', '.join(counts)})",
    }
    return (
        lines.groupBy("customer_id")
        .agg(*to_aliased_columns(customer_aggs))
        .filter("seen")
        .agg(*to_aliased_columns(totals))
        .selectExpr("customers", "ever", "inline(by)")
        .selectExpr(
            "horizon_days",
            "customers",
            "returned",
            "try_divide(returned, customers) AS repurchase_rate",
            "try_divide(returned, ever) AS share_of_returns",
        )
    )


def compute_drift(
    train_df: DataFrame,
    score_df: DataFrame,
    features: Sequence[str] = COMPARABLE_FEATURES,
) -> DataFrame:
    """Compute each feature's mean and sample stddev in both tables, treating nulls as 0."""
    values = ", ".join(f"coalesce(double({name}), 0D)" for name in features)
    literals = ", ".join(f"'{name}'" for name in features)
    report = train_df.sparkSession.sql(
        f"SELECT posexplode(array({literals})) AS (place, feature)"
    )
    for snapshot, df in (("train", train_df), ("score", score_df)):
        aggs = {
            f"{snapshot}_mean": "avg(value)",
            f"{snapshot}_std": "stddev_samp(value)",
        }
        unpivoted = df.selectExpr(f"posexplode(array({values})) AS (place, value)")
        report = report.join(
            unpivoted.groupBy("place").agg(*to_aliased_columns(aggs)), "place", "left"
        )
    return report.drop("place")


def compute_drift_from_parts(
    training: FeatureParts,
    scoring: FeatureParts,
    features: Sequence[str] = COMPARABLE_FEATURES,
) -> DataFrame:
    """Run :func:`compute_drift` on feature parts, skipping the item join for customer features."""
    customer_cols = [name for name in features if name in training.customers.columns]
    item_cols = [name for name in features if name not in customer_cols]
    return compute_drift(
        training.customers, scoring.customers, customer_cols
    ).unionByName(compute_drift(training.table(), scoring.table(), item_cols))


def _assemble_vectors(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    values = ", ".join(f"coalesce(double({name}), 0D)" for name in columns)
    return df.selectExpr(f"array({values}) AS vector")


def _compute_means_and_ranges(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, tuple[float, float]]:
    """Return the mean and range of each column, or an empty dict if ``df`` is empty."""
    if not columns:
        return {}
    unpivoted = _assemble_vectors(df, columns).selectExpr("posexplode(vector)")
    stats = unpivoted.groupBy("pos").agg(
        *to_aliased_columns({"mean": "avg(col)", "spread": "max(col) - min(col)"})
    )
    return {
        columns[pos]: (mean, value_range) for pos, mean, value_range in stats.collect()
    }


def compute_correlations(
    df: DataFrame, columns: Sequence[str], base_df: DataFrame | None = None
) -> DataFrame:
    """Compute the Pearson ``correlation`` of each pair of columns, treating nulls as 0.

    The correlation is null if either column is constant. One pass computes the means and a second
    sums the products of the centred values. If ``df`` is ``base_df`` with extra columns joined on,
    the first pass reads the base columns directly from ``base_df`` to skip the join.
    """
    columns = sorted(columns)
    vectors = _assemble_vectors(df, columns)
    base_cols = [
        name for name in columns if base_df is not None and name in base_df.columns
    ]
    joined_cols = [name for name in columns if name not in base_cols]
    stats = _compute_means_and_ranges(base_df, base_cols) | _compute_means_and_ranges(
        df, joined_cols
    )
    matrix = np.full((len(columns), len(columns)), np.nan)
    if stats:
        means, ranges = np.array([stats[name] for name in columns]).T
        ranges[ranges == 0] = np.nan

        def compute_gram_matrix(batch: Batch) -> np.ndarray:
            centred = (batch["vector"] - means) / ranges
            return centred.T @ centred

        gram = sum_batches(vectors, compute_gram_matrix).reshape(matrix.shape)
        matrix = np.clip(
            gram / np.sqrt(np.outer(gram.diagonal(), gram.diagonal())), -1, 1
        )
        matrix[np.abs(matrix) < 1e-9] = 0
    rows = [
        (
            columns[a],
            columns[b],
            None if np.isnan(matrix[a, b]) else float(matrix[a, b]),
        )
        for a, b in combinations(range(len(columns)), 2)
    ]
    schema = "column_a string, column_b string, correlation double"
    return df.sparkSession.createDataFrame(rows, schema)
