"""Tests for splits, metrics and the model on a dataset with a learnable repurchase signal."""

import logging
from datetime import date, datetime

import numpy as np
import pytest
from comeback.features import names
from comeback.features.duckdb_sql import CUSTOMER_FAVOURITE_ITEM, LABELS
from comeback.modelling import queries
from comeback.settings import CUTOFFS
from tests.compare import assert_same_table
from tests.shops import make_repurchase_lines, write_tables


def reference_weighted_logloss(labels, predictions):
    return np.mean(
        -3 * labels * np.log(predictions) - (1 - labels) * np.log(1 - predictions)
    )


def beats_baseline_loss(pdf):
    return reference_weighted_logloss(
        pdf.label, pdf.result
    ) < 0.8 * reference_weighted_logloss(pdf.label, pdf.label.mean())


def make_labeled_customers(spark, count):
    return spark.range(count).selectExpr(
        "id AS customer_id",
        "int(id % 10 < 3) AS label",
        "array(id % 10, sin(id)) AS features",
    )


def test_backtest_learns_without_data_leakage(spark, loyal_shop, tmp_path, caplog):
    with caplog.at_level(logging.INFO, "comeback"):
        backtest_df = queries.backtest_repurchase_model(spark, loyal_shop)
    assert caplog.text.count("weighted log loss") == 2
    pdf = backtest_df.toPandas()
    assert pdf.cutoff.value_counts().to_dict() == {
        date(2013, 7, 4): 600,
        date(2013, 10, 2): 602,
    }
    mean_scores = pdf[pdf.cutoff == date(2013, 10, 2)].groupby("label").result.mean()
    assert mean_scores[1] > mean_scores[0] + 0.2

    dated_lines = [row for row in make_repurchase_lines() if row["order_pay_time"]]
    pre_cutoff_lines = [
        row for row in dated_lines if row["order_pay_time"] < datetime(2013, 7, 4)
    ]
    pre_cutoff_df = queries.backtest_repurchase_model(
        spark, write_tables(tmp_path, order_lines=pre_cutoff_lines[::-1])
    )
    cutoff_filter = f"cutoff = DATE '{CUTOFFS.train}'"
    assert_same_table(
        pre_cutoff_df.where(cutoff_filter).drop("label"),
        backtest_df.where(cutoff_filter).drop("label"),
    )


def compute_auc(labels, predictions):
    positives = labels.sum()
    negatives = (1 - labels).sum()
    return (
        predictions.rank()[labels == 1].sum() / positives - (positives + 1) / 2
    ) / negatives


def test_backtest_meets_min_auc_at_both_cutoffs(spark, data_root):
    pdf = queries.backtest_repurchase_model(spark, str(data_root / "sf0.1")).toPandas()
    assert [
        compute_auc(group.label, group.result) >= 0.58
        for _, group in pdf.groupby("cutoff")
    ] == [True] * 2
