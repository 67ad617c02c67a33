"""Tests for amount repair and snapshots against hand-computed examples."""

from datetime import date, datetime

import pytest

from comeback.cleaning import queries
from comeback.cleaning.lines import clean_lines, clean_lines_subset
from comeback.schema import SchemaError
from comeback.settings import Cutoffs
from comeback.sources.tables import read_order_lines
from tests.compare import assert_same_table, rows_of
from tests.shops import (
    NAN,
    make_dataframe,
    make_order_line,
    make_purchase,
    write_tables,
)

# Each case: order amount, order payment, then per-line (amount, payment) before and after repair.
ORDER_CASES = {
    "even split": (100.0, 90.0, [(None, None)] * 3, [(33.33, 30.0)] * 3),
    "sibling overwritten": (
        100.0,
        80.0,
        [(NAN, None), (60.0, 48.0)],
        [(100.0, 80.0)] * 2,
    ),
    "zero payments": (50.0, 40.0, [(20.0, 0.0), (30.0, 0.0)], [(25.0, 20.0)] * 2),
    "free order": (10.0, 0.0, [(10.0, 0.0)], [(10.0, 0.0)]),
    "no order amount": (None, 30.0, [(None, None)], [(None, None)]),
    "no order payment": (20.0, None, [(15.0, 0.0)], [(20.0, None)]),
    "half a cent": (10.01, 2.01, [(None, None)] * 2, [(5.01, 1.01)] * 2),
    "refund": (-10.01, -5.35, [(None, None)] * 2, [(-5.01, -2.68)] * 2),
    "no trigger": (30.0, 25.0, [(0.0, None)], [(0.0, None)]),
    "token cent": (60.0, 0.01, [*[(None, 1.0)] * 3, (5.0, 1.0)], [(15.0, 0.0)] * 4),
    "beyond any decimal": (
        4e40,
        2e40,
        [(None, None)] * 2,
        [pytest.approx((2e40, 1e40))] * 2,
    ),
}


def test_repaired_amounts_match_expected_values(spark):
    rows = [
        make_order_line(
            customer_id=1,
            customer_city=name,
            order_id=order_id,
            order_detail_id=1,
            order_amount=amount,
            order_total_payment=payment,
            order_detail_amount=line_amount,
            order_detail_payment=line_payment,
        )
        for order_id, (name, (amount, payment, input_lines, _)) in enumerate(
            ORDER_CASES.items()
        )
        for line_amount, line_payment in input_lines
    ]
    repaired = {name: [] for name in ORDER_CASES}
    for row in clean_lines(make_dataframe(spark, rows)).collect():
        repaired[row.customer_city].append(
            (row.order_detail_amount, row.order_detail_payment)
        )
    assert repaired == {name: case[-1] for name, case in ORDER_CASES.items()}


def test_order_total_is_allocated_before_dropping_null_customers(spark):
    rows = [
        make_order_line(order_id=1, order_detail_id=1, order_amount=9.0, customer_id=c)
        for c in (1, None)
    ]
    assert rows_of(
        clean_lines(make_dataframe(spark, rows)).select("order_detail_amount")
    ) == [(4.5,)]


def test_subset_cleaning_matches_full_cleaning(spark, odd_shop):
    order_lines = read_order_lines(spark, odd_shop)
    predicate = "customer_id % 3 = 0"
    assert_same_table(
        clean_lines_subset(order_lines.filter(predicate), order_lines),
        clean_lines(order_lines).filter(predicate),
    )


def test_schema_error_lists_all_invalid_columns(spark):
    raw_df = make_dataframe(spark, []).selectExpr(
        "* EXCEPT (goods_id, order_id)", "'7' AS order_id"
    )
    with pytest.raises(SchemaError, match="order_id is string.*goods_id is missing"):
        clean_lines(raw_df)


def test_cutoffs_must_be_in_order():
    with pytest.raises(ValueError, match="precedes"):
        Cutoffs(train=date(2014, 1, 1), score=date(2013, 1, 1))


def test_rerun_with_different_cutoffs_overwrites_snapshots(spark, tmp_path):
    paid_at = datetime(2013, 3, 1)
    data_dir = write_tables(
        tmp_path, order_lines=[make_purchase(1, 1, paid_at, order_detail_amount=2.5)]
    )
    queries.cut_snapshots(spark, data_dir, f"{tmp_path}/out")
    summary_df = queries.cut_snapshots(
        spark, data_dir, f"{tmp_path}/out", Cutoffs(train=paid_at.date())
    )
    assert sorted(rows_of(summary_df)) == [
        ("label_window", 1, 1, 2.5, paid_at, paid_at),
        ("score_history", 1, 1, 2.5, paid_at, paid_at),
        ("train_history", 0, 0, 0.0, None, None),
    ]
