"""Tests for feature values against a hand-computed example, and for feature encoding."""

from datetime import date

import numpy as np
import pytest

from comeback.cleaning.lines import clean_lines
from comeback.cleaning.snapshots import filter_before_cutoff
from comeback.features import names, queries
from comeback.features.customers import build_customer_features, collect_gender_codes
from comeback.features.items import build_item_features
from comeback.features.labels import label_customers
from comeback.settings import CUTOFFS, FeatureOptions
from tests.compare import rows_of
from tests.shops import make_dataframe, make_purchase

# One tuple per order line: (order ID, customer ID, item ID, payment time, city).
EXAMPLE = [
    (1, 10, 100, "2013-01-05 09:00:00", "A"),
    (1, 10, 200, "2013-01-05 09:00:00", "A"),
    (2, 10, 100, "2013-01-20 09:00:00", "B"),
    (3, 10, 100, "2013-03-01 09:00:00", None),
    (4, 20, 100, "2013-02-10 09:00:00", None),
    (4, 20, 100, "2013-02-10 09:00:00", None),
    (5, 30, 300, "2013-07-03 23:59:59", "Z"),
    (5, 30, 200, "2013-07-03 23:59:59", "Z"),
    (6, 10, 300, "2013-07-04 00:00:00", "C"),
    (7, 40, 100, "2013-09-01 09:00:00", "A"),
    (8, 20, 100, "2014-01-02 09:00:00", "A"),
]


@pytest.fixture
def lines(spark):
    rows = [
        make_purchase(
            customer_id,
            item_id,
            paid_at,
            order_id=order_id,
            order_detail_id=line_id,
            customer_city=city,
        )
        for line_id, (order_id, customer_id, item_id, paid_at, city) in enumerate(
            EXAMPLE
        )
    ]
    return clean_lines(make_dataframe(spark, rows))


def assert_columns(df, expected):
    actual = df.orderBy(df.columns[0]).toArrow().to_pydict()
    assert {name: actual[name] for name in expected} == {
        name: pytest.approx(values) for name, values in expected.items()
    }


def test_customer_features_match_expected_values(lines):
    expected = {
        "count": [4, 2, 2],
        "father_order_count": [3, 1, 1],
        "customer_city": ["B", None, "Z"],
        "user_order_day": [3, 1, 1],
        "user_order_perday": [1.33, 2, 2],
        "order_pay_dayofyear_gap": [56, 1, 1],
        "order_pay_date_last": [306, 325, 182],
        "freq_goods": [100, 100, 200],
        "monthly_count_median": [2, 2, 2],
        "monthly_count_std": [2**0.5, 0, 0],
        "monthly_goods_std": [0.5**0.5, None, None],
        "goods_status_1": [None, None, None],
    }
    assert_columns(
        build_customer_features(
            filter_before_cutoff(lines, CUTOFFS.train), [*expected]
        ),
        expected,
    )


def test_item_features_match_expected_values(lines):
    expected = {
        "goods_customer": [2, 2, 1],
        "goods_day": [4, 2, 1],
        "goods_count": [5, 2, 1],
        "goods_order_rebuy_day": [1, 1, 0],
        "goods_rebuy_usercount": [1, None, None],
        "goods_rebuy_usercount_ratio": [0.5, None, None],
        "goods_rebuyUser_daycount": [2, 0, 0],
        "goods_rebuyUser_daycount_ratio": [0.5, 0, 0],
    }
    assert_columns(
        build_item_features(filter_before_cutoff(lines, CUTOFFS.train), [*expected]),
        expected,
    )


@pytest.mark.parametrize(
    ("days", "labels"), [(None, [1, 1, 0]), (182, [1, 0, 0]), (183, [1, 1, 0])]
)
def test_labels_match_expected_values(lines, days, labels):
    assert_columns(label_customers(lines, CUTOFFS.train, days), {"label": labels})


def test_recency_anchor_and_gender_codes_are_configurable(spark):
    rows = [
        make_purchase(1, 5, "2013-07-01", customer_gender=-1),
        make_purchase(2, 5, "2012-12-30"),
    ]
    history = clean_lines(make_dataframe(spark, rows))
    options = FeatureOptions(date(2013, 7, 3), collect_gender_codes(history))
    features = build_customer_features(history, options=options)
    indicator_columns = [name for name in features.columns if name.startswith("gender")]
    assert indicator_columns == ["gender_minus_1", "gender_0"]
    selected_df = features.select(
        "customer_id", "order_pay_date_last", *indicator_columns
    )
    assert sorted(rows_of(selected_df)) == [(1, 3, 1, 0), (2, -180, 0, 1)]


def test_unknown_feature_raises_value_error(lines):
    with pytest.raises(ValueError, match="goods_day"):
        build_customer_features(lines, ["count", "goods_day"])


def test_cutoff_rerun_overwrites_only_its_training_set(spark, odd_shop, tmp_path):
    queries.rolling_cutoff_training_sets(spark, odd_shop, str(tmp_path))
    original_files = set(tmp_path.glob("*/part-*"))
    queries.rolling_cutoff_training_sets(
        spark, odd_shop, str(tmp_path), [date(2013, 5, 4)]
    )
    overwritten_tables = {
        file.parent.name for file in original_files if not file.exists()
    }
    assert overwritten_tables == {"training_set_2013-05-04.parquet"}
