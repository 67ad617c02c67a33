"""Tests that join pre-filters drop non-matching rows before the shuffle without changing results."""

import pytest

from comeback.cleaning.duckdb_sql import CLEAN_ORDER_LINES
from comeback.incremental.duckdb_sql import REFRESHED_CUSTOMER_FEATURES
from comeback.incremental.features import CustomerFeatureStore
from comeback.incremental.queries import refresh_customer_features
from comeback.operators import sieves
from tests.compare import assert_matches_sql


def test_refresh_stores_only_required_values(spark, odd_shop, tmp_path, monkeypatch):
    monkeypatch.setattr(sieves, "MIN_KEYS", 1)
    refreshed_df = refresh_customer_features(spark, odd_shop, str(tmp_path))
    assert_matches_sql(refreshed_df, odd_shop, REFRESHED_CUSTOMER_FEATURES)
    histories = CustomerFeatureStore(spark, f"{tmp_path}/customer_features").histories
    for table in (histories.raw, histories.cleaned):
        assert (
            table.read(0)
            .dropna("all", subset=["customer_city", "goods_price"])
            .isEmpty()
        )
