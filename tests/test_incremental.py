"""Tests that incremental jobs match a full rebuild regardless of how their input is delivered."""

from datetime import date

import pytest

from comeback.cleaning.inputs import load_scoring_history
from comeback.cleaning.snapshots import filter_before_cutoff, label_window
from comeback.features.purchases import get_distinct_purchases
from comeback.incremental import duckdb_sql
from comeback.incremental.cooccurrence import CooccurrenceStore
from comeback.incremental.features import CustomerFeatureStore
from comeback.incremental.order_log import OrderLog
from comeback.schema import LINE_CHANGE
from comeback.settings import CUTOFFS
from comeback.sources.tables import read_order_lines, read_table
from tests.compare import (
    assert_matches_sql,
    assert_same_table,
    track_bucket_reads,
    rows_of,
)
from tests.shops import make_dataframe, make_purchase


def test_merge_handles_split_out_of_order_and_duplicate_batches(
    spark, odd_shop, tmp_path
):
    changes = read_table(spark, odd_shop, "order_line_changes")
    log = OrderLog(spark, str(tmp_path))
    log.create(read_order_lines(spark, odd_shop))
    for batch_filter in (
        "day(changed_at) = 2",
        "change_id % 2 = 0",
        "change_id % 2 = 1",
        "true",
    ):
        log.apply(changes.filter(batch_filter))
    assert_matches_sql(
        log.lines.read().drop("changed_at"), odd_shop, duckdb_sql.MERGED_ORDER_LINES
    )
    assert log.lines.written_between(3, 4).isEmpty()
    null_key_changes = (
        changes.filter("order_detail_id IS NULL").select("change_id").distinct()
    )
    assert_same_table(log.set_aside.read().select("change_id"), null_key_changes)


def test_applying_changes_requires_existing_order_log(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        OrderLog(spark, str(tmp_path)).apply(make_dataframe(spark, [], LINE_CHANGE))


def test_refresh_rewrites_affected_customers_only(spark, tmp_path):
    def make_line(line_id, customer_id, order_id, **change_fields):
        values = {
            "order_detail_id": line_id,
            "order_id": order_id,
            "order_amount": 12.0,
        }
        return make_purchase(customer_id, 1, **values, **change_fields)

    log = OrderLog(spark, f"{tmp_path}/log")
    store = CustomerFeatureStore(spark, f"{tmp_path}/features", ["monthly_price_mean"])
    log.create(
        make_dataframe(
            spark,
            [
                make_line(1, 10, 1),
                make_line(2, 20, 1),
                make_line(3, 30, 2),
                make_line(4, 40, 3),
            ],
        )
    )
    store.refresh(log)
    # Reassign customer 10's only line twice, ending with a new customer on customer 30's order.
    for change_id, (customer_id, order_id) in enumerate([(60, 3), (50, 2)]):
        change = make_line(
            1, customer_id, order_id, change_id=change_id, changed_at="2014-02-01"
        )
        log.apply(make_dataframe(spark, [change], LINE_CHANGE))
    store.refresh(log)
    store.refresh(log)

    assert dict(rows_of(store.table.read(0))) == {10: 6, 20: 6, 30: 12, 40: 12}
    assert dict(rows_of(store.table.read())) == {20: 12, 30: 6, 40: 12, 50: 6}
    assert set(dict(rows_of(store.table.written_between(0, 2)))) == {20, 30, 50}
    assert store.table.version() == 2


def test_single_update_reads_one_bucket_per_table(spark, tmp_path):
    def make_line(line_id, item_id, **change_fields):
        return make_purchase(
            line_id, item_id, order_id=line_id, order_detail_id=line_id, **change_fields
        )

    log = OrderLog(spark, f"{tmp_path}/log")
    store = CustomerFeatureStore(spark, f"{tmp_path}/features", ["freq_goods"])
    log.create(make_dataframe(spark, [make_line(line_id, 1) for line_id in range(60)]))
    store.refresh(log)
    with track_bucket_reads() as bucket_reads:
        log.apply(
            make_dataframe(
                spark,
                [make_line(7, 2, change_id=1, changed_at="2014-02-01")],
                LINE_CHANGE,
            )
        )
        store.refresh(log)
    assert [len(buckets) for buckets in bucket_reads.values()] == [1, 1, 1]
    assert rows_of(store.table.written_between(0, 1)) == [(7, 2)]


def test_cooccurrence_recovers_from_partial_write_and_is_idempotent(
    spark, odd_shop, tmp_path
):
    history = load_scoring_history(spark, odd_shop)
    initial_df = filter_before_cutoff(history, CUTOFFS.train)
    incremental_df = label_window(history, CUTOFFS.train)
    store = CooccurrenceStore(spark, str(tmp_path))
    store.add(initial_df)
    # Simulate a run that wrote its purchases but failed before writing the counts.
    partial_purchases = get_distinct_purchases(
        filter_before_cutoff(incremental_df, date(2013, 10, 1))
    )
    store.purchases.write(partial_purchases.subtract(store.purchases.read()), 1)
    store.add(incremental_df)
    store.add(incremental_df)
    assert_matches_sql(
        store.growth_since(0), odd_shop, duckdb_sql.ADVANCED_COOCCURRENCE
    )
    assert store.counts.written_between(2, 3).isEmpty()
