"""Running aggregates per customer and per item. Each micro-batch writes only the affected keys.

Distinct counts are exact. Jobs that use Spark's state store deduplicate each key combination with
``dropDuplicates`` and count the remaining rows. Jobs that would need several state entries per
line keep their history in tables instead, which each micro-batch reads in bulk.
Both approaches spread a skewed customer or item key across all partitions.
"""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from comeback.cleaning.lines import preprocess_lines
from comeback.features.customers import FAVOURITE_ITEM_AGGS
from comeback.features.grains import Grain, ValueCountGrain, compute_features
from comeback.features.purchases import filter_item_lines
from comeback.functions.aggregates import latest_non_empty, to_aliased_columns
from comeback.functions.calendar import (
    count_distinct_bits,
    month_day_masks,
    paid_before,
    paid_from,
)
from comeback.settings import CUTOFFS
from comeback.sources.scratch import materialize
from comeback.streaming.job import StatefulJob, StreamJob


def _dated_lines(stream: DataFrame) -> DataFrame:
    return preprocess_lines(stream).filter("order_pay_time IS NOT NULL")


def _union_by_name(*dfs: DataFrame) -> DataFrame:
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


class RepurchaseLabels(StatefulJob):
    """Track each customer's last purchase before the cutoff and first repurchase on or after it."""

    def __init__(
        self, spark: SparkSession, state_dir: str, cutoff: date = CUTOFFS.train
    ) -> None:
        super().__init__(spark, state_dir)
        self.cutoff = cutoff
        self.labels = self._table("labels", "customer_id")

    def updates(self, stream: DataFrame) -> DataFrame:
        time_aggs = {
            "last_before": f"max(IF({paid_before(self.cutoff)}, order_pay_time, NULL))",
            "first_return": f"min(IF({paid_from(self.cutoff)}, order_pay_time, NULL))",
        }
        return (
            _dated_lines(stream)
            .groupBy("customer_id")
            .agg(*to_aliased_columns(time_aggs))
            .filter("last_before IS NOT NULL")
            .selectExpr("*", "int(first_return IS NOT NULL) AS label")
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.labels.write(batch, batch_id)

    def result(self) -> DataFrame:
        return self.labels.read()


class ItemMonthCounts(StatefulJob):
    """Count order lines and distinct buyers per item and calendar month, ignoring the year."""

    def __init__(self, spark: SparkSession, state_dir: str) -> None:
        super().__init__(spark, state_dir)
        self.months = self._table("item_months", "goods_id", "month")

    def updates(self, stream: DataFrame) -> DataFrame:
        lines = filter_item_lines(_dated_lines(stream))
        events = _union_by_name(
            lines.select("goods_id", "month", "order_detail_id"),
            lines.select("goods_id", "month", "customer_id").dropDuplicates(),
        )
        count_aggs = {"lines": "count(order_detail_id)", "buyers": "count(customer_id)"}
        return events.groupBy("goods_id", "month").agg(*to_aliased_columns(count_aggs))

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.months.write(batch, batch_id)

    def result(self) -> DataFrame:
        return self.months.read()


class ItemRepeatBuyers(StreamJob):
    """Count each item's buyers, repeat buyers (who bought on multiple days) and repeat days.

    ``days`` stores the purchase days of each customer-item pair as bitmasks. Each micro-batch
    compares the affected pairs with their stored days and adds the deltas to the item's counts.
    """

    def __init__(self, spark: SparkSession, state_dir: str) -> None:
        super().__init__(spark, state_dir)
        self.days = self._table("days", bucket_by="customer_id")
        self.items = self._table("items", "goods_id")

    def store(self, batch: DataFrame, batch_id: int) -> None:
        pair_keys = ["customer_id", "goods_id"]
        masks = {
            f"mask{n}": mask for n, mask in enumerate(month_day_masks("order_pay_date"))
        }
        purchases = filter_item_lines(_dated_lines(batch)).select(
            *pair_keys, *to_aliased_columns(masks | {"new": "true"})
        )
        if batch_id:
            stored_days = self.days.read_matching(
                purchases.select(pair_keys), batch_id - 1, exact=False
            )
            purchases = _union_by_name(purchases, stored_days)
        mask_aggs = {name: f"bit_or({name})" for name in masks}
        day_count_aggs = {
            "days": count_distinct_bits(masks),
            "known_days": count_distinct_bits(f"IF(new, 0L, {name})" for name in masks),
        }
        pairs = purchases.groupBy(pair_keys).agg(
            *to_aliased_columns(day_count_aggs | mask_aggs)
        )
        changed_pairs = materialize(pairs.filter("days > known_days"))
        self.days.write(changed_pairs.select(*pair_keys, *masks), batch_id)

        delta_aggs = {
            "buyers": "count_if(known_days = 0)",
            "repeat_buyers": "count_if(known_days <= 1 AND days > 1)",
            "repeat_days": "sum(days - greatest(known_days, 1))",
        }
        counts = materialize(
            changed_pairs.groupBy("goods_id").agg(*to_aliased_columns(delta_aggs))
        )
        if batch_id:
            stored_counts = self.items.read_matching(
                counts.select("goods_id"), batch_id - 1
            )
            sum_aggs = {name: f"sum({name})" for name in delta_aggs}
            counts = (
                _union_by_name(counts, stored_counts)
                .groupBy("goods_id")
                .agg(*to_aliased_columns(sum_aggs))
            )
        ratio_expr = "repeat_buyers / buyers AS repeat_buyer_ratio"
        self.items.write(counts.selectExpr("*", ratio_expr), batch_id)

    def result(self) -> DataFrame:
        return self.items.read()


class CustomerActivity(StreamJob):
    """Track each customer's line, day and order counts, last purchase, favourite item and last city.

    The few required input columns are stored in ``lines``, bucketed by customer. Each micro-batch
    recomputes the aggregates of the affected customers.
    """

    def __init__(self, spark: SparkSession, state_dir: str) -> None:
        super().__init__(spark, state_dir)
        self.lines = self._table("lines", bucket_by="customer_id")
        self.customers = self._table("customers", "customer_id")

    def store(self, batch: DataFrame, batch_id: int) -> None:
        id_columns = "customer_id", "order_id", "order_detail_id", "goods_id"
        new_lines = _dated_lines(batch).select(
            *id_columns, "order_pay_time", "customer_city"
        )
        self.lines.write(new_lines, batch_id)
        lines = self.lines.written_between(batch_id - 1, batch_id).selectExpr(
            "*", "true AS new"
        )
        if batch_id:
            stored_lines = self.lines.read_matching(
                lines.select("customer_id"), batch_id - 1, exact=False
            )
            lines = _union_by_name(lines, stored_lines)
        total_aggs = {"count": "count(*)", "touched": "bool_or(new)"}
        distinct_aggs = {
            "user_order_day": "count(paid_on)",
            "father_order_count": "count(order_id)",
        }
        latest_aggs = {
            "last_paid": "max(order_pay_time)",
            "customer_city": latest_non_empty("customer_city"),
        }
        grains = Grain(total_aggs | latest_aggs), ValueCountGrain(
            FAVOURITE_ITEM_AGGS | distinct_aggs
        )
        feature_names = [name for grain in grains for name in grain.features]
        dated_lines = lines.selectExpr("*", "date(order_pay_time) AS paid_on")
        features = compute_features(
            dated_lines, "customer_id", grains, feature_names, small_groups=True
        )
        self.customers.write(features.filter("touched").drop("touched"), batch_id)

    def result(self) -> DataFrame:
        return self.customers.read().select(
            "customer_id",
            "count",
            "user_order_day",
            "father_order_count",
            "last_paid",
            "freq_goods",
            "customer_city",
        )
