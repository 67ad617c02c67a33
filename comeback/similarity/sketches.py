"""Approximate per-item buyer statistics from mergeable sketches of bounded size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comeback.features.purchases import filter_item_lines, build_purchase_edges
from comeback.functions.aggregates import to_aliased_columns
from comeback.similarity.exact import requested_pairs
from comeback.similarity.pairs import with_item_columns

# 2**14 registers: at most 16 KB per sketch and a standard error of 0.8%.
HLL_BITS = 14
# 2**13 hashes: at most 64 KB per sketch, exact below that many buyers and 1.1% error above.
THETA_BITS = 13
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
REQUESTS_PER_SALT = 256


def monthly_buyer_estimates(history: DataFrame) -> DataFrame:
    """Estimate distinct ``buyers`` and cumulative ``buyers_to_date`` per item and calendar month.

    Order lines are aggregated into one HLL sketch per item and month. The cumulative count is a
    union of those sketches, over a window that holds one row per month.
    """
    cumulative_sketch = (
        "hll_union_agg(sketch) OVER (PARTITION BY goods_id ORDER BY month_start)"
    )
    return (
        filter_item_lines(history)
        .groupBy("goods_id", F.trunc("order_pay_date", "month").alias("month_start"))
        .agg(F.hll_sketch_agg("customer_id", HLL_BITS).alias("sketch"))
        .selectExpr(
            "goods_id",
            "month_start",
            "hll_sketch_estimate(sketch) AS buyers",
            f"hll_sketch_estimate({cumulative_sketch}) AS buyers_to_date",
        )
    )


def buyer_sketches(history: DataFrame, bits: int = THETA_BITS) -> DataFrame:
    """Build a theta ``sketch`` of each item's buyers, which supports set intersection."""
    sketch = F.theta_sketch_agg("customer_id", bits).alias("sketch")
    return filter_item_lines(history).groupBy("goods_id").agg(sketch)


def _with_sketches(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """Add ``sketch_a`` and ``sketch_b``, salting the join keys of frequently requested items.

    Request rows are small but expensive to process. Spark measures skew in bytes, so it would leave
    a hot key in one task. Instead, each sketch is replicated in proportion to its request count and
    the requests are hashed across the replicas.
    """
    salt_counts = (
        pairs.selectExpr("explode(array(item_a, item_b)) AS goods_id")
        .groupBy("goods_id")
        .agg(F.expr(f"ceil(count(*) / {REQUESTS_PER_SALT}) AS copies"))
    )
    salted_sketches = sketches.join(salt_counts, "goods_id").selectExpr(
        "goods_id", "explode(sequence(0, copies - 1)) AS copy", "sketch"
    )
    salted_pairs = with_item_columns(pairs, salt_counts).selectExpr(
        "*",
        *(
            f"pmod(xxhash64(item_a, item_b), copies_{side}) AS copy_{side}"
            for side in "ab"
        ),
    )
    num_partitions = int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    for side in "ab":
        join_keys = [f"item_{side}", f"copy_{side}"]
        side_sketches = salted_sketches.toDF(*join_keys, f"sketch_{side}")
        salted_pairs = salted_pairs.repartition(num_partitions, *join_keys).join(
            side_sketches.hint("merge"), join_keys, "left"
        )
    return salted_pairs


def estimate_overlap(requests: DataFrame, sketches: DataFrame) -> DataFrame:
    """Estimate ``shared_buyers`` and ``combined_buyers`` for requested pairs from sketches alone."""
    sketch_exprs = {
        "buyers_a": "sketch_a",
        "buyers_b": "sketch_b",
        "common": "theta_intersection(sketch_a, sketch_b)",
    }
    estimates = (
        f"nvl(theta_sketch_estimate({expr}), 0) AS {name}"
        for name, expr in sketch_exprs.items()
    )
    shared_buyers_expr = "least(common, buyers_a, buyers_b)"
    return (
        _with_sketches(requested_pairs(requests), sketches)
        .selectExpr("item_a", "item_b", *estimates)
        .selectExpr(
            "item_a",
            "item_b",
            f"{shared_buyers_expr} AS shared_buyers",
            f"buyers_a + buyers_b - {shared_buyers_expr} AS combined_buyers",
        )
    )


def loyalty_quantiles(
    history: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of ``lines`` and ``days`` per buyer, one row per item and ``percent``."""
    fractions = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    quantiles = {
        measure: f"percentile_approx({measure}, array({fractions}), {QUANTILE_ACCURACY})"
        for measure in ("lines", "days")
    }
    return (
        build_purchase_edges(filter_item_lines(history))
        .groupBy("goods_id")
        .agg(
            *to_aliased_columns(
                {"percent": f"array({', '.join(map(str, percentiles))})", **quantiles}
            )
        )
        .selectExpr("goods_id", "inline(arrays_zip(percent, lines, days))")
    )
