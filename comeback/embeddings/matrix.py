"""Sparse customer-by-item matrix, partitioned for iterative algorithms.

Customers are hash-partitioned into shards of bounded size. In each pass, a shard receives one
vector per item it contains, computes the customer-side values locally, and returns one vector per
item, which Spark sums. No per-customer state is kept between passes and no item-by-item matrix is
materialized, so a pass is linear in the number of purchases.
"""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comeback.embeddings.shards import (
    PART_SCHEMA,
    SHARD_ITEM_SCHEMA,
    Shard,
    compute_shard_item_stats,
    pack_part,
)
from comeback.embeddings.vectors import Batch, map_batches, to_matrix, to_table
from comeback.features.purchases import filter_item_lines
from comeback.functions.aggregates import to_aliased_columns
from comeback.operators.gathering import count_with_hot_keys
from comeback.operators.joins import lookup_join
from comeback.similarity.pairs import with_basket_size
from comeback.sources.scratch import cached, materialize

_MIN_SHARD_PURCHASES = 25_000
_MIN_FILE_BYTES = 8 * 2**20
_TASKS_PER_WRITER = 8
_SUMS_PER_AGGREGATE = 64
_MAX_RETURNED_ROWS = 10_000
_MAX_SUM_BYTES = 8 * 2**20


@dataclass(frozen=True)
class LayoutConfig:
    """Size limits that control how the matrix is sharded.

    Customers with more than ``basket_items`` items are hot keys, processed with joins instead of in
    a shard. Item vectors are broadcast if they all fit in ``broadcast_bytes``, and shuffled to
    their shards otherwise. The threshold is low because every pass of every concurrent fit builds
    its broadcast on one machine, using several times that much memory. A matrix product is split
    into multiple passes if one shard's vectors would exceed ``shard_bytes``.

    A task processes ``shard_purchases`` purchases at a time and holds up to ``shards_per_task``
    times as many. Every shard receives and returns the vectors of all its items, so the layout uses
    the fewest shards for which ``pass_width`` values per item in a shard fit in ``shard_bytes``.
    Idle cores get one extra task for every ``purchases_per_vector * item_count`` purchases.
    """

    shard_purchases: int = 250_000
    shards_per_task: int = 32
    basket_items: int = 25_000
    broadcast_bytes: int = 2**18
    shard_bytes: int = 128 * 2**20
    purchases_per_vector: int = 0
    pass_width: int = 48


DEFAULT_LAYOUT = LayoutConfig()
# A pass does little work per purchase, so extra tasks would mostly add vector transfer overhead.
FIT_LAYOUT = LayoutConfig(purchases_per_vector=24)
# Matrix product columns are independent, so large catalogues use narrower passes, not more shards.
PRODUCT_LAYOUT = LayoutConfig(purchases_per_vector=24, pass_width=6)


def sum_vectors(df: DataFrame, key: str, width: int) -> DataFrame:
    """Sum the ``vector`` column element-wise for each key. Wide vectors are summed in chunks."""
    chunk_width = min(width, _SUMS_PER_AGGREGATE)
    sum_expr = F.expr(
        f"array({', '.join(f'sum(get(vector, {i}))' for i in range(chunk_width))}) AS vector"
    )
    if width == chunk_width:
        return df.groupBy(key).agg(sum_expr)
    chunks_expr = f"transform(sequence(1, {width}, {chunk_width}), first -> slice(vector, first, {chunk_width}))"
    concat_expr = f"slice(flatten(sort_array(collect_list(struct(piece, vector))).vector), 1, {width})"
    return (
        df.selectExpr(key, f"posexplode({chunks_expr}) AS (piece, vector)")
        .groupBy(key, "piece")
        .agg(sum_expr)
        .groupBy(key)
        .agg(F.expr(f"{concat_expr} AS vector"))
    )


def _vector_schema(packed: bool) -> str:
    return f"goods_id bigint, vector {'binary' if packed else 'array<double>'}"


def _is_packed(vectors: DataFrame) -> bool:
    return ("vector", "binary") in vectors.dtypes


def _slice_vectors(vectors: DataFrame, offset: int, width: int) -> DataFrame:
    if _is_packed(vectors):
        return vectors.withColumn(
            "vector", F.substring("vector", 8 * offset + 1, 8 * width)
        )
    return vectors.withColumn("vector", F.slice("vector", offset + 1, width))


def _concat_vectors(left: DataFrame, right: DataFrame) -> DataFrame:
    joined = left.join(
        right.withColumnRenamed("vector", "rest").hint("merge"), "goods_id"
    )
    return joined.selectExpr("goods_id", "concat(vector, rest) AS vector")


def _cooccurrence_product(shard: Shard) -> np.ndarray:
    product = np.zeros_like(shard.vectors)
    for part in shard.parts():
        basket_sums = np.empty((len(part.customer_ids), product.shape[1]))
        for customers, _, item_vectors in part.baskets(shard.vectors):
            np.einsum("civ->cv", item_vectors, out=basket_sums[customers])
        part.add_to_items(product, basket_sums, np.ones(len(part.counts)))
    return product


@dataclass(frozen=True)
class PurchaseMatrix:
    """Sharded purchase matrix for one order history. Create it with :func:`open_purchase_matrix`.

    ``items`` holds each item's number of ``buyers`` and its ``reach``, the sum of its row in the
    co-occurrence matrix. ``parts`` holds each shard's packed ``purchases``, which are not shuffled
    between passes, and ``shards`` maps each shard to the items whose vectors it needs. ``dealt``
    holds the purchases of hot-key customers that are too large for a shard, or is None if there are
    none. ``shard_items`` is the estimated number of items per shard, and ``route_count`` is the
    estimated total number of shard-item pairs.
    """

    items: DataFrame
    item_count: int
    customer_count: int
    parts: DataFrame
    shards: DataFrame
    shard_items: int
    route_count: int
    tasks: int
    dealt: DataFrame | None
    layout: LayoutConfig

    @property
    def widest_pass(self) -> int:
        """Maximum vector width that a single pass can process."""
        return max(self.layout.shard_bytes // (8 * max(self.shard_items, 1)), 1)

    def store(self, df: DataFrame, width: int) -> DataFrame:
        """Materialize the result of a pass, which holds about ``width`` doubles per item.

        The number of output partitions scales with the table size and the number of upstream tasks.
        """
        partitions_by_size = self.item_count * width * 8 // _MIN_FILE_BYTES + 1
        return materialize(
            df.coalesce(max(partitions_by_size, ceil(self.tasks / _TASKS_PER_WRITER)))
        )

    def map_shards(
        self,
        vectors: DataFrame,
        width: int,
        func: Callable[[Shard], Batch],
        schema: str,
    ) -> DataFrame:
        """Send each shard its item vectors, apply ``func`` to it, and combine the results."""

        def process_shard(parts: pa.Table, items: pa.Table) -> pa.Table:
            result = to_table(func(Shard(parts, items)), schema)
            return pa.Table.from_batches(
                result.to_batches(_MAX_RETURNED_ROWS), result.schema
            )

        can_broadcast = self.item_count * width * 8 <= self.layout.broadcast_bytes
        vectors = vectors.select("goods_id", "vector").hint(
            "broadcast" if can_broadcast else "merge"
        )
        shard_vectors = lookup_join(self.shards, vectors, "goods_id", "inner")
        vectors_by_shard = shard_vectors.repartitionById(self.tasks, "shard").groupBy(
            "shard"
        )
        return (
            self.parts.groupBy("shard")
            .cogroup(vectors_by_shard)
            .applyInArrow(process_shard, schema)
        )

    def sum_over_shards(
        self, vectors: DataFrame, width: int, func: Callable[[Shard], np.ndarray]
    ) -> DataFrame:
        """Apply ``func`` to each shard and sum the resulting vectors by item."""
        return self._added(
            self._shard_sums(vectors, width, func), width, _is_packed(vectors)
        )

    def _shard_sums(
        self, vectors: DataFrame, width: int, func: Callable[[Shard], np.ndarray]
    ) -> DataFrame:
        def compute_partial_sums(shard: Shard) -> Batch:
            return {"goods_id": shard.goods_ids, "vector": func(shard)}

        return self.map_shards(
            vectors, width, compute_partial_sums, _vector_schema(packed=True)
        )

    def _added(self, partial_sums: DataFrame, width: int, packed: bool) -> DataFrame:
        """Merge each item's packed partial sums, one per shard, in item groups of bounded size."""
        schema = _vector_schema(packed)

        def sum_by_item(table: pa.Table) -> pa.Table:
            goods_ids, item_indices = np.unique(
                table["goods_id"].to_numpy(), return_inverse=True
            )
            flat_indices = np.add.outer(item_indices * width, np.arange(width))
            sums = np.bincount(
                flat_indices.ravel(),
                to_matrix(table["vector"].combine_chunks()).ravel(),
            )
            return to_table(
                {"goods_id": goods_ids, "vector": sums.reshape(-1, width)}, schema
            )

        group_count = self.route_count * width * 8 // _MAX_SUM_BYTES + 1
        grouped = partial_sums.withColumn(
            "item_group", F.pmod(F.xxhash64("goods_id"), group_count)
        )
        return grouped.groupBy("item_group").applyInArrow(sum_by_item, schema)

    def times_cooccurrence(self, vectors: DataFrame, width: int) -> DataFrame:
        """Compute the exact product of the item co-occurrence matrix and the item vectors.

        Item vectors are summed per basket, then basket sums are summed per item. Baskets too large
        for a shard go through the same two steps using joins. The output is packed if the input is.
        """
        if width > self.widest_pass:
            materialized = self.store(vectors, width)
            chunk_width = ceil(width / ceil(width / self.widest_pass))
            chunks = [
                (offset, min(chunk_width, width - offset))
                for offset in range(0, width, chunk_width)
            ]
            return reduce(
                _concat_vectors,
                (
                    self.times_cooccurrence(_slice_vectors(materialized, offset, n), n)
                    for offset, n in chunks
                ),
            )
        partial_sums = self._shard_sums(vectors, width, _cooccurrence_product)
        packed = _is_packed(vectors)
        if self.dealt is not None:
            if packed:
                unpacked_schema = _vector_schema(packed=False)
                vectors = map_batches(
                    vectors.select("goods_id", "vector"), dict, unpacked_schema
                )
            basket_sums = sum_vectors(self.dealt_with(vectors), "customer_id", width)
            contributions = lookup_join(self.dealt, basket_sums, "customer_id").select(
                "goods_id", "vector"
            )
            item_sums = sum_vectors(contributions, "goods_id", width)
            partial_sums = partial_sums.union(
                map_batches(item_sums, dict, _vector_schema(packed=True))
            )
        return self._added(partial_sums, width, packed)

    def dealt_with(self, vectors: DataFrame) -> DataFrame:
        """Join each item's ``vector`` onto the purchases of hot-key customers (``dealt``)."""
        return lookup_join(
            self.dealt, vectors.select("goods_id", "vector").hint("merge"), "goods_id"
        )


def _compute_shard_sizes(
    buyer_histogram: Mapping[int, int], cores: int, layout: LayoutConfig
) -> tuple[int, int, int]:
    """Return the task count, shard count and expected number of items per shard.

    ``buyer_histogram`` maps a buyer count to the number of items with that many buyers.
    """
    purchase_count = sum(buyers * items for buyers, items in buyer_histogram.items())

    def estimate_shard_items(shard_count: int) -> int:
        return ceil(
            sum(
                n * (1 - (1 - 1 / shard_count) ** buyers)
                for buyers, n in buyer_histogram.items()
            )
        )

    purchases_per_task = max(
        _MIN_SHARD_PURCHASES, estimate_shard_items(1) * layout.purchases_per_vector
    )
    shard_count = task_count = max(
        min(cores, purchase_count // purchases_per_task + 1),
        ceil(purchase_count / layout.shard_purchases / layout.shards_per_task),
    )
    max_shard_items = layout.shard_bytes // (8 * layout.pass_width)
    while (
        estimate_shard_items(shard_count) > max_shard_items
        and shard_count * layout.shard_purchases <= purchase_count
    ):
        shard_count += task_count
    return (
        max(task_count, min(cores, shard_count)),
        shard_count,
        estimate_shard_items(shard_count),
    )


@contextmanager
def open_purchase_matrix(
    edges: DataFrame, layout: LayoutConfig = DEFAULT_LAYOUT
) -> Iterator[PurchaseMatrix]:
    """Shard a history's purchase edges and cache them on the executors until the context exits."""
    term_counts = filter_item_lines(edges).selectExpr(
        "goods_id", "customer_id", "dates AS term_count"
    )
    purchases = materialize(term_counts)
    purchase_count, hot_customer_ids = count_with_hot_keys(
        purchases, "customer_id", layout.basket_items
    )
    is_hot_key = F.col("customer_id").isin(hot_customer_ids)
    hot_key_purchases = (
        materialize(purchases.filter(is_hot_key)) if hot_customer_ids else None
    )

    # Safe to collect: counts that sum to n have fewer than sqrt(2n) + 1 distinct values.
    buyer_counts = purchases.groupBy("goods_id").agg(F.count("*").alias("buyers"))
    buyer_histogram = dict(buyer_counts.groupBy("buyers").count().collect())
    cores = edges.sparkSession.sparkContext.defaultParallelism
    task_count, shard_count, shard_items = _compute_shard_sizes(
        buyer_histogram, cores, layout
    )
    part_count = shard_count * (
        purchase_count // (shard_count * layout.shard_purchases) + 1
    )
    parts = (
        purchases.filter(~is_hot_key)
        .selectExpr("*", f"int(pmod(xxhash64(customer_id), {part_count})) AS part")
        .selectExpr("*", f"part % {shard_count} AS shard")
        .groupBy("part", "shard")
        .applyInArrow(pack_part, PART_SCHEMA)
        .repartitionById(task_count, "shard")
        .sortWithinPartitions("shard")
        .withColumnRenamed("packed", "purchases")
    )
    with cached(parts):
        shard_item_stats = materialize(
            parts.groupBy("shard").applyInArrow(
                compute_shard_item_stats, SHARD_ITEM_SCHEMA
            )
        )
        partial_stats = shard_item_stats.drop("shard")
        if hot_key_purchases is not None:
            stat_exprs = "1L", "double(basket_size)", "1 / basket_size"
            partial_stats = partial_stats.union(
                with_basket_size(hot_key_purchases).selectExpr("goods_id", *stat_exprs)
            )
        sum_exprs = {
            name: f"sum({name})" for name in ("buyers", "reach", "customer_share")
        }
        items = materialize(
            partial_stats.groupBy("goods_id").agg(*to_aliased_columns(sum_exprs))
        )
        yield PurchaseMatrix(
            items=items,
            item_count=sum(buyer_histogram.values()),
            customer_count=round(
                items.selectExpr("nvl(sum(customer_share), 0)").first()[0]
            ),
            parts=parts,
            shards=shard_item_stats.select("shard", "goods_id"),
            shard_items=shard_items,
            route_count=shard_count * shard_items,
            tasks=task_count,
            dealt=hot_key_purchases,
            layout=layout,
        )
