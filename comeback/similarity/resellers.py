"""Item overlap through *resellers* (customers with very large baskets), without pair explosion.

A search takes the items that may still have a match through resellers, and a predicate that prunes
block pairs that cannot contain one. For each remaining block pair, shared-reseller counts are
computed as a matrix product, and only the selected item pairs are emitted as rows.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comeback.functions.aggregates import to_aliased_columns
from comeback.operators.joins import lookup_join
from comeback.operators.ranking import with_row_number
from comeback.sources.scratch import materialize

RESELLER_ITEM_THRESHOLD = 192
SEARCH_BLOCK_SIZE = 2048
_RESELLERS_PER_MATMUL = 256

PairSelector = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def mark_resellers(
    purchases: DataFrame, item_threshold: int
) -> tuple[DataFrame, DataFrame]:
    """Return purchases with a ``resold`` flag, and per-item ``buyers`` and ``resellers`` counts.

    The lookup table holds only the few resellers, which avoids shuffling the purchases. They are
    rescanned on every use, so ``purchases`` should ideally be a materialized table.
    """
    large_baskets = (
        purchases.groupBy("customer_id").count().filter(f"count > {item_threshold}")
    )
    resellers = materialize(large_baskets.selectExpr("customer_id", "true AS resold"))
    flagged = lookup_join(purchases, resellers, "customer_id").fillna(False, ["resold"])
    aggregations = {"buyers": "count(*)", "resellers": "count_if(resold)"}
    return flagged, materialize(
        flagged.groupBy("goods_id").agg(*to_aliased_columns(aggregations))
    )


def search_blocks(
    resold: DataFrame,
    query_items: DataFrame,
    candidates: DataFrame,
    block_filter: str,
    selector: PairSelector,
) -> DataFrame:
    """Return selected (query ``item_a``, candidate ``item_b``) pairs with shared-reseller counts.

    Both sides have a ``goods_id``, a ``value`` and a sort ``key`` used to split them into blocks.
    Two blocks are compared if they share a reseller and satisfy ``block_filter``, a SQL predicate
    on the query block's ``lowest`` key and the candidate block's ``highest`` key. ``selector`` takes
    the shared-reseller count matrix, the query values as a column vector and the candidate values
    as a row vector in ascending id order, and returns a boolean mask.
    """

    def build_blocks(
        items: DataFrame, side: str, agg_func: str, bound_column: str
    ) -> DataFrame:
        item_blocks = with_row_number(items, ["key", "goods_id"], "place").selectExpr(
            "goods_id",
            "double(value) AS value",
            "key",
            f"place DIV {SEARCH_BLOCK_SIZE} AS block",
        )
        item_blocks = item_blocks.selectExpr(
            "*", f"{agg_func}(key) OVER (PARTITION BY block) AS {bound_column}"
        )
        return (
            lookup_join(resold, item_blocks, "goods_id", "inner")
            .groupBy("customer_id", F.col("block").alias(f"block_{side}"), bound_column)
            .agg(F.collect_list(F.struct("goods_id", "value")).alias(f"items_{side}"))
        )

    def process_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _select_pairs(batches, selector)

    query_blocks = build_blocks(query_items, "a", "min", "lowest")
    candidate_blocks = build_blocks(candidates, "b", "max", "highest")
    block_pairs = lookup_join(
        query_blocks, candidate_blocks, "customer_id", "inner"
    ).filter(block_filter)
    tiles = block_pairs.drop("lowest", "highest").groupBy("block_a", "block_b")
    return tiles.applyInArrow(
        process_tile, "item_a bigint, item_b bigint, shared_buyers bigint"
    )


class _Block:
    """The items on one side of a tile, assigned matrix indices as they are encountered."""

    def __init__(self) -> None:
        self.slots: dict[int, int] = {}
        self.values = np.zeros(SEARCH_BLOCK_SIZE)

    def incidence(self, baskets: pa.ListArray) -> np.ndarray:
        """Index any new items and return the binary basket-by-item incidence matrix."""
        ids, values = (field.to_numpy() for field in baskets.flatten().flatten())
        unique_ids, inverse = np.unique(ids, return_inverse=True)
        slots = np.array(
            [self.slots.setdefault(i, len(self.slots)) for i in unique_ids.tolist()]
        )
        self.values[slots[inverse]] = values
        matrix = np.zeros((len(baskets), len(self.slots)), np.float32)
        matrix[
            np.arange(len(baskets)).repeat(baskets.value_lengths()), slots[inverse]
        ] = 1
        return matrix


def _select_pairs(
    batches: Iterator[pa.RecordBatch], selector: PairSelector
) -> Iterator[pa.RecordBatch]:
    query_block, candidate_block = _Block(), _Block()
    shared_counts = np.zeros((SEARCH_BLOCK_SIZE, SEARCH_BLOCK_SIZE))
    for batch in batches:
        for start in range(0, len(batch), _RESELLERS_PER_MATMUL):
            chunk = batch.slice(start, _RESELLERS_PER_MATMUL)
            product = query_block.incidence(
                chunk["items_a"]
            ).T @ candidate_block.incidence(chunk["items_b"])
            shared_counts[: product.shape[0], : product.shape[1]] += product
    ids_a, ids_b = (
        np.array(list(block.slots), np.int64)
        for block in (query_block, candidate_block)
    )
    id_order = np.argsort(ids_b)
    for rows in np.array_split(np.arange(len(ids_a)), len(ids_a) // 128 + 1):
        counts = shared_counts[rows].take(id_order, axis=1)
        a, b = np.nonzero(
            selector(
                counts, query_block.values[rows, None], candidate_block.values[id_order]
            )
        )
        columns = ids_a[rows[a]], ids_b[id_order[b]], counts[a, b].astype(np.int64)
        yield pa.record_batch(list(columns), ["item_a", "item_b", "shared_buyers"])
