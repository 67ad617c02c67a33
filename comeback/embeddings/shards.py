"""Task-local purchase shards, sorted and packed once so that each pass only does arithmetic.

Customers are ordered by basket size and items by buyer count. The vectors for a run of equal-sized
groups form one dense array, which is kept small enough to fit in the CPU cache.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from comeback.embeddings.vectors import to_matrix

PART_SCHEMA = "shard int, packed array<binary>"
SHARD_ITEM_SCHEMA = (
    "shard int, goods_id bigint, buyers bigint, reach double, customer_share double"
)

_PURCHASES_PER_RUN = 1024
# Dtypes of a packed part's arrays: the item ids, then the ``ShardPart`` fields after ``rows``.
_PART_DTYPES = (np.int64, np.int32, np.int64, np.int32, np.int32, np.int32, np.int32)


def _factorize_by_frequency(
    ids: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return unique ids by ascending frequency, their counts, and each input's index into them."""
    unique_ids, inverse, counts = np.unique(
        ids, return_inverse=True, return_counts=True
    )
    order = np.argsort(counts, kind="stable")
    return unique_ids[order], counts[order], np.argsort(order)[inverse]


def pack_part(key: tuple[pa.Scalar, ...], purchases: pa.Table) -> pa.Table:
    """Pack all purchases for a group of customers into one ``PART_SCHEMA`` row.

    The last element of ``key`` is the shard id.
    """
    goods_ids, buyer_counts, item_idx = _factorize_by_frequency(
        purchases["goods_id"].to_numpy()
    )
    customer_ids, basket_sizes, customer_idx = _factorize_by_frequency(
        purchases["customer_id"].to_numpy()
    )
    order = np.argsort(customer_idx * len(goods_ids) + item_idx)
    item_idx = item_idx[order]
    counts = purchases["term_count"].to_numpy()[order]
    item_order = np.argsort(item_idx, kind="stable")
    arrays = (
        goods_ids,
        buyer_counts,
        customer_ids,
        basket_sizes,
        item_idx,
        counts,
        item_order,
    )
    packed = [
        array.astype(dtype).tobytes()
        for array, dtype in zip(arrays, _PART_DTYPES, strict=True)
    ]
    return pa.table({"shard": pa.repeat(key[-1], 1), "packed": [packed]})


def _unpack_parts(parts: pa.ChunkedArray) -> Iterator[list[np.ndarray]]:
    for part in parts:
        yield [
            np.frombuffer(buffer, dtype)
            for buffer, dtype in zip(part.as_py(), _PART_DTYPES, strict=True)
        ]


def compute_shard_item_stats(key: tuple[pa.Scalar, ...], parts: pa.Table) -> pa.Table:
    """Compute a shard's per-item statistics as ``SHARD_ITEM_SCHEMA`` rows.

    ``buyers`` counts the item's buyers, ``reach`` sums their basket sizes and ``customer_share``
    sums the reciprocals of those sizes.
    """
    part_ids, part_stats = [], []
    for goods_ids, buyer_counts, _, basket_sizes, item_idx, *_ in _unpack_parts(
        parts["purchases"]
    ):
        sizes = np.repeat(basket_sizes, basket_sizes)
        part_ids.append(goods_ids)
        part_stats.append(
            [
                buyer_counts,
                np.bincount(item_idx, sizes),
                np.bincount(item_idx, 1 / sizes),
            ]
        )
    goods_ids, inverse = np.unique(np.concatenate(part_ids), return_inverse=True)
    buyer_counts, reach, share = (
        np.bincount(inverse, stat) for stat in np.hstack(part_stats)
    )
    columns = [
        pa.repeat(key[0], len(goods_ids)),
        goods_ids,
        buyer_counts.astype(np.int64),
        reach,
        share,
    ]
    return pa.table(columns, ["shard", "goods_id", "buyers", "reach", "customer_share"])


def _iter_equal_size_runs(sizes: np.ndarray) -> Iterator[tuple[slice, slice, int]]:
    """Yield (group slice, member slice, group size) for short runs of equal-sized groups."""
    offset = 0
    for first, end in pairwise(
        [0, *(np.flatnonzero(np.diff(sizes)) + 1).tolist(), len(sizes)]
    ):
        size = int(sizes[first])
        step = max(_PURCHASES_PER_RUN // size, 1)
        for start in range(first, end, step):
            num_groups = min(step, end - start)
            yield slice(start, start + num_groups), slice(
                offset, offset + num_groups * size
            ), size
            offset += num_groups * size


@dataclass(frozen=True)
class ShardPart:
    """All purchases for a subset of a shard's customers.

    ``rows`` maps each item to its row in the shard. Purchases are sorted by customer: ``item_of``
    holds their item indices, ``counts`` their term counts and ``by_item`` the permutation that
    sorts them by item.
    """

    rows: np.ndarray
    buyers: np.ndarray
    customer_ids: np.ndarray
    basket_sizes: np.ndarray
    item_of: np.ndarray
    counts: np.ndarray
    by_item: np.ndarray

    def baskets(self, vectors: np.ndarray) -> Iterator[tuple[slice, slice, np.ndarray]]:
        """Yield each run's customer slice, purchase slice and ``vectors`` by customer and item."""
        rows = self.rows[self.item_of]
        for customer_slice, purchase_slice, size in _iter_equal_size_runs(
            self.basket_sizes
        ):
            yield customer_slice, purchase_slice, vectors.take(
                rows[purchase_slice].reshape(-1, size), axis=0
            )

    def add_to_items(
        self, sums: np.ndarray, customer_vectors: np.ndarray, weights: np.ndarray
    ) -> None:
        """Add each item's buyer vectors, weighted per purchase, to its row of ``sums`` in place."""
        customer_idx = np.repeat(np.arange(len(self.customer_ids)), self.basket_sizes)[
            self.by_item
        ]
        weights = weights[self.by_item]
        for item_slice, purchase_slice, size in _iter_equal_size_runs(self.buyers):
            buyer_vectors = customer_vectors.take(
                customer_idx[purchase_slice].reshape(-1, size), axis=0
            )
            run_weights = weights[purchase_slice].reshape(-1, size)
            sums[self.rows[item_slice]] += np.einsum(
                "icv,ic->iv", buyer_vectors, run_weights
            )


class Shard:
    """A shard loaded in a task. The rows of ``vectors`` align with the ascending ``goods_ids``."""

    def __init__(self, parts: pa.Table, items: pa.Table) -> None:
        self._parts = parts["purchases"]
        self.goods_ids = np.sort(items["goods_id"].to_numpy())
        batches = items.to_batches()
        self.vectors = np.empty((len(items), to_matrix(batches[0]["vector"]).shape[1]))
        for batch in batches:
            rows = self.goods_ids.searchsorted(batch["goods_id"].to_numpy())
            self.vectors[rows] = to_matrix(batch["vector"])

    def parts(self) -> Iterator[ShardPart]:
        """Yield the shard's parts, unpacking one at a time."""
        for goods_ids, *arrays in _unpack_parts(self._parts):
            yield ShardPart(self.goods_ids.searchsorted(goods_ids), *arrays)
