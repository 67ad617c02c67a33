"""Bloom filters that exclude non-matching rows from a join's shuffle."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comeback.operators.joins import lookup_join

# Skip the Bloom filter below this many keys, since Spark auto-broadcasts small tables.
MIN_KEYS = 2_000
_KEYS_PER_WORD = 8
_MAX_WORDS = 2**21


def _place(key: str, words: int) -> tuple[Column, Column]:
    """Return a key's word index and three-bit mask. The hash is independent of integer width."""
    hash_expr = f"xxhash64(string(`{key}`))"
    mask_expr = " | ".join(
        f"shiftleft(1L, int(shiftright({hash_expr}, {n}) & 63))" for n in (0, 6, 12)
    )
    return F.expr(f"int(pmod(shiftright({hash_expr}, 18), {words}))"), F.expr(mask_expr)


def bloom_might_contain(keys_df: DataFrame, key: str, count: int) -> Column:
    """Build a Bloom filter predicate for ``key`` in ``keys_df``, sized for about ``count`` keys.

    The filter is capped at 16 MB. Exceeding its capacity only raises the false positive rate.
    """
    if count < MIN_KEYS:
        return F.lit(True)
    bitset = np.zeros(min(count // _KEYS_PER_WORD + 1, _MAX_WORDS), np.int64)
    word_index, mask = _place(key, len(bitset))
    word_masks = (
        keys_df.groupBy(word_index.alias("word"))
        .agg(F.bit_or(mask).alias("bits"))
        .toArrow()
    )
    bitset[word_masks["word"].to_numpy()] = word_masks["bits"].to_numpy()
    # Use a scalar subquery, since a literal would be printed in full in every query plan string.
    table = pa.table({"words": pa.ListArray.from_arrays([0, len(bitset)], bitset)})
    return (
        F.get(
            keys_df.sparkSession.createDataFrame(table).scalar(), word_index
        ).bitwiseAND(mask)
        == mask
    )


def sparse_lookup_join(
    facts: DataFrame, dimension: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Run a left :func:`lookup_join` against a materialized dimension that few fact rows match.

    Rows rejected by the Bloom filter bypass the shuffle.
    """
    num_keys = dimension.count()
    if num_keys < MIN_KEYS:
        return lookup_join(facts, dimension, join_keys)
    might_match = bloom_might_contain(dimension, join_keys[0], num_keys)
    joined = lookup_join(facts.filter(might_match), dimension, join_keys)
    return joined.unionByName(facts.filter(~might_match), allowMissingColumns=True)
