"""Joins between a large, skewed fact table and a dimension table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_join(
    facts: DataFrame, dimension: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``facts`` to ``dimension`` so that Spark can split a hot key across tasks.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from a
    shuffle and nothing downstream relies on the join's partitioning. A plain equi-join to an
    aggregate fails the first condition, and a plain join followed by a group-by on the key fails
    the second. Either way, one task processes the entire hot key. A null-safe join is partitioned
    on derived expressions that no adjacent operator shares, so both conditions always hold.

    Spark still auto-broadcasts small dimensions. Null join keys match each other; filter them out
    of the dimension if they should not match.
    """
    key_aliases = {
        key: f"_matched_{key}" for key in ([on] if isinstance(on, str) else on)
    }
    condition = " AND ".join(
        f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items()
    )
    joined = facts.join(
        dimension.withColumnsRenamed(key_aliases), F.expr(condition), how
    )
    return joined.drop(*key_aliases.values())


def semi_join(facts: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of ``facts`` that match a row of ``keys_df`` on all of its columns."""
    return lookup_join(facts, keys_df.distinct(), keys_df.columns, "left_semi")
