"""Single-pass modes and distinct counts for multiple columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from comeback.functions.aggregates import to_aliased_columns


def value_counts(
    df: DataFrame,
    key: str,
    columns: Sequence[str],
    count_exprs: Mapping[str, str] | None = None,
) -> DataFrame:
    """Count the occurrences of each value in each column, per key.

    Each output row has one column's value, nulls in the other columns, and ``occurrences`` (or the
    aggregates in ``count_exprs``). After regrouping by key, ``count(column)`` gives the distinct
    count and :func:`most_frequent` gives the mode. Shuffling on key *and* value distributes hot
    keys so that, unlike with Spark's ``mode``, no task holds all of a key's values. Input already
    partitioned by key avoids the shuffle that grouping sets would require.
    """
    exploded = df.selectExpr("*", f"explode(sequence(0, {len(columns) - 1})) AS _place")
    value_exprs = {
        name: f"IF(_place = {i}, `{name}`, NULL)" for i, name in enumerate(columns)
    }
    grouped = exploded.groupBy(key, "_place", *to_aliased_columns(value_exprs))
    return grouped.agg(
        *to_aliased_columns(count_exprs or {"occurrences": "count(*)"})
    ).drop("_place")


def most_frequent(column: str, count_col: str = "occurrences") -> str:
    """Build a SQL aggregate for the non-null mode over value counts; ties use the lowest value."""
    sort_key = f"struct(-{count_col} AS rarity, {column} AS value)"
    return f"min(IF({column} IS NOT NULL AND {count_col} > 0, {sort_key}, NULL)).value"
