"""Compute any subset of features with one aggregation per grain."""

import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame

from comeback.functions.aggregates import to_aliased_columns
from comeback.operators.frequencies import value_counts
from comeback.operators.gathering import per_key


@dataclass(frozen=True)
class Grain:
    """Features that aggregate the same rows: the order lines, or a roll-up of them.

    ``features`` maps names to SQL aggregates. Catalyst prunes any roll-up measures that the
    selected features do not reference.
    """

    features: Mapping[str, str]
    roll_up: Callable[[DataFrame], DataFrame] | None = None

    def aggregate(
        self, history: DataFrame, key: str, aggs: Mapping[str, str]
    ) -> DataFrame:
        df = self.roll_up(history) if self.roll_up else history
        return df.groupBy(key).agg(*to_aliased_columns(aggs))


@dataclass(frozen=True)
class ValueCountGrain:
    """Features that aggregate value counts. Only the columns they reference are counted."""

    features: Mapping[str, str]

    def aggregate(
        self, history: DataFrame, key: str, aggs: Mapping[str, str]
    ) -> DataFrame:
        tokens = set(re.findall(r"\w+", " ".join(aggs.values())))
        columns = [column for column in history.columns if column in tokens]
        return (
            value_counts(history, key, columns)
            .groupBy(key)
            .agg(*to_aliased_columns(aggs))
        )


def compute_features(
    history: DataFrame,
    key: str,
    grains: Sequence[Grain | ValueCountGrain],
    names: Sequence[str],
    small_groups: bool = False,
) -> DataFrame:
    """Compute the named features, one row per key, skipping unused grains.

    Every grain ends by grouping on the key, so joining the results needs no extra shuffle.
    With ``small_groups``, value counts far outnumber input lines, so the lines are shuffled instead.
    """
    unknown = set(names).difference(*(grain.features for grain in grains))
    if unknown:
        raise ValueError(f"no such features by {key}: {', '.join(sorted(unknown))}")
    required_grains = [
        (grain, aggs)
        for grain in grains
        if (
            aggs := {
                name: grain.features[name] for name in names if name in grain.features
            }
        )
    ]

    def aggregate_and_join(lines: DataFrame) -> DataFrame:
        grain_dfs = [
            grain.aggregate(lines, key, aggs) for grain, aggs in required_grains
        ]
        return reduce(lambda left, right: left.join(right, key), grain_dfs).selectExpr(
            key, *names
        )

    if small_groups and any(
        isinstance(grain, ValueCountGrain) for grain, _ in required_grains
    ):
        return per_key(history, key, aggregate_and_join)
    return aggregate_and_join(history)
