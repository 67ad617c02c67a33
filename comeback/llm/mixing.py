"""Resample a corpus to target source weights by matching each source's word budget exactly.

Each source is repeated for as many full epochs as its target allows. Filling the remaining budget
is a subset-sum problem on its document length histogram, whose solution gives the number of extra
documents to sample at each length. A seeded hash selects them. Only narrow rows are shuffled, and a
source of T words has fewer than ``sqrt(2 T) + 1`` distinct lengths, so the problem stays small even
for the largest source.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comeback.llm.rows import pack_rows, materialize_for_join, sanitize_text
from comeback.operators.joins import lookup_join
from comeback.operators.ranking import with_row_number, with_group_row_number
from comeback.sources.scratch import materialize

MAX_SOURCES = 1_000_000
_MAX_KNAPSACK_TABLE_SIZE = 1 << 22
_HISTOGRAM_KEYS = ["source", "size"]

Source = str | None


@dataclass(frozen=True)
class MixtureConfig:
    """Settings for a mixture of ``share`` times the corpus word count.

    No document appears more than ``max_epochs`` times. ``weights`` is either a mapping from source
    to weight, with unlisted sources excluded, or a sequence cycled over the sources in code-point
    order with the null source last.
    """

    weights: Mapping[Source, float] | Sequence[float] = (5, 2, 1)
    share: float = 1.5
    max_epochs: int = 2
    seed: int = 0

    def targets(self, sizes: Mapping[Source, int]) -> dict[Source, Fraction]:
        """Return each source's target word count, redistributing any shortfall by weight."""
        if isinstance(self.weights, Mapping):
            weights = {
                source: Fraction(self.weights.get(source, 0)) for source in sizes
            }
        else:
            sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
            weights = dict(zip(sorted_sources, cycle(map(Fraction, self.weights))))
        budget = Fraction(self.share) * sum(sizes.values())
        remaining_weight = sum(weights.values())
        targets = dict.fromkeys(sizes, Fraction(0))
        for source in sorted(
            filter(weights.get, sizes), key=lambda s: sizes[s] / weights[s]
        ):
            weighted_share = budget * weights[source] / remaining_weight
            targets[source] = min(
                weighted_share, Fraction(self.max_epochs * sizes[source])
            )
            budget = budget - targets[source]
            remaining_weight = remaining_weight - weights[source]
        return targets


def plan_mixture(docs: DataFrame, config: MixtureConfig = MixtureConfig()) -> DataFrame:
    """Compute how many ``copies`` of each row (``doc_id``, ``source``, ``text``) to include.

    Also returns the document's ``size`` in words (split on ASCII whitespace), its ``source_size``
    and ``target``, and ``taken``, the word count across its copies. The sum of ``taken`` per source
    never exceeds the rounded target, and equals it when :func:`allocate_budget` finds an exact fit.

    Null is treated as a regular source. Null and empty texts have size 0 and are included only in
    full epochs. Texts are never truncated. Duplicate rows and IDs count as separate documents, with
    ties broken to meet the quota exactly. Empty input returns no rows. Other columns are ignored.
    The result is independent of row order and partitioning.
    """
    doc_sizes = materialize(docs.select("doc_id", *_sampling_columns(config)))
    return _with_copy_counts(
        doc_sizes, _compute_sampling_cutoffs(doc_sizes, config)
    ).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def mix_documents(
    docs: DataFrame, config: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """Repeat each row of ``docs`` by its :func:`plan_mixture` copy count, keeping all columns."""
    cutoffs = _compute_sampling_cutoffs(
        materialize(docs.select(*_sampling_columns(config))), config
    )
    planned = _with_copy_counts(pack_rows(docs, *_sampling_columns(config)), cutoffs)
    return planned.selectExpr("row", "explode(array_repeat(0, copies))").select("row.*")


def allocate_budget(
    lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int
) -> np.ndarray:
    """Return how many documents of each length, up to ``counts``, to sample to fill ``budget``.

    ``lengths`` must be positive and ascending. Most of the budget is allocated in proportion to the
    counts, which preserves the length distribution, and a reserve is filled by
    :func:`bounded_knapsack`. The reserve grows until the fit is exact. If no exact fit is found,
    the result is optimal for budgets up to four million words; for larger budgets, the shortfall is
    smaller than any unselected document.
    """
    rng = np.random.default_rng(seed)
    budget -= budget % math.gcd(*lengths.tolist())
    reserve = 2 * int(lengths[-1])
    order = rng.permutation(len(lengths))
    offset = rng.random()
    while True:
        # Systematic rounding over ascending lengths is off by less than the longest document.
        fraction = max(budget - reserve, 0) / int(lengths @ counts)
        quotas = np.diff(
            np.floor(np.cumsum(counts) * fraction + offset), prepend=0
        ).astype(np.int64)
        remaining = budget - int(lengths @ quotas)
        quotas[order] += bounded_knapsack(
            lengths[order], (counts - quotas)[order], remaining
        )
        if lengths @ quotas == budget or reserve >= min(
            budget, _MAX_KNAPSACK_TABLE_SIZE
        ):
            return quotas
        reserve *= 4


def bounded_knapsack(
    lengths: np.ndarray, counts: np.ndarray, budget: int
) -> np.ndarray:
    """Return the quantity of each length, up to its count, maximizing the sum within ``budget``.

    Reachable sums are stored in an integer bitset. Each count is split into groups of 1, 2, 4, ...
    documents (binary splitting), and each sum keeps a backpointer to the group that first reached it.
    """
    reachable, budget_mask = 1, (2 << budget) - 1
    backpointers = np.zeros((budget + 1, 2), np.int32)
    remaining = np.minimum(counts, budget // lengths)
    group_size = 1
    while remaining.any() and not reachable >> budget:
        for index in np.flatnonzero(remaining):
            quantity = min(group_size, int(remaining[index]))
            remaining[index] -= quantity
            new_sums = (
                reachable << quantity * int(lengths[index]) & budget_mask & ~reachable
            )
            bits = np.frombuffer(
                new_sums.to_bytes((new_sums.bit_length() + 7) // 8, "little"), np.uint8
            )
            backpointers[np.flatnonzero(np.unpackbits(bits, bitorder="little"))] = (
                index,
                quantity,
            )
            reachable |= new_sums
            if reachable >> budget:
                break
        group_size *= 2
    selected_counts = np.zeros(len(lengths), np.int64)
    total = reachable.bit_length() - 1
    while total:
        index, quantity = backpointers[total]
        selected_counts[index] += quantity
        total -= int(quantity * lengths[index])
    return selected_counts


def _sampling_columns(config: MixtureConfig) -> list[Column]:
    word_count = F.regexp_count(sanitize_text(), F.lit(r"[^\x20\x09-\x0D]+"))
    sampling_hash = F.xxhash64(F.lit(config.seed), "doc_id", "source", "text")
    return [
        F.col("source"),
        word_count.cast("long").alias("size"),
        sampling_hash.alias("draw"),
    ]


def _compute_source_budgets(histogram: DataFrame, config: MixtureConfig) -> DataFrame:
    """Return each source's size, target, full epochs (``passes``) and remainder (``spare``)."""
    totals = histogram.groupBy("source").agg(F.expr("sum(size * count)"))
    sizes = dict(totals.take(MAX_SOURCES + 1))
    if len(sizes) > MAX_SOURCES:
        raise ValueError(
            f"more than {MAX_SOURCES} sources; group them before weighting them"
        )
    rows = [
        (
            source,
            sizes[source],
            float(target),
            *divmod(round(target), max(sizes[source], 1)),
        )
        for source, target in config.targets(sizes).items()
    ]
    schema = "source string, source_size long, target double, passes int, spare long"
    return histogram.sparkSession.createDataFrame(rows, schema)


def _compute_sampling_cutoffs(doc_sizes: DataFrame, config: MixtureConfig) -> DataFrame:
    """Compute the highest sampling hash (``draw``) that gets an extra copy, per source and size.

    If duplicate rows tie at the ``cutoff`` and exceed the quota, ``tied_quota`` is the number of
    them to select.
    """
    seed = config.seed

    def add_quotas(source_histogram: pa.Table) -> pa.Table:
        source_histogram = source_histogram.sort_by("size")
        lengths = source_histogram["size"].to_numpy()
        counts = source_histogram["count"].to_numpy()
        quotas = np.zeros(len(lengths), np.int64)
        non_empty = lengths > 0
        if budget := source_histogram["spare"][0].as_py():
            quotas[non_empty] = allocate_budget(
                lengths[non_empty], counts[non_empty], budget, seed
            )
        return source_histogram.append_column("quota", pa.array(quotas))

    histogram = doc_sizes.groupBy(*_HISTOGRAM_KEYS).count()
    with_budgets = lookup_join(
        histogram, _compute_source_budgets(histogram, config), "source", "inner"
    )
    schema = ", ".join(
        f"{name} {dtype}" for name, dtype in [*with_budgets.dtypes, ("quota", "long")]
    )
    quotas = materialize(
        with_budgets.groupBy("source").applyInArrow(add_quotas, schema)
    )

    ranked = with_row_number(
        doc_sizes.select(
            *_HISTOGRAM_KEYS, "draw", F.spark_partition_id().alias("salt")
        ),
        [*_HISTOGRAM_KEYS, "draw", "salt"],
        "place",
    )
    tie_ranges = ranked.groupBy(*_HISTOGRAM_KEYS, "draw").agg(
        F.min("place").alias("first"), F.max("place").alias("last")
    )
    group_starts = ranked.groupBy(*_HISTOGRAM_KEYS).agg(F.min("place").alias("start"))
    quota_ranges = lookup_join(
        quotas.filter("quota > 0"), group_starts, _HISTOGRAM_KEYS, "inner"
    )
    cutoff_rows = ranked.join(
        quota_ranges.selectExpr("start + quota - 1 AS place"), "place"
    )
    cutoffs = lookup_join(
        tie_ranges, cutoff_rows, [*_HISTOGRAM_KEYS, "draw"], "inner"
    ).selectExpr(
        *_HISTOGRAM_KEYS,
        "draw AS cutoff",
        "IF(place < last, place - first + 1, NULL) AS tied_quota",
    )
    return materialize_for_join(
        lookup_join(quotas.drop("count", "spare", "quota"), cutoffs, _HISTOGRAM_KEYS)
    )


def _with_copy_counts(docs: DataFrame, cutoffs: DataFrame) -> DataFrame:
    with_cutoffs = lookup_join(docs, cutoffs, _HISTOGRAM_KEYS, "inner")
    needs_tiebreak = F.expr("draw <=> cutoff AND tied_quota IS NOT NULL")
    copies = F.expr("passes + IF(draw <= cutoff, 1, 0)")
    untied = with_cutoffs.filter(~needs_tiebreak).withColumn("copies", copies)
    if cutoffs.filter("tied_quota IS NOT NULL").isEmpty():
        return untied
    tied = with_group_row_number(
        with_cutoffs.filter(needs_tiebreak), "draw", [], "place"
    )
    tied = tied.withColumn("copies", F.expr("passes + IF(place < tied_quota, 1, 0)"))
    return untied.union(tied.select(*untied.columns))
