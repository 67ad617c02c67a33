"""Item co-occurrence counts, updated incrementally from new purchases."""

from pyspark.sql import DataFrame, SparkSession

from comeback.features.purchases import get_distinct_purchases
from comeback.similarity.pairs import (
    incremental_pair_counts,
    with_reversed_pairs,
    pair_counts,
)
from comeback.sources.scratch import materialize, scratch_scope
from comeback.sources.versioned import VersionedTable

_PAIR_KEYS = ["item_a", "item_b"]


class CooccurrenceStore:
    """Store of all ingested purchases and ``shared_buyers`` for each pair ``item_a <= item_b``.

    Counts use the version number of the purchases they cover. If a run is interrupted between the
    two table writes, the next run brings the counts up to date.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.purchases = VersionedTable(
            spark, f"{root}/purchases", bucket_by="customer_id"
        )
        self.counts = VersionedTable(spark, f"{root}/pair_counts", _PAIR_KEYS)

    def add(self, lines: DataFrame) -> None:
        """Ingest preprocessed lines and update the counts, ignoring purchases already stored."""
        incoming = get_distinct_purchases(lines)
        version = self.purchases.next_version()
        if version:
            incoming = incoming.join(
                self.purchases.read_matching(incoming), incoming.columns, "left_anti"
            )
        self.purchases.write(incoming, version)

        counts_version = self.counts.version()
        if counts_version is None:
            self.counts.write(pair_counts(self.purchases.read()), version)
            return
        pending = self.purchases.written_between(counts_version, version)
        processed = self.purchases.read_matching(
            pending.select("customer_id"), counts_version
        )
        with scratch_scope(lines.sparkSession):
            deltas = materialize(incremental_pair_counts(processed, pending))
            existing_counts = self.counts.read_matching(deltas.select(_PAIR_KEYS))
            totals = (
                deltas.unionByName(existing_counts)
                .groupBy(_PAIR_KEYS)
                .sum("shared_buyers")
            )
            self.counts.write(totals.toDF(*deltas.columns), version)

    def growth_since(self, version: int) -> DataFrame:
        """Return current ``shared_buyers`` and ``shared_before`` at a version, per ordered pair."""
        before = self.counts.read(version).withColumnRenamed(
            "shared_buyers", "shared_before"
        )
        joined = (
            self.counts.read()
            .join(before, _PAIR_KEYS, "left")
            .fillna(0, ["shared_before"])
        )
        return with_reversed_pairs(
            joined.select(*_PAIR_KEYS, "shared_before", "shared_buyers")
        )
