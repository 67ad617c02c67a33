"""Streaming jobs that incrementally update order line tables."""

from pyspark.sql import DataFrame, SparkSession

from comeback.cleaning.lines import clean_lines, replace_nan_with_null
from comeback.functions.aggregates import to_aliased_columns
from comeback.incremental.order_log import LATEST_CHANGE
from comeback.sources.scratch import materialize
from comeback.streaming.job import StatefulJob, StreamJob


class CleanedLines(StreamJob):
    """Maintain the cleaned order log, reprocessing an order whenever it receives a new line.

    Cleaning needs the raw values of all lines in an order, regardless of when they arrived. They are
    stored in a separate table because one very large order would overflow per-order state.
    """

    def __init__(self, spark: SparkSession, state_dir: str) -> None:
        super().__init__(spark, state_dir)
        self.raw = self._table("raw_lines", bucket_by="order_id")
        self.cleaned = self._table("cleaned_lines", "order_id")

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.raw.write(batch, batch_id)
        lines = self.raw.written_between(batch_id - 1, batch_id)
        if batch_id:
            stored_lines = self.raw.read_matching(
                lines.select("order_id"), batch_id - 1
            )
            lines = materialize(lines.unionByName(stored_lines))
        self.cleaned.write(clean_lines(lines), batch_id)

    def result(self) -> DataFrame:
        return self.cleaned.read()


class LatestLineVersions(StatefulJob):
    """Track each changed line's latest version and its number of distinct changes (``versions``).

    Changes without a line id are quarantined in ``set_aside``.
    """

    def __init__(self, spark: SparkSession, state_dir: str) -> None:
        super().__init__(spark, state_dir)
        self.latest = self._table("latest_versions", "order_detail_id")
        self.set_aside = self._table("set_aside")

    def updates(self, stream: DataFrame) -> DataFrame:
        # A change without a line id forms its own group, so it is emitted once.
        group_keys = {
            "line": "order_detail_id",
            "orphan": "IF(order_detail_id IS NULL, change_id, NULL)",
        }
        return (
            replace_nan_with_null(stream)
            .dropDuplicates(["change_id"])
            .groupBy(*to_aliased_columns(group_keys))
            .agg(*to_aliased_columns({"winner": LATEST_CHANGE, "versions": "count(*)"}))
            .select("winner.*", "versions")
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.latest.write(batch.filter("order_detail_id IS NOT NULL"), batch_id)
        self.set_aside.write(
            batch.filter("order_detail_id IS NULL").drop("versions"), batch_id
        )

    def result(self) -> DataFrame:
        return self.latest.read()
