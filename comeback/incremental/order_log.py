"""A versioned order log that supports corrections and late-arriving lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comeback.cleaning.lines import replace_nan_with_null
from comeback.schema import LINE_CHANGE, ORDER_LINE, require_columns
from comeback.sources.versioned import VersionedTable

_CHANGE_ORDER = "struct(changed_at, change_id)"
# Aggregate that selects a line's latest change record, breaking ties by the highest change id.
LATEST_CHANGE = f"max_by(struct({', '.join(LINE_CHANGE)}), {_CHANGE_ORDER})"


class OrderLog:
    """Raw order lines, each with the ``change_id`` and ``changed_at`` of its last change, if any.

    Each batch writes only the changed lines, as one atomic version. A stored line is overwritten
    only by a newer change, so batches can be replayed, split or applied out of order. Changes
    without a line id cannot be applied and are quarantined in ``set_aside``.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.lines = VersionedTable(spark, f"{root}/lines", ["order_detail_id"])
        self.set_aside = VersionedTable(spark, f"{root}/set_aside", ["change_id"])

    def create(self, raw_lines: DataFrame) -> None:
        """Write the initial version of the log if it does not already exist."""
        lines = replace_nan_with_null(
            require_columns(raw_lines, ORDER_LINE)
        ).selectExpr(
            "*",
            "CAST(NULL AS BIGINT) AS change_id",
            "CAST(NULL AS TIMESTAMP_NTZ) AS changed_at",
        )
        self.lines.write(lines, 0)

    def apply(self, changes: DataFrame) -> None:
        """Upsert each line's latest change, if newer, replacing all stored rows with its id."""
        changes = replace_nan_with_null(require_columns(changes, LINE_CHANGE))
        null_key_changes = changes.filter("order_detail_id IS NULL").distinct()
        self.set_aside.write(null_key_changes, self.set_aside.next_version())

        existing_lines = self.lines.read_matching(changes.select("order_detail_id"))
        applied_changes = existing_lines.filter("change_id IS NOT NULL")
        upserts = (
            changes.filter("order_detail_id IS NOT NULL")
            .groupBy("order_detail_id")
            .agg(F.expr(f"{LATEST_CHANGE} AS winner"))
            .select("winner.*")
            .join(
                applied_changes.selectExpr(
                    "order_detail_id", f"{_CHANGE_ORDER} AS applied"
                ),
                "order_detail_id",
                "left",
            )
            .filter(f"applied IS NULL OR {_CHANGE_ORDER} > applied")
        )
        self.lines.write(upserts.drop("applied"), self.lines.next_version())

    def moved_rows(
        self, from_version: int, to_version: int
    ) -> tuple[DataFrame, DataFrame]:
        """Return the new and old rows of all lines that changed between two versions."""
        new_rows = self.lines.written_between(from_version, to_version)
        return new_rows, self.lines.read_matching(
            new_rows.select("order_detail_id"), from_version
        )
