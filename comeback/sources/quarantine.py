"""A typed order-line table with a quarantine table for replaying rejected records."""

from pyspark.sql import Column, DataFrame, SparkSession

from comeback.functions.csv_fields import TIME_FORMAT
from comeback.schema import ORDER_LINE
from comeback.sources.exports import archive_records, parse_records
from comeback.sources.scratch import materialize, scratch_scope
from comeback.sources.versioned import VersionedTable

# The line number comes first so that a very large file is distributed across all buckets.
_RECORD_KEY = ["line_no", "file_id"]
_REJECTION_COLUMNS = ["reason", "bad_column"]


class ExportStore:
    """Stores each archived record in ``lines`` or ``quarantine``, keyed by line number and file.

    Quarantined records keep their raw text and header layout, so a replay does not need the archive.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.lines = VersionedTable(spark, f"{root}/order_lines", _RECORD_KEY)
        self.quarantine = VersionedTable(spark, f"{root}/quarantine", _RECORD_KEY)

    def load(self, archive: DataFrame, time_format: str = TIME_FORMAT) -> None:
        """Write the initial version of both tables, unless it already exists."""
        self._sort_out(archive_records(archive), time_format, version=0)

    def replay(self, file_filter: Column | str, time_format: str) -> None:
        """Reparse the quarantined records matching ``file_filter`` using ``time_format``.

        Records that now parse move to the typed table; the rest get an updated rejection reason.
        Repeating a replay or restarting an interrupted one does not create duplicates.
        """
        records = (
            self.quarantine.read()
            .filter(file_filter)
            .select(*_RECORD_KEY, "line_text", "layout.*")
        )
        self._sort_out(records, time_format, self.lines.next_version())

    def recovery_report(self) -> DataFrame:
        """Return initially rejected records with a ``recovered`` flag and their values or reason."""
        return (
            self.quarantine.read(0)
            .select(_RECORD_KEY)
            .join(
                self.lines.written_between(0, self.lines.version()), _RECORD_KEY, "left"
            )
            .join(
                self.quarantine.read().select(*_RECORD_KEY, *_REJECTION_COLUMNS),
                _RECORD_KEY,
                "left",
            )
            .selectExpr(
                "file_id",
                "line_no",
                "reason IS NULL AS recovered",
                *ORDER_LINE,
                *_REJECTION_COLUMNS,
            )
        )

    def _sort_out(self, records: DataFrame, time_format: str, version: int) -> None:
        with scratch_scope(records.sparkSession):
            with_layout = records.selectExpr("*", "struct(width, indexes) AS layout")
            parsed = materialize(parse_records(with_layout, time_format))
            accepted = parsed.filter("reason IS NULL")
            rejected = parsed.filter("reason IS NOT NULL")
            self.lines.write(accepted.select(*_RECORD_KEY, *ORDER_LINE), version)
            quarantined = rejected.select(
                *_RECORD_KEY, "line_text", "layout", *_REJECTION_COLUMNS
            )
            self.quarantine.write(
                quarantined, version, clear=accepted if version else None
            )
