"""Streaming ingestion of CSV exports."""

from pyspark.sql import DataFrame, SparkSession

from comeback.functions.aggregates import to_aliased_columns
from comeback.functions.csv_fields import TIME_FORMAT
from comeback.sources import exports
from comeback.streaming.job import StreamJob

_RECORD_SCHEMA = (
    "file_id bigint, customer_id bigint, order_pay_time timestamp_ntz, reason string"
)


class ExportLoader(StreamJob):
    """Append each file's records exactly once to the typed ``lines`` table or to ``quarantine``."""

    def __init__(
        self, spark: SparkSession, state_dir: str, time_format: str = TIME_FORMAT
    ) -> None:
        super().__init__(spark, state_dir)
        self.time_format = time_format
        self.lines = self._table("order_lines", bucket_by="file_id")
        self.quarantine = self._table("quarantine", bucket_by="file_id")

    def store(self, batch: DataFrame, batch_id: int) -> None:
        parsed = exports.parsed_files(batch, self.time_format)
        self.lines.write(exports.accepted_lines(parsed), batch_id)
        self.quarantine.write(exports.rejected_records(parsed), batch_id)

    def result(self) -> DataFrame:
        """Return each file's accepted, rejected and anonymous counts and its payment time range."""
        records = self.spark.createDataFrame([], _RECORD_SCHEMA).limit(0)
        for table in (self.lines, self.quarantine):
            if table.version() is not None:
                records = records.unionByName(table.read(), allowMissingColumns=True)
        summary_aggs = {
            "accepted": "count_if(reason IS NULL)",
            "rejected": "count(reason)",
            "anonymous": "count_if(reason IS NULL AND customer_id IS NULL)",
            "first_paid": "min(order_pay_time)",
            "last_paid": "max(order_pay_time)",
        }
        return records.groupBy("file_id").agg(*to_aliased_columns(summary_aggs))
