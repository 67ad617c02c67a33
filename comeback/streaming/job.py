"""Base classes for streaming jobs: checkpointing, versioned tables and exactly-once writes."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from comeback.sources.scratch import cached, scratch_scope
from comeback.sources.versioned import VersionedTable

# Late data is always accepted, so state is never evicted and belongs on disk, not on the heap.
_ROCKSDB_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"


@contextmanager
def _stream_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily override the session config, which a streaming query copies at startup."""
    settings = {
        name: spark.conf.get(name, value) for name, value in _ROCKSDB_SETTINGS.items()
    }
    if spark.sparkContext.master.startswith("local"):
        # Each shuffle partition has a state store that commits files in every micro-batch.
        partitions = min(
            int(spark.conf.get(_SHUFFLE_PARTITIONS_SETTING)),
            spark.sparkContext.defaultParallelism,
        )
        settings[_SHUFFLE_PARTITIONS_SETTING] = str(partitions)
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


class StreamJob(ABC):
    """A streaming job that incrementally updates tables under ``state_dir``.

    Spark's checkpoint records the input of each micro-batch, and every table uses the batch id as
    its version. On restart the unfinished batch is replayed, and tables that already committed it
    skip the write, so no input is lost or duplicated. The checkpoint and tables must stay in sync,
    so they share one directory.
    """

    def __init__(self, spark: SparkSession, state_dir: str) -> None:
        self.spark = spark
        self.state_dir = state_dir

    @abstractmethod
    def store(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output committed so far."""

    def start(self, stream: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start or resume the job. ``trigger`` is passed to ``DataStreamWriter.trigger``."""
        writer = self._writer(stream).option(
            "checkpointLocation", f"{self.state_dir}/checkpoint"
        )
        with _stream_settings(self.spark):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available input in micro-batches, then stop and return the result."""
        self.start(stream, availableNow=True).awaitTermination()
        return self.result()

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self._store_tidily)

    def _store_tidily(self, batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            self.store(batch, batch_id)

    def _table(
        self, name: str, *keys: str, bucket_by: str | None = None
    ) -> VersionedTable:
        return VersionedTable(
            self.spark, f"{self.state_dir}/{name}", keys, bucket_by=bucket_by
        )


class StatefulJob(StreamJob):
    """A job that aggregates in Spark's state store and writes the rows each micro-batch updates."""

    @abstractmethod
    def updates(self, stream: DataFrame) -> DataFrame:
        """Build the streaming aggregation whose new or updated rows are passed to :meth:`store`."""

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return (
            self.updates(stream)
            .writeStream.outputMode("update")
            .foreachBatch(self._advance)
        )

    def _advance(self, batch: DataFrame, batch_id: int) -> None:
        # State is committed only when the batch is evaluated. Force evaluation so this also happens
        # on replay, when the tables have already committed the batch and do not read it.
        with cached(batch):
            batch.write.format("noop").mode("append").save()
            self._store_tidily(batch, batch_id)
