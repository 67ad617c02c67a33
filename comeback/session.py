"""SparkSession setup for CLI and local use, and tuning for long-running training jobs."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_DEFAULT_SETTINGS = {
    # Joins on hot keys rely on adaptive query execution to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Iterative training uses more generated classes than the default 100-entry codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
}
BROADCAST_BLOCK_SETTING = "spark.broadcast.blockSize"


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Configure master, memory and partitions via ``spark-submit``."""
    builder = SparkSession.builder.appName("comeback")
    return builder.config(map={**_DEFAULT_SETTINGS, **(overrides or {})}).getOrCreate()


@contextmanager
def small_broadcast_blocks(spark: SparkSession) -> Iterator[None]:
    """Temporarily reduce the broadcast block size, unless it is explicitly configured.

    Every stage triggers a broadcast, which allocates a full block (4 MB by default) regardless of
    payload size. Hundreds of short stages in quick succession grow the heap far beyond live data.
    """
    # Broadcasts read the SparkContext configuration, which ``spark.conf`` cannot modify.
    conf = spark.sparkContext._jsc.sc().conf()
    if conf.contains(BROADCAST_BLOCK_SETTING):
        yield
        return
    conf.set(BROADCAST_BLOCK_SETTING, "128k")
    try:
        yield
    finally:
        conf.remove(BROADCAST_BLOCK_SETTING)
