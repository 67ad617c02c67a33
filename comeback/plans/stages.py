"""Checkpointing of pipeline stages so that an interrupted run can resume."""

import hashlib
import json
import logging
from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from comeback.sources.files import commit_once

log = logging.getLogger(__name__)


def fingerprint_input(spark: SparkSession, path: str) -> dict[str, Any]:
    """Fingerprint files by path, size and modification time, without reading their contents."""
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    )
    digest_expr = "bit_xor(xxhash64(path, length, modificationTime)) AS digest"
    return files.selectExpr("count(*) AS files", digest_expr).first().asDict()


class StageStore:
    """Stage checkpoints shared by all runs with the same settings.

    The settings should also identify the input. Runs with different settings use isolated
    directories. A stage is complete only once committed; partially written stages are rerun.
    """

    def __init__(
        self, spark: SparkSession, work_dir: str, settings: Mapping[str, Any]
    ) -> None:
        settings_json = json.dumps(settings, sort_keys=True, default=str)
        self.spark = spark
        self.root = (
            f"{work_dir}/{hashlib.sha256(settings_json.encode()).hexdigest()[:16]}"
        )

    def run(self, name: str, write: Callable[[str], object]) -> str:
        """Return the stage's directory, calling ``write(path)`` only if it is not yet committed."""

        def log_and_write(path: str) -> None:
            log.info("running stage %s", name)
            write(path)

        return commit_once(self.spark, self.root, name, log_and_write)

    def table(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Return the stage's table, calling ``build()`` only if it is not yet committed."""
        return self.spark.read.parquet(
            self.run(name, lambda path: build().write.parquet(path))
        )
