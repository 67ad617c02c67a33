"""Working storage in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import hashlib
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from comeback.sources.files import TemporaryFolder
from comeback.sources.tables import write_table

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
OUTPUT_ROOT_SETTING = "spark.comeback.outputRoot"

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


@cache
def _local_folder() -> tempfile.TemporaryDirectory:
    """Return the local-mode fallback for the shared folder, deleted when Python exits."""
    return tempfile.TemporaryDirectory(prefix="comeback-", ignore_cleanup_errors=True)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return _local_folder().name


@cache
def _scratch_root(spark: SparkSession, shared_folder: str) -> str:
    return TemporaryFolder(spark, shared_folder).location


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path for intermediate data, deleted when its scope or the application ends."""
    return f"{_scope.get() or _scratch_root(spark, get_shared_folder(spark))}/{uuid.uuid4().hex}"


def resolve_output_folder(
    spark: SparkSession, job: str, source: str, output_dir: str | None = None
) -> str:
    """Return ``output_dir`` if given, otherwise a default derived from the job name and its input.

    A rerun overwrites the tables in this folder. Defaults are under ``spark.comeback.outputRoot``;
    if that is unset, they are temporary and deleted on application exit.
    """
    if output_dir:
        return output_dir
    root = spark.conf.get(OUTPUT_ROOT_SETTING, None) or _scratch_root(
        spark, get_shared_folder(spark)
    )
    return f"{root}/{job}-{hashlib.sha256(source.encode()).hexdigest()[:12]}"


def resolve_state_folder(spark: SparkSession, state_dir: str | None = None) -> str:
    """Return a resumable job's state folder, defaulting to a new scratch path with no state."""
    return state_dir or new_scratch_path(spark)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch table and return a scan of that table.

    This truncates the lineage in a way that survives executor loss, and gives the planner the actual
    size of the result when it decides whether to broadcast it.
    """
    return write_table(df, new_scratch_path(df.sparkSession))


@contextmanager
def scratch_in(folder: TemporaryFolder) -> Iterator[None]:
    """Use ``folder`` for scratch tables that this thread creates inside the ``with`` block."""
    token = _scope.set(folder.location)
    try:
        yield
    finally:
        _scope.reset(token)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch tables this thread created in the block to free storage."""
    folder = TemporaryFolder(spark, get_shared_folder(spark))
    try:
        with scratch_in(folder):
            yield
    finally:
        folder.discard()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for the duration of the ``with`` block. Lost partitions are recomputed.

    Spark does not split skewed partitions in the last stage of a cached plan, so use
    :func:`materialize` for join results instead.
    """
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()
