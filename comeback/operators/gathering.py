"""Per-key transformations that share a single shuffle, with bounded partition sizes."""

from collections.abc import Callable
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_PER_TASK = 250_000
_NUM_HASH_BUCKETS = 2**13


def count_with_hot_keys(df: DataFrame, key: str, threshold: int) -> tuple[int, list]:
    """Return the total row count and the keys with more than ``threshold`` rows.

    Rows are first counted in a fixed number of hash buckets. Only buckets above the threshold
    can contain a hot key, so per-key counts are limited to those buckets.
    """
    bucket = F.pmod(F.xxhash64(key), _NUM_HASH_BUCKETS)
    bucket_counts = dict(df.groupBy(bucket).count().collect())
    hot_buckets = [
        bucket_id for bucket_id, count in bucket_counts.items() if count > threshold
    ]
    if not hot_buckets:
        return sum(bucket_counts.values()), []
    key_counts = (
        df.filter(bucket.isin(hot_buckets))
        .groupBy(key)
        .agg(F.count("*").alias("_rows"))
    )
    return sum(bucket_counts.values()), [
        row[0] for row in key_counts.filter(F.col("_rows") > threshold).collect()
    ]


def repartition_by_key(
    df: DataFrame, key: str, total_rows: int, task_rows: int = ROWS_PER_TASK
) -> DataFrame:
    """Hash-partition by key into enough partitions to average at most ``task_rows`` rows each."""
    spark = df.sparkSession
    num_partitions = ceil(total_rows / task_rows)
    if num_partitions <= spark.sparkContext.defaultParallelism:
        return df.repartition(key)
    # Using fewer partitions than the session setting would make a downstream join shuffle again.
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(num_partitions, shuffle_partitions), key)


def per_key(
    df: DataFrame,
    key: str,
    work: Callable[[DataFrame], DataFrame],
    task_rows: int = ROWS_PER_TASK,
) -> DataFrame:
    """Apply the transformation ``work``, which must process each key independently.

    The input is repartitioned by key, with up to roughly ``task_rows`` rows per task, so
    aggregations, windows and joins that include the key need no further shuffle. Hot keys (more
    than ``task_rows`` rows) are processed separately without repartitioning, which lets ``work``
    distribute them across tasks. Rows are counted eagerly, and only hot keys are collected.
    """
    total_rows, hot_keys = count_with_hot_keys(df, key, task_rows)
    if not hot_keys:
        return work(repartition_by_key(df, key, total_rows, task_rows))
    in_hot_keys = F.col(key).isin([value for value in hot_keys if value is not None])
    is_hot = F.when(F.isnull(key), None in hot_keys).otherwise(in_hot_keys)
    partitioned = repartition_by_key(df.filter(~is_hot), key, total_rows, task_rows)
    return work(partitioned).unionByName(work(df.filter(is_hot)))
