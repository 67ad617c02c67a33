"""Row numbers, top-N rows and sorted lists without sorting an entire group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from comeback.operators.joins import lookup_join
from comeback.sources.scratch import materialize


def with_row_number(
    df: DataFrame, order_by: Sequence[str | Column], output_col: str
) -> DataFrame:
    """Add consecutive, zero-based row numbers as ``output_col``, ordered by ``order_by``.

    Rows are range-partitioned, numbered within each partition and offset by the sizes of preceding
    partitions. Only one summary row per partition is collected. The sorted rows are materialized
    first so that recomputation cannot change the partition boundaries after counting.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).selectExpr(
            "*",
            "spark_partition_id() AS _range",
            "monotonically_increasing_id() AS _serial",
        )
    )
    partition_stats = (
        sorted_df.groupBy("_range").agg(F.min("_serial"), F.count("*")).collect()
    )
    offsets = [0] * (max((row["_range"] for row in partition_stats), default=0) + 1)
    preceding_rows = 0
    for partition_id, first_id, row_count in sorted(partition_stats):
        offsets[partition_id] = preceding_rows - first_id
        preceding_rows += row_count
    offset_expr = f"array({', '.join(f'{offset}L' for offset in offsets)})[_range]"
    return sorted_df.withColumn(output_col, F.expr(f"_serial + {offset_expr}")).drop(
        "_range", "_serial"
    )


def with_group_row_number(
    df: DataFrame, group_col: str, order_by: Sequence[str | Column], output_col: str
) -> DataFrame:
    """Add zero-based row numbers within each group as ``output_col``, along with ``group_size``.

    Unlike a window, which sorts each group in one task, this lets large groups span partitions.
    """
    numbered = with_row_number(df, [group_col, *order_by], output_col)
    group_stats = numbered.groupBy(group_col).agg(
        F.min(output_col).alias("_first"), F.count("*").alias("group_size")
    )
    joined = lookup_join(numbered, group_stats, group_col, "inner")
    return joined.withColumn(output_col, F.expr(f"{output_col} - _first")).drop(
        "_first"
    )


def top_per_group(
    df: DataFrame, group_col: str, order_by: Sequence[str | Column], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows of each group with a one-based ``rank``.

    Spark also applies limits of up to 1,000 on the map side, which prunes large groups before
    the shuffle.
    """
    rank = F.row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(f"rank <= {limit}")


def collect_sorted_chunks(
    df: DataFrame, group_col: str, order_by: Sequence[str], chunk_expr: str
) -> DataFrame:
    """Collect each group into an ordered ``pieces`` array with one chunk per range partition.

    ``chunk_expr`` is a SQL expression over ``entries``, the sorted array of a chunk's ``order_by``
    structs. This distributes the sorting and formatting of a large group across tasks, and only
    the finished chunks are combined into the group's output row.
    """
    return (
        df.repartitionByRange(group_col, *order_by)
        .withColumn("_range", F.spark_partition_id())
        .groupBy(group_col, "_range")
        .agg(F.sort_array(F.collect_list(F.struct(*order_by))).alias("entries"))
        .selectExpr(group_col, f"struct(_range, {chunk_expr} AS piece) AS numbered")
        .groupBy(group_col)
        .agg(F.expr("sort_array(collect_list(numbered)).piece AS pieces"))
    )
