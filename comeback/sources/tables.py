"""Parquet table I/O for a data folder, with schema validation for input tables."""

from pyspark.sql import DataFrame, SparkSession

from comeback import schema

_TABLE_SCHEMAS = {
    "order_lines": schema.ORDER_LINE,
    "order_line_changes": schema.LINE_CHANGE,
    "order_exports": schema.EXPORT_LINE,
    "outside_scores": schema.OUTSIDE_SCORE,
    "goods_pairs": schema.ITEM_PAIR,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the named table's path, which may be one Parquet file or a folder of them."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table, failing fast if its columns do not match the declared schema."""
    return schema.require_columns(
        spark.read.parquet(table_path(data_dir, name)), _TABLE_SCHEMAS[name]
    )


def read_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw order log."""
    return read_table(spark, data_dir, "order_lines")


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and return a scan of it."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
