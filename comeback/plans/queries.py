"""End-to-end pipelines over a data directory. Each returns its published score sheet."""

from pyspark.sql import DataFrame, SparkSession
from comeback.sources.scratch import resolve_output_folder, resolve_state_folder
from comeback.sources.tables import read_order_lines, read_table, table_path
