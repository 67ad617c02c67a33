"""Ingestion jobs over a data folder."""

from pyspark.sql import DataFrame, SparkSession
from comeback.sources.scratch import resolve_output_folder
from comeback.sources.tables import read_table, table_path, write_table
