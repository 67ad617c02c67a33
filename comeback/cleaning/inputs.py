"""Loaders that read the order log from a data directory and clean it to the level a job needs."""

from pyspark.sql import DataFrame, SparkSession

from comeback.cleaning.lines import clean_lines, preprocess_lines
from comeback.cleaning.snapshots import filter_before_cutoff
from comeback.settings import CUTOFFS
from comeback.sources.scratch import materialize
from comeback.sources.tables import read_order_lines


def load_preprocessed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and preprocess all lines with a customer id, for jobs that do not need line amounts."""
    return preprocess_lines(read_order_lines(spark, data_dir))


def load_scoring_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the preprocessed lines that were paid before the scoring cutoff."""
    return filter_before_cutoff(load_preprocessed_lines(spark, data_dir), CUTOFFS.score)


def materialize_cleaned_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the cleaned log in a scratch table, for jobs that aggregate it repeatedly."""
    return materialize(clean_lines(read_order_lines(spark, data_dir)))
