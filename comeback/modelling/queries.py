"""Model training, scoring and evaluation queries over a data directory."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comeback.cleaning.inputs import materialize_cleaned_lines
from comeback.cleaning.snapshots import filter_before_cutoff
from comeback.features.customers import collect_gender_codes
from comeback.features.labels import label_customers
from comeback.modelling.backtest import backtest
from comeback.modelling.calibration import calibrate
from comeback.settings import CUTOFFS, FeatureOptions
from comeback.sources.files import list_commits
from comeback.sources.scratch import (
    materialize,
    resolve_output_folder,
    resolve_state_folder,
)
from comeback.sources.tables import (
    read_order_lines,
    read_table,
    table_path,
    write_table,
)


def _load_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return label_customers(read_order_lines(spark, data_dir), CUTOFFS.train)


def backtest_repurchase_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-time predictions at two cutoffs with their 90-day repurchase labels."""
    return backtest(materialize_cleaned_lines(spark, data_dir))
