"""Read corpus tables from a data directory and train models on them."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from comeback.llm.language_id import LanguageIdentifier, fit_language_identifier
from comeback.llm.rows import join_decisions
from comeback.llm.toxicity import ToxicityModel, fit_toxicity_model
from comeback.sources.tables import table_path


def read(spark: SparkSession, data_dir: str, table: str = "documents") -> DataFrame:
    """Read ``documents``, ``labels``, ``benchmark`` or ``pages``."""
    return spark.read.parquet(table_path(data_dir, table))


def held_out(folds: int = 5, fold: int = 0) -> Column:
    """Return whether a row is in the test fold, by CRC-32 of ``doc_id``. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def train_language_identifier(docs: DataFrame) -> LanguageIdentifier:
    """Fit a language identifier on the documents outside the test fold."""
    return fit_language_identifier(docs.filter(~held_out()))


def train_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on the labelled documents outside the test fold. Conflicting labels resolve to toxic."""
    train_labels = labels.filter(~held_out() & F.col("doc_id").isNotNull())
    deduped_labels = train_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    labelled = join_decisions(
        docs.select("doc_id", "text"), deduped_labels, "doc_id", "inner"
    )
    return fit_toxicity_model(labelled)
