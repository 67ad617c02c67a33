"""Item embedding queries over a data directory, as of the scoring cutoff."""

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comeback.cleaning.inputs import load_scoring_history
from comeback.embeddings.matrix import (
    FIT_LAYOUT,
    PRODUCT_LAYOUT,
    PurchaseMatrix,
    open_purchase_matrix,
)
from comeback.features.purchases import build_purchase_edges


def _open_weighted_matrix(
    spark: SparkSession, data_dir: str
) -> AbstractContextManager[PurchaseMatrix]:
    return open_purchase_matrix(
        build_purchase_edges(load_scoring_history(spark, data_dir)), FIT_LAYOUT
    )


def _open_binary_matrix(
    spark: SparkSession, data_dir: str
) -> AbstractContextManager[PurchaseMatrix]:
    """Open a binary matrix, skipping date counts because co-occurrence counts each buyer once."""
    edges = build_purchase_edges(load_scoring_history(spark, data_dir))
    return open_purchase_matrix(edges.withColumn("dates", F.lit(1)), PRODUCT_LAYOUT)
