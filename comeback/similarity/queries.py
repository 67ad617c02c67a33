"""Item similarity and item-buyer corpus queries over a data folder, as of the scoring cutoff."""

from pyspark.sql import DataFrame, SparkSession

from comeback.cleaning.inputs import load_scoring_history
from comeback.features.purchases import get_distinct_purchases
from comeback.similarity import approximate, corpus, exact, sketches
from comeback.similarity.recommend import recommend
from comeback.sources.scratch import materialize, resolve_output_folder
from comeback.sources.tables import read_table, table_path, write_table


def _load_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_distinct_purchases(load_scoring_history(spark, data_dir))


def item_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each item a dense, zero-based index in ascending id order."""
    return corpus.index_items(load_scoring_history(spark, data_dir))


def item_buyer_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's buyer set and its size."""
    return corpus.buyer_sets(load_scoring_history(spark, data_dir))


def item_buyer_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's buyers as numbered rows, ordered by purchase date."""
    return corpus.buyer_sequences(load_scoring_history(spark, data_dir))


def item_buyer_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's buyer sequence as a text document."""
    return corpus.buyer_documents(load_scoring_history(spark, data_dir))


def item_buyer_set_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each item's buyer set into numbered chunks of bounded size."""
    return corpus.buyer_set_parts(load_scoring_history(spark, data_dir))


def item_buyer_document_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each item's buyer document into numbered chunks of bounded size."""
    return corpus.buyer_document_parts(load_scoring_history(spark, data_dir))


def item_buyer_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sparse item-by-customer count matrix used to fit the topic model."""
    return corpus.indexed_term_counts(load_scoring_history(spark, data_dir))


def item_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the shared buyers of every item pair that has at least one."""
    return exact.cooccurrence(_load_purchases(spark, data_dir))


def item_cosine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cosine similarity of every item pair with a common buyer."""
    return exact.similarity(_load_purchases(spark, data_dir), "cosine")


def item_jaccard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Jaccard similarity of every item pair with a common buyer."""
    return exact.similarity(_load_purchases(spark, data_dir), "jaccard")


def most_similar_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each item's ten nearest neighbours by cosine similarity."""
    return exact.find_nearest_items(materialize(_load_purchases(spark, data_dir)))


def recommend_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the ten unpurchased items most similar to each customer's purchases."""
    purchases = materialize(_load_purchases(spark, data_dir))
    return recommend(purchases, materialize(exact.find_nearest_items(purchases)))


def buyer_set_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute buyer set intersection and union sizes for the requested item pairs."""
    requests = read_table(spark, data_dir, "goods_pairs")
    return exact.buyer_overlap(requests, _load_purchases(spark, data_dir))


def approx_item_jaccard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find item pairs with a Jaccard similarity of at least 0.3 without counting all pairs."""
    return approximate.find_overlapping_items(_load_purchases(spark, data_dir))


def approx_similar_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ten approximate nearest neighbours per item without fully exploding large baskets."""
    return approximate.find_approx_nearest_items(
        materialize(_load_purchases(spark, data_dir))
    )


def approx_item_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each item's monthly and cumulative distinct buyer counts."""
    return sketches.monthly_buyer_estimates(load_scoring_history(spark, data_dir))


def approx_buyer_overlap(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one sketch per item and use them to estimate the overlap of the requested pairs."""
    path = table_path(
        resolve_output_folder(spark, "sketches", data_dir, output_dir), "buyer_sketches"
    )
    stored_sketches = write_table(
        sketches.buyer_sketches(load_scoring_history(spark, data_dir)), path
    )
    return sketches.estimate_overlap(
        read_table(spark, data_dir, "goods_pairs"), stored_sketches
    )


def approx_item_loyalty_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of lines and days per buyer for each item."""
    return sketches.loyalty_quantiles(load_scoring_history(spark, data_dir))
