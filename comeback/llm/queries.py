"""Queries that run each corpus operator on the full tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comeback.llm import corpus
from comeback.llm.decontamination import find_contamination
from comeback.llm.license_rules import RULES
from comeback.llm.licenses import scan_licenses
from comeback.llm.lm_scoring import fit_language_model
from comeback.llm.mixing import plan_mixture
from comeback.llm.near_duplicates import find_duplicate_clusters
from comeback.llm.token_counts import length_histogram
from comeback.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls

URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)
# Phrases that the license report always lists, even when a more specific rule overrides them.
BASE_PHRASES = ("cc by", "general public license", "all rights reserved")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents that contain a benchmark item, with the item and its position."""
    return find_contamination(
        corpus.read(spark, data_dir), corpus.read(spark, data_dir, "benchmark")
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return find_duplicate_clusters(corpus.read(spark, data_dir))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL by rule, falling back to a model trained on rule matches."""
    return classify_urls(corpus.read(spark, data_dir, "pages"), URL_RULES)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log-probability, with one of seven folds held out from training."""
    docs = corpus.read(spark, data_dir)
    held_out = corpus.held_out(folds=7, fold=2)
    scores = fit_language_model(docs.filter(~held_out)).score(docs)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels, with the count and positions of base phrases."""
    base_rule_ids = [
        rule_id for rule_id, rule in enumerate(RULES) if rule.pattern in BASE_PHRASES
    ]
    scanned = scan_licenses(corpus.read(spark, data_dir))
    base_detections = F.filter(
        "detections", lambda detection: detection["rule"].isin(base_rule_ids)
    )
    return scanned.withColumn("base", base_detections).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.start) AS first_word",
        "array_max(base.start) AS last_word",
        "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
        "array_join(sort_array(array_union(base.label, labels)), ',') AS labels",
        "score",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with one of five folds held out from training."""
    docs = corpus.read(spark, data_dir)
    prediction = corpus.train_language_identifier(docs).identify()
    return docs.select(
        "doc_id", corpus.held_out().alias("held_out"), prediction.alias("found")
    ).select("doc_id", "held_out", "found.*")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity and spans, with one of five folds held out from training."""
    docs = corpus.read(spark, data_dir)
    prediction = corpus.train_toxicity_model(
        docs, corpus.read(spark, data_dir, "labels")
    ).assess()
    scored = docs.select(
        "doc_id", corpus.held_out().alias("held_out"), prediction.alias("found")
    )
    return scored.selectExpr(
        "doc_id",
        "held_out",
        "found.score",
        "int(found.score >= 0.5) AS predicted",
        "found.spans",
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count taken per document for a 150% mixture with source weights 5, 2, 1."""
    return plan_mixture(corpus.read(spark, data_dir))


def token_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents by token length, with totals, quantiles and tokens kept per context limit."""
    return length_histogram(corpus.read(spark, data_dir))
