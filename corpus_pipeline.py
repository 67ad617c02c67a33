"""Build a training mix from raw documents: filter, deduplicate, decontaminate and weight by source."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from comeback.llm import corpus
from comeback.llm.decontamination import drop_contaminated
from comeback.llm.mixing import mix_documents
from comeback.llm.near_duplicates import drop_near_duplicates
from comeback.plans.stages import StageStore, fingerprint_input
from comeback.sources.scratch import scratch_scope, resolve_state_folder
from comeback.sources.tables import table_path

INPUT_TABLES = ("documents", "labels", "benchmark")


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the ``labels`` table.

    Null and empty texts count as non-toxic. If no document is labelled toxic, all rows are kept.
    """
    return corpus.train_toxicity_model(
        docs, corpus.read(spark, sf_dir, "labels")
    ).keep_clean(docs)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only documents confidently identified as one of the corpus's languages.

    Texts that are null, empty or contain no letters are dropped. The ``lang`` column may be null or
    wrong; it is used only as a training label and is left unchanged.
    """
    return corpus.train_language_identifier(docs).keep_identified(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, the one with the lowest id, per cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table. Null texts are kept."""
    return drop_contaminated(docs, corpus.read(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so that every source, including null, meets its target."""
    return mix_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("language_id", keep_known_languages),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run the stages on the ``documents`` table in ``sf_dir``, writing each output as Parquet.

    Every stage reads full texts, preserves all columns, and returns empty output for empty input.
    Its scratch tables are deleted as soon as its output is written. With a ``work_dir``, an
    interrupted run resumes after its last completed stage, unless an input table has changed.
    """
    tracked_tables = INPUT_TABLES if work_dir else ()
    input_fingerprints = {
        name: fingerprint_input(spark, table_path(sf_dir, name))
        for name in tracked_tables
    }
    stage_store = StageStore(
        spark, resolve_state_folder(spark, work_dir), input_fingerprints
    )
    docs = corpus.read(spark, sf_dir)
    for name, stage in STAGES:
        with scratch_scope(spark):
            docs = stage_store.table(name, partial(stage, spark, docs, sf_dir))
    return docs
