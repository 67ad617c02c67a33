"""Tests for the corpus pipeline on synthetic data and the predefined queries on sample tables."""

import random
import shutil
import zlib
from collections import Counter

import pytest

import corpus_pipeline
from comeback.llm import corpus, queries
from comeback.llm.rows import BROADCAST_ROWS
from comeback.sources.files import exists
from comeback.sources.scratch import materialize
from tests.compare import rows_of
from tests.llm.corpora import (
    assert_columns_preserved,
    apply_random_edits,
    edge_case_documents,
    generate_text,
)
from tests.llm.test_toxicity import make_labelled_rows


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    rng = random.Random(4)
    texts, toxic_flags = zip(*make_labelled_rows(2, 200), strict=True)
    benchmark_text = generate_text(rng, 20)
    original = generate_text(rng, 200)
    texts += (
        original,
        original,
        apply_random_edits(rng, original, 1),
        f"{generate_text(rng, 50)} {benchmark_text}",
    )
    rows = [(i, text, "en", "ab"[i % 2]) for i, text in enumerate(texts, 100)]
    labels = [*enumerate(toxic_flags, 100), (None, 1), (4, None), (101, 0)]
    tables = {
        "documents": edge_case_documents(spark, rows),
        "labels": spark.createDataFrame(labels, "doc_id long, toxic int"),
        "benchmark": spark.createDataFrame(
            [(0, benchmark_text)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir), {
        i for i, toxic in enumerate(toxic_flags, 100) if not toxic
    } | {300, None, 6, 7}


@pytest.mark.parametrize("broadcast", [BROADCAST_ROWS, 0], ids=["broadcast", "sifted"])
def test_pipeline_keeps_only_clean_documents(spark, planted, monkeypatch, broadcast):
    monkeypatch.setattr("comeback.llm.rows.BROADCAST_ROWS", broadcast)
    data_dir, clean_ids = planted
    mixed_df = corpus_pipeline.run(spark, data_dir)
    copy_counts = Counter(rows_of(mixed_df.select("doc_id", "text")))
    assert {doc_id for doc_id, _ in copy_counts} == clean_ids
    assert set(copy_counts.values()) == {1, 2}
    assert_columns_preserved(mixed_df)


def test_interrupted_run_resumes_and_recomputes_on_input_change(
    spark, planted, tmp_path, monkeypatch
):
    data_dir = str(shutil.copytree(planted[0], tmp_path / "in"))
    work_dir = str(tmp_path / "work")
    calls, scratch_files = [], []

    def first_stage(spark, docs, data_dir):
        calls.append("first")
        materialized_df = materialize(docs.where("doc_id >= 300"))
        scratch_files.extend(materialized_df.inputFiles())
        return materialized_df

    def second_stage(spark, docs, data_dir):
        calls.append("second")
        if len(calls) == 2:
            raise InterruptedError
        return docs

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", first_stage), ("second", second_stage)]
    )
    with pytest.raises(InterruptedError):
        corpus_pipeline.run(spark, data_dir, work_dir)
    assert corpus_pipeline.run(spark, data_dir, work_dir).count() == 4
    assert calls == ["first", "second", "second"]
    assert scratch_files and not any(exists(spark, file) for file in scratch_files)

    edge_case_documents(spark, [(400, "late")]).write.parquet(
        f"{data_dir}/documents.parquet", "append"
    )
    assert corpus_pipeline.run(spark, data_dir, work_dir).count() == 5


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_empty_input(spark, planted, name):
    empty_df = corpus.read(spark, planted[0]).where("doc_id < 0")
    result = dict(corpus_pipeline.STAGES)[name](spark, empty_df, planted[0])
    assert result.dtypes == empty_df.dtypes and result.isEmpty()


@pytest.fixture
def sample(data_root):
    return str(data_root / "sf0.01")


def test_language_detection_accuracy_on_held_out_documents(spark, sample):
    predictions = queries.document_languages(spark, sample).join(
        corpus.read(spark, sample), "doc_id"
    )
    predictions = predictions.toPandas()
    assert predictions["held_out"].tolist() == [
        zlib.crc32(b"%d" % i) % 5 == 0 for i in predictions["doc_id"]
    ]
    assert (predictions["lang"] == predictions["lang_pred"])[
        predictions["held_out"]
    ].mean() > 0.98


def test_toxicity_error_rates_on_held_out_documents(spark, sample):
    scores = queries.toxicity_scores(spark, sample).where("held_out")
    predictions = scores.join(corpus.read(spark, sample, "labels"), "doc_id").toPandas()
    positive_rates = predictions.groupby("toxic")["predicted"].mean()
    assert positive_rates[0] < 0.03 and positive_rates[1] > 0.7


def test_language_model_beats_unigram_baseline_on_held_out_documents(spark, sample):
    scores = queries.language_model_scores(spark, sample).where("held_out").toPandas()
    assert (scores["score"] > scores["base_score"]).mean() > 0.85


def test_license_report_includes_base_phrases(spark, tmp_path):
    rows = [(1, "So: CC BY-NC. All rights\nreserved; cc by-nc"), (2, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert sorted(rows_of(queries.license_report(spark, str(tmp_path)))) == [
        (1, 10, 3, 1, 7, "cc-by,reserved", "cc-by,cc-by-nc,reserved", 0.8),
        (2, 0, 0, None, None, "", "", 0.0),
    ]
