import random
from collections import Counter

import pyarrow as pa
import pytest

from comeback.llm.language_id import NgramHasher, fit_language_identifier
from tests.llm.corpora import (
    assert_columns_preserved,
    make_documents,
    edge_case_documents,
    generate_text,
)


def make_labelled_rows(seed):
    rng = random.Random(seed)
    languages = enumerate(["en", "en", "de", "ru"] * 40)
    return [
        (i, generate_text(rng, rng.randint(5, 80), lang), lang) for i, lang in languages
    ]


@pytest.fixture(scope="module")
def model(spark):
    docs = edge_case_documents(spark, make_labelled_rows(0))
    return fit_language_identifier(
        docs, texts_per_language=35, landmarks_per_language=8
    )


def test_kernel_counts_shared_ngrams_once():
    hasher = NgramHasher(longest=2, bits=20)
    left, right = hasher.presence(pa.array(["Abab", "ba, C"]))
    assert left.sum() == len({" ", "a", "b", " a", "ab", "ba", "b "})
    assert (left & right).sum() == len({" ", "a", "b", "ba"})
    assert (hasher.presence(pa.array(["Abab"]))[0] == left).all()


def test_identifies_language_of_held_out_texts(spark, model):
    for lang, prediction in (
        make_documents(spark, make_labelled_rows(1))
        .select("lang", model.identify())
        .collect()
    ):
        assert prediction.lang_pred == lang and 0.6 < prediction.score <= 1


def test_handles_edge_cases(spark, model):
    docs = edge_case_documents(spark)
    predictions = [row[0] for row in docs.select(model.identify()).collect()]
    assert [
        pred.lang_pred for pred in predictions
    ] == "und und und und de en en en ru und".split()
    assert {pred.score for pred in predictions if pred.lang_pred == "und"} == {0}
    identified_docs = model.keep_identified(docs)
    assert Counter(row.doc_id for row in identified_docs.collect()) == Counter(
        [None, 6, 7, 7, 7]
    )
    assert_columns_preserved(identified_docs)
    assert model.keep_identified(docs, ["ru"]).count() == 1


def test_handles_empty_input(spark, model):
    docs = make_documents(spark, [(1, "some words")])
    assert model.keep_identified(docs.limit(0)).isEmpty()
    untrained = fit_language_identifier(docs.limit(0))
    assert tuple(docs.select(untrained.identify()).first()[0]) == ("und", 0)
