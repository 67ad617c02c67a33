import random
from itertools import product

import numpy as np
import pytest

from comeback.llm.crf import forward_backward
from comeback.llm.toxicity import fit_toxicity_model
from tests.llm.corpora import (
    assert_columns_preserved,
    make_documents,
    apply_random_edits,
    edge_case_documents,
    generate_text,
)

LABELLED_SCHEMA = "text string, toxic int"
# Nonsense words used as placeholders for toxic terms.
INSULTS = ("zorblax", "Quibnix", "vexmudo", "vexmuda")


def make_labelled_rows(seed, count=300):
    rng = random.Random(seed)
    for i in range(count):
        words = generate_text(rng, rng.randint(10, 120)).split()
        for _ in range(2 + len(words) // 40 if i % 5 == 0 else 0):
            words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
        yield " ".join(words), int(i % 5 == 0)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(9)
    original = (
        f"{generate_text(rng, 40)} harmless {generate_text(rng, 40)} zorblax quibnix"
    )
    near_duplicates = [(apply_random_edits(rng, original, 2), 1) for _ in range(40)]
    rows = [
        *make_labelled_rows(0),
        *near_duplicates,
        (None, 1),
        ("", 0),
        ("zorblax", None),
    ]
    return fit_toxicity_model(spark.createDataFrame(rows, LABELLED_SCHEMA))


@pytest.mark.parametrize("length", [1, 2, 7, 10])
def test_forward_backward_matches_brute_force_enumeration(length):
    logits = np.random.default_rng(length).normal(0, 3, length)
    has_previous = np.arange(length) % 6 > 0
    tag_sequences = np.array(list(product([0, 1], repeat=length)))
    pair_counts = (tag_sequences[:, 1:] * tag_sequences[:, :-1]) @ has_previous[1:]
    weights = np.exp(tag_sequences @ logits + 1.7 * pair_counts)
    posterior = forward_backward(logits, has_previous, 1.7)
    assert posterior.marginals == pytest.approx(weights @ tag_sequences / weights.sum())
    assert posterior.expected_pairs == pytest.approx(
        weights @ pair_counts / weights.sum()
    )
    assert posterior.log_partition == pytest.approx(np.log(weights.sum()))


def test_predicts_labels_and_spans_for_held_out_documents(spark, model):
    rows = [
        *make_labelled_rows(1, 100),
        ("😀 é ZORBLAX, vexmudo! the", 1),
        ("harmless in harmless", 0),
    ]
    scored_df = spark.createDataFrame(rows, LABELLED_SCHEMA).withColumn(
        "found", model.assess()
    )
    for text, toxic, prediction in scored_df.collect():
        assert (prediction.score >= 0.5) == toxic
        span_text = " ".join(text[span.start : span.end] for span in prediction.spans)
        insults = " ".join(word for word in text.split() if word in INSULTS)
        assert span_text == ("ZORBLAX, vexmudo" if text.startswith("😀") else insults)


def test_learns_multi_token_spans_from_annotations(spark):
    rng, rows = random.Random(0), []
    for _ in range(60):
        prefix = generate_text(rng, 10)
        rows.append(
            (
                f"{prefix} big zorb {generate_text(rng, 5)}",
                1,
                [(len(prefix) + 1, len(prefix) + 9)],
            )
        )
        rows += [
            (f"{generate_text(rng, 6)} big {generate_text(rng, 9)}", 0, None)
            for _ in range(3)
        ]
    schema = f"{LABELLED_SCHEMA}, marked array<struct<start: int, end: int>>"
    model = fit_toxicity_model(spark.createDataFrame(rows, schema), spans="marked")
    prediction = (
        make_documents(spark, [(1, "an big ther big zorb")])
        .select(model.assess())
        .first()[0]
    )
    assert [span[:2] for span in prediction.spans] == [(12, 20)]


def test_scores_and_filters_edge_case_documents(spark, model):
    text_with_toxic_suffix = generate_text(random.Random(0), 5000) + " zorblax in" * 100
    docs = edge_case_documents(spark, [(11, text_with_toxic_suffix)])
    scores = [row[0].score for row in docs.select(model.assess()).collect()]
    assert scores[:3] == [0, 0, 0] and scores[6] == pytest.approx(scores[7])
    clean_df = model.keep_clean(docs)
    assert clean_df.count() == 10 and scores[-1] > 0.5
    assert_columns_preserved(clean_df)


def test_filtering_and_training_handle_empty_input(spark, model):
    docs = make_documents(spark, [(1, "zorblax")])
    assert model.keep_clean(docs.limit(0)).isEmpty()
    untrained_model = fit_toxicity_model(spark.createDataFrame([], LABELLED_SCHEMA))
    assert tuple(docs.select(untrained_model.assess()).first()[0]) == (0, [])
