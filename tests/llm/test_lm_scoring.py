import math
import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from comeback.llm.lm_scoring import TrainingConfig, fit_language_model
from comeback.llm.log_bilinear import LogBilinear, Softmax
from tests.compare import assert_same_rows, rows_of
from tests.llm.corpora import (
    make_documents,
    edge_case_documents,
    edge_case_rows,
    generate_text,
)


def tokens(text):
    return [*(text or "").encode().lower().split(), None]


def make_small_network():
    return LogBilinear.untrained(np.arange(1, 8) / 28, context=2, dimensions=3, seed=1)


def test_softmax_is_normalised():
    network = make_small_network()
    network.parameters[:] *= 30
    contexts = np.repeat([[0, 0], [3, 6]], 7, axis=0)
    probabilities = np.exp(
        Softmax(network).log_probabilities(contexts, np.tile(np.arange(7), 2))
    )
    assert probabilities.reshape(2, 7).sum(axis=1) == pytest.approx(1, abs=1e-4)


def test_contrastive_gradient_matches_finite_differences():
    network = make_small_network()
    rng = np.random.default_rng(0)
    contexts, targets, noise = (
        rng.integers(7, size=size) for size in ((6, 2), 6, (2, 4))
    )

    def objective(parameters):
        perturbed = replace(network, parameters=parameters)
        logits = perturbed.predict(contexts)[1] @ perturbed.split(parameters)[
            2
        ].T - np.log(4)
        noise_logits = np.take_along_axis(logits, np.repeat(noise, 3, axis=0), axis=1)
        return (
            -np.logaddexp(0, -logits[np.arange(6), targets]).sum()
            - np.logaddexp(0, noise_logits).sum()
        )

    base_params = network.parameters.astype(float)
    differences = np.array(
        [
            objective(base_params + step) - objective(base_params)
            for step in 1e-6 * np.eye(67)
        ]
    )
    network.split(differences)[1][:] /= len(targets)
    gradient = network.contrast_gradient(contexts, targets, noise)
    assert gradient == pytest.approx(differences / 1e-6, abs=1e-4)


def test_learned_word_order_generalises_to_held_out_texts(spark):
    rng = random.Random(0)

    def generate_ordered_text(num_words):
        return " ".join(
            f"w{n % 40}" for n in np.cumsum(rng.choices([1, 2], k=num_words))
        )

    model = fit_language_model(
        make_documents(spark, [(i, generate_ordered_text(500)) for i in range(800)])
    )
    ordered = generate_ordered_text(300)
    shuffled = " ".join(rng.sample(ordered.split(), 300))
    ordered_row, shuffled_row = sorted(
        model.score(make_documents(spark, [(1, ordered), (2, shuffled)])).collect()
    )
    assert ordered_row.base_score == pytest.approx(shuffled_row.base_score)
    assert shuffled_row.score < ordered_row.base_score < ordered_row.score
    assert 2 <= ordered_row.perplexity < 4


@pytest.mark.parametrize("lexicon_words", [30, 1 << 18])
def test_edge_case_counts_are_exact_regardless_of_lexicon_size(spark, lexicon_words):
    extra_rows = [
        (11, "Ä ä A a\x0ba\xa0a\x1fa"),
        (12, "y" * 100),
        (13, generate_text(random.Random(1), 900)),
    ]
    rows = [*edge_case_rows(), *extra_rows]
    docs = edge_case_documents(spark, extra_rows)
    config = TrainingConfig(sweeps=1, lexicon_words=lexicon_words)
    scores = (
        fit_language_model(docs.filter("NOT doc_id <=> 13"), config)
        .score(docs)
        .collect()
    )
    counts = Counter(token for row in rows[:-1] for token in tokens(row[1]))

    def compute_expected_row(doc_id, text, *_):
        token_counts = [counts[token] for token in tokens(text)]
        base_score = sum(
            math.log10((c + 1) / (counts.total() + len(counts) + 1))
            for c in token_counts
        )
        return (
            doc_id,
            len(token_counts),
            sum(map(bool, token_counts)),
            counts.total(),
            base_score,
        )

    assert_same_rows(
        [row[:5] for row in scores], [compute_expected_row(*row) for row in rows]
    )
    # Words are sampled independently here, so a normalised model can at best match the baseline.
    for row in scores:
        assert row.score < 0
        assert row.n_tokens < 900 or row.score == pytest.approx(
            row.base_score, rel=0.02
        )


def test_handles_empty_input(spark):
    docs = make_documents(spark, [(1, "a b")])
    model = fit_language_model(docs.limit(0), TrainingConfig(sweeps=1))
    assert [row[:5] for row in rows_of(model.score(docs))] == [(1, 3, 0, 0, 0.0)]
    assert model.score(docs.limit(0)).isEmpty()
