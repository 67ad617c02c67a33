import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from comeback.llm.queries import URL_RULES
from comeback.llm.url_filter import ContextHasher, fit_url_classifier, classify_urls
from tests.compare import rows_of
from tests.llm.corpora import generate_text


def make_labelled_urls(seed):
    rng = random.Random(seed)
    spam_words = "casino bets pills free win cheap".split()
    rejected = [
        f"http://{'-'.join(rng.sample(spam_words, 2))}.example.com/{i}"
        for i in range(100)
    ]
    accepted = [f"http://{generate_text(rng, 1)}.example.com/{i}" for i in range(300)]
    return [(url, True) for url in rejected] + [(url, False) for url in accepted]


def test_classifier_separates_held_out_urls_and_probabilities_sum_to_one(spark):
    schema = "url string, rejected boolean"
    model = fit_url_classifier(spark.createDataFrame(make_labelled_urls(0), schema))
    scored_df = spark.createDataFrame(make_labelled_urls(1), schema)
    scored_df = scored_df.select("rejected", model.rejection_probability())
    labels, probabilities = np.array(rows_of(scored_df)).T
    assert (
        np.abs(labels - probabilities).max() < 0.4
        and np.abs(labels - probabilities).mean() < 0.05
    )

    markov_model = model.ratio.rejected
    symbols = np.arange(markov_model.seen.shape[1])
    for context_rows in zip(
        *ContextHasher().encode(pa.array(["http://free-ü.test"]))[2], strict=True
    ):
        assert np.exp(
            markov_model.log_probabilities(symbols, context_rows)
        ).sum() == pytest.approx(1)


def test_url_rules_handle_edge_cases_and_empty_input(spark):
    long_path = "/fr/" + "x" * 500_000
    cases = [
        (
            "https://A.Example.NET/en/1?x=/y#z",
            "a.example.net",
            "/en/1",
            "example.net/en/",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/"),
        ("http://myexample.net/en/", "myexample.net", "/en/", "net/"),
        ("http://example.net?to=/en/", "example.net", "", None),
        ("http://planet/", "planet", "/", None),
        (
            "x://Ä.example.com/de/://a.org/fr/",
            "Ä.example.com",
            "/de/://a.org/fr/",
            "example.com/de/",
        ),
        ("http://org" + long_path, "org", long_path, "org/fr/"),
        ("http://a.net:80/\n", "a.net:80", "/\n", None),
        ("example.net/en/", "", "", None),
        ("", "", "", None),
        (None, "", "", None),
        (None, "", "", None),
    ]
    pages = spark.createDataFrame(
        [(None, case[0], "mine", "mine") for case in cases],
        "page_id long, url string, host string, verdict string",
    )
    classified_rows = classify_urls(pages, URL_RULES).collect()
    assert Counter(row[1:4] for row in classified_rows) == Counter(
        case[1:] for case in cases
    )
    rule_verdicts = {rule.host + rule.path: rule.verdict for rule in URL_RULES}
    for row in classified_rows:
        model_verdict = "block" if row.block_probability > 0.5 else "allow"
        assert row.verdict == rule_verdicts.get(row.rule, model_verdict)
    assert {row[3:] for row in rows_of(classify_urls(pages, []))} == {
        (None, "allow", 0.5)
    }
    assert classify_urls(pages.limit(0), URL_RULES).isEmpty()
