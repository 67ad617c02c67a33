import os
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer

from comeback.llm.token_counts import (
    length_histogram,
    length_quantiles,
    truncated_totals,
)
from tests.compare import assert_same_rows, rows_of
from tests.llm.corpora import edge_case_documents, edge_case_rows


def test_histogram_matches_reference_tokenizer_on_edge_cases(spark):
    extra_rows = [
        (11, "It's <|endoftext|>\n\n"),
        (12, "x" + " " * 1_100_000 + "y"),
        (13, "ab" * 50_000),
    ]
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    )
    tokenizer.encode_special_tokens = True
    texts = [row[1] or "" for row in [*edge_case_rows(), *extra_rows]]
    lengths = np.array(
        [*map(len, tokenizer.encode_batch(texts, add_special_tokens=False))]
    )

    def truncation_stats(limit):
        over_limit = lengths[lengths > limit]
        retained_tokens = int(np.minimum(lengths, limit).sum())
        return (
            len(over_limit),
            int(over_limit.sum()),
            1 - len(over_limit) / len(lengths),
            retained_tokens,
        )

    histogram = length_histogram(edge_case_documents(spark, extra_rows))
    totals = len(lengths), int(lengths.sum())
    expected = [
        (n, int(np.sum(lengths == n)), *truncation_stats(n), *totals)
        for n in set(lengths.tolist())
    ]
    assert_same_rows(rows_of(histogram), expected)
    limits = [0, 50, 2048, 10**10]
    quantiles = [0.0, 0.5, 0.9, 1.0]
    assert sorted(rows_of(truncated_totals(histogram, limits))) == [
        (limit, truncation_stats(limit)[0], truncation_stats(limit)[3])
        for limit in limits
    ]
    assert sorted(rows_of(length_quantiles(histogram, quantiles))) == [
        (q, np.quantile(lengths, q, method="inverted_cdf")) for q in quantiles
    ]


def test_histogram_handles_empty_input(spark):
    assert length_histogram(edge_case_documents(spark).limit(0)).isEmpty()
