"""URL filtering by host and path rules, with a character-level likelihood-ratio fallback.

One variable-order Markov model is trained on accepted URLs and another on rejected URLs. Each
interpolates its orders with Witten-Bell smoothing, which gives a long context more weight the more
often it was observed. The per-character log-likelihood ratio is calibrated to a probability.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comeback.llm.batches import (
    map_texts,
    splitmix64,
    to_object_array,
    iter_text_chunks,
)
from comeback.llm.fitting import Calibration, sum_over_partitions
from comeback.llm.rows import ascii_lower, sanitize_text

ALLOW, BLOCK = "allow", "block"

# Symbol 0 marks the start and end of a URL, and 1 represents any byte that should be escaped.
_URL_CHARACTERS = b"abcdefghijklmnopqrstuvwxyz0123456789-._~:/?#[]@!$&'()*+,;=%"
_SYMBOL_OF_BYTE = bytes(
    _URL_CHARACTERS.find(bytes([byte]).lower()) + 2 for byte in range(256)
)
_NUM_SYMBOLS = len(_URL_CHARACTERS) + 2
_CHUNK_BYTES = 1 << 18


class UrlRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, on paths that start with ``path``."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class ContextHasher:
    """Hashes the 0 to ``order`` characters preceding a symbol into ``slots`` table rows."""

    order: int = 4
    slots: int = 1 << 15

    def encode(self, urls: pa.Array) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
        """Return the symbols with URL end markers, their URL indices and context rows per order."""
        url_bytes = to_object_array(urls.cast(pa.large_binary()))
        joined = b"".join(url.translate(_SYMBOL_OF_BYTE) + b"\0" for url in url_bytes)
        symbols = np.frombuffer(joined, np.uint8)
        context_hashes = np.zeros(len(symbols), np.uint64)
        in_same_url = np.ones(len(symbols), bool)
        context_rows = []
        for lag in range(1, self.order + 2):
            context_rows.append((context_hashes % self.slots).astype(np.intp))
            lagged = np.roll(symbols, lag)
            in_same_url &= lagged > 0
            context_hashes = splitmix64(context_hashes + lagged * in_same_url + 1)
        return symbols, np.cumsum(np.roll(symbols, 1) == 0) - 1, context_rows


class MarkovModel:
    """A character model built from ``counts``, with a row per context and a column per symbol."""

    def __init__(self, counts: np.ndarray) -> None:
        num_continuations = np.maximum(np.count_nonzero(counts, axis=1), 1)
        normalizer = counts.sum(axis=1) + num_continuations
        self.seen = (counts / normalizer[:, None]).astype(np.float32)
        self.escape = num_continuations / normalizer

    def log_probabilities(
        self, symbols: np.ndarray, context_rows: list[np.ndarray]
    ) -> np.ndarray:
        """Return the natural log-probability of each symbol given its contexts."""
        interpolated = 1 / _NUM_SYMBOLS
        for row in context_rows:
            interpolated = self.seen[row, symbols] + self.escape[row] * interpolated
        return np.log(interpolated)


@dataclass(frozen=True)
class LikelihoodRatio:
    """Compares a URL's likelihood under the accepted and rejected models."""

    contexts: ContextHasher
    accepted: MarkovModel
    rejected: MarkovModel

    def per_character(self, urls: pa.Array) -> np.ndarray:
        """Return each URL's log-likelihood ratio of rejected to accepted, in nats per symbol."""
        symbols, url_ids, context_rows = self.contexts.encode(urls)
        log_ratios = self.rejected.log_probabilities(symbols, context_rows)
        log_ratios -= self.accepted.log_probabilities(symbols, context_rows)
        return np.bincount(url_ids, log_ratios) / np.bincount(url_ids)


@dataclass(frozen=True)
class UrlClassifier:
    """A calibrated likelihood-ratio classifier for URLs."""

    ratio: LikelihoodRatio
    calibration: Calibration

    def rejection_probability(self, url: str | Column = "url") -> Column:
        """Return the rejection probability of the full URL, treating null as empty."""
        return map_texts(self._probabilities, url, "double", max_bytes=_CHUNK_BYTES)

    def _probabilities(self, urls: pa.Array) -> pa.Array:
        return pa.array(
            self.calibration.probability(self.ratio.per_character(urls)[:, None])
        )


def fit_url_classifier(
    labelled: DataFrame, hasher: ContextHasher = ContextHasher()
) -> UrlClassifier:
    """Fit a classifier on all rows with a ``url`` and a non-null boolean ``rejected``.

    A fifth of the URLs is held out to fit the calibration, then added to the final counts. Only
    the count tables and a histogram of scores are collected to the driver.
    """
    examples = labelled.select(sanitize_text("url").alias("text"), "rejected").dropna()
    held_out = F.pmod(F.xxhash64("text"), 5) == 0
    table_size = hasher.slots * _NUM_SYMBOLS

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        counts = np.zeros(table_size, np.int64)
        for urls in iter_text_chunks(batches, max_bytes=_CHUNK_BYTES):
            symbols, _, context_rows = hasher.encode(urls)
            for row in context_rows:
                np.add.at(counts, row * _NUM_SYMBOLS + symbols, 1)
        return counts

    def count_ngrams_by_label(df: DataFrame) -> np.ndarray:
        subsets = (df.filter(F.col("rejected") == label) for label in (False, True))
        sums = [
            sum_over_partitions(subset, count_ngrams, table_size) for subset in subsets
        ]
        return np.reshape(sums, (2, hasher.slots, _NUM_SYMBOLS))

    counts = count_ngrams_by_label(examples.filter(~held_out))
    train_model = LikelihoodRatio(hasher, *map(MarkovModel, counts))
    ratio = map_texts(
        lambda urls: pa.array(train_model.per_character(urls)), "text", "double"
    )
    scored = examples.filter(held_out).select(
        F.round(ratio, 2).alias("ratio"), "rejected"
    )
    bins = np.reshape(
        sorted(scored.groupBy("ratio", "rejected").count().collect()), (-1, 3)
    )
    counts += count_ngrams_by_label(examples.filter(held_out))
    return UrlClassifier(
        LikelihoodRatio(hasher, *map(MarkovModel, counts)),
        Calibration.fit(bins[:, :1], bins[:, 1], bins[:, 2]),
    )


def classify_urls(
    pages: DataFrame, rules: Sequence[UrlRule], threshold: float = 0.5
) -> DataFrame:
    """Return ``host``, ``path``, ``rule`` and ``verdict`` for each (``page_id``, ``url``) row.

    The longest matching rule applies, with ties going to the first listed. Matched URLs train a
    classifier, which blocks unmatched URLs whose ``block_probability`` exceeds the threshold. With
    no training data, that probability is 0.5.

    A URL that is null or lacks ``://`` has an empty host and path and matches no rule. URLs are
    never truncated. Duplicate rows are preserved, and empty input returns no rows. Other columns
    are ignored.
    """
    url, url_pattern = sanitize_text("url"), r"://([^/?#]*)([^?#]*)"
    parsed = pages.select(
        "page_id",
        "url",
        ascii_lower(F.regexp_extract(url, url_pattern, 1)).alias("host"),
        F.regexp_extract(url, url_pattern, 2).alias("path"),
    )
    matches = (
        F.when(
            F.concat(F.lit("."), "host").endswith(f".{host}")
            & F.col("path").startswith(path),
            F.struct(F.lit(host + path).alias("rule"), F.lit(verdict).alias("verdict")),
        )
        for verdict, host, path in sorted(
            rules, key=lambda rule: -len(rule.host + rule.path)
        )
    )
    no_rule = F.lit(None).cast("struct<rule: string, verdict: string>")
    with_rules = parsed.withColumn("ruling", F.coalesce(*matches, no_rule))
    model = fit_url_classifier(
        with_rules.withColumn("rejected", F.col("ruling.verdict") == BLOCK)
    )
    prediction = F.when(F.col("block_probability") > threshold, BLOCK).otherwise(ALLOW)
    return with_rules.withColumn(
        "block_probability", model.rejection_probability()
    ).select(
        "page_id",
        "host",
        "path",
        "ruling.rule",
        F.coalesce("ruling.verdict", prediction).alias("verdict"),
        "block_probability",
    )
