"""Score documents with a log-bilinear language model trained on the corpus itself.

Texts are ASCII-lowercased, split on ASCII whitespace and terminated with an end-of-text token. The
network predicts the most frequent words plus a single rare-word class. Within that class, words are
weighted by their exact corpus counts with add-one smoothing, so probabilities sum to 1 over the
full vocabulary plus one unknown word, as they do for the unigram baseline reported alongside.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comeback.llm.batches import (
    iter_chunks,
    to_list_array,
    hash_strings,
    split_words,
    to_object_array,
    to_struct_array,
    iter_text_chunks,
)
from comeback.llm.fitting import sum_over_partitions
from comeback.llm.log_bilinear import LogBilinear, Softmax
from comeback.llm.rows import sanitize_text
from comeback.operators.joins import lookup_join
from comeback.sources.scratch import materialize

_END, _RARE, _FIRST_WORD = 0, 1, 2
_END_TOKEN_TEXT = ""
_LEXICON_WORD_BYTES = 64
_WORD_COUNT_CHUNK_BYTES = 3 << 20


@dataclass(frozen=True)
class TrainingConfig:
    """Network size and training hyperparameters.

    Training runs for one epoch, with the texts split by hash into ``sweeps`` rounds. In each round,
    every partition trains a local copy of the network and the copies are then averaged. Counts for
    up to ``lexicon_words`` frequent words are shipped in the task closure; all other words are
    looked up with a join.
    """

    network_words: int = 2046
    context: int = 2
    dimensions: int = 16
    sweeps: int = 4
    rate: float = 0.15
    seed: int = 0
    lexicon_words: int = 1 << 18


class EncodedChunk(NamedTuple):
    """A chunk's token IDs, their lexicon counts, and the words missing from the lexicon."""

    owners: np.ndarray
    tokens: np.ndarray
    contexts: np.ndarray
    counts: np.ndarray
    unlisted: pa.ListArray


@dataclass(frozen=True)
class Lexicon:
    """The most frequent ``words``, sorted by descending ``counts``.

    The first ``network_words`` entries form the network's vocabulary.
    """

    words: pa.Array
    counts: np.ndarray
    end_count: int
    network_words: int
    hashes: np.ndarray
    by_hash: np.ndarray

    @classmethod
    def of(
        cls, words: pa.Array, counts: np.ndarray, end_count: int, network_words: int
    ) -> "Lexicon":
        """Build a lexicon with its words indexed by hash."""
        hashes = hash_strings(words)
        order = np.argsort(hashes)
        return cls(
            words,
            counts,
            end_count,
            min(network_words, len(words)),
            hashes[order],
            order,
        )

    def _places(self, query_words: pa.Array) -> np.ndarray:
        """Return each word's lexicon index, or ``len(self.words)`` if it is missing."""
        if not len(self.words):
            return np.zeros(len(query_words), np.intp)
        indices = self.by_hash[
            np.searchsorted(self.hashes[:-1], hash_strings(query_words))
        ]
        is_match = to_object_array(pc.equal(self.words.take(indices), query_words))
        return np.where(is_match, indices, len(self.words))

    def encode(self, texts: pa.Array, context: int) -> EncodedChunk:
        """Encode texts as token IDs, left-padding contexts with end-of-text tokens."""
        words = split_words(pc.ascii_lower(texts))
        word_ids = self._places(words.distinct)[words.codes]
        lengths = np.bincount(words.owners, minlength=len(texts)) + 1
        text_indices = np.repeat(np.arange(len(texts)), lengths)
        word_pos = np.arange(len(word_ids)) + words.owners

        tokens = np.full(len(text_indices), _END)
        tokens[word_pos] = np.where(
            word_ids < self.network_words, word_ids + _FIRST_WORD, _RARE
        )
        counts = np.full(len(text_indices), self.end_count)
        counts[word_pos] = np.append(self.counts, 0)[word_ids]
        offsets = (
            np.arange(len(text_indices)) - (np.cumsum(lengths) - lengths)[text_indices]
        )
        lagged = [
            np.where(offsets >= n, np.roll(tokens, n), _END)
            for n in range(1, context + 1)
        ]
        is_missing = word_ids == len(self.words)
        missing_words = to_list_array(
            words.distinct.take(words.codes[is_missing]),
            words.owners[is_missing],
            len(texts),
        )
        return EncodedChunk(
            text_indices, tokens, np.column_stack(lagged), counts, missing_words
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained ``network`` with the full ``word_counts`` table and corpus totals."""

    network: LogBilinear
    lexicon: Lexicon
    word_counts: DataFrame
    train_tokens: int
    vocabulary: int
    rare_mass: int

    def score(self, docs: DataFrame) -> DataFrame:
        """Compute the base-10 log-probability ``score`` for each row (``doc_id``, ``text``).

        Also returns ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, the
        add-one unigram ``base_score`` and the model's ``perplexity``. Texts are never truncated; a
        null or empty text is scored as a single end-of-text token. Duplicate rows and IDs are
        preserved, identical texts get the same score, and empty input returns no rows. Other
        columns are ignored.
        """
        partial_scores = materialize(
            docs.select(
                "doc_id", _partial_scores(self.network, self.lexicon).alias("tally")
            )
            .select("doc_id", "tally.*")
            .withColumn("row", F.monotonically_increasing_id())
        )
        missing_words = partial_scores.select(
            "row", F.explode("unlisted").alias("word")
        )
        joined = lookup_join(missing_words, self.word_counts, "word", "inner").groupBy(
            "row"
        )
        # Sum as decimals so the result doesn't depend on row order.
        log_sum = F.sum(F.log10(F.col("count") + 1).cast("decimal(18, 15)")).cast(
            "double"
        )
        joined = joined.agg(
            F.count("*").alias("joined_known"), log_sum.alias("joined_logs")
        )
        n_tokens = F.col("n_tokens")
        joined_logs = F.zeroifnull("joined_logs")
        smoothed_total = self.train_tokens + self.vocabulary + 1
        base_score = (
            F.col("all_logs") + joined_logs - n_tokens * float(np.log10(smoothed_total))
        )
        rare_score = (
            F.col("rare_logs")
            + joined_logs
            - F.col("n_rare") * float(np.log10(self.rare_mass))
        )
        score = F.col("network_score") + rare_score
        return partial_scores.join(joined, "row", "left").select(
            "doc_id",
            n_tokens,
            (F.col("n_listed") + F.zeroifnull("joined_known")).alias("n_known"),
            F.lit(self.train_tokens).cast("long").alias("train_tokens"),
            base_score.alias("base_score"),
            score.alias("score"),
            F.pow(10.0, -score / n_tokens).alias("perplexity"),
        )


def fit_language_model(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Count words and train on the ``text`` column, including duplicates; nulls count as empty.

    Word counts are exact. The trained network depends slightly on the input partitioning. Empty
    input returns an untrained model that treats every token as unknown.
    """
    texts = docs.select(sanitize_text().alias("text"))
    partial_counts = texts.mapInArrow(_count_words, "word string, count long")
    word_counts = materialize(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    # Safe to collect: a corpus of N tokens has fewer than sqrt(2 N) distinct counts.
    histogram = sorted(
        word_counts.groupBy("count").agg(F.count("*")).collect(), reverse=True
    )
    counts, words_per_count = np.array(histogram, np.int64).reshape(-1, 2).T
    train_tokens = int(counts @ words_per_count)
    vocab_size = int(words_per_count.sum())
    count_threshold = int(
        counts[np.cumsum(words_per_count) > config.lexicon_words].max(initial=0)
    )
    lexicon = _build_lexicon(word_counts, count_threshold, config.network_words)

    smoothed_counts = (
        np.append([lexicon.end_count, 0], lexicon.counts[: lexicon.network_words]) + 1
    )
    smoothed_counts[_RARE] = max(
        train_tokens + vocab_size + 2 - smoothed_counts.sum(), 1
    )
    network = LogBilinear.untrained(
        smoothed_counts / smoothed_counts.sum(),
        config.context,
        config.dimensions,
        config.seed,
    )
    for round_idx in range(config.sweeps):
        shard = texts.filter(F.pmod(F.xxhash64("text"), config.sweeps) == round_idx)
        learning_rate = config.rate / (1 + round_idx)
        network = _train_round(
            shard, network, lexicon, learning_rate, (config.seed, round_idx)
        )
    return LanguageModel(
        network, lexicon, word_counts, train_tokens, vocab_size, smoothed_counts[_RARE]
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for texts in iter_text_chunks(batches, max_bytes=_WORD_COUNT_CHUNK_BYTES):
        words = split_words(pc.ascii_lower(texts))
        vocab = pa.concat_arrays(
            [words.distinct, pa.array([_END_TOKEN_TEXT], texts.type)]
        )
        counts = np.append(np.bincount(words.codes), len(texts))
        yield pa.record_batch({"word": vocab, "count": counts})


def _build_lexicon(
    word_counts: DataFrame, count_threshold: int, network_words: int
) -> Lexicon:
    is_eligible = (F.col("count") > count_threshold) & (
        F.octet_length("word") <= _LEXICON_WORD_BYTES
    )
    entries = word_counts.filter(
        is_eligible | (F.col("word") == _END_TOKEN_TEXT)
    ).toArrow()
    is_end = pc.field("word") == _END_TOKEN_TEXT
    words = entries.filter(~is_end).sort_by(
        [("count", "descending"), ("word", "ascending")]
    )
    return Lexicon.of(
        words["word"].combine_chunks(),
        words["count"].to_numpy(),
        end_count=sum(entries.filter(is_end)["count"].to_pylist()),
        network_words=network_words,
    )


def _train_round(
    texts: DataFrame,
    network: LogBilinear,
    lexicon: Lexicon,
    learning_rate: float,
    seed: tuple[int, ...],
) -> LogBilinear:
    """Train a network replica per partition and average the parameters, weighted by token count."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        replica = replace(network, parameters=network.parameters.copy())
        squared_grad_sum = np.full_like(replica.parameters, 0.1)
        n_tokens = 0
        rng = np.random.default_rng([*seed, TaskContext.get().partitionId()])
        for chunk in iter_text_chunks(batches):
            encoded = lexicon.encode(chunk, network.context)
            replica.train(
                encoded.contexts, encoded.tokens, squared_grad_sum, learning_rate, rng
            )
            n_tokens += len(encoded.tokens)
        return np.append(replica.parameters, 1.0) * n_tokens

    sums = sum_over_partitions(texts, train_partition, len(network.parameters) + 1)
    if not sums[-1]:
        return network
    return replace(network, parameters=(sums[:-1] / sums[-1]).astype(np.float32))


def _partial_scores(network: LogBilinear, lexicon: Lexicon) -> Column:
    """Return each text's score components that need no join, plus its out-of-lexicon words."""

    def score_chunk(texts: pa.Array, softmax: Softmax) -> pa.Array:
        encoded = lexicon.encode(texts, network.context)
        is_rare = encoded.tokens == _RARE
        log_counts = np.log10(encoded.counts + 1)
        log_probs = softmax.log_probabilities(
            encoded.contexts, encoded.tokens
        ) / np.log(10)
        return to_struct_array(
            n_tokens=np.bincount(encoded.owners),
            n_listed=np.bincount(
                encoded.owners[encoded.counts > 0], minlength=len(texts)
            ),
            n_rare=np.bincount(encoded.owners[is_rare], minlength=len(texts)),
            all_logs=np.bincount(encoded.owners, log_counts),
            rare_logs=np.bincount(encoded.owners, log_counts * is_rare),
            network_score=np.bincount(encoded.owners, log_probs),
            unlisted=encoded.unlisted,
        )

    schema = (
        "n_tokens long, n_listed long, n_rare long, all_logs double, rare_logs double,"
        " network_score double, unlisted array<string>"
    )

    @F.arrow_udf(schema)
    def score_partition(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        softmax = Softmax(network)
        for texts in batches:
            yield pa.concat_arrays(
                [score_chunk(chunk, softmax) for chunk in iter_chunks(texts)]
            )

    return score_partition(sanitize_text())
