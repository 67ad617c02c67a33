"""Language identification by kernel ridge regression on a string kernel.

The kernel is the blended spectrum presence kernel: the number of character n-grams, up to a maximum
length, that two texts share, normalised to 1 for equal texts. The Nystroem approximation
restricts the one-versus-rest solution to the span of a few landmark texts per language. Its
coefficients are premultiplied with the landmarks, so scoring a batch takes one matrix product.
"""

from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comeback.llm.batches import (
    iter_chunks,
    to_lowercase_code_points,
    map_texts,
    to_object_array,
    to_struct_array,
)
from comeback.llm.fitting import sample_per_label, sum_over_partitions
from comeback.llm.rows import sanitize_text
from comeback.sources.scratch import materialize

UNDETERMINED = "und"
MAX_LANDMARKS = 8192
_LETTER = r"\p{L}"
_TEXTS_PER_BATCH = 32
_RESULT_SCHEMA = "lang_pred string, score double"


@dataclass(frozen=True)
class NgramHasher:
    """Hashes n-grams of 1 to ``longest`` lower-cased letters and separators to ``2**bits`` buckets."""

    longest: int = 4
    bits: int = 16

    def presence(self, texts: pa.Array) -> np.ndarray:
        """Return a boolean matrix with one row per text, marking the buckets of its n-grams."""
        code_points, offsets = to_lowercase_code_points(
            texts, r"[\p{L}\p{M}]", padding=self.longest
        )
        row_offsets = np.repeat(np.arange(len(texts)) << self.bits, np.diff(offsets))
        # N-grams starting in the padding would overlap the next text, so route them to a dummy row.
        row_offsets[offsets[1:, None] - 1 - np.arange(self.longest)] = (
            len(texts) << self.bits
        )
        features = np.zeros((len(texts) + 1) << self.bits, bool)
        hashes = np.ones(len(code_points) - self.longest, np.uint32)
        for i in range(self.longest):
            hashes = (hashes + code_points[i : i + len(hashes)]) * np.uint32(0x9E3779B1)
            features[row_offsets[: len(hashes)] + (hashes >> (32 - self.bits))] = True
        return features.reshape(len(texts) + 1, -1)[:-1]


def _row_norms(features: np.ndarray) -> np.ndarray:
    return np.sqrt([[np.count_nonzero(row)] for row in features])


@dataclass(frozen=True)
class LanguageIdentifier:
    """A fitted classifier, with a column of n-gram ``weights`` for each of its ``languages``."""

    spectrum: NgramHasher
    languages: list[str]
    weights: np.ndarray

    def identify(self, text: str | Column = "text") -> Column:
        """Predict the language of a text, returning a struct of ``lang_pred`` and ``score``.

        The score is the predicted language's fraction of the positive outputs. Texts are never
        truncated. Texts that are null, empty or have no letters get ``und`` with score 0. Ties
        resolve to the language that sorts first. The result depends only on the text.
        """
        return map_texts(
            self._identify, text, _RESULT_SCHEMA, max_rows=_TEXTS_PER_BATCH
        )

    def keep_identified(
        self,
        docs_df: DataFrame,
        languages: Collection[str] | None = None,
        min_score: float = 0.5,
    ) -> DataFrame:
        """Filter to rows whose ``text`` is in one of ``languages`` with at least ``min_score``.

        All columns and duplicate rows are preserved. Defaults to all trained languages; ``und`` is
        kept only if explicitly requested.
        """
        allowed_languages = (
            set(self.languages) - {UNDETERMINED} if languages is None else languages
        )
        prediction = self.identify()
        passes_threshold = (prediction["score"] >= min_score) | (
            prediction["lang_pred"] == UNDETERMINED
        )
        return docs_df.filter(
            prediction["lang_pred"].isin(sorted(allowed_languages)) & passes_threshold
        )

    def _identify(self, texts: pa.Array) -> pa.Array:
        features = self.spectrum.presence(texts)
        scores = np.zeros((len(texts), len(self.languages) + 1))
        scores[:, :-1] = features.astype(np.float32) @ self.weights
        scores[:, -1] = -np.inf
        has_letter = to_object_array(pc.match_substring_regex(texts, _LETTER))
        best_indices = np.where(has_letter, scores.argmax(axis=1), len(self.languages))
        positive_scores = np.maximum(scores, 0) * has_letter[:, None]
        return to_struct_array(
            lang_pred=pa.array([*self.languages, UNDETERMINED]).take(best_indices),
            score=positive_scores.max(axis=1)
            / np.maximum(positive_scores.sum(axis=1), 1e-30),
        )


def fit_language_identifier(
    labelled_df: DataFrame,
    texts_per_language: int = 2000,
    landmarks_per_language: int = 64,
    l2_penalty: float = 0.01,
    hasher: NgramHasher = NgramHasher(),
) -> LanguageIdentifier:
    """Train a classifier on up to ``texts_per_language`` untruncated texts per ``lang``.

    Rows with a null language or no letters in their ``text`` are dropped, and texts are
    deduplicated. If no rows remain, the model predicts ``und`` for every text.
    """
    valid_df = labelled_df.select(
        sanitize_text().alias("text"), F.col("lang").alias("label")
    )
    valid_df = valid_df.filter(
        F.col("label").isNotNull() & F.col("text").rlike(_LETTER)
    )
    sample_df = materialize(
        sample_per_label(valid_df, texts_per_language).repartition("rank")
    )
    languages, landmarks = _collect_landmarks(sample_df, landmarks_per_language, hasher)
    weights = np.zeros((1 << hasher.bits, len(languages)), np.float32)
    if not languages:
        return LanguageIdentifier(hasher, languages, weights)
    active_buckets = np.flatnonzero(landmarks.any(axis=0))
    basis = (landmarks[:, active_buckets] / _row_norms(landmarks).astype(np.float32)).T
    num_landmarks = len(landmarks)

    def accumulate_normal_equations(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        sums = np.zeros((num_landmarks, num_landmarks + len(languages)))
        for batch in batches:
            feature_chunks = map(
                hasher.presence, iter_chunks(batch["text"], max_rows=_TEXTS_PER_BATCH)
            )
            kernel = np.vstack(
                [
                    chunk[:, active_buckets] @ basis / _row_norms(chunk)
                    for chunk in feature_chunks
                ]
            )
            targets = to_object_array(batch["label"])[:, None] == np.array(
                languages, object
            )
            sums += kernel.T @ np.hstack([kernel, targets])
        return sums.ravel()

    sums = sum_over_partitions(
        sample_df,
        accumulate_normal_equations,
        num_landmarks * (num_landmarks + len(languages)),
    )
    gram, moments = np.hsplit(sums.reshape(num_landmarks, -1), [num_landmarks])
    penalty = l2_penalty * (basis.T @ basis) + 1e-6 * np.eye(num_landmarks)
    weights[active_buckets] = basis @ np.linalg.solve(gram + penalty, moments)
    return LanguageIdentifier(hasher, languages, weights)


def _collect_landmarks(
    sample_df: DataFrame, landmarks_per_language: int, hasher: NgramHasher
) -> tuple[list[str], np.ndarray]:
    """Return the languages and their top-ranked texts' features, collected as fixed-size bitmaps."""

    def pack_features(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(bytes, np.packbits(hasher.presence(texts), axis=1)), pa.binary()
        )

    bits = map_texts(pack_features, "text", "binary", max_rows=_TEXTS_PER_BATCH)
    landmarks_df = sample_df.filter(F.col("rank") <= landmarks_per_language).select(
        "label", "rank", bits.alias("bits")
    )
    rows = landmarks_df.orderBy("label", "rank").take(MAX_LANDMARKS + 1)
    if len(rows) > MAX_LANDMARKS:
        raise ValueError(f"more than {MAX_LANDMARKS} landmarks; use fewer per language")
    flat_bits = np.unpackbits(
        np.frombuffer(b"".join(row.bits for row in rows), np.uint8)
    )
    return sorted({row.label for row in rows}), flat_bits.view(bool).reshape(
        -1, 1 << hasher.bits
    )
