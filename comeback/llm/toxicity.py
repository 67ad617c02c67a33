"""Toxic span tagging and document scoring with a conditional random field (CRF).

A token is a run of letters and digits. Its features are its lowercased form, prefixes and suffixes,
so unseen forms of a known stem are recognised. The CRF is trained on token labels from annotated
spans if available. Otherwise a token is labelled toxic if it is in a toxic document and has a
*cue*: a feature that is far more frequent in toxic documents than in clean ones.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from comeback.llm.batches import (
    iter_chunks,
    to_lowercase_code_points,
    to_list_array,
    map_texts,
    splitmix64,
    to_struct_array,
)
from comeback.llm.crf import ChainCrf
from comeback.llm.fitting import Calibration, sample_per_label
from comeback.llm.rows import sanitize_text

_FEATURE_BITS = 22
_FEATURES = 1 << _FEATURE_BITS
_PREFIXES = (3, 4, 5, 6, 7, 8)
_SUFFIXES = (4, 6)
_HASH_BASE = 0x9E3779B97F4A7C15
_CUE_FREQUENCY_RATIO = 10
_CHUNK_BYTES = 1 << 17
_RESULT_SCHEMA = (
    "score double, spans array<struct<start: long, end: long, probability: double>>"
)


class Tokens(NamedTuple):
    """Flattened tokens of a batch: text indices, code point offsets and hashed features."""

    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    features: np.ndarray

    @property
    def follows(self) -> np.ndarray:
        """Whether each token has a preceding token in the same text."""
        return np.diff(self.owners, prepend=-1) == 0


def tokenise(texts: pa.Array) -> Tokens:
    """Extract tokens and their hashed features. The first feature row hashes the full token."""
    code_points, text_offsets = to_lowercase_code_points(
        texts, r"[\p{L}\p{M}\p{N}]", padding=1
    )
    boundaries = np.flatnonzero(np.diff(code_points > 0)) + 1
    starts = boundaries[::2].copy()
    ends = boundaries[1::2].copy()
    # A substring's polynomial hash is a difference of prefix sums, shifted back to its start.
    powers = np.cumprod(np.full(len(code_points), _HASH_BASE, np.uint64))
    inverses = np.cumprod(
        np.full(len(code_points), pow(_HASH_BASE, -1, 1 << 64), np.uint64)
    )
    prefix_sums = np.cumsum(code_points * powers)
    feature_bounds = [
        (starts, ends),
        *((starts, np.minimum(starts + size, ends)) for size in _PREFIXES),
        *((np.maximum(ends - size, starts), ends) for size in _SUFFIXES),
    ]
    features = np.empty((len(feature_bounds), len(starts)), np.int32)
    for feature_type, (low, high) in enumerate(feature_bounds):
        hashes = (prefix_sums[high - 1] - prefix_sums[low - 1]) * inverses[low] + (
            feature_type << 40
        )
        features[feature_type] = splitmix64(hashes) >> (64 - _FEATURE_BITS)
    text_ids = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(starts, text_offsets))
    )
    base_offsets = text_offsets[text_ids] + 1
    return Tokens(text_ids, starts - base_offsets, ends - base_offsets, features)


@dataclass(frozen=True)
class ToxicityModel:
    """A span tagger and the calibration that converts its marginals to a document score."""

    tagger: ChainCrf
    calibration: Calibration

    def assess(self, text: str | Column = "text") -> Column:
        """Return a struct of the text's toxicity probability (``score``) and toxic ``spans``.

        A span is a run of tokens with marginals above 0.5. It has a ``start`` and an exclusive
        ``end`` as zero-based code point offsets, and its highest marginal as ``probability``. Texts
        are never truncated. Null, empty and tokenless texts score 0 and have no spans. The result
        depends only on the text, so duplicates get the same score.
        """
        return map_texts(self._assess, text, _RESULT_SCHEMA, max_bytes=_CHUNK_BYTES)

    def keep_clean(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Keep rows whose ``text`` scores below the threshold, with all columns and duplicates."""
        return docs.filter(self.assess()["score"] < threshold)

    def _assess(self, texts: pa.Array) -> pa.Array:
        tokens = tokenise(texts)
        has_previous = tokens.follows
        marginals = self.tagger.marginals(tokens.features, has_previous)
        doc_features = _calibration_features(tokens, marginals, len(texts))
        flagged = marginals > 0.5
        continues_span = flagged & np.roll(flagged, 1) & has_previous
        first_tokens = np.flatnonzero(flagged & ~continues_span)
        last_tokens = np.flatnonzero(flagged & ~np.roll(continues_span, -1))
        spans = to_struct_array(
            start=tokens.starts[first_tokens],
            end=tokens.ends[last_tokens],
            probability=np.maximum.reduceat(marginals, first_tokens),
        )
        return to_struct_array(
            score=self.calibration.probability(doc_features) * doc_features.any(axis=1),
            spans=to_list_array(spans, tokens.owners[first_tokens], len(texts)),
        )


def fit_toxicity_model(
    labelled: DataFrame,
    spans: str | None = None,
    texts_per_label: int = 2000,
    characters_per_label: int = 4_000_000,
    ridge: float = 0.3,
) -> ToxicityModel:
    """Fit a model on a sample of rows with a ``text`` and a ``toxic`` flag of 0 or 1.

    The sample contains untruncated texts, up to both per-label limits. ``spans`` optionally names
    a column of annotated (``start``, ``end``) code point offsets to use instead of cues. Rows with
    a null flag are dropped and texts are deduplicated. If no token is labelled toxic, as with
    empty input, the model predicts every text as clean.
    """
    examples = labelled.select(
        sanitize_text().alias("text"),
        (F.col("toxic").cast("int") == 1).alias("label"),
        *([F.col(spans).alias("spans")] if spans else []),
    ).filter(F.col("label").isNotNull() & (F.length("text") <= characters_per_label))
    cumulative_chars = F.sum(F.length("text")).over(
        Window.partitionBy("label").orderBy("rank")
    )
    candidates = sample_per_label(examples, texts_per_label).withColumn(
        "so_far", cumulative_chars
    )
    sample = candidates.filter(F.col("so_far") <= characters_per_label).toArrow()
    sample = sample.sort_by([("label", "ascending"), ("rank", "ascending")])

    is_toxic = sample["label"].to_numpy()
    tokens = _tokenise_sample(sample["text"].combine_chunks())
    tags = (
        _span_overlap_mask(tokens, sample["spans"])
        if spans
        else _toxic_cue_mask(tokens, is_toxic)
    )
    if not tags.any():
        all_clean_tagger = ChainCrf(
            np.zeros(0, np.int32), np.zeros(0), bias=-np.inf, coupling=0.0
        )
        return ToxicityModel(
            all_clean_tagger, Calibration(np.zeros(2), intercept=-np.inf)
        )
    tagger = ChainCrf.fit(tokens.features, tokens.follows, tags, ridge)
    doc_features = _calibration_features(
        tokens, tagger.marginals(tokens.features, tokens.follows), len(is_toxic)
    )
    return ToxicityModel(
        tagger, Calibration.fit(doc_features, is_toxic, np.ones(len(is_toxic)))
    )


def _calibration_features(
    tokens: Tokens, marginals: np.ndarray, num_texts: int
) -> np.ndarray:
    """Return each text's all-clean negative log-likelihood and token count, both log-scaled.

    The token count lets the calibration discount the false positives that long texts accumulate.
    """
    clean_nll = np.bincount(
        tokens.owners, -np.log1p(-np.minimum(marginals, 1 - 1e-6)), num_texts
    )
    return np.log1p(
        np.column_stack([clean_nll, np.bincount(tokens.owners, minlength=num_texts)])
    )


def _tokenise_sample(texts: pa.Array) -> Tokens:
    batches, offset = [tokenise(texts[:0])], 0
    for chunk in iter_chunks(texts, _CHUNK_BYTES):
        batch = tokenise(chunk)
        batches.append(batch._replace(owners=batch.owners + offset))
        offset += len(chunk)
    return Tokens(
        *(np.concatenate(field, axis=-1) for field in zip(*batches, strict=True))
    )


def _span_overlap_mask(tokens: Tokens, spans: pa.ChunkedArray) -> np.ndarray:
    """Return a mask of the tokens that overlap an annotated span in their text."""
    flat_spans = pc.list_flatten(spans)
    base_offsets = pc.list_parent_indices(spans).to_numpy() << 32
    starts, ends = (
        base_offsets + pc.struct_field(flat_spans, name).to_numpy()
        for name in ("start", "end")
    )
    num_opened = np.searchsorted(
        np.sort(starts), (tokens.owners << 32) + tokens.ends, "left"
    )
    num_closed = np.searchsorted(
        np.sort(ends), (tokens.owners << 32) + tokens.starts, "right"
    )
    return num_opened > num_closed


def _toxic_cue_mask(tokens: Tokens, is_toxic: np.ndarray) -> np.ndarray:
    """Return a mask of the tokens that are in a toxic text and have a cue feature.

    A cue is at least ten times as frequent in toxic texts as in clean ones, and passes a
    likelihood-ratio test corrected for the number of features. An occurrence counts only if both
    neighbours are new for that word, so near duplicates of one toxic text don't create cues.
    """
    in_toxic_text = is_toxic[tokens.owners]
    if in_toxic_text.all() or not in_toxic_text.any():
        return np.zeros(len(in_toxic_text), bool)
    word_keys = tokens.features[0].astype(np.int64) * 2 + in_toxic_text
    new_neighbours = np.zeros(len(word_keys), np.int8)
    for shift in (1, -1):
        new_neighbours[
            np.unique(word_keys << 32 | np.roll(word_keys, shift), return_index=True)[1]
        ] += 1
    has_new_context = new_neighbours == 2
    toxic_features, toxic_counts = np.unique(
        tokens.features[:, has_new_context & in_toxic_text], return_counts=True
    )
    clean_features = np.sort(
        tokens.features[:, has_new_context & ~in_toxic_text], axis=None
    )
    clean_counts = np.searchsorted(
        clean_features, toxic_features, "right"
    ) - np.searchsorted(clean_features, toxic_features, "left")

    prior = (toxic_counts.sum() + 1) / (
        np.count_nonzero(has_new_context) * len(tokens.features) + 2
    )
    totals = toxic_counts + clean_counts
    log_likelihood_ratio = toxic_counts * np.log(
        toxic_counts / totals / prior
    ) + clean_counts * np.log(np.maximum(clean_counts, 1) / totals / (1 - prior))
    is_cue = np.zeros(_FEATURES, bool)
    is_cue[toxic_features] = (
        toxic_counts / prior >= _CUE_FREQUENCY_RATIO * clean_counts / (1 - prior)
    ) & (log_likelihood_ratio > np.log(len(toxic_features) + 1))
    return in_toxic_text & is_cue[tokens.features].any(axis=0)
