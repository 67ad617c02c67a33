"""A linear-chain conditional random field (CRF) with binary tags.

The score of a tag sequence is the sum of the logits of the tokens tagged 1, plus ``coupling`` for
each adjacent pair tagged 1; any 2x2 transition matrix reduces to this form. Sequences are
concatenated, and the ``has_previous`` mask is false at the first token of each.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from comeback.llm.fitting import minimise_lbfgs

_MAX_LOGIT = 30.0
_PREFILTER_SIZE = 1 << 18
_TOKENS_PER_BATCH = 1 << 14


class Posterior(NamedTuple):
    """Per-token marginals of tag 1, expected 1-to-1 transition count and log partition function."""

    marginals: np.ndarray
    expected_pairs: float
    log_partition: float


def forward_backward(
    logits: np.ndarray, has_previous: np.ndarray, coupling: float
) -> Posterior:
    """Run exact inference over all sequences, in batches split at sequence boundaries."""
    if not len(logits):
        return Posterior(np.zeros(0), 0.0, 0.0)
    starts = np.flatnonzero(~has_previous)
    splits = starts[1:][np.diff(starts // _TOKENS_PER_BATCH) > 0]
    batches = zip(np.split(logits, splits), np.split(has_previous, splits), strict=True)
    marginals, pairs, log_partitions = zip(
        *(_compute_posterior(*batch, coupling) for batch in batches), strict=True
    )
    return Posterior(np.concatenate(marginals), sum(pairs), sum(log_partitions))


def _compute_posterior(
    logits: np.ndarray, has_previous: np.ndarray, coupling: float
) -> Posterior:
    """Run the forward and backward passes, representing messages as odds."""
    odds = np.exp(logits)
    transitions = np.where(has_previous, np.exp(coupling), 1.0)
    ones = np.ones(len(odds))
    forward = _solve_fractional_recurrence(odds * transitions, odds, ones)
    backward = _solve_fractional_recurrence(
        (odds * np.roll(transitions, -1))[::-1], odds[::-1], ones
    )[::-1]
    joint = forward * backward / odds
    pair_weights = transitions[1:] * forward[:-1] * backward[1:]
    pair_probs = pair_weights / (1 + forward[:-1] + backward[1:] + pair_weights)
    return Posterior(
        joint / (1 + joint), pair_probs[has_previous[1:]].sum(), np.log1p(forward).sum()
    )


def _solve_fractional_recurrence(
    a: np.ndarray, b: np.ndarray, c: np.ndarray
) -> np.ndarray:
    """Solve ``x[t] = (a[t] * x[t-1] + b[t]) / (c[t] * x[t-1] + 1)`` for all t, starting from 0.

    Two consecutive steps compose into one of the same form, so each recursive call halves the
    problem. This takes linear work in vectorised operations, regardless of sequence length.
    """
    if len(a) == 1:
        return b
    even = slice(0, len(a) - 1, 2)
    odd = slice(1, None, 2)
    scale = 1 / (c[odd] * b[even] + 1)
    values = b.copy()
    values[odd] = _solve_fractional_recurrence(
        (a[odd] * a[even] + b[odd] * c[even]) * scale,
        (a[odd] * b[even] + b[odd]) * scale,
        (c[odd] * a[even] + c[even]) * scale,
    )
    previous = values[1:-1:2]
    values[2::2] = (a[2::2] * previous + b[2::2]) / (c[2::2] * previous + 1)
    return values


def _find_feature_occurrences(
    vocabulary: np.ndarray, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the token and vocabulary indices of features found in the sorted ``vocabulary``."""
    # Prefilter on the low bits: a lookup table that fits in the CPU cache rejects most features.
    prefilter = np.zeros(_PREFILTER_SIZE, bool)
    prefilter[vocabulary & (_PREFILTER_SIZE - 1)] = True
    token_indices, feature_indices = [], []
    for feature_row in features:
        candidates = np.flatnonzero(prefilter[feature_row & (_PREFILTER_SIZE - 1)])
        positions = np.searchsorted(vocabulary[:-1], feature_row[candidates])
        is_match = vocabulary[positions] == feature_row[candidates]
        token_indices.append(candidates[is_match])
        feature_indices.append(positions[is_match])
    return np.concatenate(token_indices), np.concatenate(feature_indices)


@dataclass(frozen=True)
class ChainCrf:
    """A fitted CRF. A token's logit is ``bias`` plus the ``weights`` of its ``known`` features."""

    known: np.ndarray
    weights: np.ndarray
    bias: float
    coupling: float

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        has_previous: np.ndarray,
        tags: np.ndarray,
        l2_penalty: float,
    ) -> "ChainCrf":
        """Maximise the L2-regularised conditional likelihood of the boolean ``tags``.

        ``features`` has one column of integers per token. As is usual for CRFs, only features
        observed with tag 1 get a weight.
        """
        vocabulary = np.unique(features[:, tags])
        num_features = len(vocabulary)
        token_indices, feature_indices = _find_feature_occurrences(vocabulary, features)
        num_pairs = np.count_nonzero(tags[1:] & tags[:-1] & has_previous[1:])
        # Precondition by each parameter's occurrence count to even out the curvature.
        counts = np.append(
            np.bincount(feature_indices, minlength=num_features), [len(tags), num_pairs]
        )
        scales = 1 / np.sqrt(1 + 0.002 * counts)

        def loss(point: np.ndarray) -> tuple[float, np.ndarray]:
            params = point * scales
            bias = params[-2]
            coupling = _clip_logits(params[-1])
            logits = _clip_logits(
                bias + np.bincount(token_indices, params[feature_indices], len(tags))
            )
            posterior = forward_backward(logits, has_previous, coupling)
            errors = posterior.marginals - tags
            gradient = np.append(
                np.bincount(feature_indices, errors[token_indices], num_features),
                [errors.sum(), posterior.expected_pairs - num_pairs],
            )
            log_loss = (
                posterior.log_partition - logits[tags].sum() - coupling * num_pairs
            )
            return (
                log_loss + l2_penalty / 2 * params @ params,
                (gradient + l2_penalty * params) * scales,
            )

        initial_params = np.zeros(num_features + 2)
        initial_params[-2] = np.log((tags.sum() + 1) / (len(tags) + 2))
        fitted = minimise_lbfgs(loss, initial_params / scales, 1e-3) * scales
        return cls(
            vocabulary,
            fitted[:num_features],
            float(fitted[-2]),
            float(_clip_logits(fitted[-1])),
        )

    def marginals(self, features: np.ndarray, has_previous: np.ndarray) -> np.ndarray:
        """Return each token's probability of tag 1, conditioned on its whole sequence."""
        token_indices, feature_indices = _find_feature_occurrences(self.known, features)
        logits = self.bias + np.bincount(
            token_indices, self.weights[feature_indices], len(has_previous)
        )
        return forward_backward(
            _clip_logits(logits), has_previous, self.coupling
        ).marginals


def _clip_logits(logits: np.ndarray) -> np.ndarray:
    return np.clip(logits, -_MAX_LOGIT, _MAX_LOGIT)
