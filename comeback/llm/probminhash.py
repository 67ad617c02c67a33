"""Weighted shingling, probability Jaccard similarity and ProbMinHash signatures."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from comeback.llm.batches import splitmix64, hash_strings, split_words

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


class ShingleBag(NamedTuple):
    """A text's distinct shingle hashes in ascending order, with their occurrence counts."""

    shingles: np.ndarray
    weights: np.ndarray


def build_shingle_bags(texts: pa.Array, size: int) -> list[ShingleBag]:
    """Count the shingles of ``size`` lowercased words per text; a shorter text is one shingle."""
    words = split_words(pc.utf8_lower(texts))
    word_hashes = hash_strings(words.distinct)
    lengths = np.bincount(words.owners, minlength=len(texts))
    # Zero-pad each text so that shingles do not cross text boundaries.
    padded = np.zeros(len(words.codes) + size * len(texts), np.uint64)
    padded[np.arange(len(words.codes)) + size * words.owners] = word_hashes[words.codes]
    shingles = np.zeros(len(padded) - size + 1, np.uint64)
    for offset in range(size):
        shingles = shingles * _GOLDEN_RATIO + padded[offset : offset + len(shingles)]
    starts = np.cumsum(lengths + size) - lengths - size
    stops = starts + np.maximum(lengths - size + 1, 1)
    return [
        ShingleBag(*np.unique(shingles[start:stop], return_counts=True))
        for start, stop in zip(starts, stops, strict=True)
    ]


def compute_signatures(bags: list[ShingleBag], num_slots: int) -> np.ndarray:
    """Return a signature per bag; slots match with probability equal to the bags' similarity.

    Implements ProbMinHash1a (Ertl 2020). Each shingle seeds a Poisson process with its weight as
    the rate. Arrivals are assigned to random slots, and each slot keeps the shingle that arrives
    first. A process stops once it passes the minimum time of every slot in its bag, so a bag costs
    about ``len(bag) + num_slots * log(num_slots)`` arrivals instead of ``len(bag) * num_slots``.
    """
    shingles = np.concatenate([bag.shingles for bag in bags])
    rates = np.concatenate([bag.weights for bag in bags])
    bag_ids = np.repeat(np.arange(len(bags)), [len(bag.shingles) for bag in bags])
    min_times = np.full(len(bags) * num_slots, np.inf)
    signatures = np.zeros(len(bags) * num_slots, np.uint64)
    last_times, num_draws = np.zeros(len(shingles)), 0
    while len(shingles):
        # Draw arrivals in growing batches for the few long-running processes.
        counters = np.arange(
            num_draws + 1, num_draws + num_draws // 2 + 2, dtype=np.uint64
        )
        random_bits = splitmix64(shingles + counters[:, None] * _GOLDEN_RATIO)
        intervals = np.log(((random_bits >> 24) + 0.5) / 2.0**40) / -rates
        times = last_times + np.cumsum(intervals, axis=0)
        slot_ids = bag_ids * num_slots + (
            (random_bits & 0xFFFFFF) * num_slots >> 24
        ).astype(np.intp)
        np.minimum.at(min_times, slot_ids.ravel(), times.ravel())
        min_indices = np.flatnonzero(times == min_times[slot_ids])
        signatures[slot_ids.ravel()[min_indices]] = shingles[
            min_indices % len(shingles)
        ]

        active = np.flatnonzero(
            times[-1] < min_times.reshape(-1, num_slots).max(axis=1)[bag_ids]
        )
        shingles = shingles[active]
        rates = rates[active]
        bag_ids = bag_ids[active]
        last_times = times[-1][active]
        num_draws = num_draws + len(counters)
    return signatures.reshape(-1, num_slots)


def compute_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Split each signature into equal LSH bands and hash each band, with its index, to a long."""
    bands = signatures.reshape(len(signatures), num_bands, -1)
    keys = np.arange(num_bands, dtype=np.uint64)
    for row in range(bands.shape[2]):
        keys = splitmix64(keys * _GOLDEN_RATIO + bands[:, :, row])
    return keys.view(np.int64)


def probability_jaccard(left: ShingleBag, right: ShingleBag) -> float:
    """Return the sum over shared shingles i of ``1 / sum_j max(x_j / x_i, y_j / y_i)``.

    This equals the standard Jaccard similarity when no shingle repeats (Moulton and Jiang 2018).
    With shingles sorted by ``x / y``, the inner sum uses ``y`` before i and ``x`` from i onward.
    """
    _, left_idx, right_idx = np.intersect1d(
        left.shingles, right.shingles, True, return_indices=True
    )
    order = np.argsort(left.weights[left_idx] / right.weights[right_idx])
    x = left.weights[left_idx[order]]
    y = right.weights[right_idx[order]]
    x_part = left.weights.sum() - (np.cumsum(x) - x)
    y_part = right.weights.sum() - y.sum() + (np.cumsum(y) - y)
    return float(np.sum(1 / (x_part / x + y_part / y)))
