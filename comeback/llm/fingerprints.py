"""Homomorphic fingerprints of a text's multiset of paragraphs (Bellare and Micciancio 1997).

Each paragraph is hashed to a wide vector with SHAKE-128, and a fingerprint is the sum of those
vectors modulo powers of two. It is therefore independent of paragraph order and can be updated
incrementally from just the inserted and deleted paragraphs. The vector has two parts:

- 32 uniform lanes modulo 2**32, so that equal fingerprints imply equal multisets;
- 128 lanes of +1 or -1 modulo 2**16, whose inner products estimate the overlap of two multisets.

The width protects against accidental collisions, not adversarial ones. A paragraph is a line
stripped of leading and trailing ASCII whitespace; blank lines are ignored.
"""

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from comeback.llm.batches import (
    iter_chunks,
    to_list_array,
    map_texts,
    to_object_array,
    to_struct_array,
)
from comeback.llm.rows import sanitize_text

_IDENTITY_LANES, _SKETCH_LANES = 32, 128
_STATE_DTYPE = np.dtype(
    [("identity", "<u4", _IDENTITY_LANES), ("sketch", "<i2", _SKETCH_LANES)]
)
_DIGEST_DTYPE = np.dtype(
    [("identity", "<u4", _IDENTITY_LANES), ("signs", "u1", _SKETCH_LANES // 8)]
)
_PARAGRAPHS_PER_BATCH = 1 << 14


def fingerprint(text: str | Column = "text") -> Column:
    """Compute the binary fingerprint of a text of any length; all zeros if it is null or blank.

    The result depends only on the text, so duplicate rows get equal fingerprints.
    """
    return map_texts(lambda texts: _pack_states(_compute_states(texts)), text, "binary")


def update_fingerprint(
    previous: str | Column, inserted: str | Column, deleted: str | Column
) -> Column:
    """Update a fingerprint, adding the paragraphs in ``inserted`` and removing those in ``deleted``.

    A null fingerprint or text is treated as having no paragraphs.
    """

    @F.arrow_udf("binary")
    def update(fingerprints: pa.Array, added: pa.Array, removed: pa.Array) -> pa.Array:
        states = _unpack_states(fingerprints).copy()
        added_states = _compute_states(added)
        removed_states = _compute_states(removed)
        for field in _STATE_DTYPE.names:
            states[field] += added_states[field] - removed_states[field]
        return _pack_states(states)

    return update(previous, sanitize_text(inserted), sanitize_text(deleted))


def likeness(left: str | Column, right: str | Column) -> Column:
    """Estimate paragraph-level Jaccard similarity, between 0 and 1, from two fingerprints.

    Equal fingerprints score exactly 1; otherwise the standard error is about 0.05.
    """

    @F.arrow_udf("double")
    def compute_similarity(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
        return pa.array(
            _estimate_similarity(
                _unpack_states(left_batch), _unpack_states(right_batch)
            )
        )

    return compute_similarity(left, right)


def compare_fingerprints(
    text: str | Column, other_text: str | Column, *extra_texts: str | Column
) -> Column:
    """Fingerprint ``text`` and compare it with one or more other texts.

    Returns a struct of its ``fingerprint`` and an ``others`` array holding each other text's
    ``fingerprint`` and its similarity to ``text`` (``likeness``).
    """

    @F.arrow_udf(
        "fingerprint binary, others array<struct<fingerprint: binary, likeness: double>>"
    )
    def compare(*columns: pa.Array) -> pa.Array:
        base_states, *other_states = map(_compute_states, columns)
        comparisons = to_struct_array(
            fingerprint=_pack_states(np.column_stack(other_states).ravel()),
            likeness=np.column_stack(
                [_estimate_similarity(base_states, other) for other in other_states]
            ).ravel(),
        )
        row_indices = np.arange(len(comparisons)) // len(other_states)
        return to_struct_array(
            fingerprint=_pack_states(base_states),
            others=to_list_array(comparisons, row_indices, len(base_states)),
        )

    return compare(*map(sanitize_text, (text, other_text, *extra_texts)))


def _compute_states(texts: pa.Array) -> np.ndarray:
    return np.concatenate(
        [_compute_chunk_states(chunk) for chunk in iter_chunks(texts)]
    )


def _compute_chunk_states(texts: pa.Array) -> np.ndarray:
    paragraphs_by_text = [
        list(filter(None, map(bytes.strip, text.splitlines())))
        for text in to_object_array(texts.cast(pa.large_binary()))
    ]
    paragraphs = [paragraph for group in paragraphs_by_text for paragraph in group]
    row_indices = np.repeat(np.arange(len(texts)), list(map(len, paragraphs_by_text)))
    states = np.zeros(len(texts), _STATE_DTYPE)
    for start in range(0, len(paragraphs), _PARAGRAPHS_PER_BATCH):
        batch = slice(start, start + _PARAGRAPHS_PER_BATCH)
        hashes = (
            hashlib.shake_128(paragraph).digest(_DIGEST_DTYPE.itemsize)
            for paragraph in paragraphs[batch]
        )
        digests = np.frombuffer(b"".join(hashes), _DIGEST_DTYPE)
        signs = np.unpackbits(digests["signs"], axis=1).astype(np.int16) * 2 - 1
        rows, offsets = np.unique(row_indices[batch], return_index=True)
        states["identity"][rows] += np.add.reduceat(
            digests["identity"], offsets, dtype=np.uint32
        )
        states["sketch"][rows] += np.add.reduceat(signs, offsets, dtype=np.int16)
    return states


def _estimate_similarity(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    a = left["sketch"].astype(np.float64)
    b = right["sketch"].astype(np.float64)
    intersection = np.vecdot(a, b)
    estimate = intersection / np.maximum(
        np.vecdot(a, a) + np.vecdot(b, b) - intersection, 1
    )
    return np.where(left == right, 1.0, estimate.clip(0, np.nextafter(1, 0)))


def _pack_states(states: np.ndarray) -> pa.Array:
    return pa.array([state.tobytes() for state in states], pa.binary())


def _unpack_states(fingerprints: pa.Array) -> np.ndarray:
    filled = fingerprints.fill_null(bytes(_STATE_DTYPE.itemsize))
    return np.frombuffer(
        b"".join(to_object_array(filled.cast(pa.binary(_STATE_DTYPE.itemsize)))),
        _STATE_DTYPE,
    )
