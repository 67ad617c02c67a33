"""Utilities for processing text columns with NumPy in chunks of bounded size."""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from comeback.llm.rows import sanitize_text

CHUNK_BYTES = 1 << 20
CHUNK_ROWS = 2048


def iter_chunks(
    texts: pa.Array, max_bytes: int = CHUNK_BYTES, max_rows: int = CHUNK_ROWS
) -> Iterator[pa.Array]:
    """Yield consecutive slices of non-null texts. A text over ``max_bytes`` gets its own slice."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(texts):
        max_stop = np.searchsorted(
            ends, (ends[start - 1] if start else 0) + max_bytes, "right"
        )
        stop = min(max(int(max_stop), start + 1), start + max_rows)
        yield texts.slice(start, stop - start)
        start = stop
    # Python workers are reused, and Arrow's memory pool would otherwise retain its peak allocation.
    pa.default_memory_pool().release_unused()


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], **limits: int
) -> Iterator[pa.Array]:
    """Yield chunks of a partition's ``text`` column using :func:`iter_chunks`."""
    for batch in batches:
        yield from iter_chunks(batch["text"], **limits)


def map_texts(
    function: Callable[[pa.Array], pa.Array],
    text: str | Column,
    result_type: str,
    **limits: int,
) -> Column:
    """Apply ``function`` to chunks of a text column. It must return one value per text."""

    @F.arrow_udf(result_type)
    def map_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [function(chunk) for chunk in iter_chunks(texts, **limits)]
        )

    return map_chunks(sanitize_text(text))


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_list_array(
    values: pa.Array, parent_indices: np.ndarray, num_lists: int
) -> pa.ListArray:
    """Group ``values`` into ``num_lists`` lists by ``parent_indices``, which must be ascending."""
    offsets = np.searchsorted(parent_indices, np.arange(num_lists + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def to_object_array(texts: pa.Array) -> np.ndarray:
    """Convert Arrow strings to a NumPy array of Python objects."""
    return texts.to_numpy(zero_copy_only=False)


def hash_strings(texts: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each text."""
    byte_strings = to_object_array(texts.cast(pa.large_binary()))
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, byte_strings), np.uint64, len(byte_strings)
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser to get a well-mixed hash of each unsigned 64-bit value."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


class TokenizedChunk(NamedTuple):
    """Dictionary-encoded tokens: token ``i`` is ``distinct[codes[i]]``, from text ``owners[i]``."""

    distinct: pa.Array
    codes: np.ndarray
    owners: np.ndarray


def split_words(texts: pa.Array) -> TokenizedChunk:
    """Tokenize on ASCII whitespace.

    Tokens are dictionary-encoded so each distinct token needs processing only once per chunk.
    """
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    non_empty = pc.greater(pc.binary_length(tokens), 0)
    encoded = tokens.filter(non_empty).dictionary_encode()
    parent_indices = pc.list_parent_indices(token_lists).filter(non_empty)
    return TokenizedChunk(
        encoded.dictionary, encoded.indices.to_numpy(), parent_indices.to_numpy()
    )


def to_lowercase_code_points(
    texts: pa.Array, char_class: str, padding: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated lowercase code points of all texts and each segment's start offset.

    Characters outside the regex class ``char_class`` become 0. Each segment is a leading 0, the
    text, and ``padding`` trailing zeros. The final offset is the total number of code points.
    """
    strings = to_object_array(texts)
    suffix = " " * padding
    joined = "".join(f" {text}{suffix}" for text in strings)
    code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32).astype(np.intp)
    unique_points = np.flatnonzero(np.bincount(code_points, minlength=1))
    alphabet = pa.array(map(chr, unique_points), pa.string())
    lookup = np.zeros(unique_points.max(initial=0) + 1, np.uint32)
    lookup[unique_points] = [
        ord(char) for char in to_object_array(pc.utf8_lower(alphabet))
    ]
    lookup[unique_points] *= to_object_array(
        pc.match_substring_regex(alphabet, char_class)
    )
    return lookup[code_points], np.cumsum(
        [0, *(len(text) + 1 + padding for text in strings)]
    )
