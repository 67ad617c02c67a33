"""Exact corpus token counts, computed from a histogram of document token lengths.

Texts are tokenized once and only the histogram is shuffled. A corpus of T tokens has fewer than
``sqrt(2 T) + 1`` distinct lengths, and all context limit statistics are sums over those lengths.
"""

import base64
import os
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from comeback.llm.batches import iter_chunks, to_object_array
from comeback.llm.rows import sanitize_text
from comeback.sources.scratch import materialize

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
# Pre-tokenization pattern that byte-level BPE applies before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# tiktoken's pre-tokenizer overflows the stack on about a million characters of the same class.
_MAX_SAFE_CHARACTERS = 200_000


def token_length(text: str | Column = "text", vocab_path: str | None = None) -> Column:
    """Return the token count of a text of any length, or 0 if it is null or empty.

    ``vocab_path`` is a ``.tiktoken`` rank file, by default in ``TOKENIZER_DIR``. It is read on the
    driver and sent to the executors. Special token strings are encoded as ordinary text.
    """
    path = Path(vocab_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
    entries = map(bytes.split, path.read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}

    @F.arrow_udf("long")
    def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        text_encoder, piece_encoder = (
            tiktoken.Encoding(
                "corpus", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
            )
            for pattern in (SPLIT_PATTERN, r"(?s).+")
        )

        def count_tokens(text: str) -> int:
            if len(text) <= _MAX_SAFE_CHARACTERS:
                return len(text_encoder.encode_ordinary(text))
            pieces = regex.finditer(SPLIT_PATTERN, text)
            return sum(len(piece_encoder.encode_ordinary(piece[0])) for piece in pieces)

        for texts in batches:
            counts = (
                count_tokens(text)
                for chunk in iter_chunks(texts)
                for text in to_object_array(chunk)
            )
            yield pa.array(np.fromiter(counts, np.int64, len(texts)))

    return count_tokens_udf(sanitize_text(text))


def length_histogram(docs: DataFrame, vocab_path: str | None = None) -> DataFrame:
    """Return one row per distinct token length ``n_tokens`` of the ``text`` column.

    ``documents`` counts the documents of exactly that length. ``longer_documents`` counts those
    that exceed it, and ``longer_tokens`` is their token total. ``quantile`` is the fraction of
    documents that fit in a context of that length, and ``truncated_tokens`` is the corpus size
    after truncating to it. Every row also has ``total_documents`` and ``total_tokens``.

    Null and empty texts have length 0, ties and duplicate rows are all counted, and empty input
    returns no rows. Other columns are ignored.
    """
    lengths = docs.select(token_length("text", vocab_path).alias("n_tokens"))
    counts = materialize(
        lengths.groupBy("n_tokens").agg(F.count("*").alias("documents"))
    )
    counts = counts.selectExpr(
        "*", "n_tokens * documents AS tokens", "n_tokens div 256 AS band"
    )

    def sum_preceding(column: str, window: Window) -> Column:
        preceding = window.rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum(column).over(preceding), F.lit(0))

    # Compute suffix sums per length band so that only the band totals go to a single partition.
    global_window = Window.orderBy(F.desc("band"))
    band_window = Window.partitionBy("band").orderBy(F.desc("n_tokens"))
    measures = ("documents", "tokens")
    bands = counts.groupBy("band").agg(*(F.sum(name).alias(name) for name in measures))
    bands = bands.select(
        "band",
        *(
            sum_preceding(name, global_window).alias(f"beyond_{name}")
            for name in measures
        ),
        *(
            F.sum(name).over(Window.partitionBy()).alias(f"total_{name}")
            for name in measures
        ),
    )
    suffix_sums = {
        f"longer_{name}": F.col(f"beyond_{name}") + sum_preceding(name, band_window)
        for name in measures
    }
    return (
        counts.join(bands, "band")
        .withColumns(suffix_sums)
        .selectExpr(
            "n_tokens",
            "documents",
            "longer_documents",
            "longer_tokens",
            "(total_documents - longer_documents) / total_documents AS quantile",
            "total_tokens - longer_tokens + n_tokens * longer_documents AS truncated_tokens",
            "total_documents",
            "total_tokens",
        )
    )


def length_quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """Return, per ``share``, the smallest ``n_tokens`` that covers that fraction of documents."""
    exploded = histogram.withColumn(
        "share", F.explode(F.lit([float(p) for p in probabilities]))
    )
    candidates = exploded.filter("quantile >= share")
    return candidates.groupBy("share").agg(F.min("n_tokens").alias("n_tokens"))


def truncated_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Count the documents truncated and the tokens remaining for each ``context_limit``."""
    limits_array = F.lit(list(limits)).cast("array<long>")
    exploded = histogram.withColumn("context_limit", F.explode(limits_array))
    over_limit_sql = "coalesce(max(IF(n_tokens > context_limit, {}, NULL)), 0)"
    suffix_sums = exploded.groupBy("context_limit", "total_tokens").agg(
        F.expr(over_limit_sql.format("longer_documents + documents")).alias(
            "longer_documents"
        ),
        F.expr(over_limit_sql.format("longer_tokens + n_tokens * documents")).alias(
            "longer_tokens"
        ),
    )
    return suffix_sums.selectExpr(
        "context_limit",
        "longer_documents",
        "total_tokens - longer_tokens + context_limit * longer_documents AS truncated_tokens",
    )
