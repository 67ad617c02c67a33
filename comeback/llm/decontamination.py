"""Detect benchmark contamination in a corpus with SimHash, using only Spark SQL functions.

1. Each document is split into sliding windows sized to the benchmark items, and each window gets a
   64-bit SimHash of its words (Charikar 2002).
2. Fingerprints are looked up in a multi-index of the item fingerprints (Norouzi, Punjani and
   Fleet 2012), which returns every match within a Hamming radius.
3. Each match gives a candidate start position. The item-length passage at that position is
   verified against the item by the weighted Jaccard similarity of their shingle counts.

One window per position and item length would mean dozens per word. Instead, items of similar length
share a slightly shorter window, with a stride that fits in the remaining words, and each item is
indexed at every window offset. Wherever a copy starts, it therefore contains a complete window.
Verbatim copies are always found, as are copies truncated at the ends by as many words as the
threshold allows. An interior edit flips a few bits of a window's fingerprint, and the copy is found
if the distance stays within ``SearchConfig.reach``. The corpus is not shuffled.
"""

import math
from dataclasses import dataclass
from functools import reduce
from itertools import combinations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comeback.llm.rows import pack_rows, join_decisions, text_key, sanitize_text
from comeback.operators.joins import lookup_join
from comeback.sources.scratch import materialize

_NUM_BLOCKS = 4
_BLOCK_BITS = 16
_SHORT_WORD_LENGTH = 3
_EPSILON = 1e-9
# The majority vote over a window is unrolled, and the JVM limits the size of compiled methods.
_MAX_WINDOW_WIDTH = 63


@dataclass(frozen=True)
class SearchConfig:
    """Match thresholds and the number of index rows to broadcast per pass.

    The index returns all fingerprints within ``radius`` bits and most of those slightly beyond.
    Candidates up to a Hamming distance of ``reach`` are verified.
    """

    radius: int = 7
    reach: int = 12
    shingle_words: int = 5
    threshold: float = 0.8
    index_rows_per_pass: int = 2_000_000

    @property
    def dispensable(self) -> float:
        """The fraction of an item's shingles an equal-length passage can miss and still match."""
        return (1 - self.threshold) / (1 + self.threshold) + _EPSILON


class WindowShape(NamedTuple):
    """A sliding window of ``width`` words that advances by ``stride`` words."""

    width: int
    stride: int

    @property
    def shortest_item(self) -> int:
        """The minimum number of words guaranteed to contain a complete window."""
        return self.width + self.stride - 1


def get_window_shapes() -> list[WindowShape]:
    """Return shapes by increasing width. An item uses the widest that its copies always contain."""
    shapes, num_words = [], 1
    while (width := num_words - num_words // 5) <= _MAX_WINDOW_WIDTH:
        shapes.append(WindowShape(width, stride=num_words // 5 + 1))
        num_words += shapes[-1].stride
    return shapes


def find_contamination(
    docs_df: DataFrame, benchmark_df: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Find the best match per document (``doc_id``, ``text``) and item (``item_id``, ``text``).

    Returns ``doc_id``, ``item_id``, the passage's zero-based ``first_word``, its ``similarity`` and
    the Hamming ``distance`` of the match; uncontaminated documents produce no rows. Words are
    lower-cased runs of letters and digits, so matching ignores case, punctuation and spacing.

    Null or empty texts and items shorter than one shingle never match; if either input is empty,
    so is the result. Texts are never truncated. Ties resolve to the earliest passage. Duplicate
    rows are reported once, and null IDs are treated like any other value. Other columns are
    ignored.
    """
    best_match = F.min(
        F.struct((-F.col("similarity")).alias("loss"), "first_word", "distance")
    )
    return (
        _find_verified_passages(docs_df, benchmark_df, config)
        .groupBy("doc_id", "text_key", "item_id")
        .agg(best_match.alias("best"))
        .selectExpr(
            "doc_id",
            "item_id",
            "best.first_word",
            "-best.loss AS similarity",
            "best.distance",
        )
    )


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Drop rows whose text is flagged by :func:`find_contamination`, preserving all columns."""
    contaminated_df = (
        _find_verified_passages(docs_df, benchmark_df, config)
        .select("text_key")
        .distinct()
    )
    return join_decisions(
        pack_rows(docs_df, text_key()), contaminated_df, "text_key", "left_anti"
    ).select("row.*")


def with_simhash(windows_df: DataFrame, max_width: int) -> DataFrame:
    """Add ``simhash``, the bitwise majority of ``width`` elements of ``hashes`` from ``start``.

    A tree of carry-save adders over whole hashes counts all 64 bits in parallel. Slots beyond a
    window's width are padded with alternating zeros and ones, which cancel out; ties resolve to 0.
    """
    num_slots = max_width | 1
    # Nullable votes would make Spark infer a null check and inline the whole adder tree into it.
    votes = [
        f"IF({i} < width, coalesce(hashes[start + {i}], 0L), {-(i % 2)}L)"
        for i in range(num_slots)
    ]
    # Bias the counter so that its top bit is set exactly when the votes reach a majority.
    top_bit = num_slots.bit_length() - 1
    bias = (1 << top_bit) - (num_slots + 1) // 2
    terms_by_bit = [["-1L"] * (bias >> bit & 1) for bit in range(top_bit + 1)]
    terms_by_bit[0] += votes

    input_cols, level = windows_df.columns, 0
    while any(len(terms) > 1 for terms in terms_by_bit[:top_bit]):
        terms_by_bit, level = _apply_carry_save_layer(terms_by_bit), level + 1
        names = [
            [f"sum{level}_{p}_{i}" for i in range(len(t))]
            for p, t in enumerate(terms_by_bit)
        ]
        sums = zip(sum(terms_by_bit, []), sum(names, []), strict=True)
        windows_df = windows_df.selectExpr(
            *input_cols, *(f"{term} AS {name}" for term, name in sums)
        )
        terms_by_bit = names
    return windows_df.selectExpr(
        *input_cols, f"{' | '.join(terms_by_bit[top_bit])} AS simhash"
    )


def _apply_carry_save_layer(terms_by_bit: list[list[str]]) -> list[list[str]]:
    """Reduce each group of three terms at a bit position to a sum and a carry."""
    reduced: list[list[str]] = [[] for _ in terms_by_bit]
    for bit, terms in enumerate(terms_by_bit[:-1]):
        if len(terms) == 2 and all(len(lower) < 2 for lower in terms_by_bit[:bit]):
            terms = [*terms, "0L"]
        while len(terms) >= 3:
            a, b, c, *terms = terms
            reduced[bit].append(f"{a} ^ {b} ^ {c}")
            reduced[bit + 1].append(f"({a} & {b}) | (({a} ^ {b}) & {c})")
        reduced[bit] += terms
    reduced[-1] += terms_by_bit[-1]
    return reduced


def build_multi_index(fingerprints_df: DataFrame, radius: int) -> DataFrame:
    """Index each ``simhash``, renamed ``indexed``, by every join ``key`` a near match may have.

    Two fingerprints within the radius differ by at most ``radius // 4`` bits in one of their four
    blocks, so each block is indexed with all its variants within that distance.
    """
    return (
        _with_keys(fingerprints_df, radius)
        .withColumnRenamed("simhash", "indexed")
        .drop("width")
    )


def join_within_radius(
    fingerprints_df: DataFrame, index_df: DataFrame, radius: int, probe_radius: int = 0
) -> DataFrame:
    """Join each ``simhash`` to indexed ones of equal ``width`` with ``distance`` up to ``radius``.

    Probing a radius-0 index with ``probe_radius`` gives the same pairs as building the index with
    that radius; the variants are generated on the probe side instead.
    """
    candidates_df = _with_keys(fingerprints_df, probe_radius).join(index_df, "key")
    distances_df = candidates_df.withColumn(
        "distance", F.expr("bit_count(simhash ^ indexed)")
    )
    return distances_df.filter(F.col("distance") <= radius)


def _with_keys(fingerprints_df: DataFrame, radius: int) -> DataFrame:
    keyed_df = fingerprints_df.withColumn("key", F.explode(_block_keys()))
    if radius < _NUM_BLOCKS:
        return keyed_df
    variants = ", ".join(f"key ^ {mask}" for mask in _block_flip_masks(radius))
    return keyed_df.withColumn("key", F.expr(f"explode(array({variants}))"))


def _block_keys() -> Column:
    keys = (
        f"shiftleft(width * {_NUM_BLOCKS}L + {block}, {_BLOCK_BITS})"
        f" | (shiftright(simhash, {block * _BLOCK_BITS}) & {(1 << _BLOCK_BITS) - 1})"
        for block in range(_NUM_BLOCKS)
    )
    return F.expr(f"array({', '.join(keys)})")


def _block_flip_masks(radius: int) -> list[int]:
    return [
        sum(1 << bit for bit in bits)
        for num_flips in range(radius // _NUM_BLOCKS + 1)
        for bits in combinations(range(_BLOCK_BITS), num_flips)
    ]


def _with_words(df: DataFrame, *passthrough_cols: str | Column) -> DataFrame:
    """Tokenise the text into ``words`` and add SimHash input ``hashes`` for all but the last word.

    Short words are hashed together with the next word. Otherwise a few stop words would dominate
    the majority vote, and unrelated windows would get similar fingerprints.
    """
    words = F.array_remove(
        F.split(F.lower(sanitize_text()), r"[^\p{L}\p{M}\p{N}]+"), ""
    )
    hashes = f"""transform(
        slice(words, 1, greatest(size(words) - 1, 0)),
        (word, i) -> xxhash64(word, IF(length(word) <= {_SHORT_WORD_LENGTH}, words[i + 1], NULL)))"""
    return df.select(*passthrough_cols, words.alias("words")).withColumn(
        "hashes", F.expr(hashes)
    )


def _shape_array(shapes: list[WindowShape]) -> str:
    structs = (
        f"named_struct('width', {width}, 'stride', {stride})"
        for width, stride in shapes
    )
    return f"array({', '.join(structs)})"


def _find_candidate_passages(
    docs_df: DataFrame, items_df: DataFrame, config: SearchConfig
) -> DataFrame:
    """Return the item-length passage around each window whose SimHash is near an item window's."""
    all_shapes = get_window_shapes()
    max_missing = (
        f"floor((size(words) - {config.shingle_words - 1}) * {config.dispensable}D)"
    )
    min_intact = f"greatest(size(hashes) - {max_missing}, 1)"
    eligible_shapes = f"filter({_shape_array(all_shapes)}, s -> s.width + s.stride - 1 <= {min_intact})"
    item_windows_df = items_df.selectExpr(
        "item",
        "hashes",
        "size(words) AS item_size",
        f"array_max({eligible_shapes}.width) AS width",
    ).withColumn("start", F.expr("explode(sequence(0, size(hashes) - width))"))
    counts_by_width = dict(item_windows_df.groupBy("width").count().collect())
    shapes = [
        shape for shape in all_shapes if shape.width in counts_by_width
    ] or all_shapes[:1]
    max_width = shapes[-1].width
    item_fingerprints_df = with_simhash(item_windows_df, max_width).selectExpr(
        "item", "item_size", "start AS offset", "width", "simhash"
    )

    starts = (
        "IF(size(hashes) >= width, sequence(0, size(hashes) - width, stride), array())"
    )
    doc_windows_df = (
        _with_words(docs_df, "doc_id", text_key())
        .selectExpr("*", f"inline({_shape_array(shapes)})")
        .selectExpr("*", f"explode({starts}) AS start")
    )
    doc_fingerprints_df = with_simhash(doc_windows_df, max_width)

    # Indexing the variants saves lookups. Large benchmarks probe them instead to save corpus scans.
    total_blocks = sum(counts_by_width.values()) * _NUM_BLOCKS
    variants_fit = (
        total_blocks * len(_block_flip_masks(config.radius))
        <= config.index_rows_per_pass
    )
    index_radius, probe_radius = (
        (config.radius, 0) if variants_fit else (0, config.radius)
    )
    num_passes = max(1, math.ceil(total_blocks / config.index_rows_per_pass))
    max_distance = max(config.radius, config.reach)

    def run_pass(pass_index: int) -> DataFrame:
        shard_df = item_fingerprints_df.filter(
            F.pmod(F.xxhash64("item", "offset"), num_passes) == pass_index
        )
        index_df = F.broadcast(build_multi_index(shard_df, index_radius))
        matches_df = join_within_radius(
            doc_fingerprints_df, index_df, max_distance, probe_radius
        ).selectExpr(
            "doc_id",
            "text_key",
            "item",
            "distance",
            "greatest(start - offset, 0) AS first_word",
            "slice(words, first_word + 1, item_size + least(start - offset, 0)) AS words",
        )
        by_passage = matches_df.groupBy(
            "doc_id", "text_key", "item", "first_word", "words"
        )
        return materialize(by_passage.agg(F.min("distance").alias("distance")))

    return reduce(DataFrame.unionByName, map(run_pass, range(num_passes)))


def _find_verified_passages(
    docs_df: DataFrame, benchmark_df: DataFrame, config: SearchConfig
) -> DataFrame:
    shingle_size = config.shingle_words
    items_df = materialize(
        _with_words(benchmark_df.select("item_id", "text").distinct(), "item_id")
        .filter(F.size("words") >= max(shingle_size, 2))
        .withColumn("item", F.monotonically_increasing_id())
    )
    shingles = (
        f"transform(sequence(1, greatest(size(words) - {shingle_size - 1}, 1)),"
        f" i -> array_join(slice(words, i, {shingle_size}), ' '))"
    )
    item_shingles_df = items_df.selectExpr(
        "item", "item_id", f"sort_array({shingles}) AS wanted"
    ).withColumn(
        "repeated",
        F.expr("array_distinct(filter(wanted, (s, i) -> s = get(wanted, i + 1)))"),
    )
    candidates_df = _find_candidate_passages(docs_df, items_df, config).withColumn(
        "found", F.expr(shingles)
    )
    # Multiset intersection: each shingle contributes the smaller of its two occurrence counts.
    min_count = (
        "least(size(filter(found, x -> x = s)), size(filter(wanted, x -> x = s)))"
    )
    intersection_size = (
        "aggregate(repeated, size(array_intersect(found, wanted)),"
        f" (total, s) -> total + greatest({min_count} - 1, 0))"
    )
    return (
        lookup_join(candidates_df.drop("words"), item_shingles_df, "item", "inner")
        .withColumn("shared", F.expr(intersection_size))
        .withColumn(
            "similarity", F.expr("shared / (size(found) + size(wanted) - shared)")
        )
        .filter(F.col("similarity") >= config.threshold)
    )
