"""Helpers for joining per-text decisions back to their source rows."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comeback.operators.joins import lookup_join
from comeback.sources.scratch import materialize

BROADCAST_ROWS = 500_000
# Each Bloom filter page is a 4 KB Spark bitmap, so this caps the filter at 64 MB.
MAX_BLOOM_PAGES = 1 << 14
_PAGE_BITS = 1 << 15
_BITS_PER_KEY = 16
_NUM_HASHES = 3


def sanitize_text(column: str | Column = "text") -> Column:
    """Normalize text for all operators: replace invalid UTF-8 and convert null to empty."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def ascii_lower(column: Column) -> Column:
    """Lowercase ASCII letters only."""
    return F.translate(column, ascii_uppercase, ascii_lowercase)


def text_key() -> Column:
    """Return a 128-bit digest of the text. Unlike ``doc_id``, it is never null or ambiguous."""
    return F.unhex(F.substring(F.sha2(sanitize_text(), 256), 1, 32)).alias("text_key")


def pack_rows(df: DataFrame, *columns: str | Column) -> DataFrame:
    """Select ``columns`` and nest the input columns in a ``row`` struct to avoid name clashes."""
    return df.select(F.struct("*").alias("row"), *columns)


def materialize_for_join(df: DataFrame) -> DataFrame:
    """Materialize a narrow DataFrame and add a broadcast hint if its row count is small enough."""
    materialized = materialize(df)
    return (
        F.broadcast(materialized)
        if materialized.count() <= BROADCAST_ROWS
        else materialized
    )


def join_decisions(
    df: DataFrame, decisions: DataFrame, key: str, how: str
) -> DataFrame:
    """Join a wide ``df`` to narrow ``decisions``, shuffling as few wide rows as possible.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``, and the join is null-safe. If
    ``decisions`` is too large to broadcast, a size-bounded Bloom filter of its keys prefilters the
    rows sent to the exact join. The false positive rate is about 0.5% up to 30 million decisions
    and 8% at 100 million. Both strategies return the same result.
    """
    materialized = materialize(decisions)
    count = materialized.count()
    if count <= BROADCAST_ROWS:
        return lookup_join(df, F.broadcast(materialized), key, how)
    pages = min(count * _BITS_PER_KEY // _PAGE_BITS + 1, MAX_BLOOM_PAGES)
    candidates, unmatched = split_by_bloom_filter(df, materialized, key, pages)
    joined = lookup_join(candidates, materialized, key, how)
    if how in ("inner", "left_semi"):
        return joined
    return joined.unionByName(unmatched, allowMissingColumns=True)


def split_by_bloom_filter(
    df: DataFrame, lookup: DataFrame, key: str, pages: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows whose key may be in ``lookup`` and the rest.

    Uses a blocked Bloom filter: each key hashes to a few bits in one of the broadcast ``pages``.
    """
    # Cast to string so that equal numbers of different widths get the same hash.
    key_expr = f"string(`{key}`)"
    page_expr = f"pmod(xxhash64({key_expr}), {pages}) AS _page"
    bit_exprs = [
        f"int(pmod(xxhash64({key_expr}, {probe}), {_PAGE_BITS}))"
        for probe in range(_NUM_HASHES)
    ]
    bitmaps = (
        lookup.selectExpr(f"`{key}`", page_expr)
        # Shuffle the keys first: they are far smaller than each task's partially aggregated pages.
        .repartition("_page")
        .selectExpr("_page", f"explode(array({', '.join(bit_exprs)})) AS bit")
        .groupBy("_page")
        .agg(F.bitmap_construct_agg("bit").alias("_bitmap"))
    )
    all_bits_set = " AND ".join(
        f"getbit(int(conv(hex(substr(_bitmap, int({bit} div 8) + 1, 1)), 16, 10)), {bit} % 8) = 1"
        for bit in bit_exprs
    )
    probed = lookup_join(
        df.selectExpr("*", page_expr), F.broadcast(materialize(bitmaps)), "_page"
    )
    candidates, unmatched = (
        probed.filter(f"({all_bits_set}) IS {outcome}").drop("_page", "_bitmap")
        for outcome in ("TRUE", "NOT TRUE")
    )
    return candidates, unmatched
