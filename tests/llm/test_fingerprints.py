import pytest
from pyspark.sql import functions as F

from comeback.llm.fingerprints import (
    compare_fingerprints,
    fingerprint,
    likeness,
    update_fingerprint,
)
from tests.compare import rows_of
from tests.llm.corpora import make_documents, edge_case_documents


def make_paragraphs(start, stop):
    return "\n".join(f"paragraph {number}" for number in range(start, stop))


def test_fingerprints_match_iff_paragraph_multisets_match(spark):
    groups = [
        ["a\nb\nb", "b\r\n\n  a \nb\n"],
        ["a\nb"],
        ["a b"],
        [None, "", " \n"],
        ["a\n" * 65_536],
    ]
    docs = make_documents(
        spark, [(i, text) for i, group in enumerate(groups) for text in group]
    )
    actual = set(rows_of(docs.select("doc_id", fingerprint())))
    assert len(actual) == len({value for _, value in actual}) == len(groups)


def test_incremental_update_matches_full_recompute(spark):
    edits = [
        ("a\nb\nb", "c\na", "b", "a\na\nb\nc"),
        (None, "x", None, "x"),
        ("x", "", "x", None),
    ]
    edits_df = spark.createDataFrame(
        edits, "text string, added string, removed string, after string"
    )
    old_fingerprint = F.when(F.col("text").isNotNull(), fingerprint())
    is_match = update_fingerprint(old_fingerprint, "added", "removed") == fingerprint(
        "after"
    )
    assert rows_of(edits_df.select(is_match)) == [(True,)] * 3


def test_likeness_estimates_jaccard_similarity(spark):
    offsets = (0, 10, 50, 100)
    docs = make_documents(
        spark, [(offset, make_paragraphs(offset, offset + 100)) for offset in offsets]
    )
    reference = F.lit(make_paragraphs(0, 100))
    comparisons = docs.select(
        "doc_id",
        likeness(fingerprint(), fingerprint(reference)),
        compare_fingerprints("text", "text", reference),
    )
    for offset, estimate, comparison in comparisons.collect():
        assert estimate == pytest.approx((100 - offset) / (100 + offset), abs=0.15)
        assert [other.likeness for other in comparison.others] == [1, estimate]
        assert comparison.others[0].fingerprint == comparison.fingerprint


def test_handles_edge_cases_and_empty_input(spark):
    docs = edge_case_documents(spark)
    fingerprints = rows_of(docs.select(fingerprint()))
    assert len(fingerprints) == 10 and len(set(fingerprints)) == 6
    assert rows_of(docs.limit(0).select(fingerprint())) == []
