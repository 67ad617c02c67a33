"""Tests for joining decision tables that are too large to broadcast."""

from collections import Counter

import pytest

from comeback.llm import rows
from comeback.llm.rows import join_decisions, split_by_bloom_filter
from tests.compare import rows_of
from tests.llm.corpora import physical_plan


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_saturated_bloom_filter_does_not_change_join_result(spark, monkeypatch, how):
    monkeypatch.setattr(rows, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(rows, "MAX_BLOOM_PAGES", 2)
    keys = [*range(300), 3, 3, 4, None]
    wide_df = spark.createDataFrame(
        [(key, f"text {key}") for key in keys], "key long, text string"
    )
    decisions = spark.range(0, 90_000, 3).selectExpr(
        "nullif(int(id), 0) AS key", "1 AS verdict"
    )
    matched = [
        (key, f"text {key}") for key in keys if key is None or (key and key % 3 == 0)
    ]
    unmatched = [(key, f"text {key}") for key in keys if key not in dict(matched)]
    expected = {
        "inner": [(*row, 1) for row in matched],
        "left": [(*row, 1) for row in matched] + [(*row, None) for row in unmatched],
        "left_semi": matched,
        "left_anti": unmatched,
    }
    assert Counter(rows_of(join_decisions(wide_df, decisions, "key", how))) == Counter(
        expected[how]
    )


def test_bloom_split_has_no_false_negatives_few_false_positives_and_no_shuffle(spark):
    def make_digests(step):
        return spark.range(0, 100_000, step).selectExpr(
            "id", "unhex(md5(string(id))) AS key"
        )

    candidate_df, unmatched_df = split_by_bloom_filter(
        make_digests(1), make_digests(10), "key", pages=5
    )
    assert candidate_df.filter("id % 10 = 0").count() == 10_000
    assert 100_000 - unmatched_df.count() == candidate_df.count() < 10_000 + 900
    assert "hashpartitioning" not in physical_plan(candidate_df) + physical_plan(
        unmatched_df
    )


def test_keys_hashed_to_empty_bloom_pages_are_unmatched(spark):
    candidate_df, unmatched_df = split_by_bloom_filter(
        spark.range(100), spark.range(1), "id", pages=50
    )
    assert rows_of(candidate_df) == [(0,)] and unmatched_df.count() == 99
