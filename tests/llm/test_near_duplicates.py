import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from comeback.llm import near_duplicates
from comeback.llm.components import find_connected_components
from comeback.llm.near_duplicates import (
    DeduplicationConfig,
    drop_near_duplicates,
    find_duplicate_clusters,
)
from comeback.llm.probminhash import (
    ShingleBag,
    probability_jaccard,
    build_shingle_bags,
    compute_signatures,
)
from tests.compare import rows_of
from tests.llm.corpora import (
    assert_columns_preserved,
    make_documents,
    apply_random_edits,
    edge_case_documents,
    edge_case_rows,
    physical_plan,
    generate_text,
)

WEIGHTS = st.dictionaries(st.integers(0, 12), st.integers(1, 9), min_size=1)


def reference_probability_jaccard(x, y):
    if max(*x.values(), *y.values()) == 1:
        return len(x.keys() & y.keys()) / len(x.keys() | y.keys())
    return sum(
        1
        / sum(max(x.get(j, 0) / x[i], y.get(j, 0) / y[i]) for j in x.keys() | y.keys())
        for i in x.keys() & y.keys()
    )


def make_bag(weights):
    shingles = sorted(weights)
    return ShingleBag(
        np.array(shingles, np.uint64), np.array([weights[key] for key in shingles])
    )


def brute_force_clusters(texts):
    words = [text.lower().split() for text in texts]
    shingle_counts = [
        Counter(tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))) for w in words
    ]
    cluster_ids = list(range(len(texts)))
    for a, b in combinations(cluster_ids, 2):
        if (
            cluster_ids[a] != cluster_ids[b]
            and reference_probability_jaccard(shingle_counts[a], shingle_counts[b])
            >= 0.8
        ):
            min_id, max_id = sorted((cluster_ids[a], cluster_ids[b]))
            cluster_ids = [
                min_id if cluster_id == max_id else cluster_id
                for cluster_id in cluster_ids
            ]
    return cluster_ids


@settings(deadline=None)
@given(WEIGHTS, WEIGHTS)
def test_similarity_matches_reference_and_respects_pruning_bound(x, y):
    similarity = probability_jaccard(make_bag(x), make_bag(y))
    assert similarity == pytest.approx(reference_probability_jaccard(x, y))
    a, b = (sum(w[i] for i in x.keys() & y.keys()) / sum(w.values()) for w in (x, y))
    assert similarity * (a + b - a * b) <= a * b + 1e-12


@pytest.mark.parametrize("size", [2, 30, 20_000])
def test_signature_collision_rate_approximates_probability_jaccard(size):
    rng = random.Random(size)
    keys = [rng.getrandbits(64) for _ in range(size + size // 4)]
    bags = [
        make_bag({key: rng.randint(1, 9) for key in subset})
        for subset in (keys[:size], keys[-size:])
    ]
    left, right = compute_signatures(bags, 4096)
    assert np.mean(left == right) == pytest.approx(probability_jaccard(*bags), abs=0.03)


def test_signatures_are_independent_of_batching():
    texts = ["", "a", "a b c d e f g", generate_text(random.Random(0), 500)]
    unbatched = [
        compute_signatures(build_shingle_bags(pa.array([text]), 5), 64)[0]
        for text in texts
    ]
    assert (
        compute_signatures(build_shingle_bags(pa.array(texts), 5), 64) == unbatched
    ).all()


@pytest.mark.parametrize(
    "matching",
    [DeduplicationConfig(), DeduplicationConfig(block_texts=8, block_bytes=6000)],
)
def test_clusters_match_brute_force(spark, matching):
    rng = random.Random(2)
    base = generate_text(rng, 150)
    passage = generate_text(rng, 80)
    repeated_phrase = generate_text(rng, 9)
    texts = [apply_random_edits(rng, base, rng.randint(0, 6)) for _ in range(70)]
    texts += [f"{passage} {generate_text(rng, rng.randint(5, 25))}" for _ in range(25)]
    texts += [
        " ".join([repeated_phrase] * repeats + passage.split()[:20])
        for repeats in (1, 2, 9, 10, 40)
    ]
    texts.append(generate_text(rng, 120))
    for _ in range(20):
        texts.append(apply_random_edits(rng, texts[-1], 2))
    rng.shuffle(texts)
    expected = brute_force_clusters(texts)
    actual = find_duplicate_clusters(make_documents(spark, enumerate(texts)), matching)
    assert sorted(rows_of(actual)) == [
        (i, k, expected.count(k)) for i, k in enumerate(expected)
    ]


def test_large_cluster_verification_scales_linearly(spark, monkeypatch):
    rng = random.Random(3)
    candidate_counts = []
    original_verify = near_duplicates._verify
    base = generate_text(rng, 150)

    def verify_spy(candidates, *args):
        candidate_counts.append(candidates.count())
        return original_verify(candidates, *args)

    monkeypatch.setattr(near_duplicates, "_verify", verify_spy)
    docs = make_documents(
        spark, [(i, apply_random_edits(rng, base, 1)) for i in range(3000)]
    )
    assert {row[1:] for row in rows_of(find_duplicate_clusters(docs))} == {(0, 3000)}
    assert sum(candidate_counts) < 2 * 3000


def test_deduplication_uses_single_join_when_ids_are_unique(spark):
    rng = random.Random(4)
    base = generate_text(rng, 150)
    other = generate_text(rng, 150)
    rows = [
        (5, base),
        (None, base),
        (3, apply_random_edits(rng, base, 1)),
        (9, other),
        (8, other),
        (1, "x"),
    ]
    deduplicated = drop_near_duplicates(make_documents(spark, rows))
    plan = physical_plan(deduplicated)
    assert plan.count("Join") == 1 and "Aggregate" not in plan
    assert sorted(row.doc_id for row in deduplicated.collect()) == [1, 3, 8]


def test_finds_connected_components_of_long_chains(spark):
    nodes = random.Random(0).sample(range(120), 120)
    chains = nodes[:80], nodes[80:]
    edges = [
        (max(pair), min(pair)) for chain in chains for pair in zip(chain, chain[1:])
    ]
    roots = find_connected_components(
        spark.createDataFrame(edges, "node long, root long")
    )
    expected = [
        (node, min(chain)) for chain in chains for node in chain if node != min(chain)
    ]
    assert sorted(rows_of(roots)) == sorted(expected)


def test_handles_edge_cases_and_empty_input(spark):
    docs = edge_case_documents(
        spark, [(11, edge_case_rows()[5][1].upper() + " and more")]
    )
    blank_rows = [(doc_id, 1, 4) for doc_id in (1, 2, 3, None)]
    non_blank_rows = [
        (4, 4, 1),
        (None, None, 1),
        (6, 6, 2),
        (11, 6, 2),
        (7, 7, 2),
        (7, 7, 2),
        (7, 7, 1),
    ]
    assert Counter(rows_of(find_duplicate_clusters(docs))) == Counter(
        blank_rows + non_blank_rows
    )
    deduplicated = drop_near_duplicates(docs)
    assert Counter(row.doc_id for row in deduplicated.collect()) == Counter(
        [1, 4, None, 6, 7, 7]
    )
    assert_columns_preserved(deduplicated)
    assert find_duplicate_clusters(docs.limit(0)).isEmpty()
