"""Near-duplicate document clustering with ProbMinHash, LSH banding and exact verification.

Two texts share an edge if their signatures match in a band (an LSH *bucket*) and the probability
Jaccard similarity of their shingle counts meets the threshold. Clusters are the connected
components of that graph. Bucket sizes are not capped, but candidate pairs are never materialized:

1. Exact duplicates are collapsed into one node.
2. Nodes that share buckets are sorted together and split into bounded blocks. Each block is
   verified along with one representative (``delegate``) of each of its buckets. This takes linear
   time, resolves nearly all small clusters, and connects most of a large cluster through the
   representatives.
3. Buckets that still span multiple blocks and clusters are re-blocked by cluster. A pair of blocks
   (a *tile*) is compared only if a bucket has members of different clusters in them.

Each tile returns a spanning forest, so it never emits more edges than it has input texts.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comeback.llm.batches import iter_chunks, to_list_array, map_texts
from comeback.llm.components import find_connected_components
from comeback.llm.probminhash import (
    compute_band_keys,
    probability_jaccard,
    build_shingle_bags,
    compute_signatures,
)
from comeback.llm.rows import (
    pack_rows,
    join_decisions,
    materialize_for_join,
    text_key,
    sanitize_text,
)
from comeback.operators.joins import lookup_join
from comeback.operators.ranking import with_row_number
from comeback.sources.scratch import materialize

_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class DeduplicationConfig:
    """Near-duplicate matching parameters, and per-block limits on texts and bytes.

    With the default banding, the false negative rate is 1 in 17,000 at the threshold and 1 in four
    million at a similarity of 0.85. Block sizes only affect how the work is distributed.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_rows: int = 6
    block_texts: int = 256
    block_bytes: int = 2 << 20


def find_duplicate_clusters(
    docs: DataFrame, matching: DeduplicationConfig = DeduplicationConfig()
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` and ``class_size`` for each (``doc_id``, ``text``) row.

    ``class_id`` is the cluster's lowest ``doc_id`` and ``class_size`` is its row count. Texts are
    lowercased, split on whitespace and compared without truncation. Texts shorter than a shingle
    match only on identical words, so null, empty and blank texts form one cluster. Duplicate rows
    are preserved. Rows with null ids are clustered normally, and ``class_id`` is null only if all
    ids in the cluster are. Empty input returns no rows. Other columns are ignored.
    """
    duplicates = materialize_for_join(_find_duplicate_texts(docs, matching))
    return lookup_join(
        docs.select("doc_id", text_key()), duplicates, "text_key"
    ).selectExpr(
        "doc_id",
        "coalesce(class_id, doc_id) AS class_id",
        "coalesce(class_size, 1) AS class_size",
    )


def drop_near_duplicates(
    docs: DataFrame, matching: DeduplicationConfig = DeduplicationConfig()
) -> DataFrame:
    """Keep exactly one row, with all columns, per cluster from :func:`find_duplicate_clusters`.

    The row with the lowest non-null ``doc_id`` is kept. Ties are broken by the lowest text digest,
    then arbitrarily. Only duplicate ids can tie; if ids are unique, the texts go through a single
    join with no aggregation.
    """
    rows = pack_rows(docs, "doc_id", text_key())
    clustered = join_decisions(
        rows, _find_duplicate_texts(docs, matching), "text_key", "left"
    )
    min_id_rows = clustered.filter("root IS NULL OR doc_id <=> class_id")
    if docs.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return min_id_rows.select("row.*")
    by_cluster = min_id_rows.filter("root IS NOT NULL").groupBy("root")
    canonical = by_cluster.agg(F.min_by("row", "text_key").alias("row"))
    return (
        min_id_rows.filter("root IS NULL")
        .select("row")
        .union(canonical.select("row"))
        .select("row.*")
    )


def _find_duplicate_texts(docs: DataFrame, matching: DeduplicationConfig) -> DataFrame:
    """Return ``text_key``, ``root``, ``class_id`` and ``class_size`` for multi-row clusters."""
    nodes = _build_lsh_nodes(docs, matching)
    clustered = _with_roots(
        nodes.drop("buckets"), _find_component_roots(docs, nodes, matching)
    )
    clusters = clustered.groupBy("root").agg(
        F.min("first_id").alias("class_id"), F.sum("copies").alias("class_size")
    )
    duplicates = lookup_join(
        clustered, clusters.filter("class_size > 1"), "root", "inner"
    )
    return duplicates.select("text_key", "root", "class_id", "class_size")


def _build_lsh_nodes(docs: DataFrame, matching: DeduplicationConfig) -> DataFrame:
    """Return one row per distinct text, with its ``node`` id and LSH ``buckets``."""

    def compute_buckets(texts: pa.Array) -> pa.Array:
        bags = build_shingle_bags(texts, matching.shingle_words)
        keys = compute_band_keys(
            compute_signatures(bags, matching.bands * matching.band_rows),
            matching.bands,
        )
        return to_list_array(
            pa.array(keys.ravel()), np.arange(keys.size) // matching.bands, len(bags)
        )

    # Round capacities down to a power of two. Only texts with the same capacity share a block.
    texts_per_block = matching.block_bytes / (F.octet_length(sanitize_text()) + 1)
    capacity = F.least(
        F.ceil(F.pow(2, F.floor(F.log2(texts_per_block)))), F.lit(matching.block_texts)
    )
    hashed = docs.select(
        "doc_id",
        text_key(),
        capacity.alias("capacity"),
        map_texts(compute_buckets, "text", "array<long>", max_rows=128).alias(
            "buckets"
        ),
    )
    texts = hashed.groupBy("text_key", "capacity", "buckets").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("copies")
    )
    return materialize(texts.withColumn("node", F.monotonically_increasing_id()))


def _with_roots(df: DataFrame, roots: DataFrame) -> DataFrame:
    return lookup_join(df, roots, "node").withColumn("root", F.coalesce("root", "node"))


def _find_component_roots(
    docs: DataFrame, nodes: DataFrame, matching: DeduplicationConfig
) -> DataFrame:
    """Return the component ``root`` of every ``node`` connected to a node with a lower id."""
    members = nodes.select("node", "capacity", F.explode("buckets").alias("bucket"))
    bucket_stats = members.groupBy("bucket").agg(
        F.count("*").alias("size"),
        F.min("node").alias("anchor"),
        F.min_by("node", F.xxhash64("bucket", "node")).alias("delegate"),
    )
    members = materialize(
        lookup_join(
            members, bucket_stats.filter("size > 1").drop("size"), "bucket", "inner"
        )
    )
    texts = _get_candidate_texts(docs, nodes, members)

    members = materialize(
        _with_blocks(members.withColumn("root", F.col("node"))).drop("root")
    )
    tile_nodes = members.selectExpr(
        "block", "explode(array(node, delegate)) AS node"
    ).distinct()
    tile_nodes = tile_nodes.selectExpr(
        "block AS low", "block AS high", "block", "node", "node AS root"
    )
    roots = find_connected_components(_verify(tile_nodes, texts, matching))

    members = _with_roots(members.drop("anchor", "delegate"), roots)
    bucket_status = members.groupBy("bucket").agg(
        F.min("root").alias("anchor"),
        F.expr("min(root) < max(root) AND min(block) < max(block) AS unsettled"),
    )
    members = materialize(
        lookup_join(members, bucket_status.filter("unsettled"), "bucket", "inner")
    )
    if members.isEmpty():
        return roots
    tile_nodes = _with_roots(
        _assign_nodes_to_tiles(_with_blocks(members.drop("block"))), roots
    )
    return find_connected_components(roots.union(_verify(tile_nodes, texts, matching)))


def _get_candidate_texts(
    docs: DataFrame, nodes: DataFrame, members: DataFrame
) -> DataFrame:
    """Return one row of ``node``, ``buckets`` and ``text`` for each node that shares a bucket."""
    candidates = materialize(nodes.join(members.select("node").distinct(), "node"))
    texts = docs.select(text_key(), sanitize_text().alias("text"))
    texts = join_decisions(
        texts, candidates.select("text_key"), "text_key", "left_semi"
    )
    distinct_texts = texts.dropDuplicates(["text_key"]).join(candidates, "text_key")
    return materialize(distinct_texts.select("node", "buckets", "text"))


def _with_blocks(members: DataFrame) -> DataFrame:
    """Add a ``block`` id that groups consecutive nodes, sorted by lowest anchor and cluster."""
    nodes = members.groupBy("node", "root", "capacity").agg(
        F.min("anchor").alias("anchor")
    )
    ranked = with_row_number(nodes, ["capacity", "anchor", "root", "node"], "place")
    blocks = ranked.selectExpr(
        "node", "xxhash64(capacity, place div capacity) AS block"
    )
    return lookup_join(members, blocks, "node", "inner")


def _assign_nodes_to_tiles(members: DataFrame) -> DataFrame:
    """Return the nodes to compare in each tile, keyed by its block pair (``low``, ``high``)."""
    bucket_blocks = members.groupBy("bucket", "block").agg(
        F.collect_list("node").alias("nodes"),
        F.expr("IF(min(root) = max(root), min(root), NULL) AS only_root"),
    )
    other_blocks = bucket_blocks.selectExpr(
        "bucket", "block AS other", "only_root AS other_root"
    )
    block_pairs = lookup_join(bucket_blocks, other_blocks, "bucket", "inner").filter(
        "(only_root = other_root) IS NOT TRUE"
    )
    return (
        block_pairs.groupBy("block", "other")
        .agg(F.array_distinct(F.flatten(F.collect_list("nodes"))).alias("nodes"))
        .selectExpr(
            "least(block, other) AS low",
            "greatest(block, other) AS high",
            "block",
            "explode(nodes) AS node",
        )
    )


def _verify(
    tile_nodes: DataFrame, texts: DataFrame, matching: DeduplicationConfig
) -> DataFrame:
    def find_edges(tile: pa.Table) -> pa.Table:
        return _find_spanning_edges(tile, matching)

    tiles = lookup_join(tile_nodes, texts, "node", "inner").groupBy("low", "high")
    return tiles.applyInArrow(find_edges, "node long, root long")


def _find_spanning_edges(tile: pa.Table, matching: DeduplicationConfig) -> pa.Table:
    """Return edges that merge all clusters in a tile that are connected by a verified pair."""
    bags = [
        bag
        for chunk in iter_chunks(tile["text"].combine_chunks())
        for bag in build_shingle_bags(chunk, matching.shingle_words)
    ]
    sizes = np.array([len(bag.shingles) for bag in bags])
    total_weights = np.array([bag.weights.sum() for bag in bags])
    vocabulary = pa.array(
        np.concatenate([bag.shingles for bag in bags])
    ).dictionary_encode()
    codes = np.split(
        vocabulary.indices.to_numpy().astype(np.intp), np.cumsum(sizes)[:-1]
    )
    buckets = (
        tile["buckets"].combine_chunks().flatten().to_numpy().reshape(len(bags), -1)
    )
    blocks = tile["block"].to_numpy()
    initial_roots = tile["root"].to_numpy()
    is_diagonal = tile["low"][0] == tile["high"][0]
    threshold = matching.threshold - _ROUNDING_TOLERANCE

    roots = initial_roots.copy()
    dense_weights = np.zeros(len(vocabulary.dictionary), np.int64)
    for i, bag in enumerate(bags):
        candidates = np.flatnonzero(
            (roots[:i] != roots[i])
            & (is_diagonal | (blocks[:i] != blocks[i]))
            & (buckets[:i] == buckets[i]).any(axis=1)
        )
        if not len(candidates):
            continue
        dense_weights[codes[i]] = bag.weights
        left_weights = dense_weights[np.concatenate([codes[j] for j in candidates])]
        dense_weights[codes[i]] = 0
        right_weights = np.concatenate([bags[j].weights for j in candidates]) * (
            left_weights > 0
        )
        starts = np.cumsum(sizes[candidates]) - sizes[candidates]
        a = np.add.reduceat(left_weights, starts) / total_weights[i]
        b = np.add.reduceat(right_weights, starts) / total_weights[candidates]
        # With shared weight fractions a and b, the similarity is at most 1 / (1/a + 1/b - 1).
        for j in candidates[a * b > threshold * (a + b - a * b)]:
            if roots[j] != roots[i] and probability_jaccard(bag, bags[j]) >= threshold:
                low, high = sorted((roots[i], roots[j]))
                roots[roots == high] = low
    changed = roots != initial_roots
    return pa.table({"node": initial_roots[changed], "root": roots[changed]})
