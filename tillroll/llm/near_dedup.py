"""Near-duplicate clustering with BagMinHash signatures, LSH banding and exact weighted Jaccard.

Documents with identical shingle multisets collapse into one node. Nodes that match on a signature
band share a bucket. Buckets are resolved in two passes, neither of which caps the bucket size:

1. Each node is compared with its bucket's pivot. This takes linear time and merges a group of
   near-duplicates of any size.
2. If a bucket still spans several clusters, nodes outside its largest cluster are compared with
   all the others, so edges that do not involve a pivot are not lost. Nodes sharing a pivot are
   split into blocks of bounded size, and each block pair is compared once, in one task, however
   many buckets it shares. Signatures determine which texts are fetched. Only edges that merge
   clusters are emitted.

Every edge is verified on the full texts, and clusters are the connected components of the graph.
"""

from collections.abc import Iterator
from functools import partial
from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tillroll.llm.arrays import SLICE_BYTES, flatten_strings
from tillroll.llm.bag_minhash import Bags
from tillroll.llm.documents import (
    ROW_KEY_TYPE,
    Step,
    id_sort_key,
    select_one_per_key,
    row_key,
    split_by_bloom_filter,
    steps,
    materialise,
    sanitised_text,
)
from tillroll.llm.tasks import map_slices
from tillroll.operators.components import connected_components
from tillroll.operators.skew import balanced_join

SHINGLE_WORDS = 5
THRESHOLD = 0.8
COMPONENTS = 128

# Maximum probability that a pair at the threshold shares no band. This bounds the band length.
_FALSE_NEGATIVE_RATE = 1e-4
# Skip pairs whose signature agreement is more than this many standard errors below the threshold.
_STANDARD_ERRORS = 4.5
# Approximate block capacity in shingles and in nodes, whichever limit is reached first.
_BLOCK_SHINGLES = 2**19
_BLOCK_NODES = 256
_EDGE_SCHEMA = "a bigint, b bigint"


def find_near_duplicates(
    docs: DataFrame, threshold: float = THRESHOLD, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return each row's `doc_id`, `class_id` (its cluster's smallest id), `class_size` and `kept`.

    Two texts match if their multisets of lowercased word shingles have a weighted Jaccard
    similarity of at least `threshold`. There are no false positives. A pair exactly at the
    threshold is missed about once in 10,000, and a more similar pair far less often.

    A text shorter than one shingle only matches texts with the same words, so all texts that are
    null or have no words form one cluster. Exactly one row per cluster is kept: one with the
    smallest id, nulls last. Duplicate rows are each counted and each get a result. Empty input
    returns no rows, and other columns are ignored.
    """
    clusters = _cluster_near_duplicates(docs, threshold, shingle_words)
    return clusters.select("key.doc_id", "class_id", "class_size", "kept")


def drop_near_duplicates(
    docs: DataFrame, threshold: float = THRESHOLD, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return the rows that `find_near_duplicates` keeps, unchanged and with all their columns."""
    representatives = _cluster_near_duplicates(docs, threshold, shingle_words).filter(
        "kept"
    )
    return select_one_per_key(docs, representatives.select("key"), row_key())


def compute_band_length(threshold: float) -> int:
    """Return the number of signature components per LSH band."""
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    lengths = range(1, COMPONENTS + 1)
    valid = [
        n
        for n in lengths
        if (1 - threshold**n) ** (COMPONENTS // n) <= _FALSE_NEGATIVE_RATE
    ]
    return max(valid, default=1)


def _cluster_near_duplicates(
    docs: DataFrame, threshold: float, shingle_words: int
) -> DataFrame:
    texts = docs.select(sanitised_text().alias("text"), row_key().alias("key"))
    schema = f"key {ROW_KEY_TYPE}, bag binary, size bigint, signature binary"
    with steps() as step:
        signatures = map_slices(
            texts, partial(_compute_signatures, shingle_words=shingle_words), schema
        )
        tiebreaker = F.struct("key.text_hash", F.monotonically_increasing_id()).alias(
            "place"
        )
        ranked = step(
            signatures.withColumn("rank", id_sort_key(F.col("key.doc_id"), tiebreaker))
        )
        nodes = step(
            ranked.groupBy("bag")
            .agg(
                F.min(F.struct("rank", "key", "size", "signature")).alias("first"),
                F.count("*").alias("rows"),
            )
            .select(
                "bag", "first.*", "rows", F.monotonically_increasing_id().alias("node")
            )
        )
        components = _find_duplicate_components(
            nodes, texts, threshold, shingle_words, step
        )
        labelled = step(
            _with_component(nodes.select("bag", "node", "rank", "rows"), components)
        )
        clusters = labelled.groupBy("component").agg(
            F.min("rank").alias("first"), F.sum("rows").alias("class_size")
        )
        bag_clusters = step(
            balanced_join(
                labelled.select("bag", "component"), step(clusters), "component"
            )
        )
        return materialise(
            balanced_join(
                ranked.select("bag", "key", "rank"), bag_clusters, "bag"
            ).select(
                "key",
                F.col("first.doc_id").alias("class_id"),
                "class_size",
                (F.col("first") == F.col("rank")).alias("kept"),
            )
        )


def _find_duplicate_components(
    nodes: DataFrame, texts: DataFrame, threshold: float, shingle_words: int, step: Step
) -> DataFrame:
    """Return the connected `component` of each `node` that has at least one edge."""
    node_buckets = _buckets(nodes, compute_band_length(threshold))
    pivots = node_buckets.groupBy("bucket").agg(
        F.min("node").alias("pivot"), F.count("*").alias("size")
    )
    members = step(
        balanced_join(
            node_buckets, step(pivots.filter("size > 1").drop("size")), "bucket"
        )
    )
    candidates = step(
        nodes.select("node", "key").join(members.select("node").distinct(), "node")
    )
    bloom_matches, _ = split_by_bloom_filter(
        texts, F.col("key"), candidates.select("key")
    )
    node_texts = step(
        bloom_matches.dropDuplicates(["key"]).join(candidates, "key").drop("key")
    )

    pivot_pairs = (
        members.filter("node != pivot")
        .select("pivot", "node")
        .toDF("a", "b")
        .distinct()
    )
    edges = step(
        _verify_candidate_pairs(step(pivot_pairs), node_texts, threshold, shingle_words)
    )
    components = step(connected_components(edges))

    unresolved = step(
        _find_unresolved_members(step(_with_component(members, components)), step)
    )
    block_pairs = _build_block_pairs(unresolved, nodes, step)
    extra_edges = step(
        _find_edges_in_block_pairs(
            block_pairs, node_texts, threshold, shingle_words, step
        )
    )
    if extra_edges.isEmpty():
        return components
    return connected_components(extra_edges.union(components))


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components, "node", "left")
    return joined.withColumn("component", F.coalesce("component", "node"))


def _buckets(nodes: DataFrame, length: int) -> DataFrame:
    buckets = [
        F.xxhash64(
            F.lit(band), F.substring("signature", 2 * length * band + 1, 2 * length)
        )
        for band in range(COMPONENTS // length)
    ]
    return nodes.select("node", F.explode(F.array(*buckets)).alias("bucket"))


def _verify_candidate_pairs(
    pairs: DataFrame, texts: DataFrame, threshold: float, width: int
) -> DataFrame:
    """Return the pairs of pivot `a` and node `b` whose texts meet the similarity threshold."""
    texts = texts.select("node", "text")
    # Only a pivot can appear in many pairs, so only that join key can be skewed.
    text_pairs = balanced_join(pairs, texts.toDF("a", "text_a"), "a").join(
        texts.toDF("b", "text_b"), "b"
    )
    # Put the longer text first, since the first column determines the slice size.
    ordered = F.when(
        F.octet_length("text_a") >= F.octet_length("text_b"),
        F.array("text_a", "text_b"),
    ).otherwise(F.array("text_b", "text_a"))

    def verify_pairs(
        longer: pa.Array, shorter: pa.Array, a: pa.Array, b: pa.Array
    ) -> tuple:
        encoded = pa.concat_arrays([longer, shorter]).dictionary_encode()
        bags = Bags.of_shingles(encoded.dictionary, width)
        indices = encoded.indices.to_numpy().reshape(2, -1)
        is_similar = [
            bags.similarities(pair[0], pair[1:])[0] >= threshold for pair in indices.T
        ]
        return a.filter(is_similar), b.filter(is_similar)

    ordered_pairs = text_pairs.select(
        ordered[0].alias("longer"), ordered[1].alias("shorter"), "a", "b"
    )
    return map_slices(ordered_pairs, verify_pairs, _EDGE_SCHEMA, SLICE_BYTES // 2)


def _find_unresolved_members(members: DataFrame, step: Step) -> DataFrame:
    """Return the members of multi-cluster buckets, flagging those outside the largest cluster."""
    mixed_buckets = (
        members.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(F.struct("count", "component")).alias("main"),
            F.count("*").alias("classes"),
        )
        .filter("classes > 1")
    )
    is_outsider = (F.col("component") != F.col("main.component")).alias("is_outsider")
    return balanced_join(members, step(mixed_buckets), "bucket").select(
        *members.columns, is_outsider
    )


def _build_block_pairs(
    unresolved: DataFrame, nodes: DataFrame, step: Step
) -> DataFrame:
    """Return the nodes to compare for each block pair, keyed by `meeting`.

    A pair covers the buckets in which either block has a node outside the largest cluster.
    """
    min_pivots = unresolved.groupBy("node", "component").agg(
        F.min("pivot").alias("home")
    )
    node_details = step(
        min_pivots.join(nodes.select("node", "size", "signature"), "node")
    )
    load = F.greatest(F.col("size") / _BLOCK_SHINGLES, F.lit(1 / _BLOCK_NODES))
    block_counts = node_details.groupBy("home").agg(F.ceil(F.sum(load)).alias("blocks"))
    block_id = F.xxhash64("home", F.pmod(F.xxhash64("node"), "blocks"))
    node_blocks = step(
        balanced_join(node_details, step(block_counts), "home").withColumn(
            "block", block_id
        )
    )

    bucket_blocks = step(
        unresolved.join(node_blocks.select("node", "block"), "node")
        .groupBy("bucket", "block")
        .agg(
            F.collect_list("node").alias("nodes"),
            F.max("is_outsider").alias("has_outsider"),
        )
    )
    other_blocks = (
        bucket_blocks.filter("has_outsider")
        .drop("has_outsider")
        .toDF("bucket", "other", "its_nodes")
    )
    distinct_nodes = F.array_distinct(
        F.flatten(F.collect_list(F.concat("nodes", "its_nodes")))
    )
    pair_members = (
        balanced_join(bucket_blocks, other_blocks, "bucket")
        .groupBy(F.xxhash64(F.sort_array(F.array("block", "other"))).alias("meeting"))
        .agg(distinct_nodes.alias("nodes"))
        .select("meeting", F.explode("nodes").alias("node"))
    )
    return _with_node_details(pair_members, node_blocks.drop("home", "blocks"), step)


def _with_node_details(
    block_pairs: DataFrame, details: DataFrame, step: Step
) -> DataFrame:
    """Join `details` once per node, regardless of how many block pairs the node appears in."""
    nodes = block_pairs.groupBy(*block_pairs.drop("meeting").columns)
    enriched = nodes.agg(F.collect_list("meeting").alias("meeting")).join(
        details, "node"
    )
    return step(enriched.withColumn("meeting", F.explode("meeting")))


def _compute_signatures(texts: pa.Array, keys: pa.Array, shingle_words: int) -> tuple:
    bags = Bags.of_shingles(texts, shingle_words)
    signatures = [signature.tobytes() for signature in bags.signatures(COMPONENTS)]
    return keys, bags.fingerprints(), bags.sizes(), signatures


def _iter_candidates(
    threshold: float, nodes: pa.Table, clusters: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield rows of a block pair with their candidate matches in other clusters.

    Candidates are pruned by size ratio and signature agreement.
    """
    blocks = nodes["block"].to_numpy()
    sizes = nodes["size"].to_numpy()
    signatures = flatten_strings(nodes["signature"].combine_chunks())[0].view("<u2")
    signatures = signatures.reshape(-1, COMPONENTS)
    min_agreement = threshold - _STANDARD_ERRORS * sqrt(
        threshold * (1 - threshold) / COMPONENTS
    )
    block_rows = sorted(
        (np.flatnonzero(blocks == block) for block in np.unique(blocks)), key=len
    )
    for row in block_rows[0]:
        candidates = block_rows[1] if len(block_rows) > 1 else block_rows[0][row + 1 :]
        max_similarity = np.minimum(sizes[candidates], sizes[row]) / np.maximum(
            sizes[candidates], sizes[row]
        )
        candidates = candidates[
            (clusters[candidates] != clusters[row]) & (max_similarity >= threshold)
        ]
        candidates = candidates[
            (signatures[candidates] == signatures[row]).mean(axis=1) >= min_agreement
        ]
        if len(candidates):
            yield row, candidates


def _find_edges_in_block_pairs(
    block_pairs: DataFrame, texts: DataFrame, threshold: float, width: int, step: Step
) -> DataFrame:
    """Return enough verified edges to connect all near-duplicates within each block pair."""

    def filter_candidates(nodes: pa.Table) -> pa.Table:
        is_candidate = np.zeros(len(nodes), bool)
        for row, candidates in _iter_candidates(
            threshold, nodes, nodes["component"].to_numpy()
        ):
            is_candidate[row] = is_candidate[candidates] = True
        return nodes.filter(is_candidate)

    def find_edges(nodes: pa.Table) -> pa.Table:
        bags = Bags.of_shingles(nodes["text"].combine_chunks(), width)
        clusters = nodes["component"].to_numpy().copy()
        edges = []
        for row, candidates in _iter_candidates(threshold, nodes, clusters):
            for other in candidates[bags.similarities(row, candidates) >= threshold]:
                if clusters[other] != clusters[row]:
                    clusters[clusters == clusters[other]] = clusters[row]
                    edges.append((row, other))
        endpoints = nodes["node"].to_numpy()[np.array(edges, int).reshape(-1, 2).T]
        return pa.table(list(endpoints), names=["a", "b"])

    def group_by_pair(df: DataFrame) -> GroupedData:
        # Block pairs vary in size, so range partitioning balances tasks better than hashing.
        return df.repartitionByRange("meeting").groupBy("meeting")

    candidate_nodes = group_by_pair(block_pairs).applyInArrow(
        filter_candidates, block_pairs.schema
    )
    return group_by_pair(_with_node_details(candidate_nodes, texts, step)).applyInArrow(
        find_edges, _EDGE_SCHEMA
    )
