"""Near-duplicate clustering with weighted MinHash LSH over TF-IDF shingles.

1. Collapse identical texts into one node, so exact duplicates are shingled only once and do not
   inflate document frequencies.
2. Build a TF-IDF vector per node. Prune nodes whose private weight (from shingles unique to the
   node) alone makes the threshold unreachable.
3. Compute MinHash signatures and LSH bands for the rest. Each bucket's leader is its member with
   the least private weight. Prune a member if its private weight and the leader's together make the
   threshold unreachable. This avoids comparing pages generated from the same template.
4. Verify each node against its best leader, which connects most of a cluster in linear time.
5. Verify nodes that share a bucket but not yet a cluster, in tiles of bounded size.

Bucket sizes are not capped, and the clusters match those from all-pairs verification within every
bucket. Tasks return only the edges that merge clusters.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biotally.llm.corpus import (
    valid_utf8_text,
    digest,
    row_identity,
    unpack_row,
    join_source_rows,
)
from biotally.llm.shingles import build_shared_postings, build_tfidf_vectors
from biotally.llm.weighted_minhash import hash_bands, draw_samples
from biotally.operators.graphs import connected_components
from biotally.operators.shaping import join_skewed_lookup
from biotally.storage import Scratch, materialize

# Approximate limits on the nodes and shingles per block. Each tile compares two blocks.
_BLOCK_NODES = 128
_BLOCK_SHINGLES = 2**18

# Prevents rounding errors from rejecting a similarity that is exactly at the threshold.
_FLOAT_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate matching and LSH candidate generation.

    A pair with similarity ``s`` shares no band with probability ``(1 - s ** band_size) ** bands``.
    With the defaults, this false negative rate is 6 in 100,000 at the threshold and 3 in 10 million
    at 0.85.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_size: int = 6
    seed: int = 0

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.band_size) < 1
        ):
            raise ValueError(
                "threshold must lie in (0, 1], and the sizes must be at least 1"
            )


def _compute_signatures(vectors: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute the ``total`` weight and LSH ``bands`` of vectors that can reach the threshold."""
    n_samples = config.bands * config.band_size

    def compute_band_keys(
        text_hash: int, shingles: np.ndarray, weights: np.ndarray, private_weight: float
    ) -> np.ndarray:
        # Represent all private shingles by the text's hash, which leaves similarities unchanged.
        if private_weight > 0:
            shingles = np.append(shingles, text_hash)
            weights = np.append(weights, private_weight)
        return hash_bands(
            draw_samples(shingles, weights, n_samples, config.seed), config.bands
        )

    @F.pandas_udf("array<long>")
    def compute_bands(rows: pd.DataFrame) -> pd.Series:
        return pd.Series(
            [compute_band_keys(*row) for row in rows.itertuples(index=False)],
            dtype=object,
        )

    total_weight = F.col("shared") + F.col("private")
    return vectors.where(
        F.col("shared") > (config.threshold - _FLOAT_TOLERANCE) * total_weight
    ).select(
        "node",
        "shingles",
        "weights",
        total_weight.alias("total"),
        (F.col("private") / F.col("shared")).alias("oddness"),
        F.size("shingles").alias("size"),
        compute_bands(F.struct("digest.high", "shingles", "weights", "private")).alias(
            "bands"
        ),
    )


def _assign_bucket_leaders(signed: DataFrame, threshold: float) -> DataFrame:
    """Pair each ``node`` with the ``leader`` of every bucket where it may have a near duplicate.

    Leaders are paired with themselves. ``oddness`` is a node's ratio of private to shared weight.
    The overlap of two nodes cannot exceed either one's shared weight, so their similarity is at most
    ``1 / (1 + oddness_a + oddness_b)``. If this bound is below the threshold for a node and its
    leader, the node cannot match any other bucket member either.
    """
    members = signed.select(
        "node", "size", "oddness", F.explode("bands").alias("bucket")
    )
    leaders = (
        members.groupBy("bucket")
        .agg(
            F.min(F.struct("oddness", "node")).alias("leader"),
            F.count("*").alias("members"),
        )
        .where(F.col("members") > 1)
    )
    max_similarity = 1 / (1 + F.col("oddness") + F.col("leader.oddness"))
    joined = members.join(leaders.hint("rebalance"), "bucket")
    return (
        joined.where(max_similarity >= threshold - 2 * _FLOAT_TOLERANCE)
        .select("leader", "node", "size")
        .distinct()
    )


def _verify_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Link a tile's ``active`` nodes to similar nodes in other clusters that share a band."""
    shingles, weights, bands = (
        tile[name].combine_chunks() for name in ("shingles", "weights", "bands")
    )
    offsets = shingles.offsets.to_numpy() - shingles.offsets[0].as_py()
    vocabulary, column_indices = np.unique(
        shingles.flatten().to_numpy(), return_inverse=True
    )
    weights = weights.flatten().to_numpy()
    bands = bands.flatten().to_numpy().reshape(len(tile), -1)
    totals = tile["total"].to_numpy()
    components = tile["component"].to_numpy().copy()
    edges = []
    for row in np.flatnonzero(tile["active"].to_numpy()):
        is_candidate = (components != components[row]) & (bands == bands[row]).any(
            axis=1
        )
        if not is_candidate.any():
            continue
        row_slice = slice(offsets[row], offsets[row + 1])
        dense_weights = np.zeros(len(vocabulary))
        dense_weights[column_indices[row_slice]] = weights[row_slice]
        overlap = np.add.reduceat(
            np.minimum(weights, dense_weights[column_indices]), offsets[:-1]
        )
        is_similar = overlap >= (threshold - _FLOAT_TOLERANCE) * (
            totals + totals[row] - overlap
        )
        matched_components = np.unique(components[is_candidate & is_similar])
        edges += [(components[row], other) for other in matched_components]
        components[np.isin(components, matched_components)] = components[row]
    edge_array = np.array(edges, np.int64).reshape(-1, 2)
    return pa.table({"node": edge_array[:, 0], "component": edge_array[:, 1]})


def _verify(groups: DataFrame, signed: DataFrame, threshold: float) -> DataFrame:
    """Find edges between components by comparing each ``probe`` with all nodes sharing its leader.

    Each leader's probe and non-probe nodes are hash-partitioned into separate blocks. Every probe
    block is compared with itself and each later block, using one tile per pair of blocks.
    """
    is_probe, block = F.col("probe"), F.col("block")
    probe_blocks = F.col("probe_blocks")
    other_blocks = F.col("other_blocks")
    block_fraction = F.greatest(
        F.lit(1 / _BLOCK_NODES), F.least(F.col("size") / _BLOCK_SHINGLES, F.lit(1))
    )
    block_counts = groups.groupBy("leader").agg(
        F.ceil(F.sum(F.when(is_probe, block_fraction))).alias("probe_blocks"),
        F.ceil(F.sum(F.when(~is_probe, block_fraction))).alias("other_blocks"),
    )
    node_hash = F.xxhash64("node")
    assigned_block = F.when(is_probe, F.pmod(node_hash, probe_blocks)).otherwise(
        probe_blocks + F.pmod(node_hash, other_blocks)
    )
    n_paired_blocks = probe_blocks + F.when(is_probe, other_blocks).otherwise(0)
    return (
        groups.join(block_counts.dropna().hint("rebalance"), "leader")
        .withColumn("block", assigned_block)
        .join(signed.select("node", "shingles", "weights", "bands", "total"), "node")
        .withColumn("partner", F.explode(F.sequence(F.lit(0), n_paired_blocks - 1)))
        .select(
            F.col("leader.node").alias("leader"),
            F.least(block, "partner").alias("first"),
            F.greatest(block, "partner").alias("second"),
            (block <= F.col("partner")).alias("active"),
            *("component", "shingles", "weights", "bands", "total"),
        )
        .groupBy("leader", "first", "second")
        .applyInArrow(
            lambda tile: _verify_tile(tile, threshold), "node long, component long"
        )
    )


def _find_duplicate_components(
    signed: DataFrame, threshold: float, scratch: Scratch
) -> DataFrame:
    """Return the connected ``component`` of each ``node`` that has a near duplicate."""
    node = F.col("node")
    is_leader = F.col("leader.node") == F.col("node")
    assignments = scratch.store(_assign_bucket_leaders(signed, threshold))
    best_leaders = (
        assignments.where(~is_leader)
        .groupBy("node", "size")
        .agg(F.min("leader").alias("leader"))
    )
    leader_groups = best_leaders.unionByName(assignments.where(is_leader))
    edges = _verify(
        leader_groups.withColumns({"component": node, "probe": is_leader}),
        signed,
        threshold,
    )
    components = connected_components(scratch.store(edges), scratch)

    labelled = scratch.store(
        assignments.join(components, "node", "left").withColumn(
            "component", F.coalesce("component", node)
        )
    )
    largest_components = (
        labelled.groupBy("leader", "component")
        .count()
        .groupBy("leader")
        .agg(
            F.max(F.struct("count", "component")).alias("most"),
            F.count("*").alias("classes"),
        )
        .where(F.col("classes") > 1)
    )
    unresolved_groups = labelled.join(
        largest_components.hint("rebalance"), "leader"
    ).withColumn("probe", F.col("component") != F.col("most.component"))
    extra_edges = scratch.store(
        _verify(scratch.store(unresolved_groups), signed, threshold)
    )
    return (
        components
        if extra_edges.isEmpty()
        else connected_components(components.union(extra_edges), scratch)
    )


def cluster_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``class_size``, ``kept`` and ``doc`` for each input row.

    Texts are near duplicates if the weighted Jaccard similarity of their shingles reaches the
    threshold, and clusters are the connected components of these pairs. Shingles are lowercased word
    n-grams, each weighted by its count times ``sqrt(1 + ln((1 + n) / (1 + df)))``, where ``df`` is
    its document frequency among the ``n`` distinct texts. A text shorter than the shingle size
    forms a single shingle.

    In each cluster, the row with the lowest ``doc_id`` is ``kept``, and that id is the ``class_id``.
    Null ids sort last, and a hash breaks ties between equal ids, so ``class_id`` is only as unique
    as ``doc_id``. Identical texts always share a cluster, so only one of several duplicate rows is
    kept. A text without words matches only identical texts, and null is treated as empty.
    """
    with Scratch(docs.sparkSession) as scratch:
        text = valid_utf8_text()
        doc_digests = scratch.store(
            docs.select(row_identity(docs), digest(text).alias("digest"))
        )
        node_columns = {
            "node": F.monotonically_increasing_id(),
            "digest": digest(F.col("text")),
            "bytes": F.octet_length("text"),
        }
        texts = scratch.store(docs.select(text).distinct().withColumns(node_columns))
        nodes = scratch.store(texts.select("node", "digest"))
        n_texts, total_bytes = texts.select(F.count("*"), F.sum("bytes")).first()
        postings = scratch.store(
            build_shared_postings(texts, total_bytes or 0, config.shingle_words)
        )
        scratch.release(texts)
        vectors = build_tfidf_vectors(postings, n_texts).join(nodes, "node")
        signatures = scratch.store(_compute_signatures(vectors, config))
        scratch.release(postings)

        labels = nodes.join(
            _find_duplicate_components(signatures, config.threshold, scratch),
            "node",
            "left",
        )
        labels = labels.select(
            "digest", F.coalesce("component", "node").alias("component")
        )
        labelled_docs = scratch.store(
            join_skewed_lookup(doc_digests, labels, "digest").drop("digest")
        )
        clusters = labelled_docs.groupBy("component").agg(
            F.min("doc").alias("first"), F.count("*").alias("class_size")
        )
        return materialize(
            join_skewed_lookup(labelled_docs, clusters, "component").select(
                "doc.key.doc_id",
                F.col("first.key.doc_id").alias("class_id"),
                "class_size",
                (F.col("doc") == F.col("first")).alias("kept"),
                "doc",
            )
        )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows of ``docs`` that ``cluster_near_duplicates`` marks as kept, unchanged."""
    clusters = cluster_near_duplicates(docs, config)
    return unpack_row(
        join_source_rows(clusters.where("kept").select("doc"), docs, clusters)
    )
