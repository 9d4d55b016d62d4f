"""Connected components and chain traversal in a logarithmic number of iterations.

Both run to convergence. Each iteration is checkpointed to shared storage, so query plans stay short
and a lost executor costs at most the current iteration. Only the final result is retained.
"""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from biotally.operators.shaping import join_skewed_lookup
from biotally.storage import Scratch

# Number of Arrow batches (10,000 edges each by default) that a task holds in memory at once.
_BATCHES_PER_CHUNK = 100


def _label_components(
    left: np.ndarray, right: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Label each node in ``0 .. num_nodes - 1`` with the smallest node in its component."""
    root = np.arange(num_nodes)
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        unmerged = root[left] != root[right]
        left = root[left[unmerged]]
        right = root[right[unmerged]]
    return root


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract each chunk of a partition's edges into star graphs with the same connectivity."""
    while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
        edges = pa.Table.from_batches(chunk)
        endpoints = pa.chunked_array(edges["node"].chunks + edges["parent"].chunks)
        nodes = pc.unique(endpoints).sort()
        left, right = np.split(pc.index_in(endpoints, nodes).to_numpy(), 2)
        root = _label_components(left, right, len(nodes))
        leaves = np.flatnonzero(root != np.arange(len(nodes)))
        yield pa.record_batch(
            [nodes.take(leaves), nodes.take(root[leaves])], schema=edges.schema
        )


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _shortcut_parents(edges: DataFrame, parent_lookup: DataFrame) -> DataFrame:
    """Replace each edge's parent with that node's unique parent in ``parent_lookup``, if any."""
    return join_skewed_lookup(
        edges, parent_lookup.toDF("parent", "higher"), "parent"
    ).select("node", F.coalesce("higher", "parent").alias("parent"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's children to its smallest parent."""
    return _shortcut_parents(edges, _min_parents(edges))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its smallest parent."""
    child = F.when(F.col("parent") == F.col("lowest"), F.col("node")).otherwise(
        F.col("parent")
    )
    return join_skewed_lookup(edges, _min_parents(edges), "node").select(
        child.alias("node"), F.col("lowest").alias("parent")
    )


def _mark_leaves(edges: DataFrame) -> DataFrame:
    """Add a ``leaf`` flag that is true when the edge's ``node`` has degree 1."""
    endpoints = edges.select(F.explode(F.array("node", "parent")).alias("node"))
    non_leaves = endpoints.groupBy("node").count().filter(F.col("count") > 1)
    return join_skewed_lookup(edges, non_leaves, "node").select(
        "node", "parent", F.isnull("count").alias("leaf")
    )


def _contract_to_stars(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Connect each node directly to the smallest node in its component.

    Edges point to their smaller endpoint. The result is stored in ``scratch``, and intermediate
    tables are released.
    """
    edges = scratch.store(
        edges.hint("rebalance", "parent").mapInArrow(_contract_edges, edges.schema)
    )
    with Scratch(edges.sparkSession) as checkpoints:
        flagged = checkpoints.store(_mark_leaves(edges))
        leaves, core = (
            flagged.filter(F.col("leaf") == is_leaf).drop("leaf")
            for is_leaf in (True, False)
        )
        if core.isEmpty():
            return edges
        scratch.release(edges)
        core_stars = _contract_to_stars(
            _small_star(checkpoints.store(_large_star(core))), checkpoints
        )
        return scratch.store(
            core_stars.unionByName(_shortcut_parents(leaves, core_stars))
        )


def connected_components(links: DataFrame, scratch: Scratch | None = None) -> DataFrame:
    """Label each ``node`` with its ``component``, identified by the component's smallest node.

    ``links`` is a two-column undirected edge list; self-loops are ignored. The algorithm alternates
    the large-star and small-star steps of Kiveris et al. (2014). Before each iteration, tasks
    contract their local edges and leaves are temporarily pruned, so the graph shrinks quickly. The
    result is backed by one materialized table, which is owned by ``scratch`` if provided.
    """
    endpoint_cols = links.columns
    edges = links.select(
        F.greatest(*endpoint_cols).alias("node"),
        F.least(*endpoint_cols).alias("parent"),
    )
    non_loop_edges = edges.filter(F.col("node") != F.col("parent"))
    stars = _contract_to_stars(non_loop_edges, scratch or Scratch(links.sparkSession))
    roots = stars.select(F.col("parent").alias("node"), "parent").distinct()
    return stars.unionByName(roots).toDF("node", "component")


def follow_chains(successors: DataFrame) -> DataFrame:
    """Resolve each ``node`` to the ``end`` of its chain and count the ``hops``.

    ``successors`` has two columns: a node and its unique successor. ``end`` and ``hops`` are null
    for paths that enter a cycle. Pointer jumping doubles the distance covered in each iteration.
    If an iteration resolves no new path, all remaining paths lead into cycles, because a longer
    terminating chain would contain a shorter one.
    """
    checkpoints = Scratch(successors.sparkSession)
    paths = checkpoints.store(
        successors.toDF("node", "end").withColumns(
            {"hops": F.lit(1).cast("long"), "done": F.lit(False)}
        )
    )
    is_done, done_count = F.col("done"), 0
    while True:
        next_paths = paths.toDF("end", "further", "more_hops", "arrives")
        extended = (
            paths.filter(~is_done)
            .join(next_paths, "end", "left")
            .select(
                "node",
                F.coalesce("further", "end").alias("end"),
                (F.col("hops") + F.coalesce("more_hops", F.lit(0))).alias("hops"),
                F.coalesce("arrives", F.lit(True)).alias("done"),
            )
        )
        progress, previous_paths = Observation(), paths
        paths = checkpoints.store(
            paths.filter(is_done)
            .unionByName(extended)
            .hint("rebalance")
            .observe(
                progress, F.count_if(is_done).alias("done"), F.count("*").alias("all")
            )
        )
        checkpoints.release(previous_paths)
        if progress.get["done"] in (done_count, progress.get["all"]):
            break
        done_count = progress.get["done"]
    return paths.select(
        "node",
        F.when(is_done, F.col("end")).alias("end"),
        F.when(is_done, F.col("hops")).alias("hops"),
    )
