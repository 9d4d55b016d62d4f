"""Cogroup queries and posting lists into tiles of bounded size.

Posting lists are concatenated and split into equal-sized buckets (the ``shelf`` column), so short
lists share a bucket and long lists span several. Nearby lists have adjacent IDs, and a vector or
query is sent to a bucket only once, however many of its lists the bucket holds. A tile pairs a
bucket with one block of the queries routed to it, so hot buckets are also spread across tasks.
"""

import json
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from biotally.storage import Scratch


def _list_offsets(members: DataFrame, lists: int) -> Column:
    """Return the start offset of each centroid's posting list, followed by the final end offset."""
    sizes = dict(
        members.select(F.explode("lists").alias("list"))
        .groupBy("list")
        .count()
        .collect()
    )
    offsets = accumulate((sizes.get(list_id, 0) for list_id in range(lists)), initial=0)
    return F.from_json(F.lit(json.dumps(list(offsets))), "array<long>")


def _assign_members_to_buckets(
    members: DataFrame, offsets: Column, capacity: int
) -> DataFrame:
    """Return one row per member and assigned bucket, with ``lists`` filtered to that bucket."""

    def get_bucket(list_id: Column) -> Column:
        position = offsets[list_id] + F.pmod(
            "lot", offsets[list_id + 1] - offsets[list_id]
        )
        return F.floor(position / capacity)

    return (
        members.withColumn("lot", F.xxhash64("vec_id", "embedding"))
        .withColumn(
            "shelf", F.explode(F.array_distinct(F.transform("lists", get_bucket)))
        )
        .withColumn(
            "lists",
            F.filter("lists", lambda list_id: get_bucket(list_id) == F.col("shelf")),
        )
    )


def _route_queries_to_buckets(
    queries: DataFrame, offsets: Column, capacity: int
) -> DataFrame:
    """Return one row per query and bucket its lists span, with ``lists`` filtered to that bucket."""

    def get_bucket_range(list_id: Column) -> tuple[Column, Column]:
        last_position = F.greatest(offsets[list_id], offsets[list_id + 1] - 1)
        return F.floor(offsets[list_id] / capacity), F.floor(last_position / capacity)

    buckets = F.flatten(
        F.transform("lists", lambda list_id: F.sequence(*get_bucket_range(list_id)))
    )
    return queries.withColumn("shelf", F.explode(F.array_distinct(buckets))).withColumn(
        "lists",
        F.filter(
            "lists", lambda list_id: F.col("shelf").between(*get_bucket_range(list_id))
        ),
    )


def cogroup_tiles(
    queries: DataFrame, members: DataFrame, lists: int, capacity: int, scratch: Scratch
) -> PandasCogroupedOps:
    """Cogroup queries and members by tile, pairing each query with all members of its ``lists``.

    Both sides have ``vec_id``, ``embedding`` and ``lists``, with up to roughly ``capacity`` rows per
    tile. Either side of a tile may be empty. The result depends on tables stored in ``scratch``.
    """
    offsets = _list_offsets(members, lists)
    tile_keys = ["shelf", "block"]
    queries = scratch.store(
        queries.withColumn("lot", F.xxhash64(F.monotonically_increasing_id()))
    )
    routed_queries = _route_queries_to_buckets(queries, offsets, capacity)
    block_counts = scratch.store(
        routed_queries.groupBy("shelf").agg(
            F.ceil(F.count("*") / capacity).alias("blocks")
        )
    )

    def group_by_tile(df: DataFrame, block: Column):
        tiled = df.join(block_counts, "shelf").withColumn("block", block)
        columns = [*tile_keys, "vec_id", "embedding", "lists"]
        return tiled.select(*(F.col(name).alias(name) for name in columns)).groupBy(
            *tile_keys
        )

    all_blocks = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    return group_by_tile(routed_queries, F.pmod("lot", "blocks")).cogroup(
        group_by_tile(
            _assign_members_to_buckets(members, offsets, capacity), all_blocks
        )
    )


def _rows_by_list(table: pa.Table) -> dict[int, np.ndarray]:
    lists = table["lists"].combine_chunks()
    list_ids = lists.flatten().to_numpy()
    row_indices = pc.list_parent_indices(lists).to_numpy()
    order = np.argsort(list_ids, kind="stable")
    unique_ids, starts = np.unique(list_ids[order], return_index=True)
    return dict(zip(unique_ids.tolist(), np.split(row_indices[order], starts[1:])))


def iter_list_row_indices(
    queries: pa.Table, members: pa.Table
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield query and member row indices for each posting list present on both sides of a tile."""
    query_indices = _rows_by_list(queries)
    for list_id, member_indices in _rows_by_list(members).items():
        if list_id in query_indices:
            yield query_indices[list_id], member_indices
