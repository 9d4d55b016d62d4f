"""Approximate maximum inner product search (MIPS) over balanced posting lists.

The design follows SPANN (Chen et al., 2021). Each vector is assigned to its nearest centroid, or to
several if it is near a boundary. Tasks find centroids by searching a small in-memory graph. A query
probes only the lists whose centroid distance is within a given ratio of the nearest one. The ratio
is calibrated against brute-force search at build time, so it adapts to how clustered the data is.

Appending one coordinate gives all vectors the same norm (Bachrach et al., 2014), which reduces MIPS
to nearest neighbour search. Scores are always computed from the original vectors.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from biotally.llm import centroids, shelves
from biotally.llm.top_hits import HITS_SCHEMA, VectorBlock, TopHits
from biotally.storage import Scratch, create_empty_df, materialize, write_parquet

logger = logging.getLogger(__name__)

# Minimum number of sampled vectors per centroid. This also bounds the centroid broadcast size.
_SAMPLES_PER_CENTROID = 16

# With a narrower beam, the graph search gets stuck in local minima too often.
_MIN_BEAM_WIDTH = 16

# Approximate limit on vector components per side of a tile (32,768 vectors of dimension 64).
_TILE_VALUES = 2**21

# Approximate limit on hits per tile, which further caps the number of queries in a tile.
_TILE_HITS = 2**20

_LISTS_SCHEMA = "list int, centroid array<float>, links array<long>, size long, ratio double, beam int"


@dataclass(frozen=True)
class IndexSettings:
    """Settings for building an index.

    Centroids are fitted on a random sample of at most ``sample_values`` components (by default,
    131,072 vectors of dimension 64). Each vector is assigned to at most ``replicas`` lists, within
    ``boundary_ratio`` times the squared distance to its nearest centroid. The search is widened
    until ``calibration_queries`` sampled vectors reach the target ``recall`` on their exact top
    ``neighbours`` among all rows.
    """

    sample_values: int = 2**23
    replicas: int = 4
    boundary_ratio: float = 1.1
    calibration_queries: int = 256
    neighbours: int = 20
    recall: float = 0.96
    seed: int = 0


@dataclass(frozen=True)
class VectorIndex:
    """Indexed ``entries`` (``vec_id``, ``embedding``, ``lists``) and metadata for selecting lists.

    ``graph`` holds the centroids and their edges, and ``sizes`` counts the ids nearest to each
    centroid. A search tracks ``beam`` candidate centroids and probes those within ``ratio``.
    """

    entries: DataFrame
    dimension: int
    graph: Broadcast | None = None
    sizes: np.ndarray | None = None
    ratio: float = math.inf
    beam: int = 1


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    embedding = F.col("embedding")
    is_finite = F.forall(embedding, lambda value: F.abs(value) < math.inf)
    return vectors.select(F.col("vec_id").cast("long"), embedding).filter(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists(embedding, lambda value: value != 0)
    )


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1).astype(np.float64)


def _to_block(rows: pa.Table, dimension: int) -> VectorBlock:
    values = rows["embedding"].combine_chunks().flatten().to_numpy()
    return rows["vec_id"].to_numpy(), values.reshape(len(rows), dimension).astype(
        np.float64
    )


def _sample_vectors(
    vectors: DataFrame, dimension: int, count: int, seed: int
) -> VectorBlock | None:
    """Return a random sample of up to ``count`` vectors, or ``None`` if there are none."""
    sort_key = F.xxhash64(F.lit(seed), "vec_id", "embedding")
    sample = vectors.orderBy(sort_key).limit(count).toArrow()
    return _to_block(sample, dimension) if len(sample) else None


def _as_points(vectors: np.ndarray, max_norm: float) -> np.ndarray:
    scaled = vectors / max_norm
    extra_coordinate = np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))
    return np.column_stack([scaled, extra_coordinate]).astype(np.float32)


def _as_query_points(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return _as_points(scaled / np.linalg.norm(scaled, axis=1, keepdims=True), 1)


def _to_list_array(nearest: np.ndarray, mask: np.ndarray) -> pa.Array:
    offsets = np.append(0, mask.sum(axis=1).cumsum()).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, nearest[mask].astype(np.int32))


def _rank_hits(hits: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        hits.groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .filter(F.col("rank") <= k)
    )


def _brute_force_search(entries: DataFrame, queries: VectorBlock, k: int) -> DataFrame:
    """Find the exact top ``k`` neighbours of a small query set in one scan of all entries."""

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_hits = TopHits(queries, k)
        for batch in batches:
            top_hits.offer(_to_block(pa.table(batch), queries[1].shape[1]))
        yield from top_hits.table().to_batches()

    return _rank_hits(
        entries.select("vec_id", "embedding").mapInArrow(scan_partition, HITS_SCHEMA), k
    )


def _calibrate(
    index: VectorIndex, queries: VectorBlock, settings: IndexSettings
) -> VectorIndex:
    """Tune the distance ratio and beam width so the queries reach the target recall."""
    ids, first_indices = np.unique(queries[0], return_index=True)
    query_vectors = queries[1][first_indices]
    centroid_vectors = index.graph.value[0]
    ground_truth = _brute_force_search(
        index.entries, (ids, query_vectors), settings.neighbours
    )
    neighbour_lists = (
        index.entries.join(F.broadcast(ground_truth), "vec_id")
        .groupBy("query_id", "vec_id")
        .agg(F.min("lists"))
        .collect()
    )
    if not neighbour_lists:
        return index
    distances = (
        centroids.squared_distances(_as_query_points(query_vectors), centroid_vectors)
        + 1e-9
    )
    distances_by_query = dict(zip(ids.tolist(), distances))
    required_distances = [
        (distances_by_query[query_id], distances_by_query[query_id][lists].min())
        for query_id, _, lists in neighbour_lists
    ]
    ratios = [
        distance / all_distances.min() for all_distances, distance in required_distances
    ]
    ranks = [
        (all_distances <= distance).sum()
        for all_distances, distance in required_distances
    ]
    ratio = float(np.quantile(ratios, settings.recall, method="higher")) * (1 + 1e-4)
    beam_width = int(
        np.quantile(ranks, 1 - (1 - settings.recall) / 10, method="higher")
    )
    logger.info(
        "Searches read lists within %.3f of the nearest, of %d",
        ratio,
        len(centroid_vectors),
    )
    return replace(index, ratio=ratio, beam=beam_width)


def build_index(
    vectors: DataFrame, settings: IndexSettings = IndexSettings()
) -> VectorIndex:
    """Index all valid (``vec_id``, ``embedding``) rows into about sqrt(n) posting lists.

    A row is skipped if its id is null, or if its vector is null, is all zeros, contains a null or
    non-finite component, or does not have the most common dimension. An empty index returns no hits.
    """
    norm = F.aggregate("embedding", F.lit(0.0), lambda acc, value: F.hypot(acc, value))
    valid_vectors = _filter_valid_vectors(vectors)
    dimension_stats = valid_vectors.groupBy(F.size("embedding").alias("size")).agg(
        F.count("*").alias("count"), F.max(norm)
    )
    if (
        most_common := dimension_stats.orderBy(F.desc("count"), "size").first()
    ) is None:
        return VectorIndex(valid_vectors, dimension=0)
    dimension, count, max_norm = most_common
    valid_vectors = valid_vectors.filter(F.size("embedding") == dimension)

    sample_size = max(settings.sample_values // dimension, 1)
    downsampled = valid_vectors.sample(
        min(1.0, 2 * (sample_size + 50) / count), settings.seed
    )
    ids, sample = _sample_vectors(downsampled, dimension, sample_size, settings.seed)
    n_centroids = max(min(math.isqrt(count), len(sample) // _SAMPLES_PER_CENTROID), 1)
    centroid_vectors = centroids.fit_balanced_centroids(
        _as_points(sample, max_norm), n_centroids, settings.seed
    )
    graph = vectors.sparkSession.sparkContext.broadcast(
        (centroid_vectors, centroids.build_centroid_graph(centroid_vectors))
    )
    beam_width = max(_MIN_BEAM_WIDTH, 4 * settings.replicas)

    @F.arrow_udf("array<int>")
    def assign_lists(embeddings: pa.Array) -> pa.Array:
        points = _as_points(_to_matrix(embeddings), max_norm)
        nearest, distances = centroids.find_nearest_centroids(
            points, *graph.value, beam_width
        )
        mask = centroids.assign_posting_lists(
            nearest,
            distances,
            graph.value[0],
            settings.boundary_ratio,
            settings.replicas,
        )
        return _to_list_array(nearest, mask)

    entries = materialize(valid_vectors.withColumn("lists", assign_lists("embedding")))
    sizes = np.zeros(len(centroid_vectors), np.int64)
    primary_lists = entries.groupBy("vec_id").agg(
        F.min(F.col("lists")[0]).alias("home")
    )
    for list_id, size in primary_lists.groupBy("home").count().collect():
        sizes[list_id] = size
    calibration_slice = slice(settings.calibration_queries)
    index = VectorIndex(entries, dimension, graph, sizes)
    return _calibrate(
        index, (ids[calibration_slice], sample[calibration_slice]), settings
    )


def save_index(index: VectorIndex, path: str) -> None:
    """Write the index to new ``entries`` and ``lists`` tables under ``path``.

    An unsaved index is lost when the Spark application that built it ends.
    """
    lists = []
    if index.graph is not None:
        centroid_vectors, edges = index.graph.value
        list_metadata = enumerate(
            zip(centroid_vectors.tolist(), edges.tolist(), index.sizes.tolist())
        )
        lists = [
            (list_id, *fields, index.ratio, index.beam)
            for list_id, fields in list_metadata
        ]
    write_parquet(index.entries, f"{path}/entries")
    write_parquet(
        index.entries.sparkSession.createDataFrame(lists, _LISTS_SCHEMA),
        f"{path}/lists",
    )


def load_index(spark: SparkSession, path: str) -> VectorIndex:
    """Load an index written by ``save_index``. Only its centroids are read into memory."""
    entries = spark.read.parquet(f"{path}/entries")
    lists = spark.read.parquet(f"{path}/lists").toArrow().sort_by("list")
    if not len(lists):
        return VectorIndex(entries, dimension=0)
    centroid_vectors, edges = (
        np.stack(lists[name].to_numpy()) for name in ("centroid", "links")
    )
    return VectorIndex(
        entries,
        dimension=centroid_vectors.shape[1] - 1,
        graph=spark.sparkContext.broadcast((centroid_vectors, edges)),
        sizes=lists["size"].to_numpy(),
        ratio=lists["ratio"][0].as_py(),
        beam=lists["beam"][0].as_py(),
    )


def _select_probe_lists(index: VectorIndex, k: int) -> Column:
    """Select the lists within the distance ratio, plus any needed to cover ``k`` other ids."""
    graph = index.graph
    sizes = index.sizes
    ratio = index.ratio
    max_lists_needed = (
        int(np.searchsorted(np.sort(sizes).cumsum(), k, side="right")) + 1
    )
    beam_width = max(index.beam, max_lists_needed, _MIN_BEAM_WIDTH)

    @F.arrow_udf("array<int>")
    def select_lists(embeddings: pa.Array) -> pa.Array:
        points = _as_query_points(_to_matrix(embeddings))
        nearest, distances = centroids.find_nearest_centroids(
            points, *graph.value, beam_width
        )
        needs_more_candidates = sizes[nearest].cumsum(axis=1) - sizes[nearest] <= k
        return _to_list_array(
            nearest,
            (distances <= ratio * (distances[:, :1] + 1e-9)) | needs_more_candidates,
        )

    return select_lists("embedding")


def _prune_duplicate_vectors(entries: DataFrame, k: int, scratch: Scratch) -> DataFrame:
    """Drop duplicate vectors that cannot appear in any query's top ``k``.

    Identical vectors share their lists and always tie, so only the ``k + 1`` smallest ids are
    needed: the rest rank below ``k`` others, even after excluding the query's own id. Spark ranks
    within each task first, so each task shuffles at most that many copies.
    """
    hashed = entries.withColumn("mark", F.xxhash64("embedding"))
    frequent_hashes = (
        hashed.groupBy("mark").count().filter(F.col("count") > k + 1).select("mark")
    )
    frequent_hashes = scratch.store(frequent_hashes)
    duplicate_rank = F.row_number().over(
        Window.partitionBy("embedding").orderBy("vec_id")
    )
    duplicates = (
        hashed.join(frequent_hashes, "mark", "left_semi")
        .distinct()
        .withColumn("place", duplicate_rank)
    )
    top_duplicates = duplicates.filter(F.col("place") <= k + 1).drop("place")
    return (
        hashed.join(frequent_hashes, "mark", "left_anti")
        .unionByName(top_duplicates)
        .drop("mark")
    )


def search(index: VectorIndex, queries: DataFrame, k: int = 20) -> DataFrame:
    """Return each query's approximate top ``k``: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``queries`` has the same columns as the indexed table, and invalid rows are skipped by the same
    rules. The score is the double-precision inner product. Ranks start at 1, and ties are broken by
    ascending id. A query never matches its own id, and returns fewer than ``k`` hits only if the
    index has too few ids. Rows that share an id are deduplicated, keeping the highest score.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    if index.graph is None:
        return _rank_hits(create_empty_df(queries.sparkSession, HITS_SCHEMA), k)
    valid_queries = _filter_valid_vectors(queries).filter(
        F.size("embedding") == index.dimension
    )
    probes = valid_queries.withColumn("lists", _select_probe_lists(index, k))
    dimension = index.dimension
    tile_capacity = max(min(_TILE_VALUES // dimension, _TILE_HITS // k), 1)

    def score_tile(tile_queries: pa.Table, tile_entries: pa.Table) -> pa.Table:
        top_hits, (ids, vectors) = TopHits(
            _to_block(tile_queries, dimension), k
        ), _to_block(tile_entries, dimension)
        for query_indices, entry_indices in shelves.iter_list_row_indices(
            tile_queries, tile_entries
        ):
            top_hits.offer((ids[entry_indices], vectors[entry_indices]), query_indices)
        return top_hits.table()

    with Scratch(queries.sparkSession) as scratch:
        entries = _prune_duplicate_vectors(index.entries, k, scratch)
        tiles = shelves.cogroup_tiles(
            probes, entries, len(index.sizes), tile_capacity, scratch
        )
        return materialize(_rank_hits(tiles.applyInArrow(score_tile, HITS_SCHEMA), k))


def measure_recall(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 20,
    sample_size: int = 256,
    seed: int = 1,
) -> float | None:
    """Estimate recall@k on a random sample of up to ``sample_size`` queries.

    Ground truth comes from a brute-force search of the whole index. Returns ``None`` if there are no
    valid queries or no true neighbours.
    """
    valid_queries = _filter_valid_vectors(queries).filter(
        F.size("embedding") == index.dimension
    )
    if (
        sample := _sample_vectors(valid_queries, index.dimension, sample_size, seed)
    ) is None:
        return None
    hits = search(
        index, valid_queries.filter(F.col("vec_id").isin(sample[0].tolist())), k
    )
    ground_truth = _brute_force_search(index.entries, sample, k).select(
        "query_id", "vec_id"
    )
    joined = ground_truth.join(hits, ground_truth.columns, "left")
    return joined.select(F.try_divide(F.count("rank"), F.count("*"))).first()[0]
