"""Test approximate nearest neighbour search against brute force."""

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from biotally.llm import centroids, neighbours, shelves, top_hits
from biotally.storage import Scratch
from tests.helpers import make_df, collect_sorted_rows
from tests.llm.corpora import with_clashing_columns

SCHEMA = "vec_id long, embedding array<double>"


def make_points(distribution):
    rng = np.random.default_rng(0)
    points = rng.standard_normal((3000, 16))
    if distribution == "clusters":
        points = points / 4 + rng.standard_normal((30, 16))[np.arange(3000) % 29]
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    if distribution == "uneven lengths":
        points *= rng.lognormal(0, 0.7, (3000, 1))
    if distribution == "a third are copies":
        points[::3] = points[0]
    return points


@pytest.mark.parametrize("shape", ["clusters", "uneven lengths", "a third are copies"])
def test_recall_and_exact_scores(spark, shape, monkeypatch):
    monkeypatch.setattr(neighbours, "_TILE_VALUES", 16 * 60)
    points = make_points(shape)
    vectors_df = make_df(spark, list(enumerate(points.tolist())), SCHEMA)
    index = neighbours.build_index(vectors_df)
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    hits, true_positives = defaultdict(list), 0
    for query_id, rank, vec_id, score in collect_sorted_rows(
        neighbours.search(index, queries_df)
    ):
        hits[query_id].append((-score, vec_id))
        assert rank == len(hits[query_id])
    for query_id in range(0, 3000, 20):
        scores = (points * points[query_id]).cumsum(axis=1)[:, -1]
        ground_truth = sorted(
            (-score, n) for n, score in enumerate(scores) if n != query_id
        )
        assert len(hits[query_id]) == 20 and hits[query_id] == sorted(
            set(hits[query_id]) & set(ground_truth)
        )
        true_positives += len(set(hits[query_id]) & set(ground_truth[:20]))
    assert true_positives / (150 * 20) >= 0.92
    assert index.entries.count() == 3000
    if shape == "uneven lengths":
        assert neighbours.measure_recall(index, queries_df) == pytest.approx(
            true_positives / (150 * 20)
        )
    if shape == "clusters":
        avg_probed_lists = queries_df.select(
            F.avg(F.size(neighbours._select_probe_lists(index, 20)))
        ).first()[0]
        assert avg_probed_lists < len(index.sizes) / 10


def test_posting_lists_are_balanced_and_graph_search_finds_nearest_centroid():
    points = make_points("even")
    fitted_centroids = centroids.fit_balanced_centroids(points, 100, seed=0)
    nearest, distances = centroids.find_nearest_centroids(
        points,
        fitted_centroids,
        centroids.build_centroid_graph(fitted_centroids),
        beam=8,
    )
    exact_nearest = centroids.squared_distances(points, fitted_centroids).argmin(axis=1)
    assert (nearest[:, 0] == exact_nearest).mean() > 0.98
    assert max(Counter(nearest[:, 0]).values()) < 2 * 30
    replica_counts = centroids.assign_posting_lists(
        nearest, distances, fitted_centroids, 1.2, replicas=3
    ).sum(axis=1)
    assert set(replica_counts) == {1, 2, 3}


@pytest.mark.parametrize("k", [1, 5, 500])
def test_top_hits_match_full_sort_with_ties_and_duplicate_ids(k, monkeypatch):
    monkeypatch.setattr(top_hits, "_PRODUCT_VECTORS", 37)
    monkeypatch.setattr(top_hits, "_PRODUCT_QUERIES", 7)
    rng = np.random.default_rng(1)
    ids = rng.integers(0, 150, 400)
    vectors = rng.integers(-2, 3, (400, 4)) * 1.0
    top_k = top_hits.TopHits((np.arange(20), vectors[:20]), k)
    for batch_slice in (slice(0, 250), slice(100, 400)):
        top_k.offer((ids[batch_slice], vectors[batch_slice]))
    expected = []
    for query_id in range(20):
        scores = {
            n: (vectors[ids == n] @ vectors[query_id]).max()
            for n in set(ids) - {query_id}
        }
        ranked_ids = sorted(scores, key=lambda n: (-scores[n], n))
        expected += [(query_id, n, scores[n]) for n in ranked_ids[:k]]
    assert list(zip(*top_k.table().to_pydict().values())) == expected


def test_tiles_are_bounded_and_cover_all_query_candidate_pairs(spark):
    entry_rows = [(n, [1.0 * n], [1] if n % 3 else [1, 3 + n % 4]) for n in range(300)]
    query_rows = [(n, [1.0], [0, 1, 3 + n % 5]) for n in range(100)]

    def generate_pairs(queries, entries):
        tile_size = max(len(queries), len(entries))
        pairs = [
            {"query": query_id, "member": entry_id, "size": tile_size}
            for query_indices, entry_indices in shelves.iter_list_row_indices(
                queries, entries
            )
            for query_id in queries["vec_id"].take(query_indices).to_pylist()
            for entry_id in entries["vec_id"].take(entry_indices).to_pylist()
        ]
        column_types = dict.fromkeys(["query", "member", "size"], pa.int64())
        return pa.Table.from_pylist(pairs, pa.schema(column_types))

    input_dfs = (
        make_df(spark, rows, f"{SCHEMA}, lists array<int>")
        for rows in (query_rows, entry_rows)
    )
    with Scratch(spark) as scratch:
        tiles = shelves.cogroup_tiles(*input_dfs, lists=8, capacity=30, scratch=scratch)
        pair_rows = tiles.applyInArrow(
            generate_pairs, "query long, member long, size long"
        ).collect()
    assert max(row.size for row in pair_rows) <= 2 * 30
    assert Counter((row.query, row.member) for row in pair_rows) == {
        (query_id, entry_id): len(set(probed_lists) & set(assigned_lists))
        for query_id, _, probed_lists in query_rows
        for entry_id, _, assigned_lists in entry_rows
    }


def test_duplicate_vectors_are_pruned_to_smallest_ids_without_changing_results(spark):
    data = (
        [(n, [1.0, 1.0]) for n in range(200)]
        + [(0, [1.0, 1.0])] * 50
        + [(900, [0.5, 0.0])]
    )
    vectors_df = make_df(spark, data, SCHEMA)
    index = neighbours.build_index(vectors_df)
    with Scratch(spark) as scratch:
        pruned_df = neighbours._prune_duplicate_vectors(index.entries, 3, scratch)
        assert collect_sorted_rows(pruned_df.select("vec_id")) == [
            (0,),
            (1,),
            (2,),
            (3,),
            (900,),
        ]
    assert collect_sorted_rows(
        neighbours.search(index, vectors_df, k=3).drop("score")
    ) == [
        (query_id, rank, vec_id)
        for query_id in [*range(200), 900]
        for rank, vec_id in enumerate([n for n in range(4) if n != query_id][:3], 1)
    ]


@pytest.mark.parametrize("count", [0, 400])
def test_saved_index_round_trips_and_is_not_overwritten(spark, tmp_path, count):
    vectors_df = make_df(
        spark, list(enumerate(make_points("clusters")[:count].tolist())), SCHEMA
    )
    index = neighbours.build_index(vectors_df)
    neighbours.save_index(index, str(tmp_path))
    with pytest.raises(AnalysisException, match="already exists"):
        neighbours.save_index(index, str(tmp_path))
    hits = collect_sorted_rows(
        neighbours.search(neighbours.load_index(spark, str(tmp_path)), vectors_df)
    )
    assert len(hits) == 20 * count and hits == collect_sorted_rows(
        neighbours.search(index, vectors_df)
    )


def test_search_skips_invalid_rows_and_breaks_ties_by_id(spark):
    valid_rows = [(0, [1.0, 0.0]), (5, [2.0, 1.0]), (4, [-1.0, 0.0])] + [
        (3, [2.0, -1.0])
    ] * 2
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    data = valid_rows + list(enumerate(invalid_vectors, 10)) + [(None, [9.0, 9.0])]
    vectors_df = with_clashing_columns(make_df(spark, data, SCHEMA))
    hits = collect_sorted_rows(
        neighbours.search(neighbours.build_index(vectors_df), vectors_df)
    )
    assert hits[:3] == [(0, 1, 3, 2.0), (0, 2, 5, 2.0), (0, 3, 4, -1.0)]
    assert Counter(row[0] for row in hits) == {0: 3, 3: 3, 4: 3, 5: 3}


@pytest.mark.parametrize("data", [[], [(0, [1.0])]])
def test_search_without_candidates_returns_no_hits(spark, data):
    vectors_df = make_df(spark, data, SCHEMA)
    hits_df = neighbours.search(neighbours.build_index(vectors_df), vectors_df)
    assert (hits_df.columns, collect_sorted_rows(hits_df)) == (
        ["query_id", "rank", "vec_id", "score"],
        [],
    )


def test_search_without_queries_returns_no_hits(spark):
    vectors_df = make_df(spark, [(1, [1.0]), (2, [2.0])], SCHEMA)
    index = neighbours.build_index(vectors_df)
    assert (
        collect_sorted_rows(neighbours.search(index, vectors_df.filter("vec_id = 0")))
        == []
    )
