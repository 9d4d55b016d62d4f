"""Test clusters against all-pairs weighted Jaccard similarity and check MinHash collision rates."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from biotally.llm import near_duplicates, shingles
from biotally.llm.weighted_minhash import draw_samples
from tests.helpers import find_connected_components, sort_rows, collect_sorted_rows
from tests.llm.corpora import (
    assert_extra_columns_intact,
    make_documents_df,
    make_random_text,
    with_clashing_columns,
)


@pytest.mark.parametrize("scale", [1.0, 1.25, 4.0])
def test_minhash_collision_rate_matches_weighted_jaccard_similarity(scale):
    rng = np.random.default_rng(0)
    elements = np.arange(200)
    weights_a = rng.uniform(0.1, 9, 200)
    weights_b = (weights_a * scale)[:150]
    similarity = weights_a[:150].sum() / (weights_b.sum() + weights_a[150:].sum())
    collisions = draw_samples(elements, weights_a, 4000, 1) == draw_samples(
        elements[:150], weights_b, 4000, 1
    )
    assert collisions.mean() == pytest.approx(similarity, abs=0.025)


def test_hot_shingle_does_not_skew_partitions():
    batch = pa.record_batch(
        {"node": range(5000), "text": ["the same five words here"] * 5000}
    )
    partitioned_postings = shingles._partition_postings(
        shingles._build_postings(batch, 5), cells=20
    )
    assert max(map(len, partitioned_postings["state"].to_pylist())) < 2 * 10_000 / 20


def brute_force_clusters(data):
    shingle_counts = {}
    for _, text in data:
        words = text.lower().split()
        shingle_counts[text] = Counter(
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))
        )
    doc_frequency = Counter(
        shingle for counts in shingle_counts.values() for shingle in counts
    )
    idf = {
        s: math.sqrt(1 + math.log((1 + len(shingle_counts)) / (1 + n)))
        for s, n in doc_frequency.items()
    }
    weights = {
        text: Counter({s: n * idf[s] for s, n in c.items()})
        for text, c in shingle_counts.items()
    }

    def is_similar(text_a, text_b):
        overlap = (weights[text_a] & weights[text_b]).total()
        return overlap >= 0.8 * (
            weights[text_a].total() + weights[text_b].total() - overlap
        )

    edges = [
        (id_a, id_b)
        for (id_a, text_a), (id_b, text_b) in combinations(data, 2)
        if is_similar(text_a, text_b)
    ]
    clusters = find_connected_components(
        edges + [(doc_id, doc_id) for doc_id, _ in data]
    )
    return sorted(
        (n, min(cluster), len(cluster), n == min(cluster))
        for cluster in clusters
        for n in cluster
    )


def test_clusters_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "_BLOCK_NODES", 4)
    rng, texts = random.Random(0), []
    for seed, num_variants in enumerate([90, 30, 8, 3, 2, 2, 1, 1]):
        variants = [make_random_text(seed, 150).split()]
        while len(variants) < num_variants:
            words = list(rng.choice(variants))
            for _ in range(rng.randint(0, 5)):
                words[rng.randrange(150)] = f"edit{rng.random()}"
            variants.append(words)
        texts += map(" ".join, variants)
    texts += [
        make_random_text(0, 75) + " " + make_random_text(99, 75),
        "la " * 100,
        "la " * 90,
        "la " * 60,
    ]
    rng.shuffle(texts)
    data = list(enumerate(texts))
    clusters_df = near_duplicates.cluster_near_duplicates(
        make_documents_df(spark, data)
    ).drop("doc")
    assert collect_sorted_rows(clusters_df) == brute_force_clusters(data)


@pytest.mark.parametrize("fewest_own_words", [2, 20])
def test_templated_pages_skip_pairwise_comparison(spark, monkeypatch, fewest_own_words):
    original_verify = near_duplicates._verify
    probe_counts = []

    def verify_spy(groups_df, *args):
        probe_counts.append(groups_df.filter("probe").select("node").distinct().count())
        return original_verify(groups_df, *args)

    monkeypatch.setattr(near_duplicates, "_verify", verify_spy)
    data = [
        (
            n,
            f"{make_random_text(0, 200)} {make_random_text(n, fewest_own_words + n % 20)}",
        )
        for n in range(1, 101)
    ]
    clusters_df = near_duplicates.cluster_near_duplicates(
        make_documents_df(spark, data)
    ).drop("doc")
    expected = brute_force_clusters(data)
    assert collect_sorted_rows(clusters_df) == expected
    assert (max(size for _, _, size, _ in expected) > 1) == (fewest_own_words == 2)
    assert probe_counts[-1] == 0


def test_keeps_one_row_per_cluster(spark):
    long_text = make_random_text(1, 60_000)
    expected = [
        (1, long_text),
        (3, "Two words"),
        (5, None),
        (7, " "),
        (8, "again"),
        (None, "no id"),
    ]
    duplicates = [
        (2, long_text + " more"),
        (4, "two\n WORDS"),
        (6, ""),
        (None, "again"),
        (None, "no id"),
    ]
    docs = with_clashing_columns(
        make_documents_df(spark, duplicates + expected + [(8, "again")] * 50)
    )
    deduplicated_df = near_duplicates.drop_near_duplicates(docs)
    rows = deduplicated_df.collect()
    assert deduplicated_df.columns == docs.columns
    assert sort_rows((row.doc_id, row.text) for row in rows) == sort_rows(expected)
    assert_extra_columns_intact(rows)


@pytest.mark.parametrize("data", [[], [(1, None)]])
def test_handles_corpus_without_words(spark, data):
    clusters_df = near_duplicates.cluster_near_duplicates(
        make_documents_df(spark, data)
    ).drop("doc")
    assert collect_sorted_rows(clusters_df) == [(1, 1, 1, True)] * len(data)
