"""Tests comparing graph algorithms with brute force, including graphs split across partitions."""

import random

import pytest

from biotally.operators.graphs import connected_components, follow_chains
from tests.helpers import (
    find_connected_components,
    make_df,
    sort_rows,
    collect_sorted_rows,
)

EDGES_SCHEMA = "a string, b string"


@pytest.fixture(params=["true", "false"], ids=["few tasks", "many tasks"])
def any_layout(request, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": request.param})


def make_shuffled_names(count, prefix):
    names = [f"{prefix}{index}" for index in range(count)]
    random.Random(count).shuffle(names)
    return names


def test_connected_components_on_path_cycle_star_and_random_graphs(spark, any_layout):
    rng = random.Random(5)
    path = make_shuffled_names(600, "p")
    cycle = make_shuffled_names(40, "r")
    random_nodes = make_shuffled_names(300, "t")
    edges = [
        *zip(path, path[1:]),
        *zip(cycle, cycle[1:] + cycle[:1]),
        *((f"leaf{index}", "zz hub") for index in range(300)),
        *(tuple(rng.sample(random_nodes, 2)) for _ in range(200)),
        ("\U0001f344", "\uffee"),
        ("\uffee", "\U0001f344"),
        ("", "x"),
    ]
    result_df = connected_components(
        make_df(spark, [*edges, ("self", "self"), ("half", None)], EDGES_SCHEMA)
    )
    expected = [
        (node, min(component))
        for component in find_connected_components(edges)
        for node in component
    ]
    assert collect_sorted_rows(result_df) == sort_rows(expected)


def test_follow_chains_handles_long_chains_and_paths_into_cycles(spark, any_layout):
    chain = make_shuffled_names(700, "c")
    tail = make_shuffled_names(70, "t")
    successors = dict(zip(chain, chain[1:])) | dict(zip(tail, tail[1:]))
    for size in (1, 2, 3, 8):
        cycle = make_shuffled_names(size, f"loop{size}-")
        successors |= dict(zip(cycle, cycle[1:] + cycle[:1]))
    successors |= {tail[-1]: "loop3-0"} | {
        f"leaf{index}": chain[-9] for index in range(200)
    }

    def traverse(start):
        visited, node = set(), start
        while node in successors and node not in visited:
            visited.add(node)
            node = successors[node]
        return (start, None, None) if node in visited else (start, node, len(visited))

    result_df = follow_chains(make_df(spark, list(successors.items()), EDGES_SCHEMA))
    assert collect_sorted_rows(result_df) == sort_rows(map(traverse, successors))


@pytest.mark.parametrize("algorithm", [connected_components, follow_chains])
def test_empty_graph_returns_no_rows(spark, algorithm):
    assert collect_sorted_rows(algorithm(make_df(spark, [], EDGES_SCHEMA))) == []
