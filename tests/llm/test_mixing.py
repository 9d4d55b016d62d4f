"""Test source targets against hand-computed values and verify systematic sampling guarantees."""

import math
import random
from collections import Counter, defaultdict

import pytest

from biotally.llm import mixing
from tests.helpers import make_df, collect_sorted_rows
from tests.llm.corpora import (
    assert_extra_columns_intact,
    make_documents_df,
    with_clashing_columns,
)

SCHEMA = "doc_id long, text string, source string"


def make_weights_df(spark, **weights):
    return make_df(spark, list(weights.items()), "source string, weight double")


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(0)
    sources = ["hot"] * 6 + ["b", "c", None]
    data = [
        (doc_id, "w " * rng.randint(1, 200), rng.choice(sources))
        for doc_id in range(900)
    ]
    data += [
        (900, "rare words", "tiny"),
        (901, None, "b"),
        (902, " ", "b"),
        (None, "x y", "c"),
    ]
    data += [(903, "the same row", "c")] * 400 + [(904, "long " * 50_000, "hot")]
    return make_documents_df(spark, data, SCHEMA)


@pytest.fixture(scope="module")
def plan(docs):
    return mixing.plan_mix(docs, mixing.assign_cyclic_weights(docs, (1, 2, 3))).drop(
        "doc"
    )


def test_assigns_weights_to_sources_in_code_point_order(spark):
    sources = [(name,) for name in ("b", None, "a", "Z", "😀", "\uffff", "a")]
    actual = collect_sorted_rows(
        mixing.assign_cyclic_weights(
            make_df(spark, sources, "source string"), (1, 2, 3)
        )
    )
    assert dict(actual) == {"Z": 1, "a": 2, "b": 3, "\uffff": 1, "😀": 2, None: 3}


def test_redistributes_excess_from_capped_sources(spark):
    sizes = {"a": 800, "b": 10, "c": 100, "d": 90, "empty": 0}
    docs = make_documents_df(
        spark, [(1, "w " * size, source) for source, size in sizes.items()], SCHEMA
    )
    plan = mixing.plan_mix(
        docs, make_weights_df(spark, a=2, b=5, c=1, d=None, empty=1, absent=9)
    )
    # b is capped at 30 of the 1000 words. A third of the remaining 970 exceeds c's cap, so a gets the rest.
    targets = dict(collect_sorted_rows(plan.select("source", "target")))
    assert targets == pytest.approx({"a": 670, "b": 30, "c": 300, "d": 0, "empty": 0})


def test_copy_counts_round_sampling_rate_and_meet_targets(plan, docs):
    rows_by_source = defaultdict(list)
    for row in plan.collect():
        rows_by_source[row.source].append(row)
    assert sum(map(len, rows_by_source.values())) == docs.count()
    first_rows = [source_rows[0] for source_rows in rows_by_source.values()]
    assert sum(row.target for row in first_rows) == pytest.approx(
        sum(r.source_size for r in first_rows)
    )
    for source_rows in rows_by_source.values():
        target = source_rows[0].target
        rate = source_rows[0].target / source_rows[0].source_size
        nonempty_rows = [row for row in source_rows if row.size]
        assert {row.copies for row in nonempty_rows} <= {
            math.floor(rate),
            math.ceil(rate),
        } and rate <= 3
        assert (
            abs(sum(row.copies for row in source_rows) - rate * len(nonempty_rows)) <= 1
        )
        assert abs(sum(r.copies * r.size for r in source_rows) - target) <= max(
            r.size for r in source_rows
        )


def test_plan_is_independent_of_partitioning(plan, docs, settings):
    settings(
        {"spark.sql.shuffle.partitions": "3", "spark.sql.adaptive.enabled": "false"}
    )
    repartitioned_plan = mixing.plan_mix(
        docs.repartition(5), mixing.assign_cyclic_weights(docs, (1, 2, 3))
    )
    assert collect_sorted_rows(repartitioned_plan.drop("doc")) == collect_sorted_rows(
        plan
    )


def test_mix_matches_planned_copy_counts(plan, docs):
    wide_df = with_clashing_columns(docs)
    mixed_df = mixing.mix_sources(
        wide_df, mixing.assign_cyclic_weights(wide_df, (1, 2, 3))
    )
    rows = mixed_df.collect()
    planned_copies = Counter()
    for row in plan.collect():
        planned_copies[row.doc_id] += row.copies
    assert mixed_df.columns == wide_df.columns
    assert Counter(row.doc_id for row in rows) == +planned_copies
    assert_extra_columns_intact(rows)


def test_empty_corpus_returns_empty_mix(spark):
    empty_df = make_documents_df(spark, [], SCHEMA)
    assert (
        collect_sorted_rows(
            mixing.mix_sources(empty_df, mixing.assign_cyclic_weights(empty_df, (1, 2)))
        )
        == []
    )
