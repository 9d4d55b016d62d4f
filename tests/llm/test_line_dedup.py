"""Test the suffix array against a naive sort and line deduplication against brute force."""

import os
import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from biotally.llm import line_dedup
from biotally.llm.suffix_array import build_suffix_array
from biotally.storage import Scratch
from tests.helpers import make_df, sort_rows, collect_sorted_rows
from tests.llm.corpora import (
    assert_extra_columns_intact,
    make_documents_df,
    make_random_text,
    with_clashing_columns,
)


def test_suffix_array_matches_naive_sort(spark):
    rng = random.Random(0)
    sequences = [rng.choices([-5, 3, 9], k=rng.randint(1, 12)) for _ in range(40)]
    sequences += [[3] * 16, [3] * 15 + [9], [9, 3] * 5, [9, 3] * 5, [7]]
    suffixes = sorted(
        (symbols[start:], sequence_id, start)
        for sequence_id, symbols in enumerate(sequences)
        for start in range(len(symbols))
    )
    expected = [
        (sequence_id, start, rank, len(os.path.commonprefix([suffix, previous[0]])))
        for rank, ((suffix, sequence_id, start), previous) in enumerate(
            zip(suffixes, [([],), *suffixes])
        )
    ]
    with Scratch(spark) as scratch:
        sequences_df = make_df(
            spark, list(enumerate(sequences)), "sequence long, symbols array<long>"
        )
        assert collect_sorted_rows(build_suffix_array(sequences_df, scratch)) == sorted(
            expected
        )


@pytest.mark.parametrize(
    "options",
    [{}, {"min_docs": 45}, {"min_docs": 75}],
    ids=["all lines common", "some lines common", "no line common"],
)
def test_removed_lines_match_brute_force(spark, options):
    rng = random.Random(1)
    line_pool = ["a", "b", "cc", "ddd", "eeeee", "f" * 9]
    corpus = [rng.choices(line_pool, k=rng.randint(1, 10)) for _ in range(60)]
    corpus += [[*lines, f"only {i}", *lines] for i, lines in enumerate(corpus[:9])]
    corpus += corpus[:5]
    rng.shuffle(corpus)
    doc_frequency = Counter(
        run
        for lines in corpus
        for run in {
            tuple(lines[start:end])
            for start, end in combinations(range(len(lines) + 1), 2)
        }
    )
    seen, expected = set(), []
    for doc_id, lines in enumerate(corpus):
        removed_indices = set()
        for start in range(len(lines)):
            for end in range(start + 1, len(lines) + 1):
                run = tuple(lines[start:end])
                is_common = doc_frequency[run] >= options.get("min_docs", 10)
                if run in seen and (
                    sum(map(len, run)) >= 8 or is_common or lines in corpus[:doc_id]
                ):
                    removed_indices.update(range(start, end))
                seen.add(run)
        remaining_lines = [
            line for i, line in enumerate(lines) if i not in removed_indices
        ]
        expected.append((doc_id, "\n".join(remaining_lines), len(removed_indices)))
    docs = make_documents_df(
        spark, [(doc_id, "\n".join(lines)) for doc_id, lines in enumerate(corpus)]
    )
    assert (
        collect_sorted_rows(
            line_dedup.remove_repeated_lines(docs, min_chars=8, **options)
        )
        == expected
    )


def test_removes_short_footer_shared_by_many_documents(spark):
    def make_page(doc_id, *body_lines):
        return "\n".join([f"above {doc_id}", *body_lines, f"below {doc_id}"])

    common_footer_rows = [
        (doc_id, make_page(doc_id, "Back to top")) for doc_id in [None, *range(9)]
    ]
    rare_footer_rows = [
        (doc_id, make_page(doc_id, "Thank you")) for doc_id in range(10, 19)
    ]
    repeated_line_rows = [(20, "\nLa la\n".join(f"verse {i}" for i in range(15)))]
    docs = make_documents_df(
        spark, common_footer_rows + rare_footer_rows + repeated_line_rows
    ).repartition(7)
    assert collect_sorted_rows(line_dedup.remove_repeated_lines(docs)) == sort_rows(
        [
            (doc_id, make_page(doc_id), 1)
            for doc_id, _ in common_footer_rows
            if doc_id != 0
        ]
        + [
            (*row, 0)
            for row in [common_footer_rows[1], *rare_footer_rows, *repeated_line_rows]
        ]
    )


def test_removes_duplicate_document_regardless_of_length(spark):
    data = [
        (1, "Hello\nyou\nall"),
        (2, "Hello\nyou"),
        (3, "Hello\n\n you"),
        (4, "Hello"),
    ]
    assert collect_sorted_rows(
        line_dedup.deduplicate_lines(make_documents_df(spark, data))
    ) == [*data[:2], data[3]]


def test_handles_edge_case_rows(spark):
    passage = make_random_text(1, 60)
    other_passage = make_random_text(2, 20)
    long_text = "\n".join(f"line {i}" for i in range(50_000))
    cases = [
        (None, f"{passage}\nno id", "no id"),
        (1, f"Home\n{passage}\none", f"Home\n{passage}\none"),
        (2, f"\ntwo\n\n  {passage}\r\n\nHome\n", "\ntwo\n\nHome\n"),
        (3, f"Home\n\n \n{passage}\nthree", "three"),
        (4, other_passage, other_passage),
        (5, None, None),
        (6, "", ""),
        (7, f"{long_text}\n{passage}", long_text),
    ]
    data = [case[:2] for case in cases] + [(4, other_passage)] * 30 + [(8, passage)]
    docs = with_clashing_columns(make_documents_df(spark, data)).withColumn(
        "n_chars", F.lit(-1)
    )
    deduplicated_df = line_dedup.deduplicate_lines(docs, length_column="n_chars")
    rows = deduplicated_df.collect()
    assert deduplicated_df.columns == docs.columns
    assert sort_rows((row.doc_id, row.text, row.n_chars) for row in rows) == [
        (doc_id, after, -1 if after == before else len(after))
        for doc_id, before, after in cases
    ]
    assert_extra_columns_intact(rows)


@pytest.mark.parametrize("data", [[], [(1, "nothing\nrepeats")]])
def test_corpus_without_duplicates_is_unchanged(spark, data):
    actual = collect_sorted_rows(
        line_dedup.remove_repeated_lines(make_documents_df(spark, data))
    )
    assert actual == [(*row, 0) for row in data]
