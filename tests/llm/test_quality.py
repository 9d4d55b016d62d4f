"""Test quality metrics against a Python reference, and policies and ablations on failure bitmasks."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from biotally.llm import quality
from tests.helpers import get_executed_plan, make_df, collect_sorted_rows
from tests.llm.corpora import (
    assert_extra_columns_intact,
    assert_no_python_udfs,
    make_documents_df,
    make_random_text,
    with_clashing_columns,
)

METRIC_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def compute_expected_metrics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [
        line
        for line in (text or "").split("\n")
        if re.search(r"[^\x20\x09-\x0D]", line)
    ]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_indices = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    num_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_indices),
    )


def test_metrics_match_python_reference(spark):
    rng = random.Random(0)
    fragments = [
        "a",
        "b",
        "ab",
        "é😀",
        "#",
        "\u00a0",
        " ",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\t",
        "\x0b",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 300))) for _ in range(300)]
    texts += [
        None,
        "",
        " \n ",
        "a a a",
        "a a a a",
        "x\nx\nx \n\n\n",
        "la " * 200_000,
        "z" * 10**6,
    ]
    texts += [make_random_text(1, 100_000)] * 2
    metrics_df = quality.with_quality_metrics(
        make_documents_df(spark, list(enumerate(texts)))
    )
    expected = [
        (doc_id, *compute_expected_metrics(text)) for doc_id, text in enumerate(texts)
    ]
    assert collect_sorted_rows(metrics_df.select("doc_id", *METRIC_COLUMNS)) == expected


def test_each_rule_flags_matching_low_quality_text(spark):
    clean_words = make_random_text(0, 60).split()
    lines = [make_random_text(seed, 12) for seed in range(10)]
    cases = {
        make_random_text(0, 50): "",
        make_random_text(0, 49): "too_short",
        None: "too_short",
        " ".join(clean_words[:45] + clean_words[:15]): "",
        " ".join(clean_words[:44] + clean_words[:16]): "repeated_words",
        " ".join(word + "#" for word in clean_words): "symbols",
        " ".join(clean_words).upper(): "capitals",
        "\n".join([make_random_text(0, 100), *["again"] * 4]): "repeated_lines",
        " ".join(word * 3 for word in clean_words): "word_length",
        " ".join(
            clean_words + [str(number) for number in range(1000, 1040)]
        ): "letterless_words",
        "\n".join("- " + line for line in lines): "bullet_lines",
        "\n".join(line + "..." for line in lines): "trailing_off",
        "#### ####": "too_short,symbols,letterless_words",
    }
    verdicts_df = quality.apply_policy(
        quality.write_quality_metrics(make_documents_df(spark, list(enumerate(cases))))
    )
    assert collect_sorted_rows(
        verdicts_df.select("doc_id", "failed_rules", "kept")
    ) == [
        (doc_id, failed_rules, not failed_rules)
        for doc_id, failed_rules in enumerate(cases.values())
    ]


@pytest.fixture
def ledger(spark):
    data = [(0, 100), (0, 100), (1, 10), (3, 20), (2, 70), (4, 80), (6, 90)]
    return make_df(spark, data, "failures long, n_words long")


def test_policies_require_only_failure_bitmask(ledger):
    def collect_passing_rows(policy):
        return collect_sorted_rows(
            quality.apply_policy(ledger, policy)
            .filter("kept")
            .select("policy", "n_words")
        )

    assert collect_passing_rows(quality.MINIMAL_POLICY) == [
        ("1", 80),
        ("1", 100),
        ("1", 100),
    ]
    assert collect_passing_rows(quality.STANDARD_POLICY) == [("2", 100), ("2", 100)]


def test_computes_rule_ablations(ledger):
    policy = quality.QualityPolicy("trial", quality.RULES[:3])
    assert collect_sorted_rows(quality.compute_rule_ablations(ledger, policy)) == [
        ("repeated_words", 3, 1, 70, 3),
        ("symbols", 2, 1, 80, 3),
        ("too_short", 2, 1, 10, 3),
    ]
    assert {
        row[1:]
        for row in collect_sorted_rows(quality.compute_rule_ablations(ledger.limit(0)))
    } == {(0, 0, 0, 0)}


def test_writes_metrics_to_given_path(spark, tmp_path):
    quality.write_quality_metrics(
        make_documents_df(spark, [(None, "x")]), str(tmp_path / "ledger")
    )
    metrics_df = spark.read.parquet(str(tmp_path / "ledger"))
    assert collect_sorted_rows(metrics_df.select("doc_id", "n_words")) == [(None, 1)]


def test_filter_preserves_passing_rows_without_shuffle(spark):
    data = [
        (1, make_random_text(1, 60)),
        (1, make_random_text(1, 60)),
        (None, make_random_text(2, 60)),
        (3, None),
        (4, ""),
    ]
    docs = with_clashing_columns(make_documents_df(spark, data)).withColumn(
        "failures", F.lit("mine")
    )
    filtered_df = quality.filter_by_quality(docs)
    assert filtered_df.columns == docs.columns
    assert collect_sorted_rows(filtered_df.select("doc_id", "failures")) == [
        (None, "mine"),
        (1, "mine"),
        (1, "mine"),
    ]
    assert_extra_columns_intact(filtered_df.collect())
    assert_no_python_udfs(filtered_df)
    assert "Exchange" not in get_executed_plan(filtered_df)
    assert quality.filter_by_quality(docs.limit(0)).isEmpty()
