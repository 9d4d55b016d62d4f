"""Test URL filtering against hand-computed cases and a brute-force scan of all rules."""

import random

import pytest
from pyspark.sql import functions as F

from biotally.llm import jobs
from biotally.llm.url_filter import RULE_SCHEMA, apply_url_rules
from tests.helpers import get_executed_plan, make_df, sort_rows, collect_sorted_rows
from tests.llm.corpora import assert_extra_columns_intact, with_clashing_columns

LONG_PATH = "/en/" + "a/" * 200_000
CASES = [
    (
        "http://www.Example.COM/en/x?y",
        "www.example.com",
        "/en/x",
        "www.example.com/en/",
        "allow",
    ),
    (
        "http://a.example.com/en/#z/",
        "a.example.com",
        "/en/",
        "example.com/en/",
        "block",
    ),
    ("http://example.com/en", "example.com", "/en", "com/", "allow"),
    ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
    ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
    ("http://example.com?q=/en/", "example.com", "", None, "allow"),
    ("ftp://net/es/1", "net", "/es/1", "net/es/", "block"),
    ("ftp://net/es/1", "net", "/es/1", "net/es/", "block"),
    ("http://É.NET/fr/\n", "É.net", "/fr/\n", "net/fr/", "block"),
    ("x://a.org/b://c.net/fr/", "a.org", "/b://c.net/fr/", None, "allow"),
    (
        "http://example.com" + LONG_PATH,
        "example.com",
        LONG_PATH,
        "example.com/en/",
        "block",
    ),
    ("example.com/en/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]
PARAMETRIZE_STRATEGIES = pytest.mark.parametrize(
    "max_trie_bytes", [2**20, -1], ids=["trie", "join"]
)


@pytest.fixture
def rules(spark):
    return make_df(spark, jobs.URL_RULES, RULE_SCHEMA)


@PARAMETRIZE_STRATEGIES
def test_known_urls_get_expected_verdicts(spark, rules, max_trie_bytes):
    pages_df = make_df(spark, [case[:1] for case in CASES], "url string")
    assert collect_sorted_rows(
        apply_url_rules(pages_df, rules, max_trie_bytes=max_trie_bytes)
    ) == sort_rows(CASES)


@PARAMETRIZE_STRATEGIES
def test_random_rules_match_brute_force(spark, max_trie_bytes):
    rng = random.Random(1)

    def make_host_and_path():
        host = ".".join(rng.choices(["a", "b", "ab", ""], k=rng.randint(1, 3)))
        return host, ("/" + "".join(rng.choices("xy/", k=4)))[: rng.randint(0, 5)]

    rule_rows = [
        (*make_host_and_path(), rng.choice(["allow", "block"])) for _ in range(60)
    ]
    expected = []
    for host, path in (make_host_and_path() for _ in range(400)):
        matches = [
            (len(domain + prefix), len(domain), domain + prefix, verdict)
            for domain, prefix, verdict in rule_rows
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        longest_match = max(matches, default=(0, 0, None, "block"))
        expected.append((f"http://{host}{path}", host, path, *longest_match[2:]))
    pages_df = make_df(spark, [row[:1] for row in expected], "url string")
    verdicts_df = apply_url_rules(
        pages_df, make_df(spark, rule_rows, RULE_SCHEMA), "block", max_trie_bytes
    )
    assert collect_sorted_rows(verdicts_df) == sort_rows(expected)


def test_handles_conflicting_null_and_invalid_rules(spark):
    rule_rows = [("A.org", None, "block"), ("a.org", "", "allow")]
    rule_rows += [(None, "/", "allow"), ("b", "", None)]
    pages_df = make_df(spark, [("http://a.org",), ("http://b/",)], "url string")
    verdicts_df = apply_url_rules(
        pages_df, make_df(spark, rule_rows, RULE_SCHEMA)
    ).select("rule", "verdict")
    assert collect_sorted_rows(verdicts_df) == [(None, "allow"), ("a.org", "block")]
    with pytest.raises(ValueError, match="verdict"):
        apply_url_rules(pages_df, make_df(spark, [("a", "/", "maybe")], RULE_SCHEMA))


def test_handles_empty_tables(spark, rules):
    pages_df = make_df(spark, [("http://a.net/es/",)], "url string")
    assert collect_sorted_rows(apply_url_rules(pages_df.limit(0), rules)) == []
    assert collect_sorted_rows(
        apply_url_rules(pages_df, rules.limit(0)).select("rule", "verdict")
    ) == [(None, "allow")]


def test_preserves_extra_columns_and_overwrites_output_columns(spark, rules):
    pages_df = with_clashing_columns(
        make_df(spark, [("http://a.net/es/",)], "url string")
    )
    verdicts_df = apply_url_rules(
        pages_df.withColumns({"Host": F.lit(1), "match": F.lit(2)}), rules
    )
    assert_extra_columns_intact(verdicts_df.collect())
    assert collect_sorted_rows(verdicts_df.select("host", "match", "verdict")) == [
        ("a.net", 2, "block")
    ]
    assert "Exchange" not in get_executed_plan(verdicts_df)
