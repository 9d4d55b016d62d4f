"""URL allowlists and blocklists, matched using a trie of host labels and path segments.

A rule consists of a host, a path and a verdict. It matches URLs on that host or its subdomains
whose path starts with the rule's path. The longest matching rule takes precedence, with ties going
to the longer host. If the same rule is both allowed and blocked, block takes precedence.
"""

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biotally.llm.corpus import unpack_row, pack_row
from biotally.operators.shaping import join_skewed_lookup

RULE_SCHEMA = "host string, path string, verdict string"
VERDICTS = ("allow", "block")

# Maximum total bytes of hosts and paths for which the rules are broadcast as a trie.
MAX_TRIE_BYTES = 2 * 2**20

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Sentinel trie keys that cannot collide with a host label or path segment.
_PATHS, _ENDINGS = 0, 1


def build_trie(rules: Iterable[tuple[str, str, str]]) -> dict:
    """Build a trie of nested dicts, keyed by host labels in reverse order and then path segments.

    A rule may end partway through a URL segment, so each directory node indexes its rules by the
    length of their last segment. This keeps lookup cost independent of the number of rules.
    """
    root: dict = {}
    for host, path, verdict in rules:
        *directories, last_segment = path.split("/")
        node = root
        for key in (
            *reversed(host.split(".")),
            _PATHS,
            *directories,
            _ENDINGS,
            len(last_segment),
        ):
            node = node.setdefault(key, {})
        node[last_segment] = (len(host + path), len(host), host + path, verdict)
    return root


def _walk_trie(node: dict, keys: Iterable[str]) -> Iterator[dict]:
    yield node
    for key in keys:
        if key not in node:
            return
        node = node[key]
        yield node


def find_longest_match(
    trie: dict, host: str, path: str
) -> tuple[str | None, str | None]:
    """Return the longest matching rule and its verdict, or ``(None, None)`` if none matches."""
    segments = path.split("/")
    matches = (
        rules_by_prefix[segment[:length]]
        for domain_node in _walk_trie(trie, reversed(host.split(".")))
        for path_node, segment in zip(
            _walk_trie(domain_node.get(_PATHS, {}), segments), segments
        )
        for length, rules_by_prefix in path_node.get(_ENDINGS, {}).items()
        if segment[:length] in rules_by_prefix
    )
    return max(matches, default=(0, 0, None, None))[2:]


def _lowercase_host(host: Column) -> Column:
    return F.translate(host, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def _deduplicate_rules(rules: DataFrame) -> DataFrame:
    path = F.coalesce("path", F.lit("")).alias("path")
    return (
        rules.where(F.col("host").isNotNull() & F.col("verdict").isNotNull())
        .groupBy(_lowercase_host(F.col("host")).alias("host"), path)
        .agg(F.max("verdict").alias("verdict"))
    )


def _match_in_trie(urls: DataFrame, rules: DataFrame) -> DataFrame:
    broadcast_trie = urls.sparkSession.sparkContext.broadcast(
        build_trie(rules.collect())
    )

    @F.pandas_udf("rule string, verdict string")
    def match_urls(hosts: pd.Series, paths: pd.Series) -> pd.DataFrame:
        matches = [
            find_longest_match(broadcast_trie.value, *url) for url in zip(hosts, paths)
        ]
        return pd.DataFrame(matches, columns=["rule", "verdict"])

    return urls.withColumn("match", match_urls("host", "path"))


def _match_by_join(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Match URLs like ``_match_in_trie``, but with joins to support rule sets of any size.

    Each URL generates one path prefix as a join key for every distinct rule path length on its
    host and each parent domain.
    """
    rules = rules.toDF("domain", "prefix", "verdict")
    labels = F.split("host", r"\.")
    rule = F.concat("domain", "prefix")
    domains = F.transform(
        labels, lambda _, i: F.array_join(F.slice(labels, -i - 1, i + 1), ".")
    )
    prefix_lengths = rules.select(
        "domain", F.length("prefix").alias("length")
    ).distinct()
    precedence = F.struct(F.length(rule), F.length("domain"))
    matches = (
        urls.select("host", "path")
        .distinct()
        .withColumn("domain", F.explode(domains))
        .join(prefix_lengths.hint("rebalance"), "domain")
        .withColumn("prefix", F.left("path", "length"))
        .join(rules.hint("rebalance"), ["domain", "prefix"])
        .groupBy("host", "path")
        .agg(
            F.max_by(F.struct(rule.alias("rule"), "verdict"), precedence).alias("match")
        )
    )
    return join_skewed_lookup(urls, matches, ["host", "path"])


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default_verdict: str = "allow",
    max_trie_bytes: int = MAX_TRIE_BYTES,
) -> DataFrame:
    """Add the ``host``, ``path``, longest matching ``rule`` and ``verdict`` for each ``url``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters
    lowercased. The path runs from there to the next ``?`` or ``#``. Both are empty if the URL is
    null or has no ``://``. If no rule matches, ``rule`` is null and ``default_verdict`` applies.
    Duplicate rows are preserved.

    ``rules`` follows ``RULE_SCHEMA``. A rule without a path covers its whole host, and one without
    a host or verdict is ignored. Rule sets up to ``max_trie_bytes`` are broadcast to avoid
    shuffling the pages; larger ones are joined, with the same result.
    """
    rules = _deduplicate_rules(rules)
    rule_bytes, invalid_verdict_count = rules.select(
        F.sum(F.octet_length(F.concat("host", "path"))),
        F.count_if(~F.col("verdict").isin(*VERDICTS)),
    ).first()
    if invalid_verdict_count or default_verdict not in VERDICTS:
        raise ValueError(f"A verdict must be one of {VERDICTS}")
    url = F.make_valid_utf8(F.coalesce("url", F.lit("")))
    urls = pages.select(
        pack_row(),
        _lowercase_host(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)).alias("host"),
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
    )
    match_rules = (
        _match_in_trie if (rule_bytes or 0) <= max_trie_bytes else _match_by_join
    )
    return unpack_row(
        match_rules(urls, rules),
        host=F.col("host"),
        path=F.col("path"),
        rule=F.col("match.rule"),
        verdict=F.coalesce("match.verdict", F.lit(default_verdict)),
    )
