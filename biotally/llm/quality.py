"""Rule-based quality filtering: compute text metrics once, then filter on a stored failure bitmask.

Only ``with_quality_metrics`` reads the text. Policies and ablations read the metrics table, so
evaluating another rule set on a corpus only scans a few integers per document.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biotally.functions.arrays import let
from biotally.llm.corpus import (
    WORD_PATTERN,
    unpack_row,
    pack_row,
    text_or_empty,
    split_words,
)
from biotally.operators.shaping import with_columns_no_pushdown
from biotally.storage import materialize, save_table


@dataclass(frozen=True)
class QualityRule:
    """A SQL failure predicate over the quality metrics, and its bit in the ``failures`` bitmask."""

    bit: int
    name: str
    fails: str

    @property
    def mask(self) -> int:
        return 1 << self.bit


# Stored metrics depend on these bit positions: give a changed rule a new bit, and never reuse one.
RULES = (
    QualityRule(0, "too_short", "n_words < 50"),
    QualityRule(1, "repeated_words", "100 * n_repeat_words > 50 * n_words"),
    QualityRule(2, "symbols", "100 * n_symbols > 10 * n_words"),
    QualityRule(3, "capitals", "100 * n_capitals > 40 * word_chars"),
    QualityRule(4, "repeated_lines", "100 * n_dup_lines > 50 * n_lines"),
    QualityRule(
        5, "word_length", "word_chars NOT BETWEEN 3 * n_words AND 12 * n_words"
    ),
    QualityRule(6, "letterless_words", "100 * n_letterless_words > 30 * n_words"),
    QualityRule(7, "bullet_lines", "100 * n_bullet_lines > 90 * n_lines"),
    QualityRule(8, "trailing_off", "100 * n_ellipsis_lines > 30 * n_lines"),
)


@dataclass(frozen=True)
class QualityPolicy:
    """A versioned rule set. A document is kept if it passes every rule."""

    version: str
    rules: Sequence[QualityRule]

    @property
    def mask(self) -> int:
        return sum({rule.mask for rule in self.rules})

    def violations(self) -> Column:
        """Return the ``failures`` bitmask restricted to this policy's rules."""
        return F.col("failures").bitwiseAND(self.mask)

    def keeps(self) -> Column:
        return self.violations() == 0


MINIMAL_POLICY = QualityPolicy("1", RULES[:2])
STANDARD_POLICY = QualityPolicy("2", RULES[:9])

_NGRAM_SIZE = 3
_POSITION_MASK = 2**31 - 1


def _find_adjacent_duplicates(
    sorted_entries: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the entries of a sorted array that share a ``key`` with an adjacent entry."""

    def is_duplicate(entry: Column, index: Column) -> Column:
        prev_key, next_key = (
            key(F.get(sorted_entries, index + offset)) for offset in (-1, 1)
        )
        return (key(entry) == prev_key) | (key(entry) == next_key)

    return F.filter(sorted_entries, is_duplicate)


def _count_repeated_words(all_words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once.

    Each trigram is packed into one integer (hash in the high bits, position in the low bits), and
    these are sorted to find candidate duplicates. Only the candidates are then sorted by text,
    which rules out hash collisions and makes the count exact.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [F.get(all_words, start + offset) for offset in range(_NGRAM_SIZE)]

    def encode_ngram(start: Column) -> Column:
        return (
            F.xxhash64(*get_ngram(start)).bitwiseAND(~_POSITION_MASK).bitwiseOR(start)
        )

    def decode_ngram(entry: Column) -> Column:
        start = entry.bitwiseAND(_POSITION_MASK).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
        )

    starts = F.sequence(F.lit(0), F.size(all_words) - _NGRAM_SIZE)
    candidates = let(
        F.sort_array(F.transform(starts, encode_ngram)),
        lambda hashes: _find_adjacent_duplicates(
            hashes, lambda e: e.bitwiseAND(~_POSITION_MASK)
        ),
    )
    duplicates = let(
        F.sort_array(F.transform(candidates, decode_ngram)),
        lambda ngrams: _find_adjacent_duplicates(ngrams, lambda entry: entry["words"]),
    )
    positions = F.transform(
        duplicates["start"], lambda start: F.sequence(start, start + _NGRAM_SIZE - 1)
    )
    count = F.size(F.array_distinct(F.flatten(positions)))
    return F.when(F.size(all_words) > _NGRAM_SIZE, count).otherwise(0)


def _counts_struct(**counts: Column) -> Column:
    return F.struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def _word_metrics(all_words: Column) -> Column:
    def has_no_letters(word: Column) -> Column:
        return ~F.ascii(word).between(ord("a"), ord("z")) & ~word.rlike(r"\p{L}")

    return _counts_struct(
        n_words=F.size(all_words),
        word_chars=F.length(F.concat_ws("", all_words)),
        n_repeat_words=_count_repeated_words(all_words),
        n_letterless_words=F.size(F.filter(all_words, has_no_letters)),
    )


def _line_metrics(lines: Column) -> Column:
    def ends_with_ellipsis(line: Column) -> Column:
        return (line.contains("...") | line.contains("…")) & line.rlike(
            r"(?:\.{3}|…)\s*+\z"
        )

    return _counts_struct(
        n_lines=F.size(lines),
        n_dup_lines=F.size(lines) - F.size(F.array_distinct(lines)),
        n_bullet_lines=F.size(
            F.filter(lines, lambda line: line.rlike(r"\A\s*+[-*•]\s"))
        ),
        n_ellipsis_lines=F.size(F.filter(lines, ends_with_ellipsis)),
    )


def with_quality_metrics(
    docs: DataFrame, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Add quality metrics for ``text`` and a ``failures`` bitmask with a bit set per failed rule.

    Words are split on ASCII whitespace. Lines are split on line feeds and count only if they
    contain a word. The metrics are ``n_words``, ``word_chars`` (code points in words),
    ``n_repeat_words`` (words in a trigram that occurs more than once),
    ``n_letterless_words``, ``n_lines``, ``n_dup_lines`` (duplicates of an earlier line),
    ``n_bullet_lines``, ``n_ellipsis_lines``, ``n_symbols`` (any of ``#*$%&|<>``) and ``n_capitals``.
    All are 0 for null or empty text, which fails only the ``too_short`` rule. Each row is processed
    independently, in time roughly linear in its length, with no shuffle.
    """
    text = text_or_empty()
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    metric_groups = {
        "words": let(split_words(text), _word_metrics),
        "lines": let(lines, _line_metrics),
        "characters": _counts_struct(
            n_symbols=F.regexp_count(text, F.lit("[#*$%&|<>]")),
            n_capitals=F.regexp_count(text, F.lit(r"\p{Lu}")),
        ),
    }
    metrics = with_columns_no_pushdown(
        docs.select(pack_row(), "text"), metric_groups
    ).select("row", *(f"{group}.*" for group in metric_groups))
    failure_bits = (
        F.when(F.expr(rule.fails), rule.mask).otherwise(0) for rule in rules
    )
    failures = reduce(Column.bitwiseOR, failure_bits, F.lit(0).cast("long"))
    metric_cols = {name: F.col(name) for name in metrics.columns[1:]}
    return unpack_row(metrics, **metric_cols, failures=failures)


def write_quality_metrics(
    docs: DataFrame, path: str | None = None, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Write ``doc_id`` and the ``with_quality_metrics`` columns to ``path`` or a scratch table."""
    metrics = with_quality_metrics(docs.select("doc_id", "text"), rules).drop("text")
    return save_table(metrics, path) if path else materialize(metrics)


def apply_policy(
    metrics: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Add each document's ``kept`` flag, its ``failed_rules``, and the ``policy`` version."""
    failed_rule_names = (
        F.when(F.col("failures").bitwiseAND(rule.mask) != 0, rule.name)
        for rule in policy.rules
    )
    return metrics.withColumns(
        {
            "kept": policy.keeps(),
            "failed_rules": F.concat_ws(",", *failed_rule_names),
            "policy": F.lit(policy.version),
        }
    )


def filter_by_quality(
    docs: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Return the rows of ``docs`` that pass the policy, unchanged."""
    metrics = with_quality_metrics(docs.select(pack_row(), "text"), policy.rules)
    return unpack_row(metrics.filter(policy.keeps()))


def compute_rule_ablations(
    metrics: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Count each policy ``rule``'s failures, and the documents and words recovered by removing it.

    Metrics are first aggregated to one row per distinct bitmask. Empty input yields zero counts.
    """
    bitmask = F.col("bits")

    def sum_if(column: str, condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col(column))), F.lit(0))

    def build_ablation_stats(rule: QualityRule) -> Column:
        return F.struct(
            F.lit(rule.name).alias("rule"),
            sum_if("docs", bitmask.bitwiseAND(rule.mask) != 0).alias("failed_docs"),
            sum_if("docs", bitmask == rule.mask).alias("regained_docs"),
            sum_if("words", bitmask == rule.mask).alias("regained_words"),
            sum_if("docs", bitmask.bitwiseAND(~rule.mask) == 0).alias("kept_without"),
        )

    return (
        metrics.groupBy(policy.violations().alias("bits"))
        .agg(F.count("*").alias("docs"), F.sum("n_words").alias("words"))
        .agg(F.array(*map(build_ablation_stats, policy.rules)).alias("effects"))
        .select(F.inline("effects"))
    )
