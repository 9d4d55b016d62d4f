"""Detect personal data (PII) by bootstrapping context patterns from well-formed identifiers.

Strict format rules match email addresses, IP addresses, card numbers and international phone
numbers. These seeds induce lexical patterns such as ``phone number _``. Patterns and identifiers
form a corpus-wide bipartite graph, over which confidence is propagated iteratively, as in Snowball
(Agichtein and Gravano, 2000). High-confidence patterns then extract identifiers in formats that no
rule covers, which in turn provide support for further patterns.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from biotally.llm.corpus import (
    valid_utf8_text,
    row_identity,
    unpack_row,
    join_source_rows,
)
from biotally.storage import Scratch, materialize


def _is_ip_address(text: str) -> bool:
    octets = (digits.lstrip("0") for digits in text.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card_number(text: str) -> bool:
    digits = [int(char) for char in reversed(text) if char.isdigit()]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone_number(text: str) -> bool:
    return 9 <= sum(map(str.isdigit, text)) <= 15


# Maps each PII kind to a regex and a validator. A match counts only if group 1 matched.
# Making the group optional lets the regex consume non-matching runs, which keeps the scan linear.
PII_FORMATS = {
    "email": (
        re.compile(r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?"),
        bool,
    ),
    "ip": (re.compile(r"[0-9]+(\.[0-9]+\.[0-9]+\.[0-9]+)?"), _is_ip_address),
    "card": (re.compile(r"([0-9](?:[ -]?[0-9])+)"), _is_card_number),
    "phone": (re.compile(r"(\+[0-9][ ().0-9-]+[0-9])"), _is_phone_number),
}

# Candidate identifiers of unknown format: groups of digits, or a token with a digit or an @.
_CANDIDATE_PATTERN = re.compile(
    r"(?<![\w@./+-])(?:\(?[0-9]+(?:[ ().-]{1,2}[0-9]+)+(?![\w@])"
    r"|(?=[\w./+-]*?[0-9@])[\w@]+(?:[./+-][\w@]+)*)"
)
_MIN_CANDIDATE_CHARS = 5

_CONTEXT_WORD_PATTERN = re.compile(r"[^\W\d_]+")
_CONTEXT_CHARS = 60

_MENTIONS_TYPE = pa.list_(
    pa.struct(
        {
            "start": pa.int32(),
            "end": pa.int32(),
            "kind": pa.string(),
            "entity": pa.string(),
            "patterns": pa.list_(pa.string()),
        }
    )
)


@dataclass(frozen=True)
class BootstrapConfig:
    """Confidence and iteration settings for pattern bootstrapping.

    A pattern's confidence is the Wilson lower bound, with z-score ``caution``, on the fraction of
    its distinct identifiers that are of one kind. It must reach the ``confidence`` threshold, which
    by default requires at least seven seeds. Each of the ``rounds`` expands one step further from
    the seeds.
    """

    confidence: float = 0.5
    caution: float = 2.58
    rounds: int = 4


def _find_valid_identifiers(text: str) -> Iterator[tuple[int, int, str]]:
    for kind, (pattern, is_valid) in PII_FORMATS.items():
        if kind != "email" or "@" in text:
            for match in pattern.finditer(text):
                if match[1] and is_valid(match[0]):
                    yield *match.span(), kind


def _extract_context_patterns(text: str, start: int, end: int) -> list[str]:
    """Return a span's same-line contexts: one or two words before, one on each side, two after."""
    prefix = text[max(0, start - _CONTEXT_CHARS) : start].rpartition("\n")[2]
    suffix = text[end : end + _CONTEXT_CHARS].partition("\n")[0]
    before = _CONTEXT_WORD_PATTERN.findall(prefix.lower())
    after = _CONTEXT_WORD_PATTERN.findall(suffix.lower())
    return [
        " ".join([*before[len(before) - n_before :], "_", *after[:n_after]])
        for n_before, n_after in ((1, 0), (2, 0), (1, 1), (0, 2))
        if n_before <= len(before) and n_after <= len(after)
    ]


def _extract_mentions(text: str) -> list[tuple]:
    """Return validated spans with their kind, plus non-overlapping candidates with a null kind."""
    spans = list(_find_valid_identifiers(text))
    covered = bytearray(len(text))
    for start, end, _ in spans:
        covered[start:end] = b"\1" * (end - start)
    for start, end in (match.span() for match in _CANDIDATE_PATTERN.finditer(text)):
        if end - start >= _MIN_CANDIDATE_CHARS and covered.find(1, start, end) < 0:
            spans.append((start, end, None))
    return [
        (
            start,
            end,
            kind,
            text[start:end].lower(),
            _extract_context_patterns(text, start, end),
        )
        for start, end, kind in spans
    ]


def _scan(docs: DataFrame) -> DataFrame:
    @F.arrow_udf(from_arrow_type(_MENTIONS_TYPE))
    def extract_mentions_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_extract_mentions(text.as_py()) for text in texts], _MENTIONS_TYPE
        )

    # Text without a digit or an @ cannot contain an identifier, so avoid sending it to Python.
    text = F.when(F.col("text").rlike("[0-9@]"), valid_utf8_text()).otherwise("")
    return docs.select(row_identity(docs), extract_mentions_udf(text).alias("mentions"))


def _wilson_lower_bound(hits: Column, trials: Column, z_score: float) -> Column:
    """Return the lower bound of the Wilson score interval for a proportion."""
    margin = z_score * F.sqrt(
        F.greatest(hits * (1 - hits / trials), F.lit(0)) + z_score**2 / 4
    )
    return (hits + z_score**2 / 2 - margin) / (trials + z_score**2)


def _select_most_confident(scored: DataFrame, key: str) -> DataFrame:
    best = F.max(F.struct("confidence", "kind")).alias("best")
    return scored.groupBy(key).agg(best).select(key, "best.*")


def score_entities(
    edges: DataFrame, seeds: DataFrame, bootstrap: BootstrapConfig, scratch: Scratch
) -> DataFrame:
    """Return the ``kind`` and ``confidence`` of each seed or pattern-extracted ``entity``.

    ``edges`` links each ``entity`` to each ``pattern`` it occurs in; ``seeds`` has ``entity`` and
    ``kind``. Edges are deduplicated across documents. Seeds have confidence 1, and other entities
    take the confidence of their highest-scoring pattern that meets the threshold.
    """
    edges = scratch.store(edges.distinct())
    degree = F.col("reach")
    pattern_degrees = (
        edges.groupBy("pattern")
        .agg(F.count("*").alias("reach"))
        .where(
            _wilson_lower_bound(degree, degree, bootstrap.caution)
            >= bootstrap.confidence
        )
    )
    edges = scratch.store(edges.join(pattern_degrees.hint("rebalance"), "pattern"))
    scored_seeds = seeds.withColumn("confidence", F.lit(1.0))
    entity_scores = seeds = scratch.store(
        _select_most_confident(scored_seeds, "entity")
    )
    # Sum confidences as decimals so the result does not depend on row order.
    support = F.sum(F.col("confidence").cast("decimal(10, 9)")).cast("double")
    total_support = entity_scores.select(support).first()[0]
    for _ in range(bootstrap.rounds):
        patterns = (
            edges.join(entity_scores, "entity")
            .groupBy("pattern", "kind")
            .agg(
                _wilson_lower_bound(support, F.max(degree), bootstrap.caution).alias(
                    "confidence"
                )
            )
            .where(F.col("confidence") >= bootstrap.confidence)
        )
        extracted = edges.join(patterns.hint("rebalance"), "pattern").select(
            *seeds.columns
        )
        entity_scores = scratch.store(
            _select_most_confident(seeds.unionByName(extracted), "entity")
        )
        previous_support = total_support
        total_support = entity_scores.select(support).first()[0]
        if total_support == previous_support:
            break
    return entity_scores


def find_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    bootstrap: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Return the ``doc_id``, PII ``spans`` and row identity ``doc`` for each row of ``docs``.

    A span has a ``start`` and an exclusive ``end`` in code points, a ``kind``, a ``confidence``,
    and a ``learned`` flag that is false for format matches. Spans are sorted by start. Spans from
    different ``PII_FORMATS`` may overlap; learned spans never overlap another span. ``seeds`` may
    add known identifiers of any kind, as columns ``entity`` (case-insensitive) and ``kind``.

    Null or empty text has no spans, and duplicate rows each get their own. Confidence ties are
    broken in favor of the kind that sorts last alphabetically.
    """
    kind = F.col("kind")
    span = F.struct("start", "end", "kind", "confidence", "learned")
    with Scratch(docs.sparkSession) as scratch:
        scanned = scratch.store(_scan(docs))
        mentions = scanned.select("doc", F.inline("mentions"))
        format_matches = mentions.where(kind.isNotNull())
        all_seeds = format_matches.select("entity", kind)
        if seeds is not None:
            all_seeds = all_seeds.union(seeds.select(F.lower("entity"), kind).dropna())
        edges = mentions.select("entity", F.explode("patterns").alias("pattern"))
        entity_scores = score_entities(edges, all_seeds, bootstrap, scratch)

        learned_matches = (
            mentions.where(kind.isNull()).drop("kind").join(entity_scores, "entity")
        )
        detections = (
            format_matches.withColumns(
                {"confidence": F.lit(1.0), "learned": F.lit(False)}
            )
            .unionByName(learned_matches.withColumn("learned", F.lit(True)))
            .select("doc", span.alias("span"))
            .unionByName(scanned.select("doc"), allowMissingColumns=True)
            .groupBy("doc")
            .agg(F.sort_array(F.collect_list("span")).alias("spans"))
        )
        return materialize(detections.select("doc.key.doc_id", "spans", "doc"))


def _redact(text: str, spans: list[dict]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], f"<{span['kind'].upper()}>"]
        cursor = max(cursor, span["end"])
    return "".join(parts) + text[cursor:]


def redact_personal_data(docs: DataFrame, detections: DataFrame) -> DataFrame:
    """Replace each detected span in ``docs`` with a placeholder for its kind, such as ``<EMAIL>``.

    Overlapping spans are merged into one placeholder. Null text and text without spans are unchanged.
    """

    @F.arrow_udf("string")
    def redact_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(map(_redact, texts.to_pylist(), spans.to_pylist()), pa.string())

    text = F.col("row.text")
    has_spans = F.size("spans") > 0
    redacted_text = redact_udf(
        F.when(has_spans, F.make_valid_utf8(text)).otherwise(""), "spans"
    )
    joined = join_source_rows(detections, docs, detections)
    return unpack_row(joined, text=F.when(has_spans, redacted_text).otherwise(text))
