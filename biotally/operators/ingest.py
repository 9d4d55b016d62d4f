"""Stateless transforms that parse messages into occurrence rows, for both batch and streaming."""

from collections.abc import Callable, Mapping, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biotally.feeds import FEEDS, STRICT_KEYS, TAXON_ALIASES, WRAPPER_KEY, Feed
from biotally.functions import payloads
from biotally.functions.text import normalize_text, scrub_text
from biotally.operators.selection import drop_missing_taxonomy, filter_sources
from biotally.operators.shaping import with_columns_no_pushdown

Aliases = Mapping[str, Sequence[str]]


def decode_messages(messages: DataFrame) -> DataFrame:
    """Add ``source`` (the topic) and ``text`` (the decoded payload, if it is valid UTF-8)."""
    return messages.withColumns(
        {"source": F.col("topic"), "text": payloads.decode_payload(F.col("value"))}
    )


def project_occurrences(df: DataFrame) -> DataFrame:
    """Select the four columns of the landed occurrences table."""
    return df.select("source", "timestamp", "kingdom", "scientific_name")


def extract_strict(decoded: DataFrame, keys: Aliases = STRICT_KEYS) -> DataFrame:
    """Add a column per field, using the first non-null value among its exact top-level keys.

    Values are only case-normalized and trimmed, so an empty string still takes precedence over the
    next key. Single-quoted JSON is accepted.
    """
    parsed = payloads.parse_exact_keys(
        F.col("text"), list(chain(*keys.values())), single_quotes=True
    )
    fields = {
        field: normalize_text(
            F.coalesce(*(payloads.member(F.col("_strict"), key) for key in field_keys))
        )
        for field, field_keys in keys.items()
    }
    return with_columns_no_pushdown(decoded.withColumn("_strict", parsed), fields).drop(
        "_strict"
    )


def parse_levels(
    decoded: DataFrame, aliases: Aliases, nested: str = WRAPPER_KEY
) -> DataFrame:
    """Add ``is_object`` and the top-level (``outer``) and nested (``inner``) alias values.

    Nested values come from the object under the case-sensitive key ``nested``.
    """
    keys = [alias.lower() for alias in chain(*aliases.values())]
    parsed = payloads.parse_case_insensitive(F.col("text"), keys, nested)
    return (
        decoded.withColumn("is_object", payloads.is_object(F.col("text")))
        .withColumn("outer", F.when(F.col("is_object"), parsed))
        .withColumn("inner", F.col("outer")[payloads.WRAPPED])
    )


def alias_candidates(field_aliases: Sequence[str]) -> dict[tuple[str, str], Column]:
    """Map each (level, alias) of a field to its ``parse_levels`` value, in priority order."""
    levels = {level: F.col(level) for level in ("outer", "inner")}
    return {
        (level, alias): values[alias]
        for level, values in levels.items()
        for alias in map(str.lower, field_aliases)
    }


def extract_fields(
    decoded: DataFrame, aliases: Aliases = TAXON_ALIASES, nested: str = WRAPPER_KEY
) -> DataFrame:
    """Add a column per field from the first of its aliases that has a usable value.

    Keys are matched case-insensitively; if two differ only in case, the last is used. All top-level
    aliases take precedence over those in the object under ``nested``. Values are scrubbed. The
    ``is_object`` column indicates whether the payload is a JSON object.
    """
    fields = {
        field: payloads.resolve_alias(list(alias_candidates(field_aliases).values()))
        for field, field_aliases in aliases.items()
    }
    return with_columns_no_pushdown(
        parse_levels(decoded, aliases, nested), fields
    ).drop("outer", "inner")


def ingest_strict(messages: DataFrame) -> DataFrame:
    """Parse messages into occurrence rows with the strict parser."""
    return project_occurrences(
        drop_missing_taxonomy(extract_strict(decode_messages(messages)))
    )


def ingest_tolerant(messages: DataFrame) -> DataFrame:
    """Parse messages into occurrence rows with the tolerant parser."""
    return project_occurrences(
        drop_missing_taxonomy(extract_fields(decode_messages(messages)))
    )


def with_rejection_reason(messages: DataFrame) -> DataFrame:
    """Apply the tolerant parser and add a rejection ``reason``, without dropping any messages.

    The reason is ``empty``, ``malformed``, ``not_object`` or ``unidentified``, and is null for
    accepted messages.
    """
    reason = (
        F.when(F.coalesce("kingdom", "scientific_name").isNotNull(), F.lit(None))
        .when(F.col("is_object"), "unidentified")
        .when(payload_size_bytes() == 0, "empty")
        .when(payloads.is_valid_json(F.col("text")), "not_object")
        .otherwise("malformed")
    )
    return extract_fields(decode_messages(messages)).withColumn("reason", reason)


def payload_size_bytes() -> Column:
    """Return the payload size in bytes, or 0 for a null payload."""
    return F.coalesce(F.octet_length("value"), F.lit(0)).cast("long")


def per_feed(get_value: Callable[[Feed], Column | int | None]) -> Column:
    """Build a CASE expression mapping ``source`` to ``get_value(feed)``, or null if unknown."""
    case_expr = F.lit(None)
    for feed in FEEDS.values():
        case_expr = F.when(F.col("source") == feed.name, get_value(feed)).otherwise(
            case_expr
        )
    return case_expr


def with_record_id(decoded: DataFrame) -> DataFrame:
    """Add ``record_id`` from the feed's id key, if it holds a non-empty string or an integer."""
    text, ids = F.col("text"), F.col("ids")
    record_id = per_feed(
        lambda feed: payloads.get_string_member(text, ids, feed.id_key, or_integer=True)
    )
    parsed = payloads.parse_exact_keys(text, [feed.id_key for feed in FEEDS.values()])
    records = with_columns_no_pushdown(
        decoded.withColumn("ids", parsed), {"record_id": record_id}
    ).drop("ids")
    return records.withColumn("record_id", F.nullif("record_id", F.lit("")))


def clean_occurrences(occurrences: DataFrame) -> DataFrame:
    """Apply the tolerant parser's cleaning to landed rows and drop those left with no taxonomy."""
    cleaned = {name: scrub_text(F.col(name)) for name in ("kingdom", "scientific_name")}
    return drop_missing_taxonomy(with_columns_no_pushdown(occurrences, cleaned))


def encode_occurrences(occurrences: DataFrame) -> DataFrame:
    """Serialize landed rows from known feeds into messages that the tolerant parser can read."""
    return filter_sources(occurrences).select(
        F.col("source").alias("topic"),
        "timestamp",
        payloads.encode_json(F.struct("kingdom", "scientific_name")).alias("value"),
    )
