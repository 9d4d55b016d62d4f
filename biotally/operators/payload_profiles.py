"""Profile the contents of schemaless payloads and measure parser coverage."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biotally.feeds import STRICT_KEYS, TAXON_ALIASES
from biotally.functions import payloads
from biotally.functions.arrays import let
from biotally.functions.text import scrub_text
from biotally.operators.ingest import (
    Aliases,
    alias_candidates,
    decode_messages,
    extract_fields,
    extract_strict,
    parse_levels,
)
from biotally.operators.shaping import with_columns_no_pushdown, join_skewed_lookup
from biotally.storage import materialize


def compare_parsers(messages: DataFrame) -> DataFrame:
    """Count matches, mismatches and nulls between the two parsers, per source and field."""
    strict_keys = {f"strict_{field}": keys for field, keys in STRICT_KEYS.items()}

    def compare_field(field: str) -> Column:
        strict = F.col(f"strict_{field}")
        tolerant = F.col(field)
        return F.struct(
            F.lit(field).alias("field"),
            F.count_if(strict == tolerant).alias("same_count"),
            F.count_if(strict != tolerant).alias("different_count"),
            F.count_if(strict.isNotNull() & tolerant.isNull()).alias("strict_only"),
            F.count_if(strict.isNull() & tolerant.isNotNull()).alias("tolerant_only"),
            F.count_if(strict.isNull() & tolerant.isNull()).alias("neither_count"),
        )

    return (
        extract_fields(extract_strict(decode_messages(messages), strict_keys))
        .groupBy("source")
        .agg(F.array(*map(compare_field, STRICT_KEYS)).alias("fields"))
        .select("source", F.inline("fields"))
    )


def alias_usage(messages: DataFrame, aliases: Aliases = TAXON_ALIASES) -> DataFrame:
    """Count how often each alias is the first usable match, per source, field and nesting level."""
    alias_metadata, match_indices = [], []
    for field, field_aliases in aliases.items():
        candidates = alias_candidates(field_aliases)
        usable_flags = F.transform(
            F.array(*candidates.values()), lambda v: scrub_text(v).isNotNull()
        )
        match_indices.append(
            F.nullif(F.array_position(usable_flags, True), F.lit(0))
            + len(alias_metadata)
        )
        alias_metadata += [
            (field, alias, level == "inner") for level, alias in candidates
        ]
    alias_index = F.col("place").cast("int")
    metadata_cols = (
        F.element_at(F.lit(list(values)), alias_index).alias(name)
        for name, values in zip(("field", "alias", "nested"), zip(*alias_metadata))
    )
    return (
        parse_levels(decode_messages(messages), aliases)
        .select("source", F.explode(F.array(*match_indices)).alias("place"))
        .filter(alias_index.isNotNull())
        .groupBy("source", "place")
        .agg(F.count("*").alias("message_count"))
        .select("source", *metadata_cols, "message_count")
    )


def _count_strings_by_path(messages: DataFrame) -> DataFrame:
    """Count the JSON strings at the top level and directly inside top-level objects, by path.

    Top-level entries are aggregated first, so duplicates are parsed, cleaned and matched only once.
    """
    tagged = payloads.tag_strings(payloads.decode_payload(F.col("value")))
    entries = let(payloads.parse_object(tagged), payloads.distinct_entries)
    outer = F.col("outer")
    is_object = outer.startswith("{")
    nested_entries = let(payloads.parse_object(outer), payloads.distinct_entries)
    keys = (payloads.untag(F.col(name)) for name in ("outer_key", "inner_key"))
    return (
        messages.select("topic", F.inline(entries).alias("outer_key", "outer"))
        .filter(is_object | payloads.untag(outer).isNotNull())
        .groupBy("topic", "outer_key", "outer")
        .count()
        .select(
            "*",
            F.inline_outer(F.when(is_object, nested_entries)).alias(
                "inner_key", "inner"
            ),
        )
        .select(
            "topic",
            F.concat_ws(".", *keys).alias("path"),
            payloads.untag(F.coalesce("inner", outer)).alias("string"),
            "count",
        )
    )


def alias_discovery(messages: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Find payload paths whose strings match landed scientific names, with their match rates."""
    cleaned = {"string": scrub_text(F.col("string"))}
    landed_names = occurrences.select(
        F.col("scientific_name").alias("string")
    ).distinct()
    known_names = (
        with_columns_no_pushdown(landed_names, cleaned)
        .distinct()
        .withColumn("known", F.lit(True))
    )
    string_counts = with_columns_no_pushdown(
        _count_strings_by_path(messages), cleaned
    ).dropna(subset="string")
    return (
        join_skewed_lookup(string_counts, known_names, "string")
        .groupBy("topic", "path")
        .agg(
            F.sum("count").alias("value_count"),
            F.sum(F.when(F.col("known"), F.col("count"))).alias("match_count"),
        )
        .filter(F.col("match_count") > 0)
        .withColumn("match_share", F.col("match_count") / F.col("value_count"))
    )


def profile_payload_keys(messages: DataFrame) -> DataFrame:
    """Compute frequency, null count and first/last seen times per topic and exact top-level key."""
    parsed = payloads.parse_object(payloads.decode_payload(F.col("value")))
    # Append a null sentinel entry so the objects themselves are counted in the same pass.
    entries = F.array_append(let(parsed, payloads.distinct_entries), F.lit(None))
    key_counts = materialize(
        messages.select(
            "topic", "timestamp", F.inline(entries).alias("json_key", "json_value")
        )
        .groupBy("topic", "json_key")
        .agg(
            F.count("*").alias("message_count"),
            F.count_if(F.col("json_value").isNull()).alias("null_count"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
        )
    )
    is_sentinel = F.col("json_key").isNull()
    object_counts = key_counts.filter(is_sentinel).select(
        "topic", F.col("message_count").alias("objects")
    )
    return join_skewed_lookup(
        key_counts.filter(~is_sentinel), object_counts, "topic"
    ).select(
        "topic",
        "json_key",
        "message_count",
        "null_count",
        (F.col("message_count") / F.col("objects")).alias("share"),
        "first_seen",
        "last_seen",
    )
