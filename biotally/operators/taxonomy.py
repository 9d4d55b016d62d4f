"""Resolve synonyms declared by the sources and count accepted species rather than raw names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biotally.functions import payloads
from biotally.functions.measures import top_value_by_score, sum_columns
from biotally.functions.names import species_key
from biotally.functions.text import scrub_text
from biotally.operators.graphs import connected_components, follow_chains
from biotally.operators.ingest import decode_messages
from biotally.operators.selection import drop_missing_source, with_tumbling_window
from biotally.operators.shaping import with_columns_no_pushdown, join_skewed_lookup
from biotally.operators.spellings import find_likely_misspellings, name_counts
from biotally.storage import materialize

# Exact-match JSON keys for a record's reported name, in order of precedence, and for the
# provider's accepted name.
NAME_KEYS = ("dwc:scientificName", "scientificName", "scientificname")
ACCEPTED_KEY = "acceptedScientificName"


def extract_synonym_links(messages_df: DataFrame) -> DataFrame:
    """Extract links from a ``name`` to a different accepted ``target``, with a ``message_count``.

    Only JSON string values are used, and both names are cleaned with ``scrub_text``.
    """
    text = F.col("text")
    keys = [*NAME_KEYS, ACCEPTED_KEY]
    parsed_df = decode_messages(messages_df).withColumn(
        "parsed", payloads.parse_exact_keys(text, keys)
    )
    *name_exprs, target_expr = (
        payloads.get_string_member(text, F.col("parsed"), key) for key in keys
    )
    name = F.col("name")
    accepted_name = F.col("target")
    return (
        with_columns_no_pushdown(
            parsed_df, {"name": F.coalesce(*name_exprs), "target": target_expr}
        )
        .filter(name != accepted_name)
        .select(
            scrub_text(name).alias("name"), scrub_text(accepted_name).alias("target")
        )
        .filter(name != accepted_name)
        .groupBy("name", "target")
        .agg(F.count("*").alias("message_count"))
    )


def select_most_common_targets(links_df: DataFrame) -> DataFrame:
    """Select the ``target`` with the highest message count for each ``name``."""
    return links_df.groupBy("name").agg(
        top_value_by_score("target", "message_count").alias("target")
    )


def group_synonyms(messages_df: DataFrame) -> DataFrame:
    """Group synonyms into undirected connected components, named by the member that sorts first."""
    components_df = connected_components(
        extract_synonym_links(messages_df).select("name", "target")
    )
    sizes_df = components_df.groupBy("component").agg(F.count("*").alias("group_size"))
    return join_skewed_lookup(components_df, sizes_df, "component").select(
        F.col("node").alias("scientific_name"),
        F.col("component").alias("group_name"),
        "group_size",
    )


def resolve_accepted_names(messages_df: DataFrame) -> DataFrame:
    """Resolve each synonym to its terminal name, or flag it ``circular`` if it leads to a cycle."""
    return follow_chains(
        select_most_common_targets(extract_synonym_links(messages_df))
    ).select(
        F.col("node").alias("scientific_name"),
        F.col("end").alias("accepted_name"),
        F.col("hops").cast("int").alias("hops"),
        F.col("end").isNull().alias("circular"),
    )


def _extract_species_links(messages_df: DataFrame) -> DataFrame:
    """Extract species-level synonym links, excluding those that only change authorship or rank."""
    key_exprs = {column: species_key(F.col(column)) for column in ("name", "target")}
    return (
        with_columns_no_pushdown(extract_synonym_links(messages_df), key_exprs)
        .filter(F.col("name") != F.col("target"))
        .groupBy("name", "target")
        .agg(*sum_columns("message_count"))
    )


def _resolve_terminal_names(links_df: DataFrame) -> DataFrame:
    """Resolve each ``node`` to its terminal name, ``end``.

    Names that lead to the same cycle all resolve to whichever of them sorts first.
    """
    chains_df = follow_chains(links_df)
    cyclic_names_df = chains_df.filter(F.col("end").isNull()).select(
        F.col("node").alias("name")
    )
    resolved_cycles_df = connected_components(
        links_df.join(cyclic_names_df, "name", "left_semi")
    ).toDF("node", "end")
    return (
        chains_df.filter(F.col("end").isNotNull())
        .drop("hops")
        .unionByName(resolved_cycles_df)
    )


def build_species_dictionary(
    occurrences_df: DataFrame, messages_df: DataFrame
) -> DataFrame:
    """Map each ingested name to its ``species_key`` and ``accepted_species``.

    Keys are resolved transitively, following a declared synonym if there is one and otherwise a
    much more frequent spelling, until neither applies. A key accepted by a source is never treated
    as a misspelling. Both columns are null for names that do not identify a species.
    """
    key_exprs = {"species_key": species_key(F.col("scientific_name"))}
    names_df = materialize(
        with_columns_no_pushdown(name_counts(occurrences_df), key_exprs)
    )
    key_counts_df = (
        names_df.filter(F.col("species_key").isNotNull())
        .groupBy(F.col("species_key").alias("scientific_name"))
        .agg(*sum_columns("record_count"))
    )
    links_df = materialize(_extract_species_links(messages_df))
    declared_names_df = links_df.select(
        F.explode(F.array("name", "target")).alias("name")
    ).distinct()
    corrections_df = (
        find_likely_misspellings(key_counts_df)
        .toDF("name", "target")
        .join(declared_names_df, "name", "left_anti")
    )
    resolved_df = _resolve_terminal_names(
        materialize(select_most_common_targets(links_df).unionByName(corrections_df))
    )
    return join_skewed_lookup(
        names_df, resolved_df.toDF("species_key", "end"), "species_key"
    ).select(
        "scientific_name",
        "record_count",
        "species_key",
        F.coalesce("end", "species_key").alias("accepted_species"),
    )


def resolved_species_counts(
    occurrences_df: DataFrame, dictionary_df: DataFrame
) -> DataFrame:
    """Count distinct raw names and distinct accepted species per window and source.

    ``unresolved_records`` counts rows whose name is null or does not resolve to a species.
    """
    group_cols = ["window_start", "source"]
    species = F.col("accepted_species")
    unresolved_count = F.when(species.isNull(), F.col("count")).otherwise(0)
    counts_df = (
        with_tumbling_window(drop_missing_source(occurrences_df))
        .groupBy(*group_cols, "scientific_name")
        .count()
    )
    return (
        join_skewed_lookup(
            counts_df,
            dictionary_df.select("scientific_name", species),
            "scientific_name",
        )
        .groupBy(*group_cols)
        .agg(
            F.sum("count").alias("record_count"),
            F.sum(unresolved_count).alias("unresolved_records"),
            F.count("scientific_name").alias("name_count"),
            F.count_distinct(species).alias("species_count"),
        )
    )
