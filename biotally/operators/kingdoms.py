"""Kingdom distributions, conflict detection and backfilling of missing values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biotally.functions.measures import (
    REPORTED_KINGDOMS,
    top_value_by_score,
    unique_species,
)
from biotally.functions.text import is_usable
from biotally.operators.selection import drop_missing_source
from biotally.operators.shaping import join_skewed_lookup


def kingdom_breakdown(occurrences: DataFrame) -> DataFrame:
    """Compute each kingdom's record count, species count and share of records per source.

    Null and nonstandard kingdom values are included.
    """
    records = drop_missing_source(occurrences)
    source_totals = records.groupBy("source").agg(F.count("*").alias("source_records"))
    kingdom_counts = records.groupBy("source", "kingdom").agg(
        F.count("*").alias("record_count"), unique_species().alias("species_count")
    )
    kingdom = F.col("kingdom")
    return join_skewed_lookup(kingdom_counts, source_totals, "source").select(
        *kingdom_counts.columns,
        (F.col("record_count") / F.col("source_records")).alias("share"),
        (kingdom.isNotNull() & kingdom.isin(*REPORTED_KINGDOMS.values())).alias(
            "reported"
        ),
    )


def kingdom_votes(occurrences: DataFrame) -> DataFrame:
    """Return each name's kingdom count, most common kingdom and number of conflicting rows.

    Rows whose name or kingdom is null or a placeholder are excluded.
    """
    return (
        occurrences.filter(
            is_usable(F.col("scientific_name")) & is_usable(F.col("kingdom"))
        )
        .groupBy("scientific_name", "kingdom")
        .count()
        .groupBy("scientific_name")
        .agg(
            F.count("*").alias("kingdom_count"),
            F.sum("count").alias("record_count"),
            top_value_by_score("kingdom", "count").alias("main_kingdom"),
            (F.sum("count") - F.max("count")).alias("minority_count"),
        )
    )


def kingdom_conflicts(occurrences: DataFrame) -> DataFrame:
    """Return the names that were reported under more than one kingdom."""
    return kingdom_votes(occurrences).filter(F.col("kingdom_count") > 1)


def backfill_kingdoms(occurrences: DataFrame) -> DataFrame:
    """Fill null or placeholder kingdoms with the majority kingdom for the same scientific name.

    An absolute majority is required. All rows are returned, with ``filled`` marking the changed
    ones; only rows eligible for backfill go through the join.
    """
    majority_kingdoms = (
        kingdom_votes(occurrences)
        .filter(F.col("minority_count") * 2 < F.col("record_count"))
        .select("scientific_name", "main_kingdom")
    )
    is_fillable = ~is_usable(F.col("kingdom")) & is_usable(F.col("scientific_name"))
    backfilled = (
        join_skewed_lookup(
            occurrences.filter(is_fillable), majority_kingdoms, "scientific_name"
        )
        .withColumn("kingdom", F.coalesce("main_kingdom", "kingdom"))
        .withColumn("filled", F.col("main_kingdom").isNotNull())
        .drop("main_kingdom")
    )
    return (
        occurrences.filter(~is_fillable)
        .withColumn("filled", F.lit(False))
        .unionByName(backfilled)
    )
