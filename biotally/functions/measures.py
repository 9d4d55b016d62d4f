"""Aggregate expressions shared across reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Kingdoms counted in reports, keyed by column name prefix.
REPORTED_KINGDOMS = {"plant": "plantae", "animal": "animalia", "fungi": "fungi"}

# Relative standard error of approximate distinct counts.
SPECIES_RSD = 0.05


def kingdom_count_aggs(suffix: str) -> list[Column]:
    """Count rows per reported kingdom, aliased like ``plant_<suffix>``. Ignore other kingdoms."""
    return [
        F.count_if(F.col("kingdom") == kingdom).alias(f"{prefix}_{suffix}")
        for prefix, kingdom in REPORTED_KINGDOMS.items()
    ]


def record_count_aggs() -> list[Column]:
    """Return the wide report's count aggregates that are additive across groups."""
    return [*kingdom_count_aggs("records"), F.count("*").alias("total_records")]


def unique_species() -> Column:
    """Count distinct scientific names exactly, returning 0 for a group with none."""
    return F.count_distinct("scientific_name")


def approx_count_distinct_species(rsd: float = SPECIES_RSD) -> Column:
    """Estimate the number of distinct scientific names in constant memory with HyperLogLog++."""
    return F.approx_count_distinct("scientific_name", rsd)


def wide_report_aggs() -> list[Column]:
    """Return all aggregates that build the wide report from occurrence rows."""
    *kingdom_counts, total = record_count_aggs()
    return [*kingdom_counts, unique_species().alias("unique_species"), total]


def sum_columns(*names: str) -> list[Column]:
    """Sum each column, keeping its name as the alias."""
    return [F.sum(name).alias(name) for name in names]


def top_value_by_score(value_col: str | Column, score_col: str) -> Column:
    """Return the value with the highest score, breaking ties by the smallest value."""
    sort_key = F.named_struct(
        F.lit("rank"), -F.col(score_col), F.lit("value"), value_col
    )
    return F.min(sort_key)["value"]
