"""Jobs that analyse scientific names in the occurrences table."""

from pyspark.sql import DataFrame, SparkSession

from biotally.operators import species
from biotally.sources.tables import Tables
from biotally.storage import resolve_output_folder, save_table


def top_species(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the five most frequent names per window and source."""
    return species.top_species(Tables(spark, data_dir).read("occurrences"))


def species_accumulation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each source's cumulative distinct name count by window."""
    return species.species_accumulation(Tables(spark, data_dir).read("occurrences"))


def species_discovery_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each source's distinct name count at twice the harvested volume."""
    return species.fit_species_discovery_model(
        Tables(spark, data_dir).read("occurrences")
    )


def source_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the daily overlap in names between sources."""
    return species.source_overlap(Tables(spark, data_dir).read("occurrences"))


def species_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute standard diversity indices per hour and source."""
    return species.species_diversity(Tables(spark, data_dir).read("occurrences"))


def frequent_species_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent names (at least 0.2% of a feed) without counting every name."""
    return species.frequent_species(Tables(spark, data_dir).read("occurrences"))


def species_sketch_rollup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save name sketches per window and source, then roll them up to estimate distinct counts."""
    path = f"{resolve_output_folder(spark, output_dir)}/name_sketches"
    sketches = species.build_name_sketches(Tables(spark, data_dir).read("occurrences"))
    return species.roll_up_sketches(save_table(sketches, path))
