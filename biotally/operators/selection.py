"""Filter, union and window occurrence records. All functions also support streaming DataFrames."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biotally.feeds import SOURCES, validate_sources
from biotally.functions.times import WINDOW_DURATION, utc_date


def drop_missing_source(df: DataFrame) -> DataFrame:
    """Drop rows with a null source."""
    return df.filter(F.col("source").isNotNull())


def drop_missing_name(df: DataFrame) -> DataFrame:
    """Drop rows with a null scientific name."""
    return df.filter(F.col("scientific_name").isNotNull())


def drop_missing_taxonomy(df: DataFrame) -> DataFrame:
    """Drop rows where both the kingdom and the scientific name are null."""
    return df.dropna(how="all", subset=["kingdom", "scientific_name"])


def filter_sources(df: DataFrame, sources: Iterable[str] = SOURCES) -> DataFrame:
    """Keep rows from the given sources (case-sensitive). An unknown source raises an error."""
    return df.filter(F.col("source").isin(validate_sources(sources)))


def union_sources(
    dfs_by_source: Mapping[str, DataFrame], tag: str = "source"
) -> DataFrame:
    """Union DataFrames by name, storing each one's key in column ``tag``. Duplicates are kept."""
    tagged_dfs = (
        df.drop(tag).select(F.lit(source).alias(tag), "*")
        for source, df in dfs_by_source.items()
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_dfs
    )


def with_arrival_date(df: DataFrame) -> DataFrame:
    """Add ``arrival_date``, the UTC date of each row's timestamp."""
    return df.withColumn("arrival_date", utc_date(F.col("timestamp")))


def with_tumbling_window(df: DataFrame, duration: str = WINDOW_DURATION) -> DataFrame:
    """Add epoch-aligned ``[window_start, window_end)`` bounds; drop rows with a null timestamp."""
    return (
        df.withColumn("_window", F.window("timestamp", duration))
        .withColumns(
            {"window_start": F.col("_window.start"), "window_end": F.col("_window.end")}
        )
        .drop("_window")
    )
