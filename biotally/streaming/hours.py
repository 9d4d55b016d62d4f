"""Partition pruning helpers for reading only the hourly partitions affected by a batch."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biotally.functions.times import HOUR_SECONDS


def with_hour(df: DataFrame) -> DataFrame:
    """Add an ``hour`` partition column: ``window_start`` in whole hours since the Unix epoch."""
    return df.withColumn("hour", F.floor(F.unix_seconds("window_start") / HOUR_SECONDS))


def collect_distinct_hours(batch_df: DataFrame) -> list[int]:
    """Collect the batch's distinct hours to the driver (fewer than 9,000 per year of data)."""
    return batch_df.agg(F.collect_set("hour")).first()[0]
