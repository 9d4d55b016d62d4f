"""Compaction of the occurrences table into a few large files per arrival date."""

from collections.abc import Sequence
from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from biotally import schemas
from biotally.operators.selection import with_arrival_date
from biotally.sources.parquet import read_table
from biotally.storage import write_parquet

SCHEMA = f"{schemas.OCCURRENCES}, arrival_date date"


class CompactionError(RuntimeError):
    """Raised when the compacted partitions do not match the input rows."""


def read_daily_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the compacted table. Filtering on ``arrival_date`` enables partition pruning."""
    return read_table(spark, path, SCHEMA)


def compact(
    occurrences_df: DataFrame, path: str, days: Sequence[date] | None = None
) -> None:
    """Write occurrences to ``path``, partitioned by UTC ``arrival_date``, and verify the output.

    Only partitions with input rows are overwritten, limited to ``days`` if given. Large partitions
    are split across multiple tasks. ``path`` must differ from the input location.
    """
    df = with_arrival_date(occurrences_df)
    date_filter = F.lit(True)
    if days is not None:
        date_filter = F.col("arrival_date").isin(list(days))
        # Unlike a filter on the derived date, a timestamp range can be pushed down to the scan.
        day_starts = [datetime.combine(day, time(), timezone.utc) for day in days]
        time_filter = F.col("timestamp").between(
            min(day_starts), max(day_starts) + timedelta(days=1)
        )
        df = df.filter(time_filter & date_filter)
    write_parquet(
        df.hint("rebalance", "arrival_date").sortWithinPartitions(
            "arrival_date", "timestamp"
        ),
        path,
        mode="overwrite",
        partitionBy="arrival_date",
        partitionOverwriteMode="dynamic",
    )
    verify_compaction(df, read_daily_table(df.sparkSession, path).filter(date_filter))


def verify_compaction(expected_df: DataFrame, actual_df: DataFrame) -> None:
    """Raise unless row counts and checksums match for every date in ``expected_df``."""
    # Spark's hash ignores nulls, so include a null flag for each column.
    null_flags = map(F.isnull, expected_df.columns)
    checksum = F.hash(*expected_df.columns, *null_flags).cast("long").alias("checksum")
    sign = F.col("sign")
    expected_checksums_df, actual_checksums_df = (
        df.select("arrival_date", checksum, F.lit(weight).alias("sign"))
        for df, weight in ((expected_df, 1), (actual_df, -1))
    )
    has_mismatch = (F.sum(sign) != 0) | (F.sum(sign * F.col("checksum")) != 0)
    mismatch = (
        expected_checksums_df.unionByName(actual_checksums_df)
        .groupBy("arrival_date")
        .agg(((F.max(sign) == 1) & has_mismatch).alias("wrong"))
        .filter("wrong")
        .first()
    )
    if mismatch is not None:
        raise CompactionError(
            f"Rows of {mismatch.arrival_date} were lost, added or changed"
        )


def summarise_partitions(df: DataFrame) -> DataFrame:
    """Return row, non-null name and kingdom counts, and the time range, per date and source."""
    return df.groupBy("arrival_date", "source").agg(
        F.count("*").alias("row_count"),
        F.count("scientific_name").alias("named_count"),
        F.count("kingdom").alias("kingdom_count"),
        F.min("timestamp").alias("first_arrival"),
        F.max("timestamp").alias("last_arrival"),
    )
