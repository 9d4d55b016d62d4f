"""Jobs that monitor feed traffic using the ingested occurrences table."""

from pyspark.sql import DataFrame, SparkSession

from biotally.operators import traffic
from biotally.sources.tables import Tables


def window_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill each feed's missing windows with zeros and measure how long it has been inactive."""
    return traffic.window_gap_fill(Tables(spark, data_dir).read("occurrences"))


def throughput_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak and steady-state throughput for each source."""
    return traffic.throughput_summary(Tables(spark, data_dir).read("occurrences"))


def throughput_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag throughput spikes and drops against each feed's median over the previous 20 minutes."""
    return traffic.throughput_anomalies(Tables(spark, data_dir).read("occurrences"))


def field_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing names and kingdoms per window to detect schema drift in a feed."""
    return traffic.field_completeness(Tables(spark, data_dir).read("occurrences"))
