"""Streaming aggregations that produce the same final results on streaming and batch input.

All use partial aggregation before the shuffle and keep fixed-size state per group. Only
``closed_window_counts`` uses a watermark; the others accept arbitrarily late data.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biotally.functions.measures import record_count_aggs, sum_columns
from biotally.functions.times import WINDOW_DURATION
from biotally.operators.ingest import decode_messages, extract_fields
from biotally.operators.selection import (
    drop_missing_name,
    drop_missing_source,
    with_tumbling_window,
)

CLOSED_WINDOWS_SCHEMA = (
    "window_start timestamp, window_end timestamp, topic string, message_count bigint"
)


def _flatten_window(df: DataFrame) -> DataFrame:
    bounds = (
        F.col(f"window.{bound}").alias(f"window_{bound}") for bound in ("start", "end")
    )
    return df.select(*bounds, "*").drop("window")


def closed_window_counts(
    messages: DataFrame, watermark_delay: str = "10 minutes"
) -> DataFrame:
    """Count messages per window and topic.

    In append mode, each window is emitted ``watermark_delay`` after it ends.
    """
    return _flatten_window(
        messages.select("topic", "timestamp")
        .withWatermark("timestamp", watermark_delay)
        .groupBy(F.window("timestamp", WINDOW_DURATION), "topic")
        .agg(F.count("*").alias("message_count"))
    )


def sliding_window_counts(
    occurrences: DataFrame, duration: str = "10 minutes"
) -> DataFrame:
    """Compute kingdom counts and totals per source over windows that slide every 2 minutes."""
    grouped = drop_missing_source(occurrences).groupBy(
        F.window("timestamp", duration, WINDOW_DURATION), "source"
    )
    return _flatten_window(grouped.agg(*record_count_aggs()))


def species_catalog(occurrences: DataFrame) -> DataFrame:
    """Return the record count, first and last arrival, and comma-separated sources per species."""
    return (
        drop_missing_name(occurrences)
        .groupBy("scientific_name")
        .agg(
            F.count("*").alias("record_count"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
            F.array_join(F.sort_array(F.collect_set("source")), ",").alias("sources"),
        )
    )


def ingest_funnel(messages: DataFrame) -> DataFrame:
    """Count received messages and tolerant parser outcomes per window and source."""
    is_parsed = F.col("is_object")
    is_identified = F.coalesce("kingdom", "scientific_name").isNotNull()
    return (
        with_tumbling_window(extract_fields(decode_messages(messages)))
        .groupBy("window_start", "source")
        .agg(
            F.count("*").alias("received"),
            F.count_if(~is_parsed).alias("unparsable"),
            F.count_if(is_parsed & ~is_identified).alias("unidentified"),
            F.count_if(is_identified).alias("landed"),
        )
    )


def source_activity(messages: DataFrame, gap: str = WINDOW_DURATION) -> DataFrame:
    """Return the message count and first and last timestamps per source and ``gap``-sized window.

    A session boundary cannot fall between messages in the same window, so these aggregates are
    sufficient for ``source_sessions``.
    """
    return (
        with_tumbling_window(messages, gap)
        .groupBy(F.col("topic").alias("source"), "window_start")
        .agg(
            F.min("timestamp").alias("first"),
            F.max("timestamp").alias("last"),
            F.count("*").alias("message_count"),
        )
    )


def source_sessions(activity: DataFrame, gap: str = WINDOW_DURATION) -> DataFrame:
    """Sessionize stored ``source_activity`` output, splitting on inactivity longer than ``gap``.

    Session windows process all rows for a key in one task, so the input is two rows per window
    rather than the raw messages.
    """
    endpoints = activity.select(
        "source",
        "message_count",
        F.posexplode(F.array("first", "last")).alias("end", "time"),
    ).withColumn("message_count", F.when(F.col("end") == 0, F.col("message_count")))
    return (
        endpoints.groupBy("source", F.session_window("time", gap))
        .agg(
            F.min("time").alias("started_at"),
            F.max("time").alias("ended_at"),
            *sum_columns("message_count"),
        )
        .drop("session_window")
    )
