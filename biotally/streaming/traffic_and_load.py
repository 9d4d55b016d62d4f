"""Streaming materialized view of message traffic and fleet CPU load per window."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biotally.functions.counters import TICKS_TYPE
from biotally.functions.measures import sum_columns
from biotally.operators.cpu_counters import (
    counter_delta,
    first_last_sample_aggs,
    parse_valid_samples,
)
from biotally.operators.ingest import payload_size_bytes
from biotally.operators.selection import with_tumbling_window
from biotally.sinks.keyed_table import KeyedTable
from biotally.streaming.hours import collect_distinct_hours, with_hour
from biotally.streaming.runner import for_each_batch

_PARTIAL_AGGREGATE_KEYS = ["hour", "window_start", "host"]


def _compute_partial_aggregates(messages: DataFrame, counters: DataFrame) -> DataFrame:
    """Aggregate each window into one counter row per host and one traffic row with a null host."""
    traffic = messages.select("timestamp", payload_size_bytes().alias("bytes"))
    combined = traffic.unionByName(
        parse_valid_samples(counters), allowMissingColumns=True
    )
    return (
        with_hour(with_tumbling_window(combined))
        .groupBy(*_PARTIAL_AGGREGATE_KEYS)
        .agg(
            F.count("bytes").alias("message_count"),
            F.coalesce(F.sum("bytes"), F.lit(0)).alias("payload_bytes"),
            *first_last_sample_aggs(),
        )
    )


def _aggregate_fleet_metrics(partials: DataFrame) -> DataFrame:
    idle, total = (
        F.sum(counter_delta(name).cast(TICKS_TYPE)).cast("double")
        for name in ("idle", "total")
    )
    return partials.groupBy("window_start").agg(
        *sum_columns("message_count", "payload_bytes"),
        F.count(counter_delta("total")).alias("host_count"),
        ((1 - idle / total) * 100).alias("cpu_percent"),
    )


def follow_traffic_and_load(
    messages: DataFrame,
    counters: DataFrame,
    output_dir: str,
    trigger: str | None = None,
) -> KeyedTable:
    """Incrementally update the view from both streams, regardless of arrival rate or order.

    The streams are unioned because a join would require watermarks and drop late rows. Each batch
    upserts the changed partial aggregates and recomputes totals for the affected windows.
    """
    spark = messages.sparkSession
    partials = _compute_partial_aggregates(messages, counters)
    partials_table = KeyedTable(
        spark,
        f"{output_dir}/parts",
        partials.schema,
        _PARTIAL_AGGREGATE_KEYS,
        partition_by="hour",
    )
    view = KeyedTable(
        spark,
        f"{output_dir}/table",
        _aggregate_fleet_metrics(partials).schema,
        ["window_start"],
    )

    def refresh_view(batch_df: DataFrame, batch_id: int) -> None:
        partials_table.upsert(batch_df, batch_id)
        updates = partials_table.rows_of(batch_id)
        affected_windows = updates.select("window_start").distinct()
        totals = _aggregate_fleet_metrics(
            partials_table.read(collect_distinct_hours(updates))
        )
        view.upsert(
            totals.join(affected_windows, "window_start", "left_semi"), batch_id
        )

    for_each_batch(partials, refresh_view, f"{output_dir}/checkpoint", trigger)
    return view
