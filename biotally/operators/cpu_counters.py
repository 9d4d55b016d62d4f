"""Utilisation and fault metrics computed from the raw CPU counters of a fleet of hosts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biotally.functions.counters import busy_percent, parse_counters
from biotally.functions.times import HOUR_SECONDS, seconds_between
from biotally.operators.selection import with_tumbling_window
from biotally.operators.sequences import ChunkedOrder
from biotally.operators.shaping import with_columns_no_pushdown


def _with_ticks(counters: DataFrame) -> DataFrame:
    parsed = with_columns_no_pushdown(
        counters, {"ticks": parse_counters(F.col("line"))}
    )
    return parsed.select("host", "timestamp", "ticks.idle", "ticks.total")


def parse_valid_samples(counters: DataFrame) -> DataFrame:
    """Parse valid lines to ``host``, ``timestamp``, ``idle`` and ``total``. Supports streaming."""
    return _with_ticks(counters).filter(F.col("total").isNotNull())


def _sample_struct(*extra_cols: str) -> Column:
    """Return the sample as a struct that sorts by timestamp, or null if it is invalid."""
    return F.when(
        F.col("total").isNotNull(), F.struct("timestamp", "idle", "total", *extra_cols)
    )


def _with_previous_sample(samples: DataFrame, *extra_cols: str) -> DataFrame:
    # Include every column so that both reads of the samples reuse the same scan and shuffle.
    by_host = ChunkedOrder.by_time(["host"], "timestamp", HOUR_SECONDS)
    return by_host.previous(samples, before=_sample_struct(*extra_cols))


def counter_utilisation(counters: DataFrame) -> DataFrame:
    """Compute per-host ``cpu_percent`` between consecutive valid samples, at the end timestamp."""
    idle_delta, total_delta = (
        F.col(name) - F.col("before")[name] for name in ("idle", "total")
    )
    return (
        _with_previous_sample(parse_valid_samples(counters).distinct())
        .filter(F.col("before").isNotNull())
        .select(
            "host",
            "timestamp",
            busy_percent(idle_delta, total_delta).alias("cpu_percent"),
        )
    )


def counter_faults(counters: DataFrame, gap_seconds: int = 5) -> DataFrame:
    """Count per-host duplicates, invalid lines, resets, stalls and gaps that skew utilisation."""
    samples = (
        _with_ticks(counters).groupBy("host", "timestamp", "idle", "total").count()
    )
    total, previous = F.col("total"), F.col("before")
    idle_decreased = (F.col("idle") < previous["idle"]) & (total >= previous["total"])
    has_gap = seconds_between(previous["timestamp"], F.col("timestamp")) > gap_seconds
    return (
        _with_previous_sample(samples, "count")
        .groupBy("host")
        .agg(
            (F.sum("count") - F.count("*")).alias("repeat_count"),
            F.count(total).alias("valid_count"),
            F.count_if(total.isNull()).alias("invalid_count"),
            F.count_if(total < previous["total"]).alias("reset_count"),
            F.count_if(total == previous["total"]).alias("stall_count"),
            F.count_if(idle_decreased).alias("idle_fall_count"),
            F.count_if(total.isNotNull() & has_gap).alias("gap_count"),
        )
    )


def first_last_sample_aggs() -> list[Column]:
    """Return ``first`` and ``last`` aggregates for a group's earliest and latest valid samples."""
    return [
        F.min(_sample_struct()).alias("first"),
        F.max(_sample_struct()).alias("last"),
    ]


def counter_delta(counter_name: str) -> Column:
    """Return the change in a counter between the samples from ``first_last_sample_aggs``.

    The result is null if the total did not increase, for example after a reboot.
    """
    first, last = F.col("first"), F.col("last")
    return F.when(
        last["total"] > first["total"], last[counter_name] - first[counter_name]
    )


def window_utilisation(counters: DataFrame) -> DataFrame:
    """Compute each host's utilisation between its first and last sample in each window.

    Only these two samples are kept, so row order and duplicates do not matter. Supports streaming.
    """
    total_delta = counter_delta("total")
    return (
        with_tumbling_window(parse_valid_samples(counters))
        .groupBy("host", "window_start")
        .agg(*first_last_sample_aggs())
        .select(
            "host",
            "window_start",
            F.col("first.timestamp").alias("first_sample"),
            F.col("last.timestamp").alias("last_sample"),
            ((total_delta - counter_delta("idle")) * 100.0 / total_delta).alias(
                "cpu_percent"
            ),
        )
    )
