"""Source health metrics from record counts: gaps, throughput, anomalies and field completeness."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from biotally.feeds import SOURCES
from biotally.functions.measures import top_value_by_score
from biotally.functions.text import NULL_PLACEHOLDERS, strip_text
from biotally.functions.times import WINDOW_SECONDS, shift_time, utc_date
from biotally.operators.selection import (
    drop_missing_source,
    filter_sources,
    with_tumbling_window,
)


def _with_neighbour_stats(
    occurrences_df: DataFrame, offsets: Sequence[int], **agg_exprs: Column
) -> DataFrame:
    """Count records per window and source, and aggregate the counts at the given window offsets.

    ``agg_exprs`` aggregate the ``neighbour`` column. Each count is replicated to the few windows
    that need it, which avoids sorting a source's full history in one task.
    """
    offset, count = F.col("offset"), F.col("count")
    return (
        with_tumbling_window(occurrences_df)
        .groupBy("window_start", "source")
        .count()
        .withColumn("offset", F.explode(F.lit([0, *offsets])))
        .select(
            shift_time(F.col("window_start"), -offset * WINDOW_SECONDS).alias(
                "window_start"
            ),
            "source",
            F.when(offset == 0, count).alias("own"),
            F.when(offset != 0, count).alias("neighbour"),
        )
        .groupBy("window_start", "source")
        .agg(
            F.max("own").alias("record_count"),
            *(expr.alias(name) for name, expr in agg_exprs.items()),
        )
        .filter(F.col("record_count").isNotNull())
    )


def throughput_summary(occurrences_df: DataFrame) -> DataFrame:
    """Compute each source's peak and steady-state throughput in records per second.

    A window is steady if the source also has records in both adjacent windows, which excludes
    the partial windows at the start and end of a session.
    """
    window_stats_df = _with_neighbour_stats(
        drop_missing_source(occurrences_df), (-1, 1), steady=F.count("neighbour") == 2
    )
    steady_count = F.when(F.col("steady"), F.col("record_count"))
    return window_stats_df.groupBy("source").agg(
        F.sum("record_count").alias("record_count"),
        F.count("*").alias("window_count"),
        top_value_by_score("window_start", "record_count").alias("peak_start"),
        (F.max("record_count") / WINDOW_SECONDS).alias("peak_rate"),
        (F.avg(steady_count) / WINDOW_SECONDS).alias("steady_rate"),
    )


def throughput_anomalies(
    occurrences_df: DataFrame,
    lookback_windows: int = 10,
    min_history: int = 3,
    factor: float = 2.0,
) -> DataFrame:
    """Find windows with a record count above ``baseline * factor`` or below ``baseline / factor``.

    The baseline is the median count of the source's non-empty windows among the preceding
    ``lookback_windows``.
    """
    window_stats_df = _with_neighbour_stats(
        filter_sources(occurrences_df),
        range(-lookback_windows, 0),
        baseline=F.when(F.count("neighbour") >= min_history, F.median("neighbour")),
    )
    count = F.col("record_count")
    baseline = F.col("baseline")
    anomaly_type = F.when(count > baseline * factor, "surge").when(
        count < baseline / factor, "slump"
    )
    return window_stats_df.withColumn("kind", anomaly_type).filter(
        F.col("kind").isNotNull()
    )


def window_gap_fill(
    occurrences_df: DataFrame, sources: Sequence[str] = SOURCES
) -> DataFrame:
    """Build a zero-filled time series per source from each day's first to last active window.

    ``silent_windows`` is the running count of consecutive empty windows for the source. A day has
    at most 720 windows, which bounds the size of every sorted window partition.
    """
    window_start = F.col("window_start")
    grid_epoch = F.col("second")
    start_epoch = F.unix_seconds(window_start)
    next_start_epoch = F.lead(start_epoch).over(
        Window.partitionBy("day").orderBy(window_start)
    )
    grid_df = (
        with_tumbling_window(filter_sources(occurrences_df, sources))
        .groupBy(window_start)
        .agg(
            *(F.count_if(F.col("source") == source).alias(source) for source in sources)
        )
        .withColumn("day", utc_date(window_start))
        .withColumn("until", F.coalesce(next_start_epoch - WINDOW_SECONDS, start_epoch))
        .withColumn(
            "second", F.explode(F.sequence(start_epoch, "until", F.lit(WINDOW_SECONDS)))
        )
        .unpivot(
            ["day", "window_start", "second"], list(sources), "source", "delivered"
        )
        .withColumn(
            "record_count",
            F.when(grid_epoch == start_epoch, F.col("delivered")).otherwise(0),
        )
    )
    running_window = Window.partitionBy("day", "source").orderBy(grid_epoch)
    last_active_epoch = F.coalesce(
        F.max(F.when(F.col("record_count") > 0, grid_epoch)).over(running_window),
        F.min(grid_epoch).over(running_window) - WINDOW_SECONDS,
    )
    return grid_df.select(
        F.timestamp_seconds(grid_epoch).alias("window_start"),
        "source",
        "record_count",
        ((grid_epoch - last_active_epoch) / WINDOW_SECONDS)
        .cast("int")
        .alias("silent_windows"),
    )


def field_completeness(occurrences_df: DataFrame) -> DataFrame:
    """Count nulls and placeholders per window and source, flagging groups missing every name."""

    def count_missing_values(column: str, suffix: str) -> list[Column]:
        value = F.col(column)
        is_placeholder = F.lower(strip_text(value)).isin(*NULL_PLACEHOLDERS)
        return [
            F.count_if(value.isNull()).alias(f"null_{suffix}"),
            F.count_if(is_placeholder).alias(f"placeholder_{suffix}"),
        ]

    missing_name_count = F.col("null_names") + F.col("placeholder_names")
    return (
        with_tumbling_window(drop_missing_source(occurrences_df))
        .groupBy("window_start", "source")
        .agg(
            F.count("*").alias("record_count"),
            *count_missing_values("scientific_name", "names"),
            *count_missing_values("kingdom", "kingdoms"),
        )
        .withColumn("names_lost", missing_name_count == F.col("record_count"))
    )
