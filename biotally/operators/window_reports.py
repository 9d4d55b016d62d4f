"""Windowed aggregations of record counts, kingdom counts and distinct scientific names.

Duplicate and late rows are included, strings are compared exactly, and empty windows are omitted.
Every report pre-aggregates before the shuffle, and exact distinct counts include the name in the
shuffle key, so high-volume sources and frequent names do not cause skew.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from biotally.functions import measures
from biotally.functions.measures import SPECIES_RSD
from biotally.functions.times import (
    DAY_SECONDS,
    HOUR_SECONDS,
    WINDOW_DURATION,
    floor_time,
    label_clock,
    label_datetime,
)
from biotally.operators.selection import (
    drop_missing_name,
    drop_missing_source,
    with_tumbling_window,
)

GRAINS = ("hour", "day", "all")
WINDOW_BOUND_COLUMNS = ["window_start", "window_end"]
KINGDOM_COUNT_COLUMNS = [f"{kingdom}_records" for kingdom in measures.REPORTED_KINGDOMS]

LabelFormatter = Callable[[Column], Column]


def format_window_bounds(
    report: DataFrame, label: LabelFormatter = label_datetime
) -> DataFrame:
    """Format the window start and end as UTC strings."""
    return report.withColumns(
        {bound: label(F.col(bound)) for bound in WINDOW_BOUND_COLUMNS}
    )


def with_report_sort_key(report: DataFrame, label: LabelFormatter) -> DataFrame:
    """Format the window bounds and add the sort key ``order``: label, source, start timestamp.

    Time-of-day labels repeat daily, so windows from different days sort next to each other.
    """
    start = F.col("window_start")
    sort_key = F.struct(label(start).alias("label"), "source", start.alias("start"))
    return format_window_bounds(report.withColumn("order", sort_key), label)


def sort_report(report: DataFrame) -> DataFrame:
    """Sort by the key added by ``with_report_sort_key``, then drop the key."""
    return report.orderBy("order.label", "order.source", "order.start").drop("order")


def source_counts(occurrences: DataFrame, every: str = WINDOW_DURATION) -> DataFrame:
    """Count records per window and source. Null sources form their own group."""
    grouped = with_tumbling_window(occurrences, every).groupBy(
        *WINDOW_BOUND_COLUMNS, "source"
    )
    return format_window_bounds(grouped.agg(F.count("*").alias("record_count")))


def kingdom_counts(occurrences: DataFrame, every: str = WINDOW_DURATION) -> DataFrame:
    """Count plant, animal and fungus records per window across all sources."""
    grouped = with_tumbling_window(occurrences, every).groupBy(*WINDOW_BOUND_COLUMNS)
    return format_window_bounds(grouped.agg(*measures.kingdom_count_aggs("count")))


def species_counts(
    occurrences: DataFrame, every: str = WINDOW_DURATION, rsd: float = SPECIES_RSD
) -> DataFrame:
    """Estimate distinct names per window across all sources, omitting windows with no names."""
    grouped = with_tumbling_window(drop_missing_name(occurrences), every).groupBy(
        *WINDOW_BOUND_COLUMNS
    )
    return format_window_bounds(
        grouped.agg(measures.approx_count_distinct_species(rsd).alias("species"))
    )


def window_summary(occurrences: DataFrame, every: str = WINDOW_DURATION) -> DataFrame:
    """Build the unformatted wide report.

    Contains kingdom counts, the exact distinct name count and the total per window and source.
    """
    grouped = with_tumbling_window(drop_missing_source(occurrences), every).groupBy(
        *WINDOW_BOUND_COLUMNS, "source"
    )
    return grouped.agg(*measures.wide_report_aggs())


def per_source_window_counts(
    occurrences: DataFrame,
    every: str = WINDOW_DURATION,
    label: LabelFormatter = label_clock,
) -> DataFrame:
    """Return the sorted wide report with formatted window bounds."""
    return sort_report(with_report_sort_key(window_summary(occurrences, every), label))


def dated_summary(
    occurrences: DataFrame, every: str = WINDOW_DURATION, approx: bool = False
) -> DataFrame:
    """Build the unformatted dated report.

    Contains kingdom counts and an exact or approximate distinct name count, but no total.
    """
    species_count = (
        measures.approx_count_distinct_species()
        if approx
        else measures.unique_species()
    )
    grouped = with_tumbling_window(drop_missing_source(occurrences), every).groupBy(
        *WINDOW_BOUND_COLUMNS, "source"
    )
    return grouped.agg(
        *measures.kingdom_count_aggs("count"), species_count.alias("species_count")
    )


def per_source_counts(
    occurrences: DataFrame, every: str = WINDOW_DURATION, approx: bool = False
) -> DataFrame:
    """Return the sorted dated report with formatted window bounds."""
    summary = dated_summary(occurrences, every, approx)
    return sort_report(with_report_sort_key(summary, label_datetime))


def list_sources(occurrences: DataFrame) -> DataFrame:
    """Return each source with its first arrival time, ranked by that time with nulls last."""
    arrival_window = Window.orderBy(F.asc_nulls_last("first_arrival"), "source")
    return (
        drop_missing_source(occurrences)
        .groupBy("source")
        .agg(F.min("timestamp").alias("first_arrival"))
        .withColumn("position", F.row_number().over(arrival_window))
    )


def explode_rollup_groups(hourly: DataFrame) -> DataFrame:
    """Explode each row, keyed by ``hour`` and ``source``, into its six rollup groups.

    ``grain`` is ``hour``, ``day`` or ``all``. ``period_start`` is null for the ``all`` grain, and a
    null ``source`` represents all sources.
    """
    period_starts = F.array("hour", floor_time(F.col("hour"), DAY_SECONDS), F.lit(None))
    periods = F.map_from_arrays(F.lit(list(GRAINS)), period_starts)
    return (
        hourly.select("*", F.explode(periods).alias("grain", "period_start"))
        .withColumn("source", F.explode(F.array("source", F.lit(None))))
        .drop("hour")
    )


def _count_first_seen_grains(*partition_keys: str) -> Column:
    """Count the ``GRAINS``, finest first, at which a row is the first occurrence of its name."""
    hour = F.col("hour")
    name = F.col("scientific_name")
    # Put the hash first so the sort compares numbers instead of names with common prefixes.
    previous_hour = F.lag(hour).over(
        Window.partitionBy("name_hash", name, *partition_keys).orderBy(hour)
    )
    return (
        F.when(name.isNull() | (previous_hour == hour), 0)
        .when(
            floor_time(previous_hour, DAY_SECONDS) == floor_time(hour, DAY_SECONDS), 1
        )
        .when(previous_hour.isNotNull(), 2)
        .otherwise(3)
    )


def window_rollup(occurrences: DataFrame) -> DataFrame:
    """Roll up the wide report by hour, day and all time, per source and across sources.

    Distinct name counts are exact. Each name is counted only in the first hour it occurs within a
    period, which makes the counts additive. Finding that hour requires sorting one row per hour
    and source for each name.
    """
    hour = floor_time(F.col("timestamp"), HOUR_SECONDS).alias("hour")
    count_columns = [*KINGDOM_COUNT_COLUMNS, "total_records"]
    hourly = (
        occurrences.filter(F.col("source").isNotNull() & F.col("timestamp").isNotNull())
        .groupBy(hour, "source", "scientific_name")
        .agg(*measures.record_count_aggs())
        .withColumn("name_hash", F.xxhash64("scientific_name"))
        .withColumn("opens_overall", _count_first_seen_grains())
        .withColumn("opens_in_source", _count_first_seen_grains("source"))
        .groupBy("hour", "source", "opens_overall", "opens_in_source")
        .agg(*measures.sum_columns(*count_columns), F.count("*").alias("names"))
    )
    first_seen_grains = F.when(F.isnull("source"), F.col("opens_overall")).otherwise(
        F.col("opens_in_source")
    )
    is_first_seen = first_seen_grains >= F.array_position(
        F.lit(list(GRAINS)), F.col("grain")
    )
    return (
        explode_rollup_groups(hourly)
        .groupBy("grain", "period_start", "source")
        .agg(
            *measures.sum_columns(*KINGDOM_COUNT_COLUMNS),
            F.sum(F.when(is_first_seen, F.col("names")).otherwise(0)).alias(
                "unique_species"
            ),
            *measures.sum_columns("total_records"),
        )
    )
