"""Persist the wide report as a table and incrementally merge new and late-arriving rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from biotally.functions.measures import record_count_aggs, sum_columns
from biotally.operators.selection import (
    drop_missing_name,
    drop_missing_source,
    with_tumbling_window,
)
from biotally.operators.window_reports import KINGDOM_COUNT_COLUMNS
from biotally.schemas import WIDE_COUNT_COLUMNS
from biotally.sinks.keyed_table import KeyedTable
from biotally.streaming.hours import collect_distinct_hours, with_hour
from biotally.streaming.runner import for_each_batch

_GROUP_KEYS = ["window_start", "source"]
_NAME_KEYS = ["hour", *_GROUP_KEYS, "scientific_name"]
_ADDITIVE_COLUMNS = [*KINGDOM_COUNT_COLUMNS, "total_records"]

_NAMES_SCHEMA = (
    "hour bigint, window_start timestamp, source string, scientific_name string, "
    + (", ".join(f"{name} bigint" for name in _ADDITIVE_COLUMNS))
)
_REPORT_SCHEMA = (
    "window_start timestamp, source string, in_history boolean, merged boolean, "
    + (", ".join(f"{name} bigint" for name in WIDE_COUNT_COLUMNS))
)

# Micro-batch IDs start at 0, so the historical load precedes all of them.
_HISTORY_LOAD_ID = -1


def _merge_name_counts(names: DataFrame) -> DataFrame:
    return names.groupBy(*_NAME_KEYS).agg(*sum_columns(*_ADDITIVE_COLUMNS))


def _merge_reports(reports: DataFrame) -> DataFrame:
    origin_flags = (F.bool_or(name).alias(name) for name in ("in_history", "merged"))
    return reports.groupBy(*_GROUP_KEYS).agg(
        *origin_flags, *sum_columns(*WIDE_COUNT_COLUMNS)
    )


def _classify_change() -> Column:
    return (
        F.when(~F.col("merged"), "unchanged")
        .when(F.col("in_history"), "updated")
        .otherwise("inserted")
    )


class StoredWindowReport:
    """Maintain exact counts per window and source, including arbitrarily late data.

    Distinct counts are not additive, so each window's scientific names are stored alongside the
    report. Each load is first aggregated by window, source and name. Its record counts and the
    number of names new to each window are then added to the affected report rows only.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        self._folder = output_dir
        self._names = KeyedTable(
            spark,
            f"{output_dir}/names",
            _NAMES_SCHEMA,
            _NAME_KEYS,
            _merge_name_counts,
            partition_by="hour",
        )
        self._report = KeyedTable(
            spark, f"{output_dir}/table", _REPORT_SCHEMA, _GROUP_KEYS, _merge_reports
        )

    def seed(self, history: DataFrame) -> None:
        """Initialize the report from historical rows. No-op if it is already initialized."""
        self.merge(history, _HISTORY_LOAD_ID)

    def merge(self, occurrences: DataFrame, load_id: int) -> None:
        """Merge a load of occurrences. Load IDs must increase; already merged loads are skipped."""
        if self._report.has_load(load_id):
            return
        grouped = with_hour(
            with_tumbling_window(drop_missing_source(occurrences))
        ).groupBy(*_NAME_KEYS)
        self._names.upsert(grouped.agg(*record_count_aggs()), load_id)

        name_counts = self._names.rows_of(load_id)
        new_names = drop_missing_name(name_counts)
        if self._report.last_load() is not None:
            existing_names = self._names.rows_before(
                load_id, collect_distinct_hours(name_counts)
            )
            new_names = new_names.join(existing_names, _NAME_KEYS, "left_anti")
        increments = (
            name_counts.select(
                *_GROUP_KEYS, *_ADDITIVE_COLUMNS, F.lit(0).alias("unique_species")
            )
            .unionByName(
                new_names.select(*_GROUP_KEYS, F.lit(1).alias("unique_species")),
                allowMissingColumns=True,
            )
            .withColumn("in_history", F.lit(load_id == _HISTORY_LOAD_ID))
            .withColumn("merged", ~F.col("in_history"))
        )
        self._report.upsert(_merge_reports(increments), load_id)

    def follow(
        self, occurrences: DataFrame, trigger: str | None = None
    ) -> StreamingQuery:
        """Merge a stream of occurrence rows, one load per micro-batch."""
        return for_each_batch(
            occurrences, self.merge, f"{self._folder}/checkpoint", trigger
        )

    def read(self) -> DataFrame:
        """Read the report, with ``change`` marking each row as unchanged, updated or inserted."""
        return self._report.read().select(
            *_GROUP_KEYS, *WIDE_COUNT_COLUMNS, _classify_change().alias("change")
        )
