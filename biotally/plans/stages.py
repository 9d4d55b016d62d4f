"""Pipeline stages shared by multiple jobs, and their output paths."""

from pyspark.sql import DataFrame, SparkSession

from biotally.functions.times import label_clock
from biotally.operators import window_reports
from biotally.operators.cpu_counters import counter_utilisation
from biotally.operators.saved_reports import WIDE_FILE, WIDE_FOLDER
from biotally.operators.window_reports import (
    LabelFormatter,
    sort_report,
    with_report_sort_key,
)
from biotally.schemas import NARROW_REPORTS
from biotally.sinks import csv_files
from biotally.sources.parquet import read_occurrences
from biotally.sources.text_files import read_latest_report
from biotally.sources.topics import Topics
from biotally.storage import materialize, save_table
from biotally.streaming.ingest import Parser, ingest_messages


def ingest_occurrences(
    spark: SparkSession, topics: Topics, output: str, parser: Parser
) -> DataFrame:
    """Bring ``output/occurrences`` up to date with the whole log, and return that table."""
    table_path = f"{output}/occurrences"
    ingest_messages(
        spark, topics, table_path, f"{output}/ingest", parser, starting="earliest"
    )
    return read_occurrences(spark, table_path)


def save_wide_report(
    occurrences: DataFrame, output: str, label: LabelFormatter = label_clock
) -> DataFrame:
    """Overwrite ``output/final`` with the wide report's CSV files and return the sorted report.

    Writes a single file, a directory of part files and one file per feed. The report is
    materialized once for all three exports, before any existing output is modified.
    """
    folder = f"{output}/{WIDE_FOLDER}"
    report = materialize(
        with_report_sort_key(window_reports.window_summary(occurrences), label)
    )
    csv_files.export_by_source(report, folder)
    csv_files.export_csv(report, f"{folder}/{WIDE_FILE}")
    csv_files.write_csv_folder(
        sort_report(report), f"{folder}/{WIDE_FILE.removesuffix('.csv')}"
    )
    return sort_report(report)


def save_narrow_reports(occurrences: DataFrame, output: str) -> None:
    """Overwrite the three narrow reports, each as a single CSV file in ``output/<report>``.

    Each report scans only the two columns it needs, which is faster than one grouping sets scan.
    """
    reports = {
        "source_counts": window_reports.source_counts(occurrences),
        "kingdom_counts": window_reports.kingdom_counts(occurrences),
        "species_counts": window_reports.species_counts(occurrences),
    }
    for name, report in reports.items():
        csv_files.write_report(report, f"{output}/{name}")


def read_latest_narrow_report(spark: SparkSession, output: str, name: str) -> DataFrame:
    """Read the latest version of a narrow report, or return an empty DataFrame if none exists."""
    return read_latest_report(spark, f"{output}/{name}", NARROW_REPORTS[name])


def save_cpu_series(counters: DataFrame, output: str) -> DataFrame:
    """Overwrite the ``output/cpu_series`` table and the logs in ``output/cpu_logs``."""
    series = save_table(counter_utilisation(counters), f"{output}/cpu_series")
    csv_files.write_cpu_logs(series, f"{output}/cpu_logs")
    return series
