"""Jobs that build window reports from the occurrences table."""

from pyspark.sql import DataFrame, SparkSession

from biotally.functions.times import label_datetime
from biotally.operators import window_reports
from biotally.operators.selection import union_sources
from biotally.plans import stages
from biotally.schemas import NARROW_REPORTS
from biotally.sinks import csv_files
from biotally.sources.tables import Tables
from biotally.storage import materialize, resolve_output_folder


def source_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per 2-minute window and source."""
    return window_reports.source_counts(Tables(spark, data_dir).read("occurrences"))


def kingdom_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plant, animal and fungus records per 2-minute window."""
    return window_reports.kingdom_counts(Tables(spark, data_dir).read("occurrences"))


def species_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct name count per 2-minute window, with a standard error of 5%."""
    return window_reports.species_counts(Tables(spark, data_dir).read("occurrences"))


def narrow_window_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the source, kingdom and species CSV reports and return their union."""
    output = resolve_output_folder(spark, output_dir)
    stages.save_narrow_reports(Tables(spark, data_dir).read("occurrences"), output)
    reports = {
        name: stages.read_latest_narrow_report(spark, output, name)
        for name in NARROW_REPORTS
    }
    return union_sources(reports, tag="report")


def per_source_window_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the wide report: kingdom, distinct name and total counts per window and source.

    Distinct counts are exact, and windows are labelled by time of day.
    """
    occurrences = Tables(spark, data_dir).read("occurrences")
    return stages.save_wide_report(
        occurrences, resolve_output_folder(spark, output_dir)
    )


def per_source_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the dated report as ``per_source_counts.csv`` and as one headerless table per feed."""
    folder = f"{resolve_output_folder(spark, output_dir)}/dated"
    summary = window_reports.dated_summary(Tables(spark, data_dir).read("occurrences"))
    report = materialize(window_reports.with_report_sort_key(summary, label_datetime))
    csv_files.export_by_source(report, folder, header=False)
    csv_files.export_csv(report, f"{folder}/per_source_counts.csv")
    return window_reports.sort_report(report)


def per_source_counts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dated report per UTC day, estimating distinct counts to avoid shuffling names."""
    occurrences = Tables(spark, data_dir).read("occurrences")
    return window_reports.per_source_counts(occurrences, every="1 day", approx=True)


def window_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the wide report by hour, day and all time, with exact distinct name counts."""
    return window_reports.window_rollup(Tables(spark, data_dir).read("occurrences"))


def list_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """List sources ranked by first arrival time."""
    return window_reports.list_sources(Tables(spark, data_dir).read("occurrences"))
