"""Jobs that query and validate CSV reports saved by multiple sites."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from biotally.operators import saved_reports
from biotally.sources.tables import Tables
from biotally.storage import resolve_output_folder


def count_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's latest counts by source: ``<source> <records>`` per report line."""
    files = Tables(spark, data_dir).read("report_files")
    return saved_reports.get_latest_report_counts(files, "source").drop("ordinal")


def count_by_kingdom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's latest counts by kingdom: plantae, animalia and fungi per window."""
    return saved_reports.get_latest_report_counts(
        Tables(spark, data_dir).read("report_files"), "kingdom"
    )


def count_total_species(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's latest species counts: ``species <n>`` per window, never summed."""
    files = Tables(spark, data_dir).read("report_files")
    return saved_reports.get_latest_report_counts(files, "totalSpecies").drop("ordinal")


def read_saved_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse all sites' wide reports into one typed table and quarantine invalid lines."""
    validated = saved_reports.validate_wide_reports(
        Tables(spark, data_dir).read("report_files")
    )
    invalid_lines = validated.filter(F.col("fault").isNotNull()).select(
        "site", "line", "fault"
    )
    invalid_lines.write.parquet(
        f"{resolve_output_folder(spark, output_dir)}/bad_report_lines", "overwrite"
    )
    return saved_reports.parse_valid_wide_rows(validated)


def report_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff each site's two latest source reports to show changes caused by late-arriving data."""
    return saved_reports.report_revisions(Tables(spark, data_dir).read("report_files"))


def report_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sites whose per-feed exports are invalid or inconsistent with their combined report."""
    return saved_reports.audit_report_consistency(
        Tables(spark, data_dir).read("report_files")
    )
