"""End-to-end pipelines in which each stage reads the previous stage's output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from biotally.functions.times import label_datetime
from biotally.operators.cpu_logs import downsample_for_chart
from biotally.operators.ingest import ingest_strict, ingest_tolerant
from biotally.operators.saved_reports import COUNT_REPORT_FOLDERS, explode_count_items
from biotally.operators.selection import union_sources
from biotally.plans import stages
from biotally.sources.tables import Tables
from biotally.sources.text_files import read_metric_logs
from biotally.sources.topics import FileTopics
from biotally.storage import resolve_output_folder
from biotally.streaming.harvest import harvest


def messages_to_window_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest new messages with the tolerant parser and export the wide report (main pipeline)."""
    output = resolve_output_folder(spark, output_dir)
    occurrences = stages.ingest_occurrences(
        spark, Tables(spark, data_dir).message_log(), output, ingest_tolerant
    )
    return stages.save_wide_report(occurrences, output)


def pages_to_window_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish and ingest all feeds' fetched pages, then export the wide report with date labels."""
    output = f"{resolve_output_folder(spark, output_dir)}/from_pages"
    topics = FileTopics(f"{output}/topics").create(spark)
    harvest(
        Tables(spark, data_dir).stream("feed_pages"), topics, f"{output}/harvest/all"
    )
    occurrences = stages.ingest_occurrences(spark, topics, output, ingest_tolerant)
    return stages.save_wide_report(occurrences, output, label_datetime)


def messages_to_count_answers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest new messages with the strict parser, refresh the narrow reports and return all counts.

    Exact counts are in ``record_count`` and approximate counts are in ``species``.
    """
    output = resolve_output_folder(spark, output_dir)
    occurrences = stages.ingest_occurrences(
        spark, Tables(spark, data_dir).message_log(), output, ingest_strict
    )
    stages.save_narrow_reports(occurrences, output)
    counts_by_type = {
        count_by: explode_count_items(
            stages.read_latest_narrow_report(spark, output, folder), count_by
        )
        for count_by, folder in COUNT_REPORT_FOLDERS.items()
    }
    is_approximate = F.col("count_by") == "totalSpecies"
    return union_sources(counts_by_type, tag="count_by").select(
        "count_by",
        "window_start",
        "label",
        F.when(~is_approximate, F.col("amount")).alias("record_count"),
        F.when(is_approximate, F.col("amount")).alias("species"),
    )


def counters_to_cpu_chart(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write per-host CPU logs from raw counters, then reload and downsample them for charting."""
    output = resolve_output_folder(spark, output_dir)
    stages.save_cpu_series(Tables(spark, data_dir).read("cpu_counters"), output)
    return downsample_for_chart(read_metric_logs(spark, f"{output}/cpu_logs"))
