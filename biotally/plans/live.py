"""Streaming jobs. Each run incrementally processes new files and returns the stored table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from biotally.functions.times import WINDOW_SECONDS, shift_time
from biotally.operators.cpu_counters import window_utilisation
from biotally.operators.ingest import ingest_tolerant
from biotally.schemas import WIDE_COUNT_COLUMNS
from biotally.sources.parquet import read_table
from biotally.sources.tables import Tables
from biotally.sources.topics import FileTopics
from biotally.storage import resolve_output_folder
from biotally.streaming import aggregates, records
from biotally.streaming.runner import append_to_parquet, upsert_aggregate_stream
from biotally.streaming.traffic_and_load import follow_traffic_and_load
from biotally.streaming.window_report import StoredWindowReport


def stream_window_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the wide report's exact counts directly from messages, with no occurrences table."""
    report = StoredWindowReport(
        spark, f"{resolve_output_folder(spark, output_dir)}/window_counts"
    )
    report.follow(ingest_tolerant(Tables(spark, data_dir).subscribed_stream()))
    window_end = shift_time(F.col("window_start"), WINDOW_SECONDS).alias("window_end")
    return report.read().select(
        "window_start", window_end, "source", *WIDE_COUNT_COLUMNS
    )


def stream_closed_windows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append per-topic message counts for each closed window, using a ten-minute watermark."""
    folder = f"{resolve_output_folder(spark, output_dir)}/closed_windows"
    # Existing files may be out of order. Read them in one micro-batch so that no file advances
    # the watermark past another file's rows.
    topics = FileTopics(Tables(spark, data_dir).path("feed_messages"), batch_bytes=None)
    counts = aggregates.closed_window_counts(topics.stream(spark))
    append_to_parquet(counts, f"{folder}/table", f"{folder}/checkpoint")
    return read_table(spark, f"{folder}/table", aggregates.CLOSED_WINDOWS_SCHEMA)


def stream_sliding_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert ten-minute sliding window counts per source and kingdom as occurrences arrive."""
    counts = aggregates.sliding_window_counts(
        Tables(spark, data_dir).stream("occurrences")
    )
    folder = f"{resolve_output_folder(spark, output_dir)}/sliding_counts"
    return upsert_aggregate_stream(counts, ["window_start", "source"], folder).read()


def stream_species_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update a catalogue of all names, recording when and where each was seen."""
    catalog = aggregates.species_catalog(Tables(spark, data_dir).stream("occurrences"))
    folder = f"{resolve_output_folder(spark, output_dir)}/species_catalog"
    return upsert_aggregate_stream(catalog, ["scientific_name"], folder).read()


def stream_dedup_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate records, keeping the first delivery and separating out messages with no ID."""
    folder = f"{resolve_output_folder(spark, output_dir)}/unique_records"
    messages = Tables(spark, data_dir).subscribed_stream()
    records.deduplicate_records(messages, f"{folder}/table", f"{folder}/checkpoint")
    deduplicated = records.read_deduplicated(spark, f"{folder}/table")
    return deduplicated.select("source", "record_id", "message_id", "timestamp")


def stream_source_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sessionise each feed's activity; an inactivity gap of over two minutes ends a session."""
    activity = aggregates.source_activity(Tables(spark, data_dir).subscribed_stream())
    folder = f"{resolve_output_folder(spark, output_dir)}/source_activity"
    activity_table = upsert_aggregate_stream(
        activity, ["window_start", "source"], folder
    )
    return aggregates.source_sessions(activity_table.read())


def stream_ingest_funnel(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track messages dropped at each stage between the log and the occurrences table."""
    funnel = aggregates.ingest_funnel(Tables(spark, data_dir).subscribed_stream())
    folder = f"{resolve_output_folder(spark, output_dir)}/ingest_funnel"
    return upsert_aggregate_stream(funnel, ["window_start", "source"], folder).read()


def stream_cpu_utilisation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert CPU utilisation per window and host from counters that may arrive out of order."""
    utilisation = window_utilisation(Tables(spark, data_dir).stream("cpu_counters"))
    folder = f"{resolve_output_folder(spark, output_dir)}/window_utilisation"
    return upsert_aggregate_stream(utilisation, ["window_start", "host"], folder).read()


def stream_traffic_and_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Combine the message and CPU counter streams into per-window traffic and cluster load."""
    messages = Tables(spark, data_dir).stream("feed_messages")
    counters = Tables(spark, data_dir).stream("cpu_counters")
    folder = f"{resolve_output_folder(spark, output_dir)}/traffic_and_load"
    return follow_traffic_and_load(messages, counters, folder).read()
