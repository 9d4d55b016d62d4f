"""Jobs that export, repair, rewrite and merge stored data without modifying their input."""

import uuid
from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from biotally import schemas
from biotally.operators import ingest, kingdoms
from biotally.sinks import csv_files, daily_table
from biotally.sources.tables import Tables
from biotally.sources.text_files import read_report
from biotally.sources.topics import FileTopics
from biotally.storage import resolve_output_folder, save_table
from biotally.streaming.records import stream_latest_records
from biotally.streaming.window_report import StoredWindowReport


def export_chosen_sources(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sources: Iterable[str] = ("gbif", "obis"),
) -> DataFrame:
    """Export the selected feeds' occurrences losslessly to CSV and return the reloaded rows."""
    folder = f"{resolve_output_folder(spark, output_dir)}/exports"
    csv_files.export_records(
        Tables(spark, data_dir).read("occurrences"), folder, sources
    )
    return read_report(spark, folder, schemas.OCCURRENCES)


def replay_occurrences(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Republish occurrences as messages and return them with decoded payloads.

    The topic is append-only and retains earlier replays; only this replay's messages are returned.
    """
    topics = FileTopics(f"{resolve_output_folder(spark, output_dir)}/replayed_topics")
    replay_id = f"replay-{uuid.uuid4().hex}"
    topics.publish(
        ingest.encode_occurrences(Tables(spark, data_dir).read("occurrences")),
        replay_id,
    )
    record = F.from_json("value", "kingdom string, scientific_name string")
    return (
        topics.delivery(replay_id)
        .read(spark)
        .select("topic", "timestamp", F.col("value").cast("string"))
        .select("*", F.inline(F.array(record)))
    )


def rescrub_landed_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a copy of the occurrences table with the tolerant parser's cleaning rules applied."""
    cleaned = ingest.clean_occurrences(Tables(spark, data_dir).read("occurrences"))
    return save_table(cleaned, f"{resolve_output_folder(spark, output_dir)}/rescrubbed")


def kingdom_backfill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a copy of the occurrences table with missing kingdoms backfilled by majority vote."""
    backfilled = kingdoms.backfill_kingdoms(Tables(spark, data_dir).read("occurrences"))
    return save_table(
        backfilled, f"{resolve_output_folder(spark, output_dir)}/backfilled"
    )


def compact_occurrences(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    days: Sequence[date] | None = None,
) -> DataFrame:
    """Compact occurrences into arrival date partitions and return a partition summary.

    If ``days`` is given, only those partitions are rewritten.
    """
    path = f"{resolve_output_folder(spark, output_dir)}/compacted"
    daily_table.compact(Tables(spark, data_dir).read("occurrences"), path, days)
    return daily_table.summarise_partitions(daily_table.read_daily_table(spark, path))


def report_incremental_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Seed the wide report once from the occurrences table, then merge new messages into it."""
    tables = Tables(spark, data_dir)
    report = StoredWindowReport(
        spark, f"{resolve_output_folder(spark, output_dir)}/merged_report"
    )
    report.seed(tables.read("occurrences"))
    report.follow(ingest.ingest_tolerant(tables.subscribed_stream()))
    return report.read()


def record_state_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the message log in micro-batches into a table of each record's latest version."""
    folder = f"{resolve_output_folder(spark, output_dir)}/record_states"
    return stream_latest_records(
        Tables(spark, data_dir).subscribed_stream(), folder
    ).read()
