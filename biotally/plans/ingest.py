"""Jobs that ingest the message log into an occurrences table."""

from pyspark.sql import DataFrame, SparkSession

from biotally.operators import ingest
from biotally.plans.stages import ingest_occurrences
from biotally.sources.parquet import read_table
from biotally.sources.tables import Tables
from biotally.storage import resolve_output_folder
from biotally.streaming.ingest import QUARANTINE_SCHEMA, ingest_with_quarantine


def ingest_strict_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the message log with the strict parser (four exact keys) and return the table."""
    message_log = Tables(spark, data_dir).message_log()
    return ingest_occurrences(
        spark,
        message_log,
        resolve_output_folder(spark, output_dir),
        ingest.ingest_strict,
    )


def ingest_tolerant_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the message log with the tolerant parser and return the table.

    The parser supports key aliases and nested payloads. Given the ``output_dir`` of a strict
    ingest, the job reuses that table and resumes from its checkpoint.
    """
    message_log = Tables(spark, data_dir).message_log()
    return ingest_occurrences(
        spark,
        message_log,
        resolve_output_folder(spark, output_dir),
        ingest.ingest_tolerant,
    )


def quarantine_rejected_messages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest with the tolerant parser and return quarantined messages with rejection reasons."""
    output = f"{resolve_output_folder(spark, output_dir)}/triage"
    ingest_with_quarantine(
        Tables(spark, data_dir).subscribed_stream(),
        table=f"{output}/occurrences",
        quarantine=f"{output}/quarantine",
        checkpoint=f"{output}/checkpoint",
    )
    quarantine = read_table(spark, f"{output}/quarantine", QUARANTINE_SCHEMA)
    return quarantine.drop("partition_id", "value")
