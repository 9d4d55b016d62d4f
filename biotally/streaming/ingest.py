"""Ingest the message stream into an occurrence table."""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from biotally.feeds import SOURCES, validate_sources
from biotally.operators.ingest import (
    ingest_tolerant,
    payload_size_bytes,
    project_occurrences,
    with_rejection_reason,
)
from biotally.operators.selection import with_arrival_date
from biotally.sources.topics import Topics
from biotally.storage import FileSystem, PartFolder
from biotally.streaming.runner import append_to_parquet, for_each_batch

Parser = Callable[[DataFrame], DataFrame]

STARTING_OFFSETS = ("latest", "earliest")

QUARANTINE_SCHEMA = (
    "message_id bigint, partition_id bigint, source string, timestamp timestamp, reason string, "
    "payload_bytes bigint, value binary"
)


def with_run_number(parser: Parser, run_number: int) -> Parser:
    """Wrap a parser to add a ``run_number`` column identifying the run that ingested each row."""
    return lambda messages: parser(messages).withColumn("run_number", F.lit(run_number))


def write_occurrences(
    df: DataFrame,
    table: str,
    checkpoint: str,
    by_day: bool = False,
    trigger: str | None = None,
) -> StreamingQuery:
    """Append a stream of occurrences to a table, optionally partitioned by arrival date."""
    if by_day:
        dated_df = with_arrival_date(df)
        return append_to_parquet(
            dated_df, table, checkpoint, trigger, partition_by=["arrival_date"]
        )
    return append_to_parquet(df, table, checkpoint, trigger)


def ingest_messages(
    spark: SparkSession,
    topics: Topics,
    table: str,
    checkpoint: str,
    parser: Parser = ingest_tolerant,
    starting: str = "latest",
    *,
    sources: Iterable[str] = SOURCES,
    by_day: bool = False,
    trigger: str | None = None,
) -> StreamingQuery:
    """Parse feed messages and append them to a Parquet table with exactly-once semantics.

    ``starting`` applies only to the first run: ``latest`` skips the backlog and ``earliest``
    ingests it. Restarts always resume from the checkpoint. Parsers are stateless, so the parser
    may change between restarts, but ``by_day`` must not.
    """
    if starting not in STARTING_OFFSETS:
        raise ValueError(
            f"Cannot start at {starting!r}; choose from {list(STARTING_OFFSETS)}"
        )
    source_names = validate_sources(sources)
    messages = topics.stream(spark, source_names)
    fs = FileSystem(spark, checkpoint)
    marker_path = f"{checkpoint}/first_start"
    if not fs.exists(marker_path):
        if starting == "latest":
            write_occurrences(
                parser(topics.skip_backlog(spark, source_names)),
                table,
                checkpoint,
                by_day,
            )
        fs.write_text(marker_path, starting)
    return write_occurrences(parser(messages), table, checkpoint, by_day, trigger)


def ingest_with_quarantine(
    messages: DataFrame,
    table: str,
    quarantine: str,
    checkpoint: str,
    trigger: str | None = None,
) -> StreamingQuery:
    """Ingest messages the tolerant parser accepts and quarantine the rest with a rejection reason.

    Each message is parsed once and written to exactly one of the two tables.
    """
    is_rejected = F.col("reason").isNotNull()
    classified_messages = with_rejection_reason(messages).select(
        "message_id",
        "partition_id",
        "source",
        "timestamp",
        "kingdom",
        "scientific_name",
        "reason",
        payload_size_bytes().alias("payload_bytes"),
        F.when(is_rejected, F.col("value")).alias("value"),
    )
    occurrence_table = PartFolder(messages.sparkSession, table).create()
    quarantine_table = PartFolder(messages.sparkSession, quarantine).create()

    def route_batch(batch_df: DataFrame, batch_id: int) -> None:
        part = f"batch={batch_id}"
        batch_df.persist()
        try:
            occurrence_table.add(
                project_occurrences(batch_df.filter(~is_rejected)), part
            )
            quarantine_table.add(
                batch_df.filter(is_rejected).drop("kingdom", "scientific_name"), part
            )
        finally:
            batch_df.unpersist()

    return for_each_batch(classified_messages, route_batch, checkpoint, trigger)
