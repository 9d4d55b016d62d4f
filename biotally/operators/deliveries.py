"""Message delivery analysis: duplicates, record updates and late arrivals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biotally.functions.measures import sum_columns
from biotally.functions.times import WINDOW_SECONDS, floor_time, seconds_between
from biotally.operators.ingest import decode_messages, extract_fields, with_record_id
from biotally.operators.selection import drop_missing_taxonomy, with_tumbling_window
from biotally.operators.sequences import ChunkedOrder

RECORD_KEY = ["source", "record_id"]
RECORD_STATE_SCHEMA = (
    "source string, record_id string, message_id bigint, first_seen timestamp, "
    "last_seen timestamp, delivery_count bigint, kingdom string, scientific_name string"
)


def repeated_record_counts(messages: DataFrame) -> DataFrame:
    """Count first deliveries, duplicates and messages without a record id per window and source.

    Grouping sets aggregate by window and by record in a single pass. Each record then counts as
    one first delivery in its earliest window, which avoids ranking its duplicates.
    """
    windowed = with_tumbling_window(with_record_id(decode_messages(messages))).select(
        "source", "record_id", "window_start", F.col("window_start").alias("slot")
    )
    per_window = F.col("per_window")
    has_id = F.col("record_id").isNotNull()
    groups = windowed.groupingSets(
        [["source", "slot"], RECORD_KEY], "source", "slot", "record_id"
    ).agg(
        (F.grouping("record_id") == 1).alias("per_window"),
        F.min("window_start").alias("window_start"),
        F.count("*").alias("messages"),
        F.count_if(has_id).alias("with_id"),
    )
    total_count = F.sum(F.when(per_window, F.col("messages")))
    with_id_count = F.sum(F.when(per_window, F.col("with_id")))
    return groups.groupBy("window_start", "source").agg(
        total_count.alias("message_count"),
        F.count_if(has_id).alias("first_count"),
        (with_id_count - F.count_if(has_id)).alias("repeat_count"),
        (total_count - with_id_count).alias("no_id_count"),
    )


def late_message_profile(
    messages: DataFrame, very_late_seconds: int = 600
) -> DataFrame:
    """Summarize message lateness per topic and partition.

    Lateness is measured against the watermark, the maximum timestamp delivered before the message.
    A message has missed its window if the watermark is already in a later window.
    """
    partition_keys = ["topic", "partition_id"]
    sent_at = F.col("timestamp")
    watermark = F.col("mark")
    lateness = seconds_between(sent_at, watermark)
    return (
        ChunkedOrder.by_id(messages, partition_keys, "message_id")
        .running_max(
            messages.select(*partition_keys, "message_id", sent_at), mark=sent_at
        )
        .groupBy(*partition_keys)
        .agg(
            F.count("*").alias("message_count"),
            F.count_if(lateness > 0).alias("late_count"),
            F.count_if(lateness > very_late_seconds).alias("very_late_count"),
            F.count_if(floor_time(watermark, WINDOW_SECONDS) > sent_at).alias(
                "missed_window_count"
            ),
            F.max(lateness).alias("max_lateness_seconds"),
        )
    )


def record_versions(messages: DataFrame) -> DataFrame:
    """Convert each accepted message that has a record id to a single-delivery record state."""
    return (
        with_record_id(drop_missing_taxonomy(extract_fields(decode_messages(messages))))
        .filter(F.col("record_id").isNotNull())
        .select(
            *RECORD_KEY,
            "message_id",
            F.col("timestamp").alias("first_seen"),
            F.col("timestamp").alias("last_seen"),
            F.lit(1).cast("long").alias("delivery_count"),
            "kingdom",
            "scientific_name",
        )
    )


def fold_record_states(states: DataFrame) -> DataFrame:
    """Merge states into one per record, keeping the latest version by send time, not arrival time.

    The merge is associative and commutative, so it can be applied incrementally.
    """
    latest = F.max(F.struct("last_seen", "message_id", "kingdom", "scientific_name"))
    return states.groupBy(*RECORD_KEY).agg(
        latest["message_id"].alias("message_id"),
        F.min("first_seen").alias("first_seen"),
        latest["last_seen"].alias("last_seen"),
        *sum_columns("delivery_count"),
        latest["kingdom"].alias("kingdom"),
        latest["scientific_name"].alias("scientific_name"),
    )


def identification_changes(messages: DataFrame) -> DataFrame:
    """Return deliveries whose kingdom or name differs from the record's previously sent version.

    Deliveries with the same timestamp are deduplicated, keeping the highest ``message_id``.
    """
    current = F.col("version")
    previous = F.col("before")
    versions = (
        record_versions(messages)
        .groupBy(*RECORD_KEY, F.col("last_seen").alias("changed_at"))
        .agg(
            F.max(F.struct("message_id", "kingdom", "scientific_name")).alias("version")
        )
    )
    return (
        ChunkedOrder.by_time(RECORD_KEY, "changed_at", WINDOW_SECONDS)
        .previous(versions, before=current)
        .filter(previous.dropFields("message_id") != current.dropFields("message_id"))
        .select(
            *RECORD_KEY,
            "changed_at",
            "version.message_id",
            previous["kingdom"].alias("old_kingdom"),
            current["kingdom"].alias("new_kingdom"),
            previous["scientific_name"].alias("old_name"),
            current["scientific_name"].alias("new_name"),
        )
    )
