"""Jobs that profile the message log's payloads, parsing results and deliveries."""

from pyspark.sql import DataFrame, SparkSession

from biotally.feeds import DETAIL_ALIASES, WRAPPER_KEY
from biotally.operators import deliveries, observations, payload_profiles
from biotally.operators.ingest import Aliases, decode_messages, extract_fields
from biotally.sources.tables import Tables


def extract_record_details(
    spark: SparkSession,
    data_dir: str,
    aliases: Aliases = DETAIL_ALIASES,
    nested: str = WRAPPER_KEY,
) -> DataFrame:
    """Extract additional message fields: by default ID, event date, country and basis of record."""
    decoded = decode_messages(Tables(spark, data_dir).subscribed_messages())
    return extract_fields(decoded, aliases, nested).select(
        "message_id", "source", *aliases
    )


def observation_year_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the wide report by observation year instead of arrival time."""
    return observations.year_counts(Tables(spark, data_dir).subscribed_messages())


def grid_cell_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the wide report by ten-degree grid cell to show each feed's spatial coverage."""
    return observations.grid_cell_counts(Tables(spark, data_dir).subscribed_messages())


def duplicate_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate observations that the reports double-count because their IDs differ."""
    return observations.duplicate_observations(
        Tables(spark, data_dir).subscribed_messages()
    )


def identification_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List when and how the feeds revised a record's kingdom or name."""
    return deliveries.identification_changes(
        Tables(spark, data_dir).subscribed_messages()
    )


def parser_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare strict and tolerant parser output for each feed."""
    return payload_profiles.compare_parsers(
        Tables(spark, data_dir).subscribed_messages()
    )


def alias_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each feed's usage of the tolerant parser's aliases."""
    return payload_profiles.alias_usage(Tables(spark, data_dir).subscribed_messages())


def alias_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payload keys whose values match ingested names to detect missing parser aliases."""
    tables = Tables(spark, data_dir)
    messages = tables.read("feed_messages")
    occurrences = tables.read("occurrences")
    return payload_profiles.alias_discovery(messages, occurrences)


def payload_key_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the payload keys on every topic to detect schema drift."""
    return payload_profiles.profile_payload_keys(
        Tables(spark, data_dir).read("feed_messages")
    )


def repeated_record_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new records, duplicates and messages without an ID in each window."""
    return deliveries.repeated_record_counts(
        Tables(spark, data_dir).subscribed_messages()
    )


def late_message_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the lateness of out-of-order messages per partition to help choose a watermark."""
    messages = Tables(spark, data_dir).read("feed_messages")
    return deliveries.late_message_profile(messages)
