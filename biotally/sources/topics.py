"""Message transports: Kafka, and a Parquet-backed log that needs no broker.

Both return the ``schemas.MESSAGES`` columns plus a ``headers`` map. Both publish rows with
``topic``, ``timestamp``, ``value`` and optional ``headers`` columns, without a message key.
"""

import time
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from biotally import schemas
from biotally.sources.parquet import BATCH_BYTES, stream_table
from biotally.storage import FileSystem, PartFolder

_SCHEMA = f"{schemas.MESSAGES}, headers map<string,string>"

TopicNames = Sequence[str] | None


class Topics(Protocol):
    """Message log interface. Topic ``names`` are case-sensitive; ``None`` selects all topics."""

    def read(self, spark: SparkSession, names: TopicNames = None) -> DataFrame:
        """Read all messages currently in the log."""

    def stream(self, spark: SparkSession, names: TopicNames = None) -> DataFrame:
        """Stream from the start of the log, or resume from the query's checkpoint."""

    def skip_backlog(self, spark: SparkSession, names: TopicNames = None) -> DataFrame:
        """Return a stream that advances a new checkpoint to the end of the log.

        Run it once in place of ``stream``.
        """

    def publish(self, df: DataFrame, delivery_id: str | None = None) -> None:
        """Append messages, deduplicating by ``delivery_id`` if the transport supports it."""


def _get_headers_column(df: DataFrame) -> Column:
    headers = F.col("headers") if "headers" in df.columns else F.lit(None)
    return headers.cast("map<string,string>")


@dataclass(frozen=True)
class FileTopics:
    """A Parquet-backed message log. Each delivery is committed atomically and exactly once."""

    path: str
    batch_bytes: int | None = BATCH_BYTES

    def create(self, spark: SparkSession) -> "FileTopics":
        """Create the log folder if it does not exist, so that an empty log can be read."""
        FileSystem(spark, self.path).make_folder(self.path)
        return self

    def delivery(self, delivery_id: str) -> "FileTopics":
        """Return a view of the log containing only the given delivery."""
        return FileTopics(f"{self.path}/delivery-{delivery_id}", self.batch_bytes)

    def read(self, spark: SparkSession, names: TopicNames = None) -> DataFrame:
        reader = spark.read.schema(_SCHEMA).option("recursiveFileLookup", True)
        return self._subscribe(reader.parquet(self.path), names)

    def stream(self, spark: SparkSession, names: TopicNames = None) -> DataFrame:
        return self._subscribe(
            stream_table(spark, self.path, _SCHEMA, self.batch_bytes), names
        )

    def skip_backlog(self, spark: SparkSession, names: TopicNames = None) -> DataFrame:
        # Spark marks every file as processed, but the metadata filter avoids opening any of them.
        backlog_df = stream_table(spark, self.path, _SCHEMA, batch_bytes=None)
        return backlog_df.filter(F.col("_metadata.file_size") < 0)

    def publish(self, df: DataFrame, delivery_id: str | None = None) -> None:
        # Each delivery gets its own log partition, with monotonically increasing message IDs.
        messages_df = df.select(
            F.monotonically_increasing_id().alias("message_id"),
            "topic",
            F.lit(time.time_ns()).alias("partition_id"),
            "timestamp",
            "value",
            _get_headers_column(df).alias("headers"),
        )
        log_folder = PartFolder(df.sparkSession, self.path)
        log_folder.add(messages_df, f"delivery-{delivery_id or uuid.uuid4().hex}")

    def _subscribe(self, df: DataFrame, names: TopicNames) -> DataFrame:
        return df if names is None else df.filter(F.col("topic").isin(list(names)))


def from_kafka(df: DataFrame) -> DataFrame:
    """Convert Kafka source rows to the message schema, using the offset as ``message_id``."""
    headers = F.col("headers")
    keys = F.array_distinct(headers["key"])
    last_values = F.transform(
        keys,
        lambda key: F.element_at(
            F.filter(headers, lambda entry: entry["key"] == key), -1
        )["value"],
    )
    return df.select(
        F.col("offset").alias("message_id"),
        "topic",
        F.col("partition").cast("long").alias("partition_id"),
        "timestamp",
        "value",
        F.map_from_arrays(keys, last_values.cast("array<string>")).alias("headers"),
    )


def to_kafka(df: DataFrame) -> DataFrame:
    """Convert messages to the schema expected by Spark's Kafka sink."""
    headers = F.map_entries(_get_headers_column(df).cast("map<string,binary>"))
    return df.select("topic", "value", headers.alias("headers"))


@dataclass(frozen=True)
class KafkaTopics:
    """Kafka transport. Requires the ``spark-sql-kafka-0-10`` connector, which receives ``options``.

    Kafka timestamps each message at send time. Repeated deliveries are not deduplicated.
    """

    bootstrap_servers: str
    options: dict[str, str] = field(default_factory=dict)

    def source_options(
        self, names: TopicNames, starting_offsets: str
    ) -> dict[str, str]:
        """Return the connector options for reading the topics from ``earliest`` or ``latest``."""
        topics = (
            {"subscribePattern": ".*"}
            if names is None
            else {"subscribe": ",".join(names)}
        )
        return {
            **self.sink_options(),
            **topics,
            "startingOffsets": starting_offsets,
            "includeHeaders": "true",
        }

    def sink_options(self) -> dict[str, str]:
        """Return the connector options for publishing."""
        return {"kafka.bootstrap.servers": self.bootstrap_servers, **self.options}

    def read(self, spark: SparkSession, names: TopicNames = None) -> DataFrame:
        return from_kafka(
            spark.read.load(format="kafka", **self.source_options(names, "earliest"))
        )

    def stream(self, spark: SparkSession, names: TopicNames = None) -> DataFrame:
        options = self.source_options(names, "earliest")
        return from_kafka(spark.readStream.load(format="kafka", **options))

    def skip_backlog(self, spark: SparkSession, names: TopicNames = None) -> DataFrame:
        options = self.source_options(names, "latest")
        return from_kafka(spark.readStream.load(format="kafka", **options))

    def publish(self, df: DataFrame, delivery_id: str | None = None) -> None:
        to_kafka(df).write.save(format="kafka", mode="append", **self.sink_options())
