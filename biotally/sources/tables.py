"""Input tables for the jobs, each a ``<name>.parquet`` file or folder in the data folder."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from biotally import schemas
from biotally.feeds import SOURCES
from biotally.sources.parquet import read_table, stream_table
from biotally.sources.topics import FileTopics

TABLE_SCHEMAS = {
    "occurrences": schemas.OCCURRENCES,
    "feed_messages": schemas.MESSAGES,
    "feed_pages": schemas.PAGES,
    "cpu_counters": schemas.CPU_COUNTERS,
    "cpu_log_files": schemas.CPU_LOG_FILES,
    "report_files": schemas.REPORT_FILES,
}


@dataclass(frozen=True)
class Tables:
    """Reader for the tables in ``folder``. Only the tables that a job reads need to exist."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.path(name), TABLE_SCHEMAS[name])

    def stream(self, name: str) -> DataFrame:
        return stream_table(self.spark, self.path(name), TABLE_SCHEMAS[name])

    def message_log(self) -> FileTopics:
        """Return the ``feed_messages`` table as a message transport."""
        return FileTopics(self.path("feed_messages"))

    def subscribed_messages(self) -> DataFrame:
        """Read messages from the feed topics, excluding unknown topics."""
        return self.message_log().read(self.spark, SOURCES)

    def subscribed_stream(self) -> DataFrame:
        """Return the streaming equivalent of ``subscribed_messages``."""
        return self.message_log().stream(self.spark, SOURCES)
