"""Helpers for starting streaming queries that write to the library's sinks."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from biotally.session import PARQUET_SETTINGS, with_defaults
from biotally.sinks.keyed_table import KeyedTable

# Per-species and per-record state outgrows the heap, so use RocksDB to keep it on executor disks.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def _get_query_defaults(spark: SparkSession) -> dict[str, str]:
    defaults = PARQUET_SETTINGS | STATE_SETTINGS
    if spark.sparkContext.master.startswith("local"):
        # Each shuffle partition opens a state store; the default of 200 is excessive in local mode.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return defaults


def _start_query(
    spark: SparkSession, writer: DataStreamWriter, checkpoint: str, trigger: str | None
) -> StreamingQuery:
    trigger_options = {"processingTime": trigger} if trigger else {"availableNow": True}
    # The query copies the session config at startup, so it retains these defaults after the block.
    with with_defaults(spark, _get_query_defaults(spark)):
        query = (
            writer.option("checkpointLocation", checkpoint)
            .trigger(**trigger_options)
            .start()
        )
    if not trigger:
        query.awaitTermination()
    return query


def append_to_parquet(
    df: DataFrame,
    path: str,
    checkpoint: str,
    trigger: str | None = None,
    partition_by: Sequence[str] = (),
) -> StreamingQuery:
    """Append a stream to a Parquet table with exactly-once semantics."""
    writer = (
        df.writeStream.format("parquet").option("path", path).partitionBy(*partition_by)
    )
    return _start_query(df.sparkSession, writer, checkpoint, trigger)


def for_each_batch(
    df: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    trigger: str | None = None,
) -> StreamingQuery:
    """Call ``handler`` with each batch's new or updated rows. The last batch may be replayed."""
    writer = df.writeStream.outputMode("update").foreachBatch(handler)
    return _start_query(df.sparkSession, writer, checkpoint, trigger)


def upsert_aggregate_stream(
    agg_df: DataFrame, keys: list[str], output_dir: str, trigger: str | None = None
) -> KeyedTable:
    """Upsert the changed rows of a streaming aggregate into a table in ``output_dir``."""
    table = KeyedTable(agg_df.sparkSession, f"{output_dir}/table", agg_df.schema, keys)
    for_each_batch(agg_df, table.upsert, f"{output_dir}/checkpoint", trigger)
    return table
