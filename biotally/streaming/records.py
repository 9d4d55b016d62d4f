"""Deduplicate provider records in the message stream, or upsert their latest versions."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from biotally.operators.deliveries import (
    RECORD_KEY,
    RECORD_STATE_SCHEMA,
    fold_record_states,
    record_versions,
)
from biotally.operators.ingest import decode_messages, with_record_id
from biotally.sinks.keyed_table import KeyedTable
from biotally.sources.parquet import read_table
from biotally.storage import Scratch
from biotally.streaming.runner import append_to_parquet, for_each_batch

KEPT, WITHOUT_ID = "kept", "without_id"

# Load IDs are derived from this value, so it must not change for an existing table.
_LOADS_PER_BATCH = 2

_DEDUPLICATED_SCHEMA = (
    "source string, record_id string, partition_id bigint, message_id bigint, "
    "timestamp timestamp, value binary, output string"
)


def _deduplicate_arrow_batches(df: DataFrame, keys: list[str]) -> DataFrame:
    """Keep the first row per key within each Arrow batch.

    Streaming deduplication shuffles every row, so without this step a frequently redelivered
    record would cause skew by sending all its duplicates to one task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(batch.select(keys)).append_column(
                "row", [np.arange(len(batch))]
            )
            first_indices = indexed.group_by(keys, use_threads=False).aggregate(
                [("row", "min")]
            )
            yield batch.take(first_indices["row_min"].combine_chunks())

    return df.mapInArrow(deduplicate_batches, df.schema)


def deduplicate_records(
    messages: DataFrame, path: str, checkpoint: str, trigger: str | None = None
) -> StreamingQuery:
    """Append each record's first delivery to ``output=kept``, dropping duplicates however late.

    Messages without an ID are written to ``output=without_id`` in the same commit. They bypass
    deduplication, so the state store holds one entry per distinct ID.
    """
    records = with_record_id(decode_messages(messages)).select(
        *RECORD_KEY, "partition_id", "message_id", "timestamp", "value"
    )
    is_missing_id = F.col("record_id").isNull()
    deduplicated = _deduplicate_arrow_batches(
        records.filter(~is_missing_id), RECORD_KEY
    ).dropDuplicates(RECORD_KEY)
    routed = deduplicated.unionByName(records.filter(is_missing_id)).withColumn(
        "output", F.when(is_missing_id, WITHOUT_ID).otherwise(KEPT)
    )
    return append_to_parquet(routed, path, checkpoint, trigger, partition_by=["output"])


def read_deduplicated(spark: SparkSession, path: str, output: str = KEPT) -> DataFrame:
    """Read one of the two output partitions written by ``deduplicate_records``."""
    df = read_table(spark, path, _DEDUPLICATED_SCHEMA)
    return df.filter(F.col("output") == output).drop("output")


def stream_latest_records(
    messages: DataFrame, output_dir: str, trigger: str | None = None
) -> KeyedTable:
    """Maintain a table in ``output_dir`` with the latest version of each provider record.

    The table itself is the only state. Each batch is read once, reduced to one row per record and
    upserted in several loads, so a restart repeats only the interrupted load.
    """
    spark = messages.sparkSession
    path = f"{output_dir}/table"
    table = KeyedTable(spark, path, RECORD_STATE_SCHEMA, RECORD_KEY, fold_record_states)
    record_bucket = F.pmod(F.xxhash64(*RECORD_KEY), F.lit(_LOADS_PER_BATCH))

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        with Scratch(batch_df.sparkSession) as scratch:
            states = scratch.store(fold_record_states(record_versions(batch_df)))
            for bucket in range(_LOADS_PER_BATCH):
                load_id = batch_id * _LOADS_PER_BATCH + bucket
                if not table.has_load(load_id):
                    table.upsert(states.filter(record_bucket == bucket), load_id)

    for_each_batch(messages, upsert_batch, f"{output_dir}/checkpoint", trigger)
    return table
