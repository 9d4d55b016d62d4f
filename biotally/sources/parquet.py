"""Batch and streaming readers for Parquet tables with explicit schemas."""

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from biotally import schemas
from biotally.storage import FileSystem

# Micro-batch size limit, which bounds how much of a backlog is reprocessed after a failure.
BATCH_BYTES = 256 * 2**30


def read_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the ``schema`` columns from a Parquet file or folder. Raise if the path is missing."""
    parsed_schema = StructType.fromDDL(schema)
    return spark.read.schema(parsed_schema).parquet(path).select(*parsed_schema.names)


def stream_table(
    spark: SparkSession, path: str, schema: str, batch_bytes: int | None = BATCH_BYTES
) -> DataFrame:
    """Stream a single Parquet file, or a folder's files as they arrive, oldest first."""
    # With the default maxFileAge, Spark would skip files that are over a week old when moved in.
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxFileAge="36500d"
    )
    if batch_bytes:
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    if FileSystem(spark, path).is_file(path):
        # The streaming file source requires a folder or glob, so use a glob for just this file.
        folder, file_name = posixpath.split(path)
        path = posixpath.join(folder, f"{{{file_name}}}")
    return reader.parquet(path)


def read_occurrences(spark: SparkSession, path: str) -> DataFrame:
    """Read the occurrences table. If a stream writes it, only committed batches are visible."""
    return read_table(spark, path, schemas.OCCURRENCES)
