"""File readers for CSV reports, CSV exports and CPU logs."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from biotally.operators.cpu_logs import LOG_SUFFIX, parse_samples
from biotally.storage import FileSystem, create_empty_df


def _file_path() -> Column:
    """Return each row's source file path, decoded from Spark's URI-encoded form."""
    return F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))


def read_report(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a CSV file or folder with a header, exactly as written by ``sinks.csv_files``.

    The read fails if the header does not match the schema or a value has the wrong type.
    """
    parsed_schema = StructType.fromDDL(schema)
    df = spark.read.csv(
        path,
        parsed_schema,
        header=True,
        enforceSchema=False,
        mode="FAILFAST",
        multiLine=True,
        lineSep="\n",
        escape='"',
        charToEscapeQuoteEscaping='"',
        # Read only unquoted empty fields as null; by default, quoted empty strings become null too.
        nullValue=uuid.uuid4().hex,
    )
    return df.select(*parsed_schema.names)


def read_latest_report(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read the latest ``.csv`` file in a folder. Return an empty DataFrame if either is missing."""
    latest_file = FileSystem(spark, folder).newest_file(folder, ".csv")
    if latest_file is None:
        return create_empty_df(spark, schema)
    return read_report(spark, f"{folder}/{latest_file}", schema)


def read_report_files(spark: SparkSession, root: str) -> DataFrame:
    """Read each CSV file under ``root/<site>/<folder>/`` as a ``schemas.REPORT_FILES`` row."""
    path_parts = F.split(_file_path(), "/")
    return spark.read.load(f"{root}/*/*", "binaryFile", pathGlobFilter="*.csv").select(
        F.element_at(path_parts, -3).alias("site"),
        F.element_at(path_parts, -2).alias("folder"),
        F.element_at(path_parts, -1).alias("file_name"),
        F.col("modificationTime").alias("modified_at"),
        F.col("content").cast("string"),
    )


def read_metric_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Read CPU samples from ``write_cpu_logs`` output or a flat folder of ``<host>_cpu.csv`` files.

    Logs are never silently skipped. The read fails if there are no logs, if the two layouts are
    mixed, or if a file name starts with ``_`` or ``.``, which Spark treats as hidden.
    """
    fs = FileSystem(spark, folder)
    log_count, partition_count, hidden_count = (
        fs.count_matches(f"{folder}/{pattern}")
        for pattern in (
            f"*{LOG_SUFFIX}",
            f"file_name=*{LOG_SUFFIX}",
            f"{{,_*,.*}}{LOG_SUFFIX}",
        )
    )
    if hidden_count or 0 < partition_count < log_count:
        raise ValueError(
            f"Move each log file in {folder} to file_name=<host>{LOG_SUFFIX}/log.csv"
        )
    if partition_count:
        lines_df = spark.read.text(folder)
    else:
        file_name = F.substring_index(_file_path(), "/", -1)
        lines_df = spark.read.text(f"{folder}/*{LOG_SUFFIX}").withColumn(
            "file_name", file_name
        )
    return parse_samples(lines_df.select("file_name", F.col("value").alias("line")))
