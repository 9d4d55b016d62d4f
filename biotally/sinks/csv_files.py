"""CSV writers. Executors write all rows, and the driver only renames the resulting files.

Nulls are written as empty fields and empty strings as ``""``. Quotes are escaped by doubling and
whitespace is preserved, so data round-trips exactly through ``sources.text_files.read_report``.
"""

import posixpath
import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from biotally.feeds import SOURCES, validate_sources
from biotally.functions.times import label_datetime
from biotally.operators.cpu_logs import LOG_SUFFIX
from biotally.operators.saved_reports import SOURCE_FILE_SUFFIX
from biotally.operators.selection import filter_sources
from biotally.storage import FileSystem

# Maximum number of rows per part file in an export.
ROWS_PER_FILE = 2_000_000


def _build_csv_writer(df: DataFrame, header: bool) -> DataFrameWriter:
    return df.write.mode("overwrite").options(
        header=header,
        escape='"',
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        timeZone="UTC",
        timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        partitionOverwriteMode="static",
    )


def _format_header(columns: Iterable[str]) -> str:
    return ",".join(columns) + "\n"


def write_csv_folder(df: DataFrame, folder: str, header: bool = True) -> None:
    """Overwrite ``folder`` with CSV part files written in parallel, preserving any sort order."""
    _build_csv_writer(df, header).csv(folder)


def write_report(report_df: DataFrame, folder: str, header: bool = True) -> None:
    """Overwrite ``folder`` with a single-file CSV report. Aggregation still runs in parallel."""
    write_csv_folder(report_df.repartition(1), folder, header)


def export_csv(report_df: DataFrame, output_path: str, header: bool = True) -> None:
    """Write an aggregated report to the file ``output_path``, sorted by its ``order`` column."""
    fs = FileSystem(report_df.sparkSession, output_path)
    staging_dir = posixpath.join(
        posixpath.dirname(output_path), f"_staging-{uuid.uuid4().hex}"
    )
    sorted_df = report_df.repartition(1).sortWithinPartitions("order").drop("order")
    writer = _build_csv_writer(sorted_df, header)
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False).csv(
        staging_dir
    )
    (part_file,) = fs.children(staging_dir)
    fs.overwrite(f"{staging_dir}/{part_file}", output_path)
    fs.remove_empty_folder(staging_dir)


def _write_named_files(df: DataFrame, folder: str, header: bool) -> None:
    """Overwrite ``folder`` with one CSV per ``file_name=<name>`` partition, sorted by ``order``."""
    sorted_df = (
        df.repartition("file_name")
        .sortWithinPartitions("file_name", "order")
        .drop("order")
    )
    _build_csv_writer(sorted_df, header).option("maxRecordsPerFile", 0).partitionBy(
        "file_name"
    ).csv(folder)


def export_by_source(
    report_df: DataFrame,
    folder: str,
    sources: Iterable[str] = SOURCES,
    header: bool = True,
) -> None:
    """Overwrite ``folder`` with one ``<source>_table.csv`` per source of an aggregated report.

    Rows are sorted by ``order``. A source with no rows gets a header-only file.
    """
    selected_sources = validate_sources(sources)
    export_df = filter_sources(report_df, selected_sources).withColumn(
        "file_name", F.concat("source", F.lit(SOURCE_FILE_SUFFIX))
    )
    _write_named_files(export_df, folder, header)
    fs = FileSystem(report_df.sparkSession, folder)
    for file_name in (source + SOURCE_FILE_SUFFIX for source in selected_sources):
        partition_dir = f"{folder}/file_name={file_name}"
        output_path = f"{folder}/{file_name}"
        if fs.exists(partition_dir):
            (part_file,) = fs.children(partition_dir)
            fs.move(f"{partition_dir}/{part_file}", output_path)
            fs.remove_empty_folder(partition_dir)
        else:
            fs.write_text(
                output_path,
                _format_header(report_df.drop("order").columns) if header else "",
            )


def export_records(df: DataFrame, folder: str, sources: Iterable[str]) -> None:
    """Overwrite ``folder`` with a ``feed=<source>`` partition per given source, without a shuffle.

    A partition may contain multiple part files, each with a header. A source with no rows gets a
    header-only file.
    """
    selected_sources = validate_sources(sources)
    export_df = filter_sources(df, selected_sources).withColumn("feed", F.col("source"))
    _build_csv_writer(export_df, True).option(
        "maxRecordsPerFile", ROWS_PER_FILE
    ).partitionBy("feed").csv(folder)
    fs = FileSystem(df.sparkSession, folder)
    for source in selected_sources:
        if not fs.exists(f"{folder}/feed={source}"):
            fs.write_text(
                f"{folder}/feed={source}/part-00000.csv", _format_header(df.columns)
            )


def _format_plain_decimal(percent: Column) -> Column:
    """Format a percentage without scientific notation, which the log loader rejects."""
    has_no_exponent = (percent == 0) | F.abs(percent).between(0.001, 1e6)
    fixed_point = percent.cast("decimal(38,2)").cast("string")
    return F.when(has_no_exponent, percent.cast("string")).otherwise(fixed_point)


def write_cpu_logs(samples_df: DataFrame, folder: str) -> None:
    """Overwrite ``folder`` with one CSV log per host, sorted by time and with UTC timestamps.

    Each log is a single file in the partition ``file_name=<host>_cpu.csv``, regardless of size.
    Spark escapes special characters in partition paths, so any host name round-trips unchanged.
    """
    logs_df = samples_df.select(
        F.concat("host", F.lit(LOG_SUFFIX)).alias("file_name"),
        F.col("timestamp").alias("order"),
        label_datetime(F.col("timestamp")).alias("timestamp"),
        _format_plain_decimal(F.col("cpu_percent")).alias("cpu_percent"),
    )
    _write_named_files(logs_df, folder, header=True)
