"""Jobs that analyse CPU utilisation across the cluster's hosts."""

from pyspark.sql import DataFrame, SparkSession

from biotally.operators import cpu_counters, cpu_logs
from biotally.plans.stages import save_cpu_series
from biotally.sources.tables import Tables
from biotally.storage import resolve_output_folder


def _read_cpu_samples(tables: Tables) -> DataFrame:
    return cpu_logs.parse_log_files(tables.read("cpu_log_files"))


def cpu_utilisation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert raw counters to a utilisation time series, saved as a table and per-host CSV logs."""
    counters = Tables(spark, data_dir).read("cpu_counters")
    return save_cpu_series(counters, resolve_output_folder(spark, output_dir))


def cpu_counter_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data quality issues in each host's raw CPU counters."""
    return cpu_counters.counter_faults(Tables(spark, data_dir).read("cpu_counters"))


def cpu_log_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all hosts' CPU logs as a single time series.

    Raises ``FileNotFoundError`` if there are no log files.
    """
    files = Tables(spark, data_dir).read("cpu_log_files")
    if cpu_logs.filter_log_files(files).isEmpty():
        raise FileNotFoundError(
            f"No file in {data_dir} is named <host>{cpu_logs.LOG_SUFFIX}"
        )
    return cpu_logs.parse_log_files(files)


def cpu_window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare cluster CPU utilisation with the number of records ingested in each window."""
    tables = Tables(spark, data_dir)
    return cpu_logs.window_stats(_read_cpu_samples(tables), tables.read("occurrences"))


def cpu_busy_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of three or more consecutive samples with a host at 90% CPU or above."""
    return cpu_logs.find_busy_episodes(_read_cpu_samples(Tables(spark, data_dir)))


def cpu_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the hourly p50, p95 and p99 of cluster CPU utilisation."""
    return cpu_logs.hourly_percentiles(_read_cpu_samples(Tables(spark, data_dir)))


def cpu_load_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress each host's CPU utilisation on the arrival rate to estimate its spare capacity."""
    tables = Tables(spark, data_dir)
    return cpu_logs.fit_load_model(
        _read_cpu_samples(tables), tables.read("occurrences")
    )
