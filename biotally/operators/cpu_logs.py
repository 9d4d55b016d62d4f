"""Parse host CPU logs into a time series and compute fleet load statistics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biotally.functions.measures import top_value_by_score, sum_columns
from biotally.functions.text import chunk_by_lines, full_match, split_lines
from biotally.functions.times import (
    HOUR_SECONDS,
    WINDOW_SECONDS,
    floor_time,
    parse_datetime,
    seconds_between,
)
from biotally.operators.selection import with_tumbling_window
from biotally.operators.sequences import ChunkedOrder
from biotally.operators.shaping import with_columns_no_pushdown, join_skewed_lookup

LOG_SUFFIX = "_cpu.csv"

_SAMPLE_LINE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d,-?\d+(?:\.\d+)?"

# Differences between means below this tolerance are floating-point rounding error.
_PERCENT_TOLERANCE = 1e-9


def filter_log_files(files: DataFrame) -> DataFrame:
    """Keep the rows whose ``file_name`` matches ``<host>_cpu.csv`` (case-sensitive)."""
    return files.filter(F.col("file_name").endswith(LOG_SUFFIX))


def parse_samples(lines: DataFrame) -> DataFrame:
    """Parse ``file_name`` and ``line`` into ``host``, ``timestamp`` and ``cpu_percent``.

    Headers, malformed lines and invalid dates are dropped. Duplicates and out-of-range values are
    kept.
    """
    line = F.col("line")
    file_name = F.col("file_name")
    fields = {
        "timestamp": parse_datetime(F.substring_index(line, ",", 1)),
        "cpu_percent": F.substring_index(line, ",", -1).cast("double"),
    }
    host = F.left(file_name, F.length(file_name) - len(LOG_SUFFIX)).alias("host")
    return (
        with_columns_no_pushdown(
            lines.filter(full_match(line, _SAMPLE_LINE_PATTERN)), fields
        )
        .filter(F.col("timestamp").isNotNull())
        .select(host, *fields)
    )


def parse_log_files(files: DataFrame, chunk_size: int = 2**18) -> DataFrame:
    """Parse samples from all logs in a DataFrame of ``file_name`` and ``content``.

    Each log is one row regardless of size, so logs are chunked and repartitioned before parsing.
    """
    chunk = F.posexplode(chunk_by_lines(F.col("content"), chunk_size)).alias(
        "number", "piece"
    )
    chunks = (
        filter_log_files(files)
        .select("file_name", chunk)
        .repartition("file_name", "number")
    )
    line = F.explode(split_lines(F.col("piece"))).alias("line")
    return parse_samples(chunks.select("file_name", line))


def downsample_for_chart(
    samples: DataFrame, window_duration: str = "1 minute"
) -> DataFrame:
    """Downsample each host's series for plotting, preserving each window's minimum and maximum."""
    return (
        with_tumbling_window(samples, window_duration)
        .groupBy("host", "window_start")
        .agg(
            F.count("*").alias("sample_count"),
            F.min("cpu_percent").alias("min_percent"),
            F.avg("cpu_percent").alias("mean_percent"),
            F.max("cpu_percent").alias("max_percent"),
        )
    )


def _filter_valid_percentages(samples: DataFrame) -> DataFrame:
    return samples.filter(F.col("cpu_percent").between(0, 100))


def _aggregate_host_windows(samples: DataFrame) -> DataFrame:
    return (
        with_tumbling_window(_filter_valid_percentages(samples))
        .groupBy("window_start", "host")
        .agg(
            F.count("*").alias("sample_count"),
            F.avg("cpu_percent").alias("mean"),
            F.max("cpu_percent").alias("peak"),
        )
    )


def _with_record_count(windows: DataFrame, occurrences: DataFrame) -> DataFrame:
    record_counts = (
        with_tumbling_window(occurrences)
        .groupBy("window_start")
        .agg(F.count("*").alias("record_count"))
    )
    return join_skewed_lookup(windows, record_counts, "window_start").fillna(
        0, ["record_count"]
    )


def window_stats(samples: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Compute the fleet's mean and peak load and the ingested record count per window.

    Hosts are weighted equally in the mean.
    """
    fleet_stats = (
        _aggregate_host_windows(samples)
        .groupBy("window_start")
        .agg(
            F.count("*").alias("host_count"),
            *sum_columns("sample_count"),
            F.avg("mean").alias("mean_percent"),
            F.max("peak").alias("max_percent"),
            top_value_by_score("host", "peak").alias("peak_host"),
        )
    )
    return _with_record_count(fleet_stats, occurrences)


def fit_load_model(
    samples: DataFrame, occurrences: DataFrame, min_points: int = 3
) -> DataFrame:
    """Fit a per-host least-squares regression of mean window load on records per second."""
    x = F.col("record_count") / WINDOW_SECONDS
    y = F.col("mean")
    return (
        _with_record_count(_aggregate_host_windows(samples), occurrences)
        .groupBy("host")
        .agg(
            F.count("*").alias("window_count"),
            F.regr_intercept(y, x).alias("intercept"),
            F.regr_slope(y, x).alias("slope"),
            F.when(F.max(y) - F.min(y) > _PERCENT_TOLERANCE, F.regr_r2(y, x)).alias(
                "r_squared"
            ),
            (F.max(x) > F.min(x)).alias("rate_varies"),
        )
        .filter((F.col("window_count") >= min_points) & F.col("rate_varies"))
        .drop("rate_varies")
    )


def hourly_percentiles(samples: DataFrame, accuracy: int = 5_000) -> DataFrame:
    """Compute hourly p50, p95 and p99 fleet load, with a rank error of at most ``1 / accuracy``."""
    probabilities = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
    quantiles = F.percentile_approx(
        "cpu_percent", list(probabilities.values()), accuracy
    )
    return (
        _filter_valid_percentages(samples)
        .groupBy(floor_time(F.col("timestamp"), HOUR_SECONDS).alias("hour_start"))
        .agg(
            F.count("*").alias("sample_count"),
            *(quantiles[index].alias(name) for index, name in enumerate(probabilities)),
        )
    )


def find_busy_episodes(
    samples: DataFrame,
    threshold: float = 90,
    gap_seconds: int = 10,
    min_samples: int = 3,
) -> DataFrame:
    """Find runs of consecutive samples at or above ``threshold`` for each host.

    Samples with the same timestamp are deduplicated to the highest value. A run ends at a sample
    below ``threshold`` or a gap longer than ``gap_seconds``.
    """
    by_host = ChunkedOrder.by_time(["host"], "timestamp", HOUR_SECONDS)
    ts = F.col("timestamp")
    previous = F.col("before")
    is_busy = F.col("cpu_percent") >= threshold
    deduplicated = samples.groupBy("host", ts).agg(
        F.max("cpu_percent").alias("cpu_percent")
    )
    busy_samples = by_host.previous(
        deduplicated, before=F.struct(ts, is_busy.alias("busy"))
    ).filter(is_busy)
    continues_run = previous["busy"] & (
        seconds_between(previous["timestamp"], ts) <= gap_seconds
    )
    return (
        by_host.running_max(
            busy_samples, started_at=F.when(continues_run, None).otherwise(ts)
        )
        .groupBy("host", "started_at")
        .agg(
            F.max(ts).alias("ended_at"),
            F.count("*").alias("sample_count"),
            F.max("cpu_percent").alias("peak_percent"),
        )
        .filter(F.col("sample_count") >= min_samples)
    )
