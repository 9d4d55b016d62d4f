"""Count queries and data quality checks over the CSV reports saved by each site.

The input has one row per file: ``site``, ``folder``, ``file_name``, ``modified_at`` and
``content``. Column positions are resolved from each file's header.
"""

from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from biotally.feeds import SOURCES
from biotally.functions.measures import REPORTED_KINGDOMS, sum_columns
from biotally.functions.text import full_match, split_lines
from biotally.operators.shaping import with_columns_no_pushdown
from biotally.operators.window_reports import (
    WINDOW_BOUND_COLUMNS,
    KINGDOM_COUNT_COLUMNS,
)
from biotally.schemas import WIDE_COUNT_COLUMNS

# Maps each supported count type to its report folder.
COUNT_REPORT_FOLDERS = {
    "source": "source_counts",
    "kingdom": "kingdom_counts",
    "totalSpecies": "species_counts",
}

WIDE_FOLDER = "final"
WIDE_FILE = "per_source_window_counts.csv"
SOURCE_FILE_SUFFIX = "_table.csv"
WIDE_COLUMNS = [*WINDOW_BOUND_COLUMNS, "source", *WIDE_COUNT_COLUMNS]

_COUNT_COLUMNS = {
    "source": ["source", "record_count"],
    "kingdom": [f"{kingdom}_count" for kingdom in REPORTED_KINGDOMS],
    "totalSpecies": ["species"],
}


def get_report_folder(count_type: str) -> str:
    """Return the report folder for a count type, raising ``ValueError`` if it is unsupported."""
    if count_type not in COUNT_REPORT_FOLDERS:
        raise ValueError(
            f"Cannot count by {count_type!r}; choose from {list(COUNT_REPORT_FOLDERS)}"
        )
    return COUNT_REPORT_FOLDERS[count_type]


def get_latest_reports(files_df: DataFrame, folder: str, keep: int = 1) -> DataFrame:
    """Return the latest ``keep`` CSV files in ``folder`` for each site.

    ``age`` is the recency rank, with 1 for the latest. Ties are broken by descending file name.
    """
    recency_window = Window.partitionBy("site").orderBy(
        F.desc("modified_at"), F.desc("file_name")
    )
    return (
        files_df.filter(
            (F.col("folder") == folder) & F.col("file_name").endswith(".csv")
        )
        .withColumn("age", F.row_number().over(recency_window))
        .filter(F.col("age") <= keep)
    )


def parse_csv_rows(files_df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Parse unquoted CSV ``content`` into one row per data ``line``, with ``columns`` as strings.

    A column missing from the header or the line is null. ``complete`` is true when the line has as
    many fields as the header.
    """
    lines = F.col("lines")
    header = F.col("header")
    fields = F.col("fields")
    lines_df = (
        files_df.withColumn("lines", split_lines(F.col("content")))
        .withColumn("header", F.split(F.get(lines, 0), ","))
        .withColumn("line", F.explode(F.slice(lines, 2, F.size(lines))))
        .withColumn("fields", F.split("line", ","))
    )
    field_exprs = {
        name: F.get(fields, (F.array_position(header, name) - 1).cast("int"))
        for name in columns
    }
    parsed_df = with_columns_no_pushdown(
        lines_df, {**field_exprs, "complete": F.size(fields) == F.size(header)}
    )
    return parsed_df.drop("content", "lines", "header", "fields")


def _all_columns_match(columns: Iterable[str], pattern: str) -> Column:
    return reduce(and_, (full_match(F.col(name), pattern) for name in columns))


def explode_count_items(report_df: DataFrame, count_type: str) -> DataFrame:
    """Unpivot a narrow report into rows of ``ordinal``, ``label`` and ``amount``.

    A kingdom row yields three rows; other types yield one. Counts are not summed across windows.
    """
    get_report_folder(count_type)
    items = {
        "source": [(F.col("source"), "record_count")],
        "kingdom": [
            (F.lit(name), f"{kingdom}_count")
            for kingdom, name in REPORTED_KINGDOMS.items()
        ],
        "totalSpecies": [(F.lit("species"), "species")],
    }[count_type]
    item_structs = (
        F.struct(
            F.lit(ordinal).alias("ordinal"),
            label.alias("label"),
            F.col(count_col).alias("amount"),
        )
        for ordinal, (label, count_col) in enumerate(items, start=1)
    )
    return report_df.select("*", F.inline(F.array(*item_structs))).drop(
        *_COUNT_COLUMNS[count_type]
    )


def format_count_lines(report_df: DataFrame, count_type: str) -> DataFrame:
    """Format each count as a ``line`` containing its label and amount, separated by a space."""
    label, amount = (
        F.coalesce(F.col(name).cast("string"), F.lit(""))
        for name in ("label", "amount")
    )
    items_df = explode_count_items(report_df, count_type)
    return items_df.withColumn("line", F.concat_ws(" ", label, amount)).drop(
        "label", "amount"
    )


def get_latest_report_counts(files_df: DataFrame, count_type: str) -> DataFrame:
    """Return formatted counts from each site's latest report, without validating the values."""
    latest_df = get_latest_reports(files_df, get_report_folder(count_type)).select(
        "site", "content"
    )
    parsed_df = parse_csv_rows(
        latest_df, [*WINDOW_BOUND_COLUMNS, *_COUNT_COLUMNS[count_type]]
    ).fillna("", WINDOW_BOUND_COLUMNS)
    return format_count_lines(parsed_df, count_type).select(
        "site", *WINDOW_BOUND_COLUMNS, "ordinal", "line"
    )


def validate_wide_reports(files_df: DataFrame) -> DataFrame:
    """Validate each combined report line, setting ``fault`` to its first error or null if valid."""
    combined_df = files_df.filter(
        (F.col("folder") == WIDE_FOLDER) & (F.col("file_name") == WIDE_FILE)
    )
    validation_error = (
        F.when(~F.col("complete"), "field_count")
        .when(F.concat(*WIDE_COLUMNS).isNull(), "missing_column")
        .when(
            ~_all_columns_match(WINDOW_BOUND_COLUMNS, r"(?:[01]\d|2[0-3]):[0-5]\d"),
            "bad_time",
        )
        .when(F.col("source") == "", "empty_source")
        .when(~_all_columns_match(WIDE_COUNT_COLUMNS, r"\d{1,18}"), "bad_count")
    )
    return parse_csv_rows(
        combined_df.select("site", "content"), WIDE_COLUMNS
    ).withColumn("fault", validation_error)


def parse_valid_wide_rows(validated_df: DataFrame) -> DataFrame:
    """Return the valid rows from ``validate_wide_reports`` with counts cast to long."""
    count_cols = (F.col(name).cast("long").alias(name) for name in WIDE_COUNT_COLUMNS)
    return validated_df.filter(F.col("fault").isNull()).select(
        "site", *WINDOW_BOUND_COLUMNS, "source", *count_cols
    )


def report_revisions(files_df: DataFrame) -> DataFrame:
    """Return counts added, removed or revised between each site's two latest source reports."""
    key_cols = ["site", "window_start", "source"]
    report_pairs_df = (
        get_latest_reports(files_df, COUNT_REPORT_FOLDERS["source"], keep=2)
        .withColumn("kept", F.count("*").over(Window.partitionBy("site")))
        .filter(F.col("kept") == 2)
        .select("site", "age", "content")
    )
    count = F.col("record_count").cast("long")
    old_count = F.col("old_count")
    new_count = F.col("new_count")
    change_type = (
        F.when(old_count.isNull(), "added")
        .when(new_count.isNull(), "removed")
        .otherwise("revised")
    )
    return (
        parse_csv_rows(report_pairs_df, ["window_start", "source", "record_count"])
        .filter(F.col("complete") & _all_columns_match(["record_count"], r"\d{1,15}"))
        .dropna(subset=key_cols)
        .groupBy(*key_cols)
        .agg(
            F.max(F.when(F.col("age") == 2, count)).alias("old_count"),
            F.max(F.when(F.col("age") == 1, count)).alias("new_count"),
        )
        .filter(~old_count.eqNullSafe(new_count))
        .withColumn("change", change_type)
    )


def audit_report_consistency(files_df: DataFrame) -> DataFrame:
    """Reconcile each site's per-source exports with its combined report and count impossible rows.

    Identical rows are counted on both sides and the counts compared, so duplicates match one to
    one without a join. A row is impossible if its summed kingdom counts or its distinct species
    count exceeds its record count.
    """
    file_name = F.col("file_name")
    is_combined = F.col("file_name") == WIDE_FILE
    export_files = [source + SOURCE_FILE_SUFFIX for source in SOURCES]
    export_source = F.map_from_arrays(F.lit(export_files), F.lit(list(SOURCES)))[
        file_name
    ]
    reports_df = files_df.filter(
        (F.col("folder") == WIDE_FOLDER) & file_name.isin(WIDE_FILE, *export_files)
    )

    total = F.col("total_records").cast("long")
    exceeds_total = (
        sum(F.col(name).cast("long") for name in KINGDOM_COUNT_COLUMNS) > total
    ) | (F.col("unique_species").cast("long") > total)
    expected_count = F.count_if(is_combined)
    actual_count = F.count_if(~is_combined)
    metrics = {
        "combined_rows": expected_count,
        "missing_rows": F.greatest(expected_count - actual_count, F.lit(0)),
        "extra_rows": F.greatest(actual_count - expected_count, F.lit(0)),
        "impossible_rows": F.when(exceeds_total, expected_count).otherwise(0),
    }
    metrics_df = (
        parse_csv_rows(reports_df.select("site", "file_name", "content"), WIDE_COLUMNS)
        .filter(_all_columns_match(WIDE_COUNT_COLUMNS, r"\d{1,15}"))
        .dropna(subset=WIDE_COLUMNS)
        .withColumn("feed", F.coalesce(export_source, "source"))
        .groupBy("site", "feed", *WIDE_COLUMNS)
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .groupBy("site", F.col("feed").alias("source"))
        .agg(*sum_columns(*metrics))
    )
    return (
        reports_df.select(
            "site", "file_name", F.explode(F.lit(list(SOURCES))).alias("source")
        )
        .groupBy("site", "source")
        .agg(
            F.bool_or(is_combined).alias("audited"),
            F.bool_or(export_source.eqNullSafe(F.col("source"))).alias("file_present"),
        )
        .filter("audited")
        .drop("audited")
        .join(metrics_df, ["site", "source"], "left")
        .fillna(0, list(metrics))
    )
