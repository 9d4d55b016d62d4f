"""Tests for writing job output files and reading them back. The malformed files are synthetic."""

import itertools
import os
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from biotally import schemas
from biotally.operators.cpu_logs import parse_log_files
from biotally.operators.saved_reports import get_latest_report_counts
from biotally.plans.catalog import JOBS
from biotally.sinks import csv_files, daily_table
from biotally.sources import text_files
from tests.helpers import append_rows, at, make_df, sort_rows, collect_sorted_rows

WIDE_HEADER = (
    "window_start,window_end,source,"
    "plant_records,animal_records,fungi_records,unique_species,total_records"
)
OCCURRENCE_ROWS = [
    ("idigbio", at(130), "fungi", "b"),
    ("gbif", at(125), None, "a"),
    ("gbif", at(0), "plantae", "a"),
    ("stray", at(1), None, None),
]
SPECIES_COUNTS_SCHEMA = schemas.NARROW_REPORTS["species_counts"]


def list_visible_entries(folder):
    return sorted(
        path.name for path in Path(folder).iterdir() if path.name[0] not in "._"
    )


def read_lines(path):
    return Path(path).read_text().splitlines()


@pytest.fixture
def run(spark, tmp_path):
    """Return a job runner that reads from ``tmp_path`` and writes to ``tmp_path / "out"``."""
    return lambda job, **kwargs: JOBS[job](
        spark, str(tmp_path), f"{tmp_path}/out", **kwargs
    )


def test_wide_report_overwrites_entire_output_folder(spark, tmp_path, run):
    append_rows(spark, tmp_path, "occurrences", OCCURRENCE_ROWS)
    folder = tmp_path / "out/final"
    run("per_source_window_counts")
    (folder / "stale.csv").write_text("old")
    run("per_source_window_counts")

    expected = [
        "12:00,12:02,gbif,1,0,0,1,1",
        "12:00,12:02,stray,0,0,0,0,1",
        "12:02,12:04,gbif,0,0,0,1,1",
        "12:02,12:04,idigbio,0,0,1,1,1",
    ]
    assert len(list_visible_entries(folder)) == 5
    assert read_lines(folder / "per_source_window_counts.csv") == [
        WIDE_HEADER,
        *expected,
    ]
    assert read_lines(folder / "gbif_table.csv") == [
        WIDE_HEADER,
        expected[0],
        expected[2],
    ]
    assert read_lines(folder / "idigbio_table.csv") == [WIDE_HEADER, expected[3]]
    assert read_lines(folder / "obis_table.csv") == [WIDE_HEADER]
    part_files = sorted((folder / "per_source_window_counts").glob("*.csv"))
    assert {read_lines(part_file)[0] for part_file in part_files} == {WIDE_HEADER}
    assert [
        line for part_file in part_files for line in read_lines(part_file)[1:]
    ] == expected


@pytest.mark.parametrize("job", ["per_source_window_counts", "narrow_window_reports"])
def test_missing_table_fails_before_writing_output(tmp_path, run, job):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        run(job)
    assert not (tmp_path / "out").exists()


def test_dated_report_writes_per_source_files_without_headers(spark, tmp_path, run):
    append_rows(spark, tmp_path, "occurrences", OCCURRENCE_ROWS[:1])
    run("per_source_counts")
    run("per_source_counts")
    line = "2024-01-01 12:02:00,2024-01-01 12:04:00,idigbio,0,0,1,1"
    header = "window_start,window_end,source,plant_count,animal_count,fungi_count,species_count"
    folder = tmp_path / "out/dated"
    assert {
        name: read_lines(folder / name) for name in list_visible_entries(folder)
    } == {
        "per_source_counts.csv": [header, line],
        "idigbio_table.csv": [line],
        "gbif_table.csv": [],
        "obis_table.csv": [],
    }


def test_each_narrow_report_is_single_file_with_expected_columns(spark, tmp_path, run):
    append_rows(spark, tmp_path, "occurrences", OCCURRENCE_ROWS)
    run("narrow_window_reports")
    run("narrow_window_reports")
    for name, columns in {
        "source_counts": "source,record_count",
        "kingdom_counts": "plant_count,animal_count,fungi_count",
        "species_counts": "species",
    }.items():
        (file_name,) = list_visible_entries(tmp_path / "out" / name)
        assert (
            read_lines(tmp_path / "out" / name / file_name)[0]
            == f"window_start,window_end,{columns}"
        )


def test_export_csv_overwrites_only_target_file(spark, tmp_path):
    (tmp_path / "other.csv").write_text("kept")
    for rows in ([(1, "old")], [(2, "b"), (1, "a")]):
        csv_files.export_csv(
            make_df(spark, rows, "order int, name string"), f"{tmp_path}/names.csv"
        )
    assert list_visible_entries(tmp_path) == ["names.csv", "other.csv"]
    assert read_lines(tmp_path / "names.csv") == ["name", "a", "b"]
    assert (
        text_files.read_report(spark, f"{tmp_path}/names.csv", "name string").count()
        == 2
    )


def test_exported_records_round_trip_losslessly(spark, tmp_path, run):
    tokens = ["", " ", '"', ",", "\\", "\n", "\r", "\t", "#", "\x00"]
    tokens += ["\ufeff", "\u2028", "\xe9", "null"]
    texts = [
        None,
        "x" * 100_000,
        *set(map("".join, itertools.product(tokens, repeat=3))),
    ]
    timestamps = itertools.cycle([None, at(0), at(0.000001), at(-2e9 + 0.5)])
    rows = [("gbif", next(timestamps), text, text) for text in texts]
    rows.append(("gbif", None, "kingdom", "scientific_name"))
    append_rows(
        spark, tmp_path, "occurrences", [*rows, ("GBIF", None, "a", "b"), (None,) * 4]
    )

    run("export_chosen_sources")
    assert collect_sorted_rows(run("export_chosen_sources")) == sort_rows(rows)
    (empty_export,) = (tmp_path / "out/exports/feed=obis").glob("*.csv")
    assert read_lines(empty_export) == ["source,timestamp,kingdom,scientific_name"]


def test_export_rejects_unknown_source_before_writing(spark, tmp_path, run):
    append_rows(spark, tmp_path, "occurrences", OCCURRENCE_ROWS)
    with pytest.raises(ValueError, match="stray"):
        run("export_chosen_sources", sources=["gbif", "stray"])
    assert not (tmp_path / "out").exists()


@pytest.fixture
def report_folder(tmp_path):
    folder = tmp_path / "site a+b%20" / "species_counts"
    folder.mkdir(parents=True)
    for name, mtime in {
        "z.csv": 1,
        "a.csv": 2,
        "b.csv": 2,
        "c.CSV": 3,
        "d.csv.tmp": 3,
    }.items():
        (folder / name).write_text(f"window_start,window_end,species\n{name},end,7\n")
        os.utime(folder / name, (mtime, mtime))
    return folder


def test_reads_latest_csv_file(spark, report_folder):
    latest_df = text_files.read_latest_report(
        spark, str(report_folder), SPECIES_COUNTS_SCHEMA
    )
    assert collect_sorted_rows(latest_df) == [("b.csv", "end", 7)]


def test_missing_or_empty_report_folder_returns_no_rows(spark, tmp_path):
    for folder in (tmp_path, tmp_path / "missing"):
        report_df = text_files.read_latest_report(
            spark, str(folder), SPECIES_COUNTS_SCHEMA
        )
        assert (report_df.columns, collect_sorted_rows(report_df)) == (
            ["window_start", "window_end", "species"],
            [],
        )


def test_reads_latest_counts_from_site_folders(spark, tmp_path, report_folder):
    files_df = text_files.read_report_files(spark, str(tmp_path))
    assert collect_sorted_rows(get_latest_report_counts(files_df, "totalSpecies")) == [
        ("site a+b%20", "b.csv", "end", 1, "species 7")
    ]
    assert collect_sorted_rows(get_latest_report_counts(files_df, "kingdom")) == []
    with pytest.raises(ValueError, match="totalspecies"):
        get_latest_report_counts(files_df, "totalspecies")


def test_malformed_report_lines_are_quarantined_with_reason(spark, tmp_path, run):
    reasons_by_line = {
        "12:00,12:02,gbif,1,2,3,4": "field_count",
        "24:00,12:02,gbif,1,2,3,4,5": "bad_time",
        "12:00,12:02,,1,2,3,4,5": "empty_source",
        "12:00,12:02,gbif,1,2,n/a,4,5": "bad_count",
    }
    content = "\r\n".join(
        [WIDE_HEADER, "12:00,12:02,gbif,1,2,3,4,05", "", *reasons_by_line]
    )
    file_row = ("here", "final", "per_source_window_counts.csv", at(0), content)
    append_rows(spark, tmp_path, "report_files", [file_row])
    assert collect_sorted_rows(run("read_saved_reports")) == [
        ("here", "12:00", "12:02", "gbif", 1, 2, 3, 4, 5)
    ]
    quarantined_df = spark.read.parquet(f"{tmp_path}/out/bad_report_lines")
    assert collect_sorted_rows(quarantined_df) == sort_rows(
        ("here", *entry) for entry in reasons_by_line.items()
    )


CPU_SERIES_SCHEMA = "host string, timestamp timestamp, cpu_percent double"


def test_writes_one_log_per_host_sorted_by_timestamp(spark, tmp_path):
    csv_files.write_cpu_logs(
        make_df(spark, [("gone", at(0), 1.0)], CPU_SERIES_SCHEMA), str(tmp_path)
    )
    series = [
        ("a", at(4), 33.33),
        ("a", at(2), 25.0),
        ("A_cpu b", at(0), -3e7),
        ("", at(0), 0.0),
    ]
    csv_files.write_cpu_logs(make_df(spark, series, CPU_SERIES_SCHEMA), str(tmp_path))

    assert sorted(path.parent.name for path in tmp_path.glob("*/*.csv")) == [
        "file_name=A_cpu b_cpu.csv",
        "file_name=_cpu.csv",
        "file_name=a_cpu.csv",
    ]
    assert read_lines(*tmp_path.glob("file_name=a_cpu.csv/*.csv")) == [
        "timestamp,cpu_percent",
        "2024-01-01 12:00:02,25.0",
        "2024-01-01 12:00:04,33.33",
    ]
    assert collect_sorted_rows(
        text_files.read_metric_logs(spark, str(tmp_path))
    ) == sort_rows(series)


def test_cpu_chart_pipeline_preserves_host_names(spark, tmp_path, run):
    hosts = [
        "_edge",
        ".dot",
        "10.0.0.1:9100",
        "rack/1",
        "a%b",
        "a%3Ab",
        "x=[1]*",
        "7",
        "",
    ]
    counters = [
        (host, at(n), f"cpu {n} 0 0 {3 * n} 0") for host in hosts for n in (1, 2)
    ]
    append_rows(spark, tmp_path, "cpu_counters", counters)
    assert collect_sorted_rows(run("counters_to_cpu_chart")) == [
        (host, at(0), 1, 25.0, 25.0, 25.0) for host in sorted(hosts)
    ]


def test_writes_one_sorted_log_per_host_with_skewed_data(spark, tmp_path, settings):
    settings(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.files.maxRecordsPerFile": "100",
        }
    )
    row_counts = {"hot": 3_000, "cool": 50}
    series = [
        (host, at(-second), 1.5)
        for host, count in row_counts.items()
        for second in range(count)
    ]
    csv_files.write_cpu_logs(make_df(spark, series, CPU_SERIES_SCHEMA), str(tmp_path))

    for host, count in row_counts.items():
        (log_path,) = tmp_path.glob(f"file_name={host}_cpu.csv/*.csv")
        _, *samples = read_lines(log_path)
        assert len(samples) == count and samples == sorted(samples)
    assert collect_sorted_rows(
        text_files.read_metric_logs(spark, str(tmp_path))
    ) == sort_rows(series)


@pytest.mark.parametrize("other", ["_edge", ".dot", "", "file_name=b"])
def test_unpartitioned_log_folder_is_fully_read_or_rejected(spark, tmp_path, other):
    for name in ("a%b c_cpu.csv", "a_cpu.csv.bak"):
        (tmp_path / name).write_text("timestamp,cpu_percent\n2024-01-01 12:00:00,1.5\n")
    assert collect_sorted_rows(text_files.read_metric_logs(spark, str(tmp_path))) == [
        ("a%b c", at(0), 1.5)
    ]
    (tmp_path / f"{other}_cpu.csv").touch()
    with pytest.raises(ValueError, match="Move each log file"):
        text_files.read_metric_logs(spark, str(tmp_path))


@pytest.mark.parametrize("piece_size", [1, 21, 22, 23, 100, 10_000])
def test_log_parsing_is_independent_of_chunk_size(spark, piece_size):
    samples = [("a", at(second), float(second)) for second in range(60)]
    text = "".join(
        f"{timestamp:%Y-%m-%d %H:%M:%S},{value:.0f}\r\n"
        for _, timestamp, value in samples
    )
    files = [("a_cpu.csv", text + "2024-01-01 13:00:00,1\r"), ("b_cpu.csv", None)]
    assert (
        collect_sorted_rows(
            parse_log_files(make_df(spark, files, schemas.CPU_LOG_FILES), piece_size)
        )
        == samples
    )


def test_raises_when_no_cpu_logs_are_found(spark, tmp_path):
    append_rows(
        spark, tmp_path, "cpu_log_files", [("a_CPU.CSV", "2024-01-01 12:00:00,1")]
    )
    with pytest.raises(FileNotFoundError):
        JOBS["cpu_log_load"](spark, str(tmp_path))
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        text_files.read_metric_logs(spark, str(tmp_path))


def test_compaction_overwrites_only_selected_date_partition(spark, tmp_path, run):
    def list_parquet_files():
        return set((tmp_path / "out/compacted").glob("*/*.parquet"))

    null_row = (None, None, None, None)
    next_day_row = ("gbif", at(86_400), "", "a")
    append_rows(
        spark,
        tmp_path,
        "occurrences",
        [*OCCURRENCE_ROWS, null_row, null_row, next_day_row],
    )
    first_result = collect_sorted_rows(run("compact_occurrences"))
    assert collect_sorted_rows(run("compact_occurrences")) == first_result
    files_before = list_parquet_files()
    assert len(files_before) == 3

    append_rows(spark, tmp_path, "occurrences", [next_day_row, OCCURRENCE_ROWS[0]])
    run("compact_occurrences", days=[date(2024, 1, 2)])
    assert {path.parent.name for path in files_before ^ list_parquet_files()} == {
        "arrival_date=2024-01-02"
    }
    compacted_df = daily_table.read_daily_table(
        spark, f"{tmp_path}/out/compacted"
    ).drop("arrival_date")
    assert collect_sorted_rows(compacted_df) == sort_rows(
        [*OCCURRENCE_ROWS, null_row, null_row, next_day_row, next_day_row]
    )


@pytest.mark.parametrize(
    "stored",
    [
        [],
        [("a", None)],
        [("a", None)] * 3,
        [("a", None), ("b", None)],
        [("a", None), (None, "a")],
    ],
)
def test_verify_compaction_detects_missing_extra_and_changed_rows(spark, stored):
    def make_daily_df(pairs):
        rows = [(date(2024, 1, 1), *pair) for pair in pairs]
        return make_df(
            spark, rows, "arrival_date date, kingdom string, scientific_name string"
        )

    with pytest.raises(daily_table.CompactionError):
        daily_table.verify_compaction(
            make_daily_df([("a", None)] * 2), make_daily_df(stored)
        )
