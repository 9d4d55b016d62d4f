"""Tests for window reports, covering window boundaries, midnight, duplicates and nulls."""

import pytest

from biotally import schemas
from biotally.operators import selection, window_reports
from tests.helpers import make_df, collect_sorted_rows, collect_rows, parse_utc

BEFORE_MIDNIGHT_WINDOW = ("2024-01-01 23:58:00", "2024-01-02 00:00:00")
MIDNIGHT_WINDOW = ("2024-01-02 00:00:00", "2024-01-02 00:02:00")
AFTER_GAP_WINDOW = ("2024-01-02 00:04:00", "2024-01-02 00:06:00")


@pytest.fixture(scope="module")
def occurrences(spark):
    rows = [
        ("gbif", parse_utc("2024-01-01 23:58:00"), "plantae", "a"),
        ("gbif", parse_utc("2024-01-01 23:58:30"), "plantae", "a"),
        ("gbif", parse_utc("2024-01-01 23:59:59.999999"), "animalia", "b"),
        ("obis", parse_utc("2024-01-01 23:59:00"), "chromista", None),
        (None, parse_utc("2024-01-01 23:59:10"), "fungi", "c"),
        ("gbif", parse_utc("2024-01-02 00:00:00"), None, "a"),
        ("idigbio", parse_utc("2024-01-02 00:04:00"), "fungi", None),
        ("gbif", None, "plantae", "z"),
        ("GBIF", None, "plantae", "z"),
    ]
    return make_df(spark, rows, schemas.OCCURRENCES)


def test_source_counts_include_null_source(occurrences):
    assert collect_sorted_rows(window_reports.source_counts(occurrences)) == [
        (*BEFORE_MIDNIGHT_WINDOW, None, 1),
        (*BEFORE_MIDNIGHT_WINDOW, "gbif", 3),
        (*BEFORE_MIDNIGHT_WINDOW, "obis", 1),
        (*MIDNIGHT_WINDOW, "gbif", 1),
        (*AFTER_GAP_WINDOW, "idigbio", 1),
    ]


def test_kingdom_counts_are_zero_rather_than_null(occurrences):
    assert collect_sorted_rows(window_reports.kingdom_counts(occurrences)) == [
        (*BEFORE_MIDNIGHT_WINDOW, 2, 1, 1),
        (*MIDNIGHT_WINDOW, 0, 0, 0),
        (*AFTER_GAP_WINDOW, 0, 0, 1),
    ]


def test_species_counts_omit_windows_with_only_null_names(occurrences):
    assert collect_sorted_rows(window_reports.species_counts(occurrences)) == [
        (*BEFORE_MIDNIGHT_WINDOW, 3),
        (*MIDNIGHT_WINDOW, 1),
    ]


def test_per_source_window_counts_are_sorted_by_time_of_day(occurrences):
    assert collect_rows(window_reports.per_source_window_counts(occurrences)) == [
        ("00:00", "00:02", "gbif", 0, 0, 0, 1, 1),
        ("00:04", "00:06", "idigbio", 0, 0, 1, 0, 1),
        ("23:58", "00:00", "gbif", 2, 1, 0, 2, 3),
        ("23:58", "00:00", "obis", 0, 0, 0, 0, 1),
    ]


def test_windows_with_same_time_of_day_stay_separate_and_sort_by_date(spark):
    days = ["03", "01", "01", "01", "02", "02"]
    rows = [("gbif", parse_utc(f"2024-01-{day} 10:01:00"), None, None) for day in days]
    report_df = window_reports.per_source_window_counts(
        make_df(spark, rows, schemas.OCCURRENCES)
    )
    assert [row[-1] for row in collect_rows(report_df)] == [3, 2, 1]


@pytest.mark.parametrize("approx", [False, True])
def test_window_duration_is_configurable(occurrences, approx):
    jan_1, jan_2, jan_3 = (f"2024-01-0{day} 00:00:00" for day in (1, 2, 3))
    assert collect_rows(
        window_reports.per_source_counts(occurrences, "1 day", approx)
    ) == [
        (jan_1, jan_2, "gbif", 2, 1, 0, 2),
        (jan_1, jan_2, "obis", 0, 0, 0, 0),
        (jan_2, jan_3, "gbif", 0, 0, 0, 1),
        (jan_2, jan_3, "idigbio", 0, 0, 1, 0),
    ]


def test_source_with_only_null_timestamps_is_listed_last(occurrences):
    actual = collect_sorted_rows(
        window_reports.list_sources(occurrences).select("position", "source")
    )
    assert actual == [(1, "gbif"), (2, "obis"), (3, "idigbio"), (4, "GBIF")]


def test_filter_sources_is_case_sensitive(occurrences):
    assert selection.filter_sources(occurrences, ["gbif"]).count() == 5
    with pytest.raises(ValueError, match="GBIF"):
        selection.filter_sources(occurrences, ["GBIF"])


def test_union_sources_adds_source_column_and_preserves_duplicates(spark):
    feed_df = make_df(spark, [("a",), ("a",)], "name string")
    union_df = selection.union_sources({"gbif": feed_df, "obis": feed_df})
    assert collect_sorted_rows(union_df) == [("gbif", "a")] * 2 + [("obis", "a")] * 2
