"""Tests that approximate aggregations and ML jobs stay within their stated error bounds."""

import bisect
import hashlib
import json
from collections import Counter, defaultdict

import pytest

from biotally.feeds import SOURCES
from biotally.plans.catalog import JOBS
from biotally.plans.sql import load_job_sql
from biotally.sources.tables import Tables
from tests.helpers import append_rows, at, collect_sorted_rows, query_sorted_rows


@pytest.fixture(scope="module")
def occurrences(spark, data_dir):
    return collect_sorted_rows(Tables(spark, data_dir).read("occurrences"))


def count_names_per_window(occurrence_rows):
    names_by_window = defaultdict(set)
    for _, timestamp, _, name in occurrence_rows:
        if timestamp is not None and name is not None:
            names_by_window[
                f"{timestamp:%Y-%m-%d %H}:{timestamp.minute // 2 * 2:02}:00"
            ].add(name)
    return {window: len(names) for window, names in names_by_window.items()}


def assert_five_percent_error(estimates, exact_counts):
    assert estimates.keys() == exact_counts.keys()
    errors = [
        (abs(estimates[key] - exact), exact) for key, exact in exact_counts.items()
    ]
    assert all(error <= max(0.25 * exact, 3) for error, exact in errors)
    assert sum(error <= max(0.15 * exact, 2) for error, exact in errors) >= 0.95 * len(
        errors
    )


def test_species_counts_are_within_error_bounds(spark, data_dir, occurrences):
    estimates = {
        row[0]: row[2]
        for row in collect_sorted_rows(JOBS["species_counts"](spark, data_dir))
    }
    assert_five_percent_error(estimates, count_names_per_window(occurrences))


def test_saved_narrow_reports_match_standalone_jobs(spark, data_dir):
    combined_df = JOBS["narrow_window_reports"](spark, data_dir)
    for name in ("source_counts", "kingdom_counts", "species_counts"):
        expected_df = JOBS[name](spark, data_dir)
        assert collect_sorted_rows(
            combined_df.filter(combined_df.report == name).select(expected_df.columns)
        ) == collect_sorted_rows(expected_df)


def test_counts_from_messages_match_reference(spark, data_dir):
    ingested_rows = query_sorted_rows(data_dir, load_job_sql("ingest_strict_stream"))
    exact_counts = Counter()
    for source, timestamp, kingdom, _ in ingested_rows:
        (window,) = count_names_per_window([(source, timestamp, kingdom, "")])
        exact_counts["source", window, source] += 1
        for reported_kingdom in ("plantae", "animalia", "fungi"):
            exact_counts["kingdom", window, reported_kingdom] += (
                kingdom == reported_kingdom
            )

    actual = collect_sorted_rows(JOBS["messages_to_count_answers"](spark, data_dir))
    assert {row[:3]: row[3] for row in actual if row[4] is None} == dict(exact_counts)
    estimates = {
        row[1]: row[4] for row in actual if row[0] == "totalSpecies" and row[3] is None
    }
    assert_five_percent_error(estimates, count_names_per_window(ingested_rows))


def test_daily_counts_are_within_error_bounds(spark, data_dir, occurrences):
    daily_groups = defaultdict(list)
    for source, timestamp, kingdom, name in occurrences:
        if source is not None and timestamp is not None:
            daily_groups[f"{timestamp:%Y-%m-%d} 00:00:00", source].append(
                (kingdom, name)
            )
    actual = {
        (row[0], row[2]): row[3:]
        for row in collect_sorted_rows(
            JOBS["per_source_counts_approx"](spark, data_dir)
        )
    }
    for key, group in daily_groups.items():
        kingdoms = Counter(kingdom for kingdom, _ in group)
        assert actual[key][:3] == (
            kingdoms["plantae"],
            kingdoms["animalia"],
            kingdoms["fungi"],
        )
    exact_counts = {
        key: len({name for _, name in group} - {None})
        for key, group in daily_groups.items()
    }
    assert_five_percent_error(
        {key: counts[3] for key, counts in actual.items()}, exact_counts
    )


def test_sketch_rollup_is_within_error_bounds(spark, data_dir):
    non_null_names_cte = (
        "WITH occurrences AS (FROM main.occurrences WHERE scientific_name IS NOT NULL)"
    )
    expected = query_sorted_rows(
        data_dir, f"{non_null_names_cte} {load_job_sql('window_rollup')}"
    )
    actual = collect_sorted_rows(JOBS["species_sketch_rollup"](spark, data_dir))
    assert [row[:4] for row in actual] == [(*row[:3], row[7]) for row in expected]
    for actual_row, expected_row in zip(actual, expected):
        assert abs(actual_row[4] - expected_row[6]) <= max(0.08 * expected_row[6], 2)


def test_sketch_rollup_counts_empty_string_name(spark, tmp_path):
    append_rows(spark, tmp_path, "occurrences", [("gbif", at(0), None, "")])
    actual = collect_sorted_rows(JOBS["species_sketch_rollup"](spark, str(tmp_path)))
    assert {row[3:] for row in actual} == {(1, 1)}


def assert_frequent_names(actual, occurrence_rows):
    counts = Counter(
        (row[0], row[3])
        for row in occurrence_rows
        if row[0] in SOURCES and row[3] is not None
    )
    totals = Counter(source for source, _ in counts.elements())
    required_keys = {
        key for key, count in counts.items() if count >= 0.002 * totals[key[0]]
    }
    assert required_keys <= {row[:2] for row in actual}
    for source, name, estimate, total in actual:
        assert total == totals[source]
        assert counts[source, name] >= 0.001 * total
        assert abs(estimate - counts[source, name]) <= 0.001 * total


def test_frequent_species_are_within_error_bounds(spark, data_dir, occurrences):
    assert_frequent_names(
        collect_sorted_rows(JOBS["frequent_species_approx"](spark, data_dir)),
        occurrences,
    )


def test_frequent_species_when_cardinality_exceeds_sketch_capacity(spark, tmp_path):
    names = [f"rare {index}" for index in range(50_000)]
    names += [f"near {count}" for count in range(40, 125, 3) for _ in range(count)]
    rows = [("obis", None, None, name) for name in names]
    for batch in (rows, rows[::-1], rows[1::2] + rows[::2]):
        append_rows(spark, tmp_path, "occurrences", batch)
    assert_frequent_names(
        collect_sorted_rows(JOBS["frequent_species_approx"](spark, str(tmp_path))),
        rows * 3,
    )


def test_cpu_percentiles_are_within_rank_error_bounds(spark, data_dir):
    samples_by_hour = defaultdict(list)
    for _, timestamp, percent in query_sorted_rows(
        data_dir, load_job_sql("cpu_log_load")
    ):
        if 0 <= percent <= 100:
            samples_by_hour[timestamp.replace(minute=0, second=0)].append(percent)
    actual = collect_sorted_rows(JOBS["cpu_percentiles_approx"](spark, data_dir))
    assert [row[:2] for row in actual] == sorted(
        (hour, len(values)) for hour, values in samples_by_hour.items()
    )
    for hour, count, *estimates in actual:
        samples = sorted(samples_by_hour[hour])
        rank_tolerance = 0.001 * count + 1
        assert estimates == sorted(estimates)
        for quantile, value in zip((0.5, 0.95, 0.99), estimates):
            min_rank = bisect.bisect_left(samples, value) + 1
            max_rank = bisect.bisect(samples, value)
            assert min_rank <= max_rank
            assert (
                min_rank - rank_tolerance
                <= quantile * count
                <= max_rank + rank_tolerance
            )


def test_classifier_beats_baseline_on_holdout_set(spark, data_dir, tmp_path):
    predictions = collect_sorted_rows(
        JOBS["kingdom_classifier"](spark, data_dir, str(tmp_path))
    )
    for name, _, is_holdout, predicted_label, confidence in predictions:
        assert is_holdout == (hashlib.md5(name.encode()).hexdigest()[0] in "012")
        assert predicted_label in ("animalia", "fungi", "plantae")
        assert 1 / 3 - 1e-9 <= confidence <= 1

    holdout_rows = [row for row in predictions if row[1] and row[2]]
    accuracy = sum(row[1] == row[3] for row in holdout_rows) / len(holdout_rows)
    metrics = json.loads((tmp_path / "kingdom_classifier/metrics.json").read_text())
    assert metrics["accuracy"] == pytest.approx(accuracy)
    assert accuracy >= metrics["baseline_accuracy"] + 0.1


def test_holdout_labels_do_not_leak_into_training(spark, tmp_path):
    names = [
        f"genus{index}{suffix}"
        for index in range(60)
        for suffix in ("myces", "phyllum")
    ]

    def train_and_predict(input_dir, holdout_label):
        def get_label(name):
            if hashlib.md5(name.encode()).hexdigest()[0] in "012":
                return holdout_label
            return "fungi" if name.endswith("myces") else "plantae"

        append_rows(
            spark,
            input_dir,
            "occurrences",
            [(None, None, get_label(name), name) for name in names],
        )
        return collect_sorted_rows(
            JOBS["kingdom_classifier"](spark, str(input_dir)).drop("label")
        )

    predictions = train_and_predict(tmp_path / "a", "animalia")
    assert predictions == train_and_predict(tmp_path / "b", None)
    assert all((row[2] == "fungi") == row[0].endswith("myces") for row in predictions)
