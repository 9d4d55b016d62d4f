"""Test jobs on small synthetic tables against hand-calculated expected results."""

from datetime import date

import pytest

from biotally.plans.catalog import JOBS
from tests.helpers import (
    append_rows,
    assert_same_rows,
    at,
    make_message,
    collect_sorted_rows,
)


@pytest.fixture
def expect(spark, tmp_path):
    """Return a helper that runs a job on the given tables and checks its sorted output rows."""

    def assert_job_output(job_name, expected, **tables):
        for table_name, rows in tables.items():
            append_rows(spark, tmp_path, table_name, rows)
        assert_same_rows(
            collect_sorted_rows(JOBS[job_name](spark, str(tmp_path))), expected
        )

    return assert_job_output


def log(host, *samples):
    lines = (
        f"{at(seconds):%Y-%m-%d %H:%M:%S},{cpu_percent}"
        for seconds, cpu_percent in samples
    )
    return f"{host}_cpu.csv", "\n".join(["timestamp,cpu_percent", *lines])


def make_windowed_occurrences(source, counts):
    """Build counts[i] occurrence rows for the i-th two-minute window, starting at noon."""
    return [
        (source, at(120 * i), None, None)
        for i, count in enumerate(counts)
        for _ in range(count)
    ]


def make_named_occurrences(source, seconds, species_names):
    return [(source, at(seconds), None, species) for species in species_names]


def test_grid_cell_counts(expect):
    coordinates = [(0, 0), (9.99, 9.99), (-0.5, -10), (90, 180), (91, 0), ("north", 0)]
    taxon = {"kingdom": "Fungi", "species": "a"}
    messages = [
        make_message(offset, {**taxon, "decimalLatitude": lat, "decimalLongitude": lon})
        for offset, (lat, lon) in enumerate(coordinates)
    ]
    no_taxon_message = make_message(9, {"decimalLatitude": 0, "decimalLongitude": 0})
    expected = [
        (None, None, "gbif", 0, 0, 2, 1, 2),
        (-10, -10, "gbif", 0, 0, 1, 1, 1),
        (0, 0, "gbif", 0, 0, 2, 1, 2),
        (80, 170, "gbif", 0, 0, 1, 1, 1),
    ]
    expect("grid_cell_counts", expected, feed_messages=[*messages, no_taxon_message])


def test_duplicate_observations(expect):
    observation = {
        "eventDate": "2020-05-01",
        "decimalLatitude": 1.5,
        "decimalLongitude": 2,
    }
    same_day_observation = {
        **observation,
        "eventDate": "2020-05-01T18:00",
        "decimalLatitude": "1.50",
    }
    messages = [
        make_message(1, {**observation, "species": "a", "key": 1}, seconds=5),
        make_message(
            2, {**same_day_observation, "species": "A", "id": "x"}, "obis", seconds=4
        ),
        make_message(3, {**observation, "species": "sent twice", "key": 2}),
        make_message(4, {**observation, "species": "sent twice", "key": 2}),
        make_message(5, {**observation, "species": "sent twice"}),
        make_message(6, {**observation, "species": "tie", "key": 9}),
        make_message(7, {**observation, "species": "tie", "key": 10}),
    ]
    expected = [
        ("a", "2020-05-01", 1.5, 2.0, 2, True, "obis", "x"),
        ("tie", "2020-05-01", 1.5, 2.0, 2, False, "gbif", "10"),
    ]
    expect("duplicate_observations", expected, feed_messages=messages)


def test_identification_changes(expect):
    versions = [(500, "c", "fungi"), (0, "a", None), (9, "A", None)]
    versions += [(300, "b", None), (300, "c", None)]
    messages = [
        make_message(
            offset, {"key": 1, "species": species, "kingdom": kingdom}, seconds=seconds
        )
        for offset, (seconds, species, kingdom) in enumerate(versions)
    ]
    expected = [
        ("gbif", "1", at(300), 4, None, None, "a", "c"),
        ("gbif", "1", at(500), 0, None, "fungi", "c", "c"),
    ]
    expect("identification_changes", expected, feed_messages=messages)


def test_cpu_counter_faults(expect):
    samples = [
        ("a", at(0), "cpu 10 0 0 90 0"),
        ("a", at(0), "cpu 10 0 0 90 0"),
        ("a", at(5), "cpu 10 0 0 90 0"),  # Stalled counters after exactly five seconds.
        ("a", at(7), "cpu 1 2"),
        (
            "a",
            at(10.5),
            "cpu 30 0 0 89 0",
        ),  # Idle counter decreases after a sampling gap.
        (
            "a",
            at(7_200),
            "cpu 1 0 0 1 0",
        ),  # Counter reset (reboot) after a sampling gap.
        ("b", at(0), None),
    ]
    expected = [("a", 1, 4, 1, 1, 1, 1, 2), ("b", 0, 0, 1, 0, 0, 0, 0)]
    expect("cpu_counter_faults", expected, cpu_counters=samples)


def test_cpu_utilisation_avoids_int64_overflow(expect):
    large_counters = f" {'9' * 15}" * 10_000
    samples = [
        ("a", at(0), "cpu 0 0 0 0 0" + large_counters),
        ("a", at(2), "cpu 1 0 0 2 0" + large_counters),
    ]
    expected = [("a", at(2), 33.33), ("a", at(4), 100.0)]
    expect(
        "cpu_utilisation",
        expected,
        cpu_counters=[*samples, ("a", at(4), "cpu 0 0 0 0 0")],
    )


def test_cpu_busy_episodes(expect):
    logs = [
        log(
            "ten_apart", (3_590, 90), (3_600, 5), (3_600, 120), (3_610, 95), (3_621, 99)
        ),
        log("eleven_apart", (0, 95), (10, 95), (21, 95)),
        log("dips", (0, 95), (1, 95), (2, 89.99), (3, 95), (4, 95)),
    ]
    expect(
        "cpu_busy_episodes",
        [("ten_apart", at(3_590), at(3_610), 3, 120.0)],
        cpu_log_files=logs,
    )


def test_cpu_window_stats(expect):
    logs = [
        log("a", (0, 100), (1, 10), (1, 10), (2, 101), (120, 0)),
        log("B", (119, 100), (5, -1)),
    ]
    expected = [(at(0), 2, 4, 70.0, 100.0, "B", 3), (at(120), 1, 1, 0.0, 0.0, "a", 0)]
    expect(
        "cpu_window_stats",
        expected,
        cpu_log_files=logs,
        occurrences=make_windowed_occurrences(None, [3, 0, 1]),
    )


def test_cpu_load_model(expect):
    logs = [
        log("noisy", (0, 5), (1, 15), (120, 30), (240, 20)),
        log("flat", (0, 7), (120, 7), (240, 7)),
        log("two_points", (0, 1), (120, 2)),
        log("no_traffic", (0, 1), (360, 2), (480, 3)),
    ]
    expected = [("flat", 3, 7.0, 0.0, None), ("noisy", 3, 15.0, 50.0, 0.25)]
    expect(
        "cpu_load_model",
        expected,
        cpu_log_files=logs,
        occurrences=make_windowed_occurrences("x", [0, 12, 24]),
    )


def test_report_revisions(expect):
    def make_report_file(site, file_name, seconds, *lines):
        content = "\n".join(["source,window_start,record_count", *lines])
        return site, "source_counts", file_name, at(seconds), content

    files = [
        make_report_file("s", "oldest.csv", 0, "gbif,w1,99"),
        make_report_file(
            "s", "a.csv", 1, "gbif,w1,1", "gbif,w2,5", "obis,w1,2", ",w1,3"
        ),
        make_report_file(
            "s",
            "b.csv",
            1,
            "gbif,w1,1",
            "gbif,w1,4",
            "gbif,w2,05",
            "obis,w1,n/a",
            "gbif,w3,0",
        ),
        make_report_file("s", "c.CSV", 2),
        make_report_file("alone", "a.csv", 0, "gbif,w1,1"),
    ]
    expected = [
        ("s", "w1", "", 3, None, "removed"),
        ("s", "w1", "gbif", 1, 4, "revised"),
        ("s", "w1", "obis", 2, None, "removed"),
        ("s", "w3", "gbif", None, 0, "added"),
    ]
    expect("report_revisions", expected, report_files=files)


def test_report_consistency_audit(expect):
    header = (
        "window_start,window_end,source,"
        "plant_records,animal_records,fungi_records,unique_species,total_records"
    )
    valid_line = "a,b,gbif,1,1,1,3,3"
    invalid_line = "a,b,obis,0,0,0,4,3"
    # The header has a ninth column that data rows may omit.
    combined_lines = [
        header + ",note",
        valid_line,
        valid_line + ",checked",
        invalid_line,
        "a,b,gbif,1,1,1,3",
    ]
    files = [
        (
            "s",
            "final",
            "per_source_window_counts.csv",
            at(0),
            "\n".join(combined_lines),
        ),
        (
            "s",
            "final",
            "gbif_table.csv",
            at(0),
            "\r\n".join([header, valid_line, invalid_line]),
        ),
        ("no combined file", "final", "gbif_table.csv", at(0), None),
    ]
    expected = [
        ("s", "gbif", True, 2, 1, 1, 0),
        ("s", "idigbio", False, 0, 0, 0, 0),
        ("s", "obis", False, 1, 1, 0, 1),
    ]
    expect("report_consistency_audit", expected, report_files=files)


def test_window_gap_fill(expect):
    occurrences = (
        make_windowed_occurrences("gbif", [2, 0, 1])
        + make_windowed_occurrences("obis", [1])
        + make_windowed_occurrences("GBIF", [0, 0, 0, 1])
    )
    expected = [
        (at(0), "gbif", 2, 0),
        (at(0), "idigbio", 0, 1),
        (at(0), "obis", 1, 0),
        (at(120), "gbif", 0, 1),
        (at(120), "idigbio", 0, 2),
        (at(120), "obis", 0, 1),
        (at(240), "gbif", 1, 0),
        (at(240), "idigbio", 0, 3),
        (at(240), "obis", 0, 2),
        (at(86_400), "gbif", 1, 0),
        (at(86_400), "idigbio", 0, 1),
        (at(86_400), "obis", 0, 1),
    ]
    expect(
        "window_gap_fill",
        expected,
        occurrences=occurrences + make_named_occurrences("gbif", 86_400, "a"),
    )


def test_throughput_summary(expect):
    occurrences = (
        make_windowed_occurrences("gbif", [6, 12, 3, 12, 0, 1])
        + make_windowed_occurrences("obis", [3, 3])
        + make_windowed_occurrences(None, [1])
    )
    expected = [
        ("gbif", 34, 5, at(120), 0.1, 0.0625),
        ("obis", 6, 2, at(0), 0.025, None),
    ]
    expect("throughput_summary", expected, occurrences=occurrences)


def test_throughput_anomalies(expect):
    # Exactly twice or half the median is normal; the last idigbio window's lookback excludes the first.
    occurrences = make_windowed_occurrences(
        "gbif", [2, 3, 4, 6, 8]
    ) + make_windowed_occurrences("obis", [8, 8, 8, 4, 0, 3])
    occurrences += make_windowed_occurrences("idigbio", [1, 1, 1, *[0] * 8, 9])
    expected = [(at(480), "gbif", 8, 3.5, "surge"), (at(600), "obis", 3, 8.0, "slump")]
    expect("throughput_anomalies", expected, occurrences=occurrences)


def test_late_message_profile(expect):
    event_seconds = [720, 720, 719.5, 120, 119.75, 800, 730]
    messages = [
        make_message(i * 10**12, None, seconds=seconds)
        for i, seconds in enumerate(event_seconds)
    ]
    expected = [("gbif", 0, 7, 4, 1, 3, 600.25), ("gbif", 1, 1, 0, 0, 0, 0.0)]
    expect(
        "late_message_profile",
        expected,
        feed_messages=[*messages, make_message(5, None, partition=1)],
    )


def test_species_diversity(expect):
    occurrences = make_named_occurrences(
        "gbif", 3_599, [*"aabc", None]
    ) + make_named_occurrences("gbif", 3_600, "aa")
    occurrences += make_named_occurrences(None, 0, "a")
    expected = [
        (at(0), "gbif", 4, 3, 1.0397207708, 0.625, 3.5),
        (at(3_600), "gbif", 2, 1, 0.0, 0.0, 1.0),
    ]
    expect("species_diversity", expected, occurrences=occurrences)


def test_alias_discovery(expect):
    payloads = [
        {
            "Taxon": " POA ",
            "extra": {"name": "poa", "deeper": {"name": "poa"}},
            "list": ["poa"],
        },
        {"Taxon": "unknown", "count": 7, "remark": "none"},
        {"Taxon": "NaN"},
    ]
    expect(
        "alias_discovery",
        [("gbif", "Taxon", 2, 1, 0.5), ("gbif", "extra.name", 1, 1, 1.0)],
        feed_messages=[
            make_message(offset, payload) for offset, payload in enumerate(payloads)
        ],
        occurrences=make_named_occurrences("obis", 0, ["Poa\t", "poa", "7", "none"]),
    )


def test_top_species(expect):
    top_species = [
        ("f", 4, 0.4),
        ("", 1, 0.1),
        ("Z", 1, 0.1),
        ("a", 1, 0.1),
        ("b", 1, 0.1),
    ]
    expected = [
        (at(0), "gbif", rank, *species_stats)
        for rank, species_stats in enumerate(top_species, 1)
    ]
    expect(
        "top_species",
        expected,
        occurrences=make_named_occurrences("gbif", 0, [*"dcbaZffff", "", None]),
    )


def test_source_overlap(expect):
    occurrences = (
        make_named_occurrences("a", 0, "xyzz")
        + make_named_occurrences("b", 0, "zw")
        + make_named_occurrences("c", 0, "X")
    )
    day = date(2024, 1, 1)
    expected = [
        (day, "a", "b", 3, 2, 1, 0.25),
        (day, "a", "c", 3, 1, 0, 0.0),
        (day, "b", "c", 2, 1, 0, 0.0),
    ]
    expect(
        "source_overlap",
        expected,
        occurrences=occurrences + make_named_occurrences("c", 86_400, "x"),
    )


def test_species_accumulation(expect):
    occurrences = (
        make_named_occurrences("gbif", 86_400, "bc")
        + make_named_occurrences("gbif", 0, "aab")
        + make_named_occurrences("gbif", 120, [None])
    )
    expected = [
        (at(0), "gbif", 2, 2, 3),
        (at(120), "gbif", 0, 2, 4),
        (at(86_400), "gbif", 1, 3, 6),
    ]
    expect("species_accumulation", expected, occurrences=occurrences)
