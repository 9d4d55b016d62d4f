"""Tests for streaming jobs, covering restarts, crash recovery and late data."""

import json
import os
import random
import time
from collections import defaultdict
from contextlib import suppress
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from biotally import schemas
from biotally.feeds import FEEDS
from biotally.operators.ingest import ingest_strict, ingest_tolerant
from biotally.operators.window_reports import window_summary
from biotally.plans.catalog import JOBS
from biotally.plans.sql import load_job_sql
from biotally.sinks.keyed_table import KeyedTable
from biotally.sources.parquet import read_occurrences
from biotally.sources.tables import Tables
from biotally.sources.topics import FileTopics
from biotally.streaming import aggregates, records
from biotally.streaming.ingest import ingest_messages, with_run_number
from biotally.streaming.runner import STATE_SETTINGS, upsert_aggregate_stream
from biotally.streaming.window_report import StoredWindowReport
from tests.helpers import (
    append_rows,
    assert_matches_sql,
    at,
    make_df,
    make_message,
    sort_rows,
    collect_sorted_rows,
)

# Jobs that never drop late rows, mapped to the tables they stream from.
STREAMING_JOB_INPUTS = {
    "harvest_gbif_stream": ["feed_pages"],
    "pages_to_window_report": ["feed_pages"],
    "messages_to_window_report": ["feed_messages"],
    "quarantine_rejected_messages": ["feed_messages"],
    "report_incremental_merge": ["feed_messages"],
    "record_state_upsert": ["feed_messages"],
    "stream_window_counts": ["feed_messages"],
    "stream_source_sessions": ["feed_messages"],
    "stream_ingest_funnel": ["feed_messages"],
    "stream_sliding_counts": ["occurrences"],
    "stream_species_catalog": ["occurrences"],
    "stream_cpu_utilisation": ["cpu_counters"],
    "stream_traffic_and_load": ["feed_messages", "cpu_counters"],
}


def delete_last_commits(output_dir):
    """Delete each checkpoint's last commit to simulate a crash just after the batch was written."""
    for commits_dir in Path(output_dir).rglob("commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for file_name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / file_name).unlink(missing_ok=True)


@pytest.mark.parametrize("name", STREAMING_JOB_INPUTS)
def test_job_matches_sql_after_out_of_order_input_and_crash(
    spark, data_root, tmp_path, name
):
    input_tables = Tables(spark, f"{data_root}/sf0.01")
    output_dir = f"{tmp_path}/out"
    if name == "report_incremental_merge":
        append_rows(spark, tmp_path, "occurrences", input_tables.read("occurrences"))
    for bucket in (0, 1):
        for table_name in STREAMING_JOB_INPUTS[name]:
            input_df = input_tables.read(table_name)
            append_rows(
                spark,
                tmp_path,
                table_name,
                input_df.filter(F.pmod(F.hash("*"), F.lit(2)) == bucket),
            )
        JOBS[name](spark, str(tmp_path), output_dir)
    delete_last_commits(output_dir)
    assert_matches_sql(
        JOBS[name](spark, str(tmp_path), output_dir),
        input_tables.folder,
        load_job_sql(name),
    )


class IngestHarness:
    """Test harness that ingests a message log into a table using a checkpoint."""

    def __init__(self, spark, base_dir):
        self.spark = spark
        self.table = f"{base_dir}/table"
        self.checkpoint = f"{base_dir}/checkpoint"
        self.log = FileTopics(f"{base_dir}/log").create(spark)

    def send(self, *payloads):
        messages = [make_message(0, payload) for payload in payloads]
        self.log.publish(make_df(self.spark, messages, schemas.MESSAGES))

    def run(self, **options):
        return ingest_messages(
            self.spark, self.log, self.table, self.checkpoint, **options
        )

    def kingdoms(self):
        return sorted(
            row[2]
            for row in collect_sorted_rows(read_occurrences(self.spark, self.table))
        )


@pytest.fixture
def ingest(spark, tmp_path):
    return IngestHarness(spark, tmp_path)


@pytest.mark.parametrize("backlog", [0, 2])
def test_starting_latest_skips_backlog_only_on_first_run(ingest, backlog):
    for _ in range(backlog):
        ingest.send({"kingdom": "before"})
    ingest.run(starting="latest")
    for kingdom in ("first", "second"):
        ingest.send({"kingdom": kingdom})
        ingest.run(starting="latest")
    assert ingest.kingdoms() == ["first", "second"]


def test_skipped_backlog_files_are_not_read(ingest):
    Path(ingest.log.path, "made-up-garbage.parquet").write_text("this is not Parquet")
    ingest.run(starting="latest")
    assert ingest.kingdoms() == []


def test_restart_with_different_parser_resumes_from_checkpoint(ingest):
    payloads = [{"kingdom": "None"}, {"KINGDOM": "fungi"}]
    ingest.send(*payloads)
    ingest.run(parser=with_run_number(ingest_strict, 1), starting="earliest")
    ingest.send(*payloads)
    ingest.run(parser=with_run_number(ingest_tolerant, 2), starting="latest")
    ingest.run(parser=with_run_number(ingest_tolerant, 3))
    ingested_df = ingest.spark.read.parquet(ingest.table).select(
        "run_number", "kingdom"
    )
    assert collect_sorted_rows(ingested_df) == [(1, "none"), (2, "fungi")]


def test_uncommitted_batch_is_not_visible_to_readers(ingest):
    def failing_parser(messages_df):
        return ingest_tolerant(messages_df).filter(
            F.assert_true(F.col("kingdom") != "poison").isNull()
        )

    ingest.send({"kingdom": "first"})
    ingest.run(starting="earliest")
    ingest.send(*[{"kingdom": "good"}] * 7, {"kingdom": "poison"})
    with pytest.raises(StreamingQueryException):
        ingest.run(parser=failing_parser)
    assert ingest.kingdoms() == ["first"]
    ingest.run()
    assert ingest.kingdoms() == ["first", *["good"] * 7, "poison"]


def test_date_partitioned_table_supports_batch_and_streaming_reads(
    spark, ingest, tmp_path
):
    ingest.table = f"{tmp_path}/occurrences.parquet"
    ingest.run(by_day=True)
    for count in (1, 2):
        ingest.send({"kingdom": "fungi", "species": "a"})
        ingest.run(by_day=True)
        catalog_df = JOBS["stream_species_catalog"](
            spark, str(tmp_path), f"{tmp_path}/out"
        )
        assert collect_sorted_rows(catalog_df) == [("a", count, at(0), at(0), "gbif")]
    assert ingest.kingdoms() == ["fungi", "fungi"]
    assert Path(ingest.table, "arrival_date=2024-01-01").is_dir()


def test_ingests_file_with_old_modification_time(ingest):
    ingest.send({"kingdom": "new"})
    ingest.run(starting="earliest")
    existing_files = set(Path(ingest.log.path).rglob("*.parquet"))
    ingest.send({"kingdom": "old"})
    for file in set(Path(ingest.log.path).rglob("*.parquet")) - existing_files:
        os.utime(file, (1, 1))
    ingest.run()
    assert ingest.kingdoms() == ["new", "old"]


def test_rejects_invalid_starting_position(ingest):
    with pytest.raises(ValueError, match="yesterday"):
        ingest.run(starting="yesterday")


def test_query_with_processing_time_trigger_keeps_running(ingest):
    query = ingest.run(trigger="100 milliseconds")
    try:
        for count in (1, 2):
            ingest.send({"kingdom": "live"})
            deadline = time.monotonic() + 60
            while len(ingest.kingdoms()) < count and time.monotonic() < deadline:
                query.processAllAvailable()
            assert ingest.kingdoms() == ["live"] * count
    finally:
        query.stop()


def test_replayed_rows_can_be_reingested(spark, tmp_path):
    rows = [("gbif", at(0), "fungi", 'a "b"'), ("obis", None, None, "\xe9")] * 2
    append_rows(spark, tmp_path, "occurrences", [*rows, ("stray", at(0), "fungi", "c")])
    JOBS["replay_occurrences"](spark, str(tmp_path), f"{tmp_path}/out")
    topics = FileTopics(f"{tmp_path}/out/replayed_topics")
    ingest_messages(
        spark, topics, f"{tmp_path}/again", f"{tmp_path}/progress", starting="earliest"
    )
    assert collect_sorted_rows(
        read_occurrences(spark, f"{tmp_path}/again")
    ) == sort_rows(rows)


def test_repeated_replay_returns_only_newly_published_messages(spark, tmp_path):
    append_rows(spark, tmp_path, "occurrences", [("gbif", at(0), "fungi", "a")])
    for _ in range(2):
        assert (
            JOBS["replay_occurrences"](spark, str(tmp_path), f"{tmp_path}/out").count()
            == 1
        )
    assert FileTopics(f"{tmp_path}/out/replayed_topics").read(spark).count() == 2


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a helper to append messages under ``tmp_path``, run a job and collect its rows."""

    def run_job(job, *messages):
        if messages:
            append_rows(spark, tmp_path, "feed_messages", list(messages))
        return collect_sorted_rows(JOBS[job](spark, str(tmp_path), f"{tmp_path}/out"))

    return run_job


def test_messages_are_ingested_or_quarantined_with_raw_payload(
    spark, tmp_path, deliver
):
    malformed_payload = b"\xff\x00 made-up garbage"
    messages = [
        make_message(1, {"species": "a"}),
        make_message(2, malformed_payload),
        make_message(3, malformed_payload, "stray"),
    ]
    deliver("quarantine_rejected_messages", *messages)
    output_dir = f"{tmp_path}/out/triage"
    assert collect_sorted_rows(
        read_occurrences(spark, f"{output_dir}/occurrences")
    ) == [("gbif", at(0), None, "a")]
    quarantined_df = spark.read.parquet(f"{output_dir}/quarantine").select(
        "message_id", "value"
    )
    assert collect_sorted_rows(quarantined_df) == [(2, malformed_payload)]


def test_closed_window_is_emitted_once_and_ignores_late_data(deliver):
    job = "stream_closed_windows"
    closed_windows = [(at(0), at(120), "gbif", 2)]
    assert (
        deliver(
            job,
            make_message(1, None, seconds=0),
            make_message(2, None, seconds=719.999999),
        )
        == []
    )
    assert deliver(job, make_message(3, None, seconds=119)) == []
    assert deliver(job, make_message(4, None, "stray", seconds=720)) == closed_windows
    assert deliver(job, make_message(5, None, seconds=5)) == closed_windows


def test_late_message_merges_two_sessions(deliver):
    job = "stream_source_sessions"
    event_times = [0, 0, 120, 240.000001, 500]
    assert deliver(
        job, *(make_message(0, None, seconds=event_time) for event_time in event_times)
    ) == [
        ("gbif", at(0), at(120), 3),
        ("gbif", at(240.000001), at(240.000001), 1),
        ("gbif", at(500), at(500), 1),
    ]
    assert deliver(job, make_message(0, None, seconds=200)) == [
        ("gbif", at(0), at(240.000001), 5),
        ("gbif", at(500), at(500), 1),
    ]


def test_deduplication_state_persists_across_restarts(spark, tmp_path, deliver):
    job = "stream_dedup_records"
    duplicates = [
        make_message(message_id, {"key": 7}, seconds=message_id)
        for message_id in range(3)
    ]
    (first_row,) = deliver(job, *duplicates, make_message(3, {}), make_message(4, {}))
    assert first_row in [
        ("gbif", "7", message_id, at(message_id)) for message_id in range(3)
    ]

    next_batch = [
        make_message(5, {"key": "7", "new": 1}, seconds=-1e7),
        make_message(6, {"id": 7}, "obis"),
    ]
    assert deliver(job, *next_batch, make_message(7, None)) == [
        first_row,
        ("obis", "7", 6, at(0)),
    ]
    delete_last_commits(tmp_path / "out")
    assert len(deliver(job)) == 2

    path = f"{tmp_path}/out/unique_records/table"
    deduplicated_df = records.read_deduplicated(spark, path).select("value")
    assert collect_sorted_rows(deduplicated_df) == [(b'{"id": 7}',), (b'{"key": 7}',)]
    missing_id_df = records.read_deduplicated(spark, path, records.WITHOUT_ID)
    assert collect_sorted_rows(missing_id_df.select("message_id", "value")) == [
        (3, b"{}"),
        (4, b"{}"),
        (7, None),
    ]


def test_state_store_contains_only_distinct_record_ids(spark, tmp_path, deliver):
    payloads = [{"key": 1}, {"key": 2}, {"key": 1}, *[{}, None] * 10]
    deliver(
        "stream_dedup_records",
        *(
            make_message(message_id, payload)
            for message_id, payload in enumerate(payloads)
        ),
    )
    state_df = spark.read.load(
        f"{tmp_path}/out/unique_records/checkpoint", "statestore"
    )
    assert collect_sorted_rows(state_df.select("key.*")) == [
        ("gbif", "1"),
        ("gbif", "2"),
    ]


def test_stream_latest_records_reads_batch_once_for_both_loads(spark, tmp_path):
    messages = [
        make_message(message_id, {"key": message_id, "species": "a"})
        for message_id in range(9)
    ]
    append_rows(spark, tmp_path, "feed_messages", messages)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    messages_df = Tables(spark, str(tmp_path)).stream("feed_messages")
    table = records.stream_latest_records(
        messages_df.mapInArrow(count_rows, messages_df.schema), f"{tmp_path}/out"
    )
    assert (rows_read.value, table.last_load(), table.read().count()) == (9, 1, 9)


def test_report_merge_reads_names_only_from_affected_hour_partitions(spark, tmp_path):
    def make_occurrences_df(*seconds):
        return make_df(
            spark, [("gbif", at(s), None, "a") for s in seconds], schemas.OCCURRENCES
        )

    report = StoredWindowReport(spark, str(tmp_path))
    report.seed(make_occurrences_df(0, 7_200))
    earlier_hour_file, _ = sorted(tmp_path.glob("names/*/*/*.parquet"))
    earlier_hour_file.write_text("made-up garbage")
    report.merge(make_occurrences_df(7_200), 0)
    result_df = report.read().select("window_start", "unique_species", "total_records")
    assert collect_sorted_rows(result_df) == [(at(0), 1, 1), (at(7_200), 1, 2)]


def test_deduplication_keeps_one_input_message_per_record(spark, data_dir):
    messages_by_record = defaultdict(set)
    for message_id, topic, _, timestamp, payload in collect_sorted_rows(
        Tables(spark, data_dir).read("feed_messages")
    ):
        with suppress(ValueError, TypeError, KeyError):
            record_id = json.loads(payload)[FEEDS[topic].id_key]
            if type(record_id) in (str, int) and record_id != "":
                messages_by_record[topic, str(record_id)].add((message_id, timestamp))

    deduplicated_rows = collect_sorted_rows(
        JOBS["stream_dedup_records"](spark, data_dir)
    )
    assert [row[:2] for row in deduplicated_rows] == sorted(messages_by_record)
    assert all(row[2:] in messages_by_record[row[:2]] for row in deduplicated_rows)


def test_stored_report_matches_batch_result_after_many_loads_and_crash(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(2)
    original_upsert = KeyedTable.upsert

    def fail_on_report_upsert(table, updates_df, load_id):
        if "unique_species" in updates_df.columns:
            raise OSError("made-up crash")
        original_upsert(table, updates_df, load_id)

    def make_random_occurrence():
        timestamp = at(rng.choice([0, 120, 7_200]))
        return (
            "gbif",
            timestamp,
            rng.choice(["fungi", None]),
            rng.choice([*"abcdefgh", None]),
        )

    report = StoredWindowReport(spark, str(tmp_path))
    all_rows = []
    for load_id in range(12):
        all_rows += (new_rows := [make_random_occurrence() for _ in range(4)])
        batch_df = make_df(spark, new_rows, schemas.OCCURRENCES)
        if load_id == 10:
            with monkeypatch.context() as patcher, pytest.raises(OSError):
                patcher.setattr(KeyedTable, "upsert", fail_on_report_upsert)
                report.merge(batch_df, load_id)
            report = StoredWindowReport(spark, str(tmp_path))
        report.merge(batch_df, load_id)
    expected_df = window_summary(make_df(spark, all_rows, schemas.OCCURRENCES)).drop(
        "window_end"
    )
    assert collect_sorted_rows(report.read().drop("change")) == collect_sorted_rows(
        expected_df
    )


def test_late_older_version_does_not_overwrite_newer_record(deliver):
    def make_version(message_id, seconds, **fields):
        return make_message(message_id, {"key": 1, **fields}, seconds=seconds)

    job = "record_state_upsert"
    deliver(
        job,
        make_version(1, 50, kingdom="a", species="x"),
        make_version(2, 50, species="y"),
    )
    expected = [("gbif", "1", 2, at(10), at(50), 3, None, "y")]
    assert deliver(job, make_version(3, 10, kingdom="old")) == expected
    assert deliver(job) == expected


def test_backlog_is_processed_in_bounded_micro_batches(spark, ingest, tmp_path):
    for _ in range(3):
        ingest.send({"kingdom": "a"})
    funnel_df = aggregates.ingest_funnel(
        FileTopics(ingest.log.path, batch_bytes=1).stream(spark)
    )
    table = upsert_aggregate_stream(
        funnel_df, ["window_start", "source"], str(tmp_path)
    )
    assert (table.last_load(), collect_sorted_rows(table.read())) == (
        2,
        [(at(0), "gbif", 3, 0, 0, 3)],
    )
    assert all(spark.conf.get(key, None) is None for key in STATE_SETTINGS)
