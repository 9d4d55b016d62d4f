"""Tests for page parsing, pagination and transports, using fake responses and no network access."""

import io
import json
import time
import urllib.error
import urllib.request
from dataclasses import replace
from functools import wraps

import pytest

from biotally import schemas
from biotally.feeds import GBIF, IDIGBIO, OBIS
from biotally.functions import page_records
from biotally.operators import pages
from biotally.plans.catalog import JOBS
from biotally.sources import web_feeds
from biotally.sources.topics import FileTopics, KafkaTopics, from_kafka, to_kafka
from biotally.sources.web_feeds import Answer, Request, build_next_request
from biotally.streaming.harvest import poll_feeds, poll_ranges, poll_feed
from tests.helpers import append_rows, at, make_df, make_message, collect_sorted_rows


def make_page_rows(source, bodies, status=200, run=1, first=0):
    """Build consecutive page rows for one run, JSON-encoding bodies other than strings and None."""
    texts = (
        body if body is None or isinstance(body, str) else json.dumps(body)
        for body in bodies
    )
    return [
        (run * 1_000 + page, run, source, page, at(page), status, text)
        for page, text in enumerate(texts, first)
    ]


def collect_published_records(spark, page_rows):
    messages_df = pages.build_harvest_messages(make_df(spark, page_rows, schemas.PAGES))
    return collect_sorted_rows(
        pages.harvested_records(
            messages_df.filter(messages_df.topic != pages.FAILURE_TOPIC)
        )
    )


def test_publishes_every_result_as_equivalent_json(spark):
    regular_records = [
        {"z": None, "id": "a", "b": {"y": [1.5, "\xe9\n"], "x": {}}},
        {},
        None,
        {"id": 7},
    ]
    non_objects = ["text", "", "null", "[x]", 5, True, [1, "a"]]
    invalid_id_records = ['{"id":"in a string"}', {"ID": "x"}]
    arrays = [regular_records, non_objects, invalid_id_records]
    actual = collect_published_records(
        spark, make_page_rows("obis", [{"results": array} for array in arrays])
    )

    elements = [element for array in arrays for element in array]
    assert [json.dumps(json.loads(row[5])) for row in actual] == list(
        map(json.dumps, elements)
    )
    assert [row[4] for row in actual] == ["a", None, None, "7"] + [None] * 9


@pytest.mark.parametrize(
    "source, layout",
    [
        ("obis", '{"results": [%s, %s]}'),
        ("idigbio", '{"items":[{"data":%s},{"data": %s}]}'),
    ],
)
def test_published_records_preserve_raw_json(spark, source, layout):
    numeric_json = (
        f'{{"a": NaN, "b": 1e400, "c": [12345678901234567.5, -0.10, {"9" * 5_000}]}}'
    )
    records = (numeric_json, json.dumps({"remarks": "x" * 21_000_000}))
    assert (
        tuple(
            row[5]
            for row in collect_published_records(
                spark, make_page_rows(source, [layout % records])
            )
        )
        == records
    )


def test_non_string_ids_preserve_raw_json(spark):
    ids = ["1.50", "true", '{"a": 1e2}', "[]"]
    body = (
        '{"results":[' + ",".join(f'{{"id": {record_id}}}' for record_id in ids) + "]}"
    )
    assert [
        row[4]
        for row in collect_published_records(spark, make_page_rows("obis", [body]))
    ] == ids


def test_publishes_only_items_with_non_empty_data_object(spark):
    invalid_items = [
        {"data": {}},
        {"data": None},
        {},
        None,
        3,
        {"data": [1]},
        {"data": '{"k":"v"}'},
    ]
    record = {"dwc:occurrenceID": "", "data": "inner"}
    items = [
        *invalid_items,
        '{"data":{"k":"v"}}',
        [{"data": {"k": "v"}}],
        {"data": record},
    ]
    (row,) = collect_published_records(
        spark, make_page_rows("idigbio", [{"items": items, "results": 1}], first=2)
    )
    assert (*row[1:5], json.loads(row[5])) == (9, "idigbio", 600, "", record)


def test_reports_failed_pages_but_not_empty_pages(spark):
    valid_body = '{"results":[{"id":"a"}]}'
    empty_bodies = [
        {},
        {"results": []},
        {"results": None},
        {"results": "[1]"},
        {"results": {"id": 1}},
    ]
    malformed_bodies = [
        None,
        "",
        "<html>",
        valid_body[:-1],
        valid_body + "x",
        "[]",
        valid_body.replace('"', "'"),
    ]
    malformed_bodies += [
        valid_body + '],"ended":true}<html>',
        '{"results":[1,]}',
        '{"results":[1 2]}',
        "{1:2}",
    ]
    page_rows = make_page_rows("obis", empty_bodies) + make_page_rows(
        "obis", malformed_bodies, run=2
    )
    page_rows += make_page_rows("obis", [valid_body], 400, run=3) + make_page_rows(
        "obis", [valid_body], None, run=4
    )
    failures = collect_sorted_rows(
        pages.build_harvest_messages(make_df(spark, page_rows, schemas.PAGES)).drop(
            "headers"
        )
    )
    assert {row[0] for row in failures} == {pages.FAILURE_TOPIC}
    assert sorted(json.loads(row[2])["run_id"] for row in failures) == [2] * len(
        malformed_bodies
    ) + [3, 4]


def test_page_limit_applies_only_to_bounded_feeds(spark):
    bodies = [{"results": [{}]}] * 2
    page_rows = make_page_rows("obis", bodies, first=719) + make_page_rows(
        "gbif", bodies, run=2, first=719
    )
    assert [row[2:4] for row in collect_published_records(spark, page_rows)] == [
        ("obis", 215_700),
        ("gbif", 215_700),
        ("gbif", 216_000),
    ]


CURSOR_PAGES = [
    [{"id": "a"}, {"id": "b"}],
    [{}],
    [{"id": None}],
    [{"id": 3}, {}, None],
    [{"id": ""}],
]
EXPECTED_CURSORS = ["b", "b", None, "3", None]


def test_derives_cursors_from_recorded_pages(spark, tmp_path):
    bodies = [{"results": records} for records in CURSOR_PAGES]
    page_rows = make_page_rows("obis", bodies) + make_page_rows(
        "obis", [*bodies[:2], None], run=2
    )
    append_rows(spark, tmp_path, "feed_pages", page_rows)
    actual = [
        row[3:]
        for row in collect_sorted_rows(JOBS["page_cursors"](spark, str(tmp_path)))
    ]
    assert actual == [
        *zip([None, *EXPECTED_CURSORS], EXPECTED_CURSORS),
        (None, "b"),
        ("b", "b"),
        ("b", "b"),
    ]
    JOBS["harvest_obis"](spark, str(tmp_path), f"{tmp_path}/out")
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/out/cursors/obis")) == [
        (1, None),
        (2, "b"),
    ]


def test_forward_fills_cursors_in_long_run_with_poller_generated_ids(spark):
    pages_df = web_feeds.read_pages(
        spark, OBIS, 700, fetch=make_fake_fetcher(range(5, 400)), pace=0
    )
    actual = collect_sorted_rows(
        pages.page_cursors(pages_df).select("page", "cursor_after")
    )
    assert actual == [
        (page, f"r{4 if 5 <= page < 400 else page}") for page in range(700)
    ]


def test_poller_cursors_match_recorded_page_cursors():
    request, cursors = Request(OBIS, run_id=1), []
    for records in CURSOR_PAGES:
        request = build_next_request(
            request, Answer(200, json.dumps({"results": records}))
        )
        cursors.append(request.cursor)
    assert (cursors, request.page) == (EXPECTED_CURSORS, 5)


def test_request_urls_include_offset_and_cursor():
    assert Request(IDIGBIO, 1, 2, "unused").url.endswith(
        "?limit=300&offset=600&sort=uuid"
    )
    assert Request(GBIF, 1, 1).url.endswith("?limit=300&offset=300&shuffle=40")
    assert Request(OBIS, 1, 0, "a&b").url.endswith(
        "?size=300&offset=0&shuffle=40&after=a%26b"
    )


@pytest.mark.parametrize(
    "answer, endless_page",
    [
        (Answer(200, '{"results":[null]}'), 6),
        (Answer(200, '{"results":[]}'), 0),
        (Answer(200, "{}"), 0),
        (Answer(503, '{"results":[{}]}'), 5),
        (Answer(200, "<html>"), 5),
        (Answer(200, "[]"), 5),
        (Answer(), 5),
    ],
)
def test_unbounded_feed_retries_and_wraps_while_bounded_feed_advances(
    answer, endless_page
):
    assert build_next_request(Request(GBIF, 1, 5), answer).page == endless_page
    assert build_next_request(Request(OBIS, 1, 5), answer).page == 6


@pytest.mark.parametrize(
    "failure, expected",
    [
        (None, Answer(200, "{}")),
        (TimeoutError(), Answer()),
        (urllib.error.HTTPError("", 429, "", None, None), Answer(429)),
    ],
)
def test_fetch_http_converts_errors_to_responses(monkeypatch, failure, expected):
    class FakeResponse(io.BytesIO):
        status = 200

    def fake_urlopen(url, timeout):
        assert (url, timeout) == (Request(GBIF, 1).url, 30)
        if failure:
            raise failure
        return FakeResponse(b"{}")

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    assert web_feeds.fetch_http(Request(GBIF, 1)) == expected


def make_fake_fetcher(failing=(), empty=()):
    def fetch(request):
        if request.page in failing:
            return Answer()
        record = {
            "key": request.page,
            "id": f"r{request.page}",
            "after": request.cursor,
        }
        return Answer(
            200, json.dumps({"results": [] if request.page in empty else [record]})
        )

    return fetch


@pytest.mark.parametrize("lanes", [1, 2])
def test_bounded_run_requests_each_page_once(spark, lanes):
    actual = collect_sorted_rows(
        web_feeds.read_pages(
            spark, OBIS, 3, lanes, make_fake_fetcher(failing=[1]), pace=0
        )
    )
    assert sorted((row[3], row[5]) for row in actual) == [(0, 200), (1, None), (2, 200)]
    assert len({row[0] for row in actual}) == 3 and len({row[1] for row in actual}) == 1
    assert all(abs(row[4].timestamp() - time.time()) < 600 for row in actual)


def test_requests_are_rate_limited(spark):
    first, second = collect_sorted_rows(
        web_feeds.read_pages(spark, GBIF, 2, fetch=make_fake_fetcher(), pace=0.3)
    )
    assert (second[4] - first[4]).total_seconds() >= 0.3


def test_backfills_missing_pages(spark, tmp_path):
    pages_df = make_df(
        spark, make_page_rows("obis", [{}] * 5 + [None] + [{}] * 712), schemas.PAGES
    )
    topics = FileTopics(str(tmp_path))
    poll_ranges(
        pages.find_missing_pages(pages_df), topics, fetch=make_fake_fetcher(), pace=0
    )
    records = [json.loads(row.value) for row in topics.read(spark, ["obis"]).collect()]
    assert {record["key"]: record["after"] for record in records} == {
        5: None,
        718: None,
        719: "r718",
    }


def run_batches(query, num_batches):
    deadline = time.monotonic() + 120
    try:
        while (
            query.isActive
            and len(query.recentProgress) < num_batches
            and time.monotonic() < deadline
        ):
            time.sleep(0.05)
        assert query.exception() is None
    finally:
        query.stop()


def test_poll_feed_resumes_from_checkpoint_and_stops_at_page_limit(spark, tmp_path):
    table_path = f"{tmp_path}/feed_pages.parquet"
    short_feed = replace(OBIS, page_limit=2)
    for trigger, num_batches in (("1 day", 1), ("10 milliseconds", 4)):
        query = poll_feed(
            spark,
            short_feed,
            table_path,
            f"{tmp_path}/saved",
            make_fake_fetcher(),
            trigger,
            pages=1,
            pace=0,
        )
        run_batches(query, num_batches)
    records = [
        json.loads(row[5])
        for row in collect_sorted_rows(JOBS["harvest_obis"](spark, str(tmp_path)))
    ]
    assert [(record["key"], record["after"]) for record in records] == [
        (0, None),
        (1, "r0"),
    ]
    assert [
        row[1:3]
        for row in collect_sorted_rows(
            JOBS["harvest_run_summary"](spark, str(tmp_path))
        )
    ] == [("obis", 2)]


def test_each_trigger_polls_incrementally_without_full_table_scan(spark, tmp_path):
    table_path = tmp_path / "pages"
    topics = FileTopics(f"{tmp_path}/log")
    for index in range(3):
        poll_feeds(
            spark,
            str(table_path),
            topics,
            str(tmp_path),
            ["gbif"],
            make_fake_fetcher(),
            None,
            4,
            0,
        )
        # Add a corrupt Parquet file so that any full table scan fails.
        (table_path / f"unreadable-{index}.parquet").write_text("garbage")
    actual = collect_sorted_rows(pages.harvested_records(topics.read(spark)))
    assert [row[4] for row in actual] == list(map(str, range(12)))
    assert (
        len(list(table_path.glob("*/"))) == 1
        and len(list(table_path.glob("*/*/*.parquet"))) == 3
    )


def test_unbounded_feed_is_polled_in_cycles_with_retries(spark, tmp_path):
    base_fetch = make_fake_fetcher(empty=[2])
    failure_marker = tmp_path / "failed once"

    def flaky_fetch(request):
        if request.page == 1 and not failure_marker.exists():
            failure_marker.touch()
            return Answer(503)
        return base_fetch(request)

    table_path = f"{tmp_path}/pages"
    topics = FileTopics(f"{tmp_path}/log").create(spark)
    (query,) = poll_feeds(
        spark,
        table_path,
        topics,
        str(tmp_path),
        ["gbif"],
        flaky_fetch,
        "10 milliseconds",
        pages=2,
        pace=0,
    )
    run_batches(query, 3)
    assert [
        row[3] for row in collect_sorted_rows(spark.read.parquet(table_path))[:6]
    ] == [0, 1, 1, 2, 0, 1]
    actual = collect_sorted_rows(pages.harvested_records(topics.read(spark, ["gbif"])))
    assert [row[4] for row in actual[:4]] == ["0", "1", "0", "1"]


def test_missing_records_are_published_only_once(spark, tmp_path):
    results = [{"key": 1}, {"key": 2, "copy": "old"}, {}, {"key": "2", "copy": "new"}]
    append_rows(
        spark, tmp_path, "feed_pages", make_page_rows("gbif", [{"results": results}])
    )
    existing_messages = [
        make_message(1, {"key": 1}),
        make_message(2, {"id": 2}, "obis"),
    ]
    append_rows(spark, tmp_path, "feed_messages", existing_messages)
    for _ in range(2):
        result_df = JOBS["publish_missing_records"](
            spark, str(tmp_path), f"{tmp_path}/out"
        )
        assert collect_sorted_rows(result_df) == [("gbif", "2", 1_000, 3, 2)]
    published_df = FileTopics(f"{tmp_path}/out/recovered_topics").read(spark, ["gbif"])
    assert json.loads(published_df.first().value) == results[3]


@pytest.fixture
def most_pages_held(monkeypatch, tmp_path):
    """Return a function reporting the peak number of parsed pages a task held in memory."""
    original_elements = page_records._elements
    log_path = tmp_path / "pages held"

    class TrackedRecords(list):
        alive = 0

        def __del__(self):
            TrackedRecords.alive -= 1

    def track_elements(body, feed):
        if (records := original_elements(body, feed)) is None:
            return None
        TrackedRecords.alive += 1
        with log_path.open("a") as log_file:
            print(TrackedRecords.alive, file=log_file)
        return TrackedRecords(records)

    monkeypatch.setattr(page_records, "_elements", track_elements)
    return lambda: max(map(int, log_path.read_text().split()))


@pytest.fixture
def long_run(spark, tmp_path, settings):
    """Return a data directory with one file of 58 synthetic 200 kB pages and two failed fetches."""
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    record = {"kingdom": "Fungi", "remarks": "x" * 100_000}
    bodies = [
        {"results": [{"key": 2 * page + i, **record} for i in (0, 1)]}
        for page in range(58)
    ]
    pages_df = make_df(
        spark, make_page_rows("gbif", [*bodies, '{"results": [', None]), schemas.PAGES
    )
    pages_df.coalesce(1).write.parquet(f"{tmp_path}/feed_pages.parquet")
    return str(tmp_path)


def test_reconciliation_limits_pages_in_memory(spark, long_run, most_pages_held):
    append_rows(spark, long_run, "feed_messages", [make_message(1, {"key": 0})])
    result_df = JOBS["publish_missing_records"](spark, long_run, f"{long_run}/out")
    expected = [
        ("gbif", str(key), 1_000 + key // 2, key % 2, 1) for key in range(1, 116)
    ]
    assert collect_sorted_rows(result_df) == sorted(expected)
    assert most_pages_held() <= 6


def test_streaming_report_limits_pages_in_memory(spark, long_run, most_pages_held):
    report_df = JOBS["pages_to_window_report"](spark, long_run, f"{long_run}/out")
    window = ("2024-01-01 12:00:00", "2024-01-01 12:02:00")
    assert collect_sorted_rows(report_df) == [(*window, "gbif", 0, 0, 116, 0, 116)]
    assert most_pages_held() <= 6


def test_run_summary_limits_pages_in_memory(spark, long_run, most_pages_held):
    summary_df = JOBS["harvest_run_summary"](spark, long_run)
    assert collect_sorted_rows(summary_df) == [
        (1, "gbif", 60, 2, 0, 116, 0, 0, at(0), at(59))
    ]
    assert most_pages_held() <= 6


@pytest.fixture
def most_bytes_sent(monkeypatch, tmp_path):
    """Return a function reporting the byte size of the largest Arrow batch sent to a task."""
    original_cut = page_records._cut
    log_path = tmp_path / "bytes sent"

    def log_batch_size(batch):
        with log_path.open("a") as log_file:
            print(sum(column.nbytes for column in batch), file=log_file)
        return batch

    monkeypatch.setattr(
        page_records,
        "_cut",
        wraps(original_cut)(lambda batches: original_cut(map(log_batch_size, batches))),
    )
    return lambda: max(map(int, log_path.read_text().split()))


def test_streaming_report_limits_arrow_batch_size(spark, long_run, most_bytes_sent):
    report_df = JOBS["pages_to_window_report"](spark, long_run, f"{long_run}/out")
    assert collect_sorted_rows(report_df.select("total_records")) == [(116,)]
    assert most_bytes_sent() < 1_500_000
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch", None) is None


def test_reconciliation_limits_arrow_batch_size(spark, long_run, most_bytes_sent):
    append_rows(spark, long_run, "feed_messages", [make_message(1, {"key": 0})])
    assert (
        JOBS["publish_missing_records"](spark, long_run, f"{long_run}/out").count()
        == 115
    )
    assert most_bytes_sent() < 1_500_000


def test_run_summary_limits_arrow_batch_size(spark, long_run, most_bytes_sent):
    summary_df = JOBS["harvest_run_summary"](spark, long_run)
    assert collect_sorted_rows(summary_df) == [
        (1, "gbif", 60, 2, 0, 116, 0, 0, at(0), at(59))
    ]
    assert most_bytes_sent() < 1_500_000


def test_page_exceeding_arrow_batch_size_advances_cursor(spark, most_bytes_sent):
    bodies = [
        {"results": [{"remarks": "x" * 2_000_000}, {"id": record_id}]}
        for record_id in "abc"
    ]
    pages_df = make_df(spark, make_page_rows("obis", bodies), schemas.PAGES).coalesce(1)
    assert [row[4] for row in collect_sorted_rows(pages.page_cursors(pages_df))] == [
        "a",
        "b",
        "c",
    ]
    assert most_bytes_sent() < 2_100_000


def test_respects_session_arrow_batch_size_and_parses_in_slices(
    spark, long_run, settings, most_pages_held, most_bytes_sent
):
    settings({"spark.sql.execution.arrow.maxBytesPerBatch": "64m"})
    assert (
        JOBS["harvest_gbif_stream"](spark, long_run, f"{long_run}/out").count() == 116
    )
    assert most_bytes_sent() > 10_000_000
    assert most_pages_held() <= 6


def test_publish_is_idempotent_per_delivery_id(spark, tmp_path):
    topics = FileTopics(str(tmp_path))
    messages_df = make_df(spark, [make_message(0, {})], schemas.MESSAGES)
    for delivery_id in ("a", "a", "b", None):
        topics.publish(messages_df, delivery_id)
    partition_offsets = collect_sorted_rows(
        topics.read(spark).select("partition_id", "message_id")
    )
    assert len(partition_offsets) == len(set(partition_offsets)) == 3


def test_builds_kafka_source_options():
    topics = KafkaTopics("broker.example:9092", {"maxOffsetsPerTrigger": "1000"})
    assert topics.source_options(["gbif", "obis"], "latest") == {
        "kafka.bootstrap.servers": "broker.example:9092",
        "maxOffsetsPerTrigger": "1000",
        "subscribe": "gbif,obis",
        "startingOffsets": "latest",
        "includeHeaders": "true",
    }


def test_messages_round_trip_through_kafka_rows(spark):
    messages_df = pages.build_harvest_messages(
        make_df(spark, make_page_rows("gbif", [{"results": [{}]}]), schemas.PAGES)
    )
    serialized_df = to_kafka(messages_df)
    assert serialized_df.schema.simpleString() == (
        "struct<topic:string,value:binary,headers:array<struct<key:string,value:binary>>>"
    )
    kafka_source_df = serialized_df.selectExpr(
        "*", "0 AS partition", "5L AS offset", "now() AS timestamp"
    )
    assert collect_sorted_rows(
        pages.harvested_records(from_kafka(kafka_source_df))
    ) == [(1_000, 0, "gbif", 0, None, "{}")]
