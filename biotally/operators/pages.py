"""Convert fetched pages to records and messages, and track the progress of harvester runs.

A fetch is successful if its status is below 400 and its body is a complete JSON object. A failed
fetch yields no records, even if its body is partially parseable.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biotally.feeds import FEEDS, OBIS, SOURCES, Feed
from biotally.functions import payloads
from biotally.functions.page_records import parse_page_elements, limit_page_batch_size
from biotally.operators.ingest import decode_messages, per_feed, with_record_id
from biotally.operators.selection import filter_sources
from biotally.operators.sequences import ChunkedOrder
from biotally.operators.shaping import with_columns_no_pushdown
from biotally.storage import materialize

# Topic that receives a failure message for every skipped page.
FAILURE_TOPIC = "harvest_failures"


def _page_limit() -> Column:
    return per_feed(lambda feed: feed.page_limit)


def _page_offset(page: Column) -> Column:
    return page.cast("long") * per_feed(lambda feed: feed.page_size)


def with_elements(pages: DataFrame) -> DataFrame:
    """Replace ``body`` with ``elements``, its parsed record array (null if the fetch failed)."""
    elements = parse_page_elements(
        F.col("source"), F.when(F.col("status") < 400, F.col("body"))
    )
    return with_columns_no_pushdown(pages, {"elements": elements}).drop("body")


def explode_records(parsed_pages: DataFrame) -> DataFrame:
    """Explode ``with_elements`` output into records with ``position``, ``text`` and ``id``.

    For feeds that wrap their records, items with a missing or empty record are dropped; other feeds
    keep every element, including nulls. A failed fetch produces one row, flagged as ``failed``.
    """
    return (
        parsed_pages.withColumn("failed", F.col("elements").isNull())
        .select("*", F.posexplode_outer("elements").alias("position", "element"))
        .select("*", "element.*")
        .drop("elements", "element")
        .filter(F.col("failed") | F.col("text").isNotNull())
    )


def _build_headers(**headers: Column) -> Column:
    string_values = F.array(*(value.cast("string") for value in headers.values()))
    return F.map_from_arrays(F.lit(list(headers)), string_values).alias("headers")


def get_header(name: str, data_type: str = "string") -> Column:
    """Return a message header as a column of the same name, cast to ``data_type``."""
    return F.col("headers")[name].cast(data_type).alias(name)


def _next_cursor(record_id: Column, has_id: Column) -> Column:
    """Return the cursor update: the id, an empty string for a null id, or null for no id key."""
    return F.coalesce(record_id, F.when(has_id, ""))


def build_harvest_messages(
    pages: DataFrame, sources: Iterable[str] = SOURCES
) -> DataFrame:
    """Build the messages to publish for pages within each feed's page limit.

    Each record is routed to its feed's topic with the fetch timestamp and provenance headers. Each
    failed page produces a message on ``FAILURE_TOPIC`` instead. Also supports streaming input.
    """
    page = F.col("page")
    limit = _page_limit()
    failed = F.col("failed")
    selected_pages = filter_sources(pages, sources).filter(
        limit.isNull() | page.between(0, limit - 1)
    )
    text = F.col("text")
    cursor_update = _next_cursor(F.col("id"), F.col("has_id"))
    failure_payload = payloads.encode_json(
        F.struct("source", "run_id", "fetch_id", "page", "status")
    )
    return explode_records(with_elements(selected_pages)).select(
        F.when(failed, FAILURE_TOPIC).otherwise(F.col("source")).alias("topic"),
        F.col("fetched_at").alias("timestamp"),
        F.when(failed, failure_payload).otherwise(text.cast("binary")).alias("value"),
        _build_headers(
            run_id=F.col("run_id"),
            fetch_id=F.col("fetch_id"),
            position=F.col("position"),
            page_offset=_page_offset(page),
            record_id=F.col("id"),
            cursor=per_feed(
                lambda feed: cursor_update if feed.cursor_parameter else None
            ),
        ),
    )


def harvested_records(messages: DataFrame) -> DataFrame:
    """Flatten published messages into a table that includes each record's position in its feed."""
    return messages.select(
        get_header("fetch_id", "long"),
        get_header("position", "int"),
        "topic",
        get_header("page_offset", "long"),
        get_header("record_id"),
        F.col("value").cast("string").alias("value"),
    )


def run_cursors(messages: DataFrame) -> DataFrame:
    """Return the latest ``cursor`` for each run, from the headers of its published messages."""
    sort_key = F.struct(get_header("fetch_id", "long"), get_header("position", "int"))
    return (
        messages.select(
            get_header("run_id", "long"), get_header("cursor"), sort_key.alias("place")
        )
        .groupBy("run_id")
        .agg(
            F.max_by(
                "cursor", F.when(F.col("cursor").isNotNull(), F.col("place"))
            ).alias("last")
        )
        .select("run_id", F.nullif("last", F.lit("")).alias("cursor"))
    )


def page_cursors(pages: DataFrame, feed: Feed = OBIS) -> DataFrame:
    """Return the resume cursor (the last id seen in the run) before and after each fetch.

    A record without the id key leaves the cursor unchanged, and a null or empty id resets it.
    """
    if feed.cursor_parameter is None:
        raise ValueError(f"{feed.name} has no cursor")
    last_with_id = F.try_element_at(
        F.filter("elements", lambda element: element["has_id"]), F.lit(-1)
    )
    cursor_update = _next_cursor(last_with_id["id"], last_with_id["has_id"])
    parsed_pages = with_elements(filter_sources(pages, [feed.name]))
    with limit_page_batch_size(pages.sparkSession):
        updates = materialize(
            parsed_pages.select(
                "fetch_id", "run_id", "page", cursor_update.alias("move")
            )
        )
    empty_cursor = F.lit("")
    return (
        ChunkedOrder.by_id(updates, ["run_id"], "fetch_id")
        .previous(updates, before=F.col("move"))
        .select(
            "fetch_id",
            "run_id",
            "page",
            F.nullif("before", empty_cursor).alias("cursor_before"),
            F.nullif(F.coalesce("move", "before"), empty_cursor).alias("cursor_after"),
        )
    )


def run_summary(pages: DataFrame) -> DataFrame:
    """Count fetches, failures, empty pages, elements, retries and wraparounds by run and source."""
    run_key = ["run_id", "source"]
    size = F.col("size")
    page = F.col("page")
    previous = F.col("before")
    pages_with_size = with_elements(pages).withColumn("size", F.array_size("elements"))
    with limit_page_batch_size(pages.sparkSession):
        fetches = materialize(
            pages_with_size.select(*run_key, "fetch_id", "page", "fetched_at", "size")
        )
    return (
        ChunkedOrder.by_id(fetches, run_key, "fetch_id")
        .previous(fetches, before=F.struct(page, size))
        .groupBy(*run_key)
        .agg(
            F.count("*").alias("fetch_count"),
            F.count_if(size.isNull()).alias("failed_count"),
            F.count_if(size == 0).alias("empty_count"),
            F.coalesce(F.sum(size), F.lit(0)).alias("element_count"),
            F.count_if(previous["size"].isNull() & (previous["page"] == page)).alias(
                "retry_count"
            ),
            F.count_if((previous["size"] == 0) & (page == 0)).alias("wrap_count"),
            F.min("fetched_at").alias("started_at"),
            F.max("fetched_at").alias("ended_at"),
        )
    )


def find_missing_pages(pages: DataFrame) -> DataFrame:
    """Find the page ranges that each run never fetched successfully, for feeds with a page limit.

    The result can be passed to ``sources.web_feeds.fetch_ranges``. The set of pages collected per
    run is bounded by the feed's page limit.
    """
    bounded_sources = [feed.name for feed in FEEDS.values() if feed.page_limit]
    page, limit = F.col("page"), _page_limit()
    fetched_page = F.when(
        F.col("elements").isNotNull() & page.between(0, limit - 1), page
    )
    gaps = F.zip_with(
        F.array_prepend("fetched", -1),
        F.array_append("fetched", limit),
        lambda low, high: F.struct(
            (low + 1).alias("first_page"), (high - 1).alias("last_page")
        ),
    )
    return (
        with_elements(filter_sources(pages, bounded_sources))
        .groupBy("run_id", "source")
        .agg(F.sort_array(F.collect_set(fetched_page)).alias("fetched"))
        .select("run_id", "source", F.inline(gaps))
        .filter(F.col("first_page") <= F.col("last_page"))
        .withColumn("first_offset", _page_offset(F.col("first_page")))
    )


def missing_record_messages(pages: DataFrame, delivered: DataFrame) -> DataFrame:
    """Build a message from the last fetched version of each record missing from ``delivered``."""
    record_key = ["source", "record_id"]
    has_id = F.col("record_id").isNotNull()
    delivered_keys = (
        with_record_id(filter_sources(decode_messages(delivered)))
        .filter(has_id)
        .select(*record_key)
    )
    version = F.struct("fetch_id", "position", "fetched_at", "text")
    return (
        with_record_id(explode_records(with_elements(filter_sources(pages))))
        .filter(has_id)
        .groupBy(*record_key)
        .agg(F.max(version).alias("last"), F.count("*").alias("times_fetched"))
        .join(delivered_keys.distinct(), record_key, "left_anti")
        .select(
            F.col("source").alias("topic"),
            F.col("last.fetched_at").alias("timestamp"),
            F.col("last.text").cast("binary").alias("value"),
            _build_headers(
                record_id=F.col("record_id"),
                fetch_id=F.col("last.fetch_id"),
                position=F.col("last.position"),
                times_fetched=F.col("times_fetched"),
            ),
        )
    )
