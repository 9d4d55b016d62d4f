"""Fetch and store feed pages, and publish their records as messages."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from biotally.feeds import FEEDS, SOURCES, Feed, validate_sources
from biotally.functions.page_records import limit_page_batch_size
from biotally.operators.pages import build_harvest_messages
from biotally.sources import web_feeds
from biotally.sources.parquet import read_table
from biotally.sources.topics import Topics
from biotally.sources.web_feeds import (
    FETCHES_SCHEMA,
    REQUEST_INTERVAL_SECONDS,
    Fetcher,
    fetch_http,
)
from biotally.storage import PartFolder
from biotally.streaming.runner import for_each_batch

TRIGGER_INTERVAL = f"{REQUEST_INTERVAL_SECONDS} seconds"

# One minute of pages at the default request rate, stored and published as a single file.
PAGES_PER_BATCH = 12

_BATCHES_PER_FOLDER = 1_000


def _get_query_id(batch_df: DataFrame) -> str:
    """Return the streaming query ID, which is checkpointed and therefore stable across replays."""
    return batch_df.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")


def harvest(
    pages: DataFrame,
    topics: Topics,
    checkpoint: str,
    sources: Iterable[str] = SOURCES,
    trigger: str | None = None,
) -> StreamingQuery:
    """Publish the records from a stream of pages, plus an error message for each failed page."""

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        topics.publish(batch_df, f"{_get_query_id(batch_df)}-{batch_id}")

    with limit_page_batch_size(pages.sparkSession):
        return for_each_batch(
            build_harvest_messages(pages, sources), publish_batch, checkpoint, trigger
        )


def poll_feed(
    spark: SparkSession,
    feed: Feed,
    table_path: str,
    checkpoint: str,
    fetch: Fetcher = fetch_http,
    trigger: str | None = TRIGGER_INTERVAL,
    topics: Topics | None = None,
    pages: int = PAGES_PER_BATCH,
    pace: float = REQUEST_INTERVAL_SECONDS,
) -> StreamingQuery:
    """Poll a live feed, fetching ``pages`` pages per trigger into ``table_path`` on an executor.

    Records are then published to ``topics``, if given. The last stored page determines the next
    request, so a restart resumes the same run without refetching stored pages. Each trigger reads
    only the current and previous batches. The query idles once a bounded feed reaches its limit.
    """

    def fetch_next_batch(tick_df: DataFrame, batch_id: int) -> None:
        query_id = _get_query_id(tick_df)
        page_table = PartFolder(spark, table_path)
        previous_part, current_part = (
            f"batches={query_id}-{part_id // _BATCHES_PER_FOLDER}/batch={part_id}"
            for part_id in (batch_id - 1, batch_id)
        )
        if not page_table.has(current_part) and (
            batch_id == 0 or page_table.has(previous_part)
        ):
            if batch_id == 0:
                ranges = web_feeds.plan_initial_ranges(spark, feed, pages)
            else:
                previous_pages = read_table(
                    spark, page_table.part(previous_part), FETCHES_SCHEMA
                )
                ranges = web_feeds.plan_next_ranges(previous_pages, pages)
            if not ranges.isEmpty():
                page_table.add(
                    web_feeds.fetch_ranges(ranges, 1, fetch, pace, {feed.name: feed}),
                    current_part,
                )
        if topics and page_table.has(current_part):
            messages = build_harvest_messages(
                read_table(spark, page_table.part(current_part), FETCHES_SCHEMA)
            )
            topics.publish(messages, f"{query_id}-{batch_id}")

    ticks = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    return for_each_batch(ticks, fetch_next_batch, checkpoint, trigger)


def poll_feeds(
    spark: SparkSession,
    table_path: str,
    topics: Topics,
    checkpoint_root: str,
    sources: Iterable[str] = SOURCES,
    fetch: Fetcher = fetch_http,
    trigger: str | None = TRIGGER_INTERVAL,
    pages: int = PAGES_PER_BATCH,
    pace: float = REQUEST_INTERVAL_SECONDS,
) -> list[StreamingQuery]:
    """Store live feed pages in ``table_path`` and publish their records as they arrive.

    Each feed runs in a separate query, so a slow feed does not block the others.
    """
    return [
        poll_feed(
            spark,
            FEEDS[name],
            table_path,
            f"{checkpoint_root}/{name}",
            fetch,
            trigger,
            topics,
            pages,
            pace,
        )
        for name in validate_sources(sources)
    ]


def poll_ranges(
    ranges: DataFrame,
    topics: Topics,
    parallelism: int = 1,
    fetch: Fetcher = fetch_http,
    pace: float = REQUEST_INTERVAL_SECONDS,
) -> None:
    """Fetch page ranges on the executors and publish them, e.g. to backfill missed pages."""
    with limit_page_batch_size(ranges.sparkSession):
        topics.publish(
            build_harvest_messages(
                web_feeds.fetch_ranges(ranges, parallelism, fetch, pace)
            )
        )
