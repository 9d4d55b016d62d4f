"""Poll paginated web feeds. Every request, even a failed one, yields a ``FETCHES_SCHEMA`` row.

This module only handles pagination. ``operators.pages`` splits the pages into records.
"""

import http.client
import json
import math
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, replace
from itertools import chain, islice

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from biotally import schemas
from biotally.feeds import FEEDS, Feed

TIMEOUT_SECONDS = 30
REQUEST_INTERVAL_SECONDS = 5

# A fetched page plus the next request's pagination state; next_page is null once a run has ended.
FETCHES_SCHEMA = f"{schemas.PAGES}, next_page int, next_cursor string"

# A fetch ID is the request time in microseconds, plus this many low bits for the partition ID.
_PARTITION_BITS = 10

# A page can be several megabytes, so each task buffers only a few per Arrow batch.
_PAGES_PER_BATCH = 16


@dataclass(frozen=True)
class Request:
    """A request for one page of a feed, including the run's current cursor."""

    feed: Feed
    run_id: int
    page: int = 0
    cursor: str | None = None

    @property
    def url(self) -> str:
        url = self.feed.url.format(
            size=self.feed.page_size, offset=self.page * self.feed.page_size
        )
        if self.cursor and self.feed.cursor_parameter:
            url += "&" + urllib.parse.urlencode(
                {self.feed.cursor_parameter: self.cursor}
            )
        return url

    @property
    def beyond_limit(self) -> bool:
        return self.feed.page_limit is not None and self.page >= self.feed.page_limit


@dataclass(frozen=True)
class Answer:
    """An HTTP response from a feed. Both fields are ``None`` if no response was received."""

    status: int | None = None
    body: str | None = None

    def elements(self, feed: Feed) -> list | None:
        """Return the page's records, which may be empty, or ``None`` if the fetch failed."""
        if self.status is None or self.status >= 400:
            return None
        try:
            payload = json.loads(self.body or "", parse_int=str, parse_float=str)
        except (ValueError, RecursionError):
            return None
        if not isinstance(payload, dict):
            return None
        records = payload.get(feed.array_key)
        return records if isinstance(records, list) else []


Fetcher = Callable[[Request], Answer]


def fetch_http(request: Request) -> Answer:
    """Fetch a page over HTTP. Return an empty ``Answer`` on a timeout or connection error."""
    try:
        with urllib.request.urlopen(request.url, timeout=TIMEOUT_SECONDS) as response:
            return Answer(response.status, response.read().decode(errors="replace"))
    except urllib.error.HTTPError as exc:
        return Answer(exc.code)
    except (OSError, http.client.HTTPException):
        return Answer()


def build_next_request(request: Request, response: Answer) -> Request:
    """Build the next request from a response, following the pagination rules in ``Feed``."""
    feed = request.feed
    records = response.elements(feed)
    if feed.page_limit is None and not records:
        return request if records is None else replace(request, page=0, cursor=None)
    records_with_id = [
        r for r in records or () if isinstance(r, dict) and feed.id_key in r
    ]
    if feed.cursor_parameter and records_with_id:
        last_id = records_with_id[-1][feed.id_key]
        request = replace(
            request, cursor=None if last_id in (None, "") else str(last_id)
        )
    return replace(request, page=request.page + 1)


def _paginate_range(
    feed: Feed, page_range: dict, fetch: Fetcher, pace: float
) -> Iterator[dict]:
    """Fetch a page range sequentially, deriving each request from the previous response."""
    first_page = page_range["first_page"]
    request = Request(feed, page_range["run_id"], first_page, page_range.get("cursor"))
    partition_id = TaskContext.get().partitionId() % 2**_PARTITION_BITS
    for _ in range(first_page, page_range["last_page"] + 1):
        if request.beyond_limit:
            return
        timestamp_micros = time.time_ns() // 1_000
        response = fetch(request)
        sent_request = request
        request = build_next_request(request, response)
        yield {
            "fetch_id": timestamp_micros << _PARTITION_BITS | partition_id,
            "run_id": sent_request.run_id,
            "source": feed.name,
            "page": sent_request.page,
            "fetched_at": timestamp_micros,
            "status": response.status,
            "body": response.body,
            "next_page": None if request.beyond_limit else request.page,
            "next_cursor": request.cursor,
        }
        time.sleep(pace)


def fetch_ranges(
    ranges_df: DataFrame,
    num_tasks: int = 1,
    fetch: Fetcher = fetch_http,
    pace: float = REQUEST_INTERVAL_SECONDS,
    feeds: Mapping[str, Feed] = FEEDS,
) -> DataFrame:
    """Fetch the page ranges in ``ranges_df``.

    Each range has ``run_id``, ``source``, ``first_page``, ``last_page`` and an optional ``cursor``.
    It is allowed one request per page; on an unbounded feed, retries and restarts from page 0 also
    count against that limit. ``num_tasks`` tasks fetch in parallel, each sleeping ``pace`` seconds
    after a request. Every Spark action repeats the requests, so write or publish the result once.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(FETCHES_SCHEMA))

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pages = chain.from_iterable(
            _paginate_range(feeds[page_range["source"]], page_range, fetch, pace)
            for batch in batches
            for page_range in batch.to_pylist()
        )
        while page_batch := list(islice(pages, _PAGES_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(page_batch, arrow_schema)

    return ranges_df.repartition(num_tasks).mapInArrow(fetch_partition, FETCHES_SCHEMA)


def plan_initial_ranges(
    spark: SparkSession, feed: Feed, num_pages: int, num_tasks: int = 1
) -> DataFrame:
    """Split a feed's first ``num_pages`` pages into one range per task, under a new run ID."""
    range_size = math.ceil(num_pages / num_tasks)
    return spark.range(0, num_pages, range_size, numPartitions=1).select(
        F.lit(time.time_ns()).alias("run_id"),
        F.lit(feed.name).alias("source"),
        F.col("id").alias("first_page"),
        (F.least(F.col("id") + range_size, F.lit(num_pages)) - 1).alias("last_page"),
    )


def plan_next_ranges(fetches_df: DataFrame, num_pages: int = 1) -> DataFrame:
    """Return the range of ``num_pages`` pages following each unfinished run's latest fetch."""
    first_page = F.col("last.next_page")
    return (
        fetches_df.groupBy("run_id", "source")
        .agg(F.max_by(F.struct("next_page", "next_cursor"), "fetch_id").alias("last"))
        .where(first_page.isNotNull())
        .select(
            "run_id",
            "source",
            first_page.alias("first_page"),
            (first_page + num_pages - 1).alias("last_page"),
            F.col("last.next_cursor").alias("cursor"),
        )
    )


def read_pages(
    spark: SparkSession,
    feed: Feed,
    num_pages: int | None = None,
    num_tasks: int = 1,
    fetch: Fetcher = fetch_http,
    pace: float = REQUEST_INTERVAL_SECONDS,
) -> DataFrame:
    """Read a feed's first ``num_pages`` pages in a new run, defaulting to its page limit."""
    total_pages = num_pages or feed.page_limit
    if total_pages is None:
        raise ValueError(f"{feed.name} has no last page; say how many pages to read")
    return fetch_ranges(
        plan_initial_ranges(spark, feed, total_pages, num_tasks),
        num_tasks,
        fetch,
        pace,
        {feed.name: feed},
    )
