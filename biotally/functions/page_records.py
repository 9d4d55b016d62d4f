"""Extract records from fetched pages, preserving each record's raw JSON text.

Spark's JSON functions re-serialize nested values, which alters numbers, and they reject very long
strings. Pages are therefore parsed with Python's JSON scanner, in one pass that also extracts IDs.
"""

import json
import re
from collections.abc import Iterator
from contextlib import AbstractContextManager
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from biotally.feeds import FEEDS, Feed
from biotally.session import with_defaults

_ELEMENTS_TYPE = pa.list_(
    pa.struct({"text": pa.string(), "id": pa.string(), "has_id": pa.bool_()})
)

# Pages from unknown sources are assumed to use the default layout.
_FALLBACK_FEED = Feed(name="", url="", id_key="id")

_JSON_WHITE_SPACE = re.compile(r"[ \t\n\r]*")

# Parsed records use several times the memory of their text, so flush after this many characters.
_SLICE_CHARS = 2**20

# Spark's default Arrow batch is up to 64 MB, and a worker holds more than one batch at a time.
_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": str(_SLICE_CHARS)}


class _JsonScanner:
    """Incremental JSON scanner that raises ``ValueError`` on malformed input."""

    def __init__(self, text: str):
        self.text, self.at = text, 0
        self._decoder = json.JSONDecoder(
            parse_int=str, parse_float=str, parse_constant=str
        )

    def peek(self) -> str:
        self.at = _JSON_WHITE_SPACE.match(self.text, self.at).end()
        return self.text[self.at : self.at + 1]

    def take(self, *expected: str) -> str:
        if (token := self.peek()) not in expected:
            raise ValueError(f"Expected one of {expected} at {self.at}")
        self.at += 1
        return token

    def value(self) -> tuple[Any, str]:
        """Decode the next value, keeping numbers as strings, and return it with its raw text."""
        self.peek()
        start = self.at
        value, self.at = self._decoder.raw_decode(self.text, start)
        return value, self.text[start : self.at]

    def entries(self, opening: str, closing: str) -> Iterator[None]:
        """Yield before each array or object entry. The caller must consume the entry."""
        self.take(opening)
        if self.peek() != closing:
            yield
        while self.take(",", closing) == ",":
            yield

    def keys(self) -> Iterator[str]:
        """Yield each key of an object, leaving the scanner positioned at its value."""
        for _ in self.entries("{", "}"):
            if self.peek() != '"':
                raise ValueError(f"Expected a key at {self.at}")
            key, _ = self.value()
            self.take(":")
            yield key

    def members(self) -> dict[str, tuple[Any, str]]:
        return {key: self.value() for key in self.keys()}


def _parse_element(scanner: _JsonScanner, feed: Feed) -> tuple:
    if feed.record_key and scanner.peek() == "{":
        record, text = scanner.members().get(feed.record_key, (None, None))
    else:
        record, text = scanner.value()
    if not (record and isinstance(record, dict)):
        return None if feed.record_key else text, None, False
    record_id = record.get(feed.id_key)
    if not isinstance(record_id, str | None):
        _, record_id = _JsonScanner(text).members()[feed.id_key]
    return text, record_id and record_id.encode(errors="replace"), feed.id_key in record


def _elements(body: str, feed: Feed) -> list[tuple] | None:
    scanner, arrays = _JsonScanner(body), {}
    try:
        for key in scanner.keys():
            if key == feed.array_key and scanner.peek() == "[":
                arrays[key] = [
                    _parse_element(scanner, feed) for _ in scanner.entries("[", "]")
                ]
            else:
                arrays[key] = []
                scanner.value()
        scanner.take("")
    except (ValueError, RecursionError):
        return None
    return arrays.get(feed.array_key, [])


def _cut(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """Yield each page's elements in order, in small output batches regardless of input batch size."""
    for sources, bodies in batches:
        pages, buffered_chars = [], 0
        for source, body in zip(sources, bodies):
            text = body.as_py() or ""
            pages.append(_elements(text, FEEDS.get(source.as_py(), _FALLBACK_FEED)))
            buffered_chars += len(text)
            if buffered_chars >= _SLICE_CHARS:
                yield pa.array(pages, _ELEMENTS_TYPE)
                pages, buffered_chars = [], 0
        if pages:
            yield pa.array(pages, _ELEMENTS_TYPE)


def parse_page_elements(source: Column, body: Column) -> Column:
    """Parse a page's record array, or return null unless the body is one complete JSON object.

    An object without a record array produces an empty array. Each element's ``text`` is the raw
    record, or null if the feed wraps its records and the wrapped value is not a non-empty object.
    ``has_id`` indicates whether the record has the feed's ID key, and ``id`` is that key's value
    as unmodified text.
    """
    parse_udf = F.arrow_udf(_cut, from_arrow_type(_ELEMENTS_TYPE))
    return parse_udf(source, F.try_validate_utf8(body))


def limit_page_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit ``parse_page_elements`` input batches to about 1 MB for queries started in this context.

    Python worker memory then depends on the largest page, which is never split, rather than on
    table size. A batch size explicitly set on the session takes precedence.
    """
    return with_defaults(spark, _BATCH_SETTINGS)
