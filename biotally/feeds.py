"""Occurrence feed definitions: endpoints, pagination settings and field mappings."""

from collections.abc import Iterable
from dataclasses import dataclass

# JSON key of a page's record array, unless the feed overrides it.
DEFAULT_ARRAY_KEY = "results"


@dataclass(frozen=True)
class Feed:
    """A paginated web feed whose records are published to the topic of the same name.

    Each page has an array under ``array_key``. Each element is a record, or wraps one under
    ``record_key``. If ``cursor_parameter`` is set, requests also pass the last seen ID.

    A feed with a ``page_limit`` is read once, and failed pages are skipped. A feed without one is
    polled indefinitely: failed pages are retried, and an empty page resets the offset to 0.
    """

    name: str
    url: str
    id_key: str
    array_key: str = DEFAULT_ARRAY_KEY
    record_key: str | None = None
    page_size: int = 300
    page_limit: int | None = None
    cursor_parameter: str | None = None


# The providers' public search endpoints and response layouts.
IDIGBIO = Feed(
    name="idigbio",
    url="https://search.idigbio.org/v2/search/records?limit={size}&offset={offset}&sort=uuid",
    id_key="dwc:occurrenceID",
    array_key="items",
    record_key="data",
    page_limit=720,
)
GBIF = Feed(
    name="gbif",
    url="https://api.gbif.org/v1/occurrence/search?limit={size}&offset={offset}&shuffle=40",
    id_key="key",
)
OBIS = Feed(
    name="obis",
    url="https://api.obis.org/occurrence?size={size}&offset={offset}&shuffle=40",
    id_key="id",
    page_limit=720,
    cursor_parameter="after",
)

FEEDS = {feed.name: feed for feed in (IDIGBIO, GBIF, OBIS)}
SOURCES = tuple(FEEDS)

# Case-sensitive keys read by the strict parser, in priority order.
STRICT_KEYS = {
    "kingdom": ("dwc:kingdom", "kingdom"),
    "scientific_name": ("dwc:scientificName", "scientificname"),
}

# Case-insensitive keys read by the tolerant parser, in priority order.
TAXON_ALIASES = {
    "kingdom": ("dwc:kingdom", "kingdom", "taxonkingdom", "taxon_kingdom"),
    "scientific_name": (
        "dwc:scientificname",
        "scientificname",
        "scientific_name",
        "acceptedscientificname",
        "canonicalname",
        "taxonname",
        "species",
    ),
}
DETAIL_ALIASES = {
    "record_id": ("dwc:occurrenceid", "key", "id"),
    "event_date": ("dwc:eventdate", "eventdate"),
    "country": ("dwc:countrycode", "countrycode"),
    "basis": ("dwc:basisofrecord", "basisofrecord"),
}
COORDINATE_ALIASES = {
    "latitude": ("dwc:decimallatitude", "decimallatitude"),
    "longitude": ("dwc:decimallongitude", "decimallongitude"),
}

# Some records nest their fields in an object under this key.
WRAPPER_KEY = "data"


def validate_sources(sources: Iterable[str]) -> list[str]:
    """Return the distinct sources in input order, or raise ``ValueError`` if any is unknown."""
    distinct_sources = list(dict.fromkeys(sources))
    unknown = [name for name in distinct_sources if name not in FEEDS]
    if unknown:
        raise ValueError(f"Unknown sources {unknown}; choose from {list(SOURCES)}")
    return distinct_sources
