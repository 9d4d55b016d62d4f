"""Reports by observation date and location rather than by arrival window."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biotally.feeds import DETAIL_ALIASES, COORDINATE_ALIASES, TAXON_ALIASES
from biotally.functions.measures import wide_report_aggs
from biotally.functions.text import full_match
from biotally.operators.ingest import decode_messages, extract_fields, with_record_id
from biotally.operators.selection import drop_missing_taxonomy
from biotally.operators.shaping import with_columns_no_pushdown

_DATE_ALIASES = {"event_date": DETAIL_ALIASES["event_date"]}
_COORDINATE_PATTERN = r"-?\d+(?:\.\d+)?(?:e-\d+)?"

# Maximum absolute value of each coordinate, in degrees.
_COORDINATE_LIMITS = {"latitude": 90, "longitude": 180}


def year_counts(messages: DataFrame) -> DataFrame:
    """Build the wide report by source and the leading year of ``event_date`` (null if absent)."""
    records = extract_fields(decode_messages(messages), TAXON_ALIASES | _DATE_ALIASES)
    year = F.regexp_substr("event_date", F.lit(r"\A[1-9]\d{3}")).cast("int")
    grouped = drop_missing_taxonomy(records).groupBy(
        year.alias("observed_year"), "source"
    )
    return grouped.agg(*wide_report_aggs())


def _with_coordinates(records: DataFrame) -> DataFrame:
    """Cast the coordinates to double; both are null unless both are well-formed and in range."""
    parsed = {
        name: F.when(
            full_match(F.col(name), _COORDINATE_PATTERN), F.col(name).cast("double")
        )
        for name in _COORDINATE_LIMITS
    }
    lat_in_range, lon_in_range = (
        F.abs(name) <= limit for name, limit in _COORDINATE_LIMITS.items()
    )
    validated = {
        name: F.when(lat_in_range & lon_in_range, F.col(name))
        for name in _COORDINATE_LIMITS
    }
    return with_columns_no_pushdown(records, parsed).withColumns(validated)


def grid_cell_counts(messages: DataFrame, degrees: int = 10) -> DataFrame:
    """Build the wide report by source and grid cell, keyed by the cell's south-west corner.

    Records without valid coordinates form a separate group. ``degrees`` must divide 90.
    """
    if degrees <= 0 or _COORDINATE_LIMITS["latitude"] % degrees:
        raise ValueError(f"Cells of {degrees} degrees do not tile the globe")

    def floor_to_grid(name: str) -> Column:
        lower_bound = (F.floor(F.col(name) / degrees) * degrees).cast("int")
        # Clamp latitude 90 and longitude 180 to the last cell, as there is no cell beyond them.
        return F.when(
            lower_bound == _COORDINATE_LIMITS[name], lower_bound - degrees
        ).otherwise(lower_bound)

    records = extract_fields(
        decode_messages(messages), TAXON_ALIASES | COORDINATE_ALIASES
    )
    return (
        _with_coordinates(drop_missing_taxonomy(records))
        .groupBy(
            floor_to_grid("latitude").alias("south"),
            floor_to_grid("longitude").alias("west"),
            "source",
        )
        .agg(*wide_report_aggs())
    )


def duplicate_observations(messages: DataFrame) -> DataFrame:
    """Find observations with the same name, day and coordinates published under multiple ids.

    Feeds republish each other's data, and deduplicating by id does not catch these duplicates.
    Returns one row per observation, with the source and id of the record that was sent first.
    """
    observation_key = ["scientific_name", "event_day", "latitude", "longitude"]
    aliases = (
        {"scientific_name": TAXON_ALIASES["scientific_name"]}
        | _DATE_ALIASES
        | COORDINATE_ALIASES
    )
    earliest = F.min(F.struct("timestamp", "source", "record_id"))
    return (
        _with_coordinates(
            with_record_id(extract_fields(decode_messages(messages), aliases))
        )
        .withColumn(
            "event_day", F.regexp_substr("event_date", F.lit(r"\A[1-9]\d{3}-\d\d-\d\d"))
        )
        .dropna(subset=[*observation_key, "record_id"])
        .groupBy(*observation_key, "source", "record_id")
        .agg(F.min("timestamp").alias("timestamp"))
        .groupBy(*observation_key)
        .agg(
            F.count("*").alias("record_count"),
            (F.min("source") != F.max("source")).alias("across_feeds"),
            earliest["source"].alias("first_source"),
            earliest["record_id"].alias("first_record_id"),
        )
        .filter(F.col("record_count") > 1)
    )
