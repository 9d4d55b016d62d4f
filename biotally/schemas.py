"""Explicit schemas for all inputs, so that no job relies on schema inference."""

OCCURRENCES = (
    "source string, timestamp timestamp, kingdom string, scientific_name string"
)
MESSAGES = "message_id bigint, topic string, partition_id bigint, timestamp timestamp, value binary"
PAGES = (
    "fetch_id bigint, run_id bigint, source string, page int, fetched_at timestamp, "
    "status int, body string"
)
CPU_COUNTERS = "host string, timestamp timestamp, line string"
CPU_LOG_FILES = "file_name string, content string"
REPORT_FILES = "site string, folder string, file_name string, modified_at timestamp, content string"

_WINDOW_LABEL_FIELDS = "window_start string, window_end string"

# Narrow report schemas, keyed by output folder name.
NARROW_REPORTS = {
    "source_counts": f"{_WINDOW_LABEL_FIELDS}, source string, record_count bigint",
    "kingdom_counts": (
        f"{_WINDOW_LABEL_FIELDS}, plant_count bigint, animal_count bigint, fungi_count bigint"
    ),
    "species_counts": f"{_WINDOW_LABEL_FIELDS}, species bigint",
}

WIDE_COUNT_COLUMNS = (
    "plant_records",
    "animal_records",
    "fungi_records",
    "unique_species",
    "total_records",
)
WIDE_REPORT = ", ".join(
    [
        _WINDOW_LABEL_FIELDS,
        "source string",
        *(f"{name} bigint" for name in WIDE_COUNT_COLUMNS),
    ]
)
