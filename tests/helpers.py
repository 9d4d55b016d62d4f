"""Helpers for building test inputs and comparing results."""

import json
import math
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa

from biotally import schemas
from biotally.sources.tables import TABLE_SCHEMAS

NOON = datetime(2024, 1, 1, 12, tzinfo=timezone.utc)


def at(seconds):
    """Return the timestamp ``seconds`` after 2024-01-01 12:00 UTC."""
    return NOON + timedelta(seconds=seconds)


def parse_utc(text):
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def encode_payload(value):
    """Encode strings as UTF-8 and other values as JSON, passing bytes and None through."""
    if value is None or isinstance(value, bytes):
        return value
    return (value if isinstance(value, str) else json.dumps(value)).encode()


def make_df(spark, data, schema):
    """Create a DataFrame from tuples via Arrow, so reading it needs no Python worker."""
    arrow_schema = spark.createDataFrame([], schema).limit(0).toArrow().schema
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in data], arrow_schema
    )
    return spark.createDataFrame(table, schema)


def make_message(message_id, value, topic="gbif", seconds=0, partition=0):
    return (message_id, topic, partition, at(seconds), encode_payload(value))


def make_messages_df(spark, values, topic="gbif"):
    """Create one message per value, using its index as the ID and time offset in seconds."""
    messages = [
        make_message(index, value, topic, index) for index, value in enumerate(values)
    ]
    return make_df(spark, messages, schemas.MESSAGES)


def append_rows(spark, data_dir, table_name, data):
    """Append rows to a table in ``data_dir`` as a single Parquet file."""
    df = (
        make_df(spark, data, TABLE_SCHEMAS[table_name])
        if isinstance(data, list)
        else data
    )
    df.coalesce(1).write.parquet(f"{data_dir}/{table_name}.parquet", "append")


def _to_tuples(table):
    def normalise_timestamp(value):
        if isinstance(value, datetime):
            return (
                value.astimezone(timezone.utc)
                if value.tzinfo
                else parse_utc(value.isoformat())
            )
        return value

    columns = (
        [normalise_timestamp(value) for value in column.to_pylist()]
        for column in table.columns
    )
    return list(zip(*columns))


def sort_rows(rows):
    """Sort tuples with nulls first, comparing float columns last as they may differ slightly."""

    def sort_key(row):
        cells = [(value is not None, value) for value in row]
        return [
            cell for index, cell in enumerate(cells) if index not in float_indices
        ], cells

    rows = list(rows)
    float_indices = {
        i for row in rows for i, value in enumerate(row) if isinstance(value, float)
    }
    return sorted(rows, key=sort_key)


def collect_rows(df):
    """Collect a DataFrame's rows as tuples, with timestamps in UTC."""
    return _to_tuples(df.toArrow())


def collect_sorted_rows(df):
    return sort_rows(collect_rows(df))


def _run_sql(data_dir, sql):
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            if path.stem in sql:
                conn.read_parquet(str(file_pattern)).create_view(path.stem)
        return pa.table(conn.sql(sql))


def query_sorted_rows(data_dir, sql):
    """Run a DuckDB query against the tables in ``data_dir`` and return the sorted rows."""
    return sort_rows(_to_tuples(_run_sql(data_dir, sql)))


def assert_same_rows(actual, expected):
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        for a, b in zip(actual_row, expected_row, strict=True):
            both_floats = isinstance(a, float) and isinstance(b, float)
            is_equal = (
                math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
                if both_floats
                else a == b
            )
            assert is_equal, f"{actual_row} != {expected_row}"


def _normalise_json(table):
    """Normalise JSON whitespace and escaping in the string column ``value``, if present."""
    index = table.schema.get_field_index("value")
    if index < 0:
        return table
    normalised = [json.dumps(json.loads(text)) for text in table["value"].to_pylist()]
    return table.set_column(index, "value", pa.array(normalised, pa.string()))


def assert_matches_sql(df, data_dir, sql, check_row_order=False):
    """Assert that a DataFrame's column names, types and rows match a DuckDB query result."""

    def get_schema(table):
        return [(field.name, str(field.type).split("[")[0]) for field in table.schema]

    def get_rows(table):
        rows = _to_tuples(_normalise_json(table))
        return rows if check_row_order else sort_rows(rows)

    actual = df.toArrow()
    expected = _run_sql(data_dir, sql)
    assert get_schema(actual) == get_schema(expected)
    assert_same_rows(get_rows(actual), get_rows(expected))


def get_executed_plan(df):
    """Execute a DataFrame and return its final physical plan."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.split("== Initial Plan ==")[0]


def find_connected_components(edges):
    """Return the connected components of an edge list as sets of nodes."""
    component_by_node = {}
    for a, b in edges:
        smaller, larger = sorted(
            (component_by_node.setdefault(node, {node}) for node in (a, b)), key=len
        )
        larger |= smaller
        component_by_node.update(dict.fromkeys(smaller, larger))
    return list(
        {id(component): component for component in component_by_node.values()}.values()
    )
