"""Tests for physical plan properties that determine whether a job scales."""

import re

import pytest
from pyspark.sql import functions as F

from biotally.operators import ingest, kingdoms, window_reports
from biotally.plans.catalog import JOBS
from biotally.sources.tables import TABLE_SCHEMAS, Tables
from tests.helpers import get_executed_plan


@pytest.fixture
def plan_of(spark, data_dir):
    return lambda job: get_executed_plan(JOBS[job](spark, data_dir))


def extract_shuffle_keys(plan):
    """Return the key columns of each hash shuffle, ordered from the scan upwards."""
    partition_exprs = re.findall(r"[+:]- Exchange hashpartitioning\((.*), \d+\),", plan)
    return [set(re.findall(r"(\w+)#\d+", expr)) for expr in reversed(partition_exprs)]


@pytest.mark.parametrize("parser", [ingest.ingest_strict, ingest.ingest_tolerant])
def test_ingest_avoids_python_udfs_shuffles_and_parsing_in_filters(
    spark, data_dir, parser
):
    occurrences_df = parser(Tables(spark, data_dir).subscribed_messages())
    plan = get_executed_plan(occurrences_df.filter(F.col("kingdom") == "fungi"))
    assert not re.search("Python|Arrow|Exchange", plan)
    assert not re.search(r"Filter .*from_json", plan)
    assert plan.count("from_json") == (1 if parser is ingest.ingest_strict else 2)


@pytest.mark.parametrize(
    "job, columns",
    [
        ("source_counts", {"source", "timestamp"}),
        ("kingdom_counts", {"kingdom", "timestamp"}),
        ("binomial_groups", {"scientific_name"}),
        ("alias_usage", {"topic", "value"}),
        ("late_message_profile", {"message_id", "topic", "partition_id", "timestamp"}),
    ],
)
def test_unused_columns_are_pruned(plan_of, job, columns):
    read_schemas = "".join(re.findall(r"ReadSchema: struct(.*)", plan_of(job)))
    assert set(re.findall(r"(\w+):", read_schemas)) == columns


@pytest.mark.parametrize(
    "job, pushed",
    [
        ("extract_record_details", "In(topic"),
        ("count_by_source", "EqualTo(folder,source_counts)"),
        ("cpu_log_load", "StringEndsWith(file_name,_cpu.csv)"),
        ("harvest_missing_pages", "In(source"),
    ],
)
def test_filters_are_pushed_down_to_scan(plan_of, job, pushed):
    assert pushed in plan_of(job)


@pytest.mark.parametrize(
    "job",
    [
        "window_rollup",
        "top_species",
        "window_gap_fill",
        "throughput_anomalies",
        "repeated_record_counts",
        "identification_changes",
        "cpu_counter_faults",
        "cpu_busy_episodes",
    ],
)
def test_scans_table_once_without_single_partition_or_cross_join(plan_of, job):
    plan = plan_of(job)
    assert plan.count("FileScan") == 1
    assert not re.search("SinglePartition|CartesianProduct|NestedLoop", plan)


def test_exact_distinct_count_shuffles_by_name_first(spark, data_dir):
    summary_df = window_reports.window_summary(
        Tables(spark, data_dir).read("occurrences")
    )
    first_shuffle_keys, second_shuffle_keys = extract_shuffle_keys(
        get_executed_plan(summary_df)
    )
    assert first_shuffle_keys - second_shuffle_keys == {"scientific_name"}


def test_approximate_counts_do_not_shuffle_by_name(plan_of):
    assert extract_shuffle_keys(plan_of("frequent_species_approx")) == [{"source"}]


def test_top_species_applies_partial_limit_before_shuffle(plan_of):
    assert re.search(r"WindowGroupLimit .* 5, Partial", plan_of("top_species"))


def test_backfill_uses_skew_join_when_broadcast_is_disabled(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "64",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        }
    )
    occurrences_df = spark.range(60_000, numPartitions=4).selectExpr(
        "timestamp_seconds(hash(id)) AS timestamp",
        "if(id % 7 = 0, 'fungi', NULL) AS kingdom",
        "if(id % 3 = 0, 'hot', string(id % 1000)) AS scientific_name",
    )
    assert "skew=true" in get_executed_plan(kingdoms.backfill_kingdoms(occurrences_df))


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.1"])
def test_small_tables_are_not_shuffled_on_read(spark, data_root, scale):
    for table_name in TABLE_SCHEMAS:
        df = Tables(spark, f"{data_root}/{scale}").read(table_name)
        assert "Exchange" not in df._jdf.queryExecution().executedPlan().toString()
