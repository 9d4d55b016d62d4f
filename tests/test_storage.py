"""Tests for scratch storage and keyed table upserts."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from biotally import storage
from biotally.operators.graphs import connected_components, follow_chains
from biotally.sinks.keyed_table import KeyedTable
from biotally.storage import materialize, shared_folder
from tests.helpers import make_df, collect_sorted_rows

KEY_VALUE_SCHEMA = "key string, value bigint"


def make_fake_session(master, conf):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_shared_folder_uses_session_config():
    cluster_session = make_fake_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///work/"}
    )
    assert shared_folder(cluster_session) == "hdfs:///work"


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(make_fake_session("yarn", {}))


def test_materialized_rows_are_read_from_shared_folder(spark):
    materialized_df = materialize(spark.range(3))
    assert collect_sorted_rows(materialized_df) == [(0,), (1,), (2,)]
    assert all(
        shared_folder(spark).removeprefix("file:") in file
        for file in materialized_df.inputFiles()
    )


def test_upsert_keeps_latest_row_and_ignores_duplicate_load_id(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    assert (table.last_load(), collect_sorted_rows(table.read())) == (None, [])
    table.upsert(make_df(spark, [("a", 1), ("b", 1), (None, 1)], KEY_VALUE_SCHEMA), 9)
    table.upsert(
        make_df(spark, [("b", None), ("c", 2), (None, 2)], KEY_VALUE_SCHEMA), 10
    )
    table.upsert(make_df(spark, [("a", 99)], KEY_VALUE_SCHEMA), 10)
    assert collect_sorted_rows(table.read()) == [
        (None, 2),
        ("a", 1),
        ("b", None),
        ("c", 2),
    ]


def test_failed_upsert_commits_no_rows_and_can_be_retried(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    valid_df = spark.range(8).selectExpr("string(id) AS key", "id AS value")
    with pytest.raises(Exception, match="made to fail"):
        table.upsert(
            valid_df.filter(F.assert_true(F.col("value") < 7, "made to fail").isNull()),
            0,
        )
    assert collect_sorted_rows(table.read()) == []
    table.upsert(valid_df, 0)
    assert table.read().count() == 8


def test_compaction_preserves_rows_and_deletes_only_current_writer_dirs(
    spark, tmp_path
):
    def make_writer():
        def sum_by_key(df):
            return df.groupBy("key").agg(F.sum("value").alias("value"))

        return KeyedTable(
            spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], sum_by_key, merge_every=2
        )

    batch_df = make_df(spark, [("a", 1)], KEY_VALUE_SCHEMA)
    make_writer().upsert(batch_df, 0)
    table = make_writer()
    for load_id in range(1, 6):
        table.upsert(batch_df, load_id)
        table.upsert(batch_df, load_id)
        assert collect_sorted_rows(table.read()) == [("a", load_id + 1)]
    previous_writer_dirs = {"loads_0_0_0"}
    last_compaction_dirs = {"loads_0_1_1", "loads_2_3_1"}
    assert {
        Path(path).name for path in table.superseded()
    } == previous_writer_dirs | last_compaction_dirs


def test_repeated_compaction_keeps_latest_row_per_key(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], merge_every=2)
    expected = {}
    for load_id in range(-1, 12):
        updates = {"always": load_id, f"now and then {load_id % 5}": load_id}
        table.upsert(make_df(spark, updates.items(), KEY_VALUE_SCHEMA), load_id)
        expected |= updates
    assert dict(collect_sorted_rows(table.read())) == expected
    assert len({Path(file).parent for file in table.read().inputFiles()}) <= 5


def test_partitioned_read_merges_only_requested_partitions(spark, tmp_path):
    schema = "hour long, value long"
    table = KeyedTable(
        spark, str(tmp_path), schema, ["hour"], merge_every=2, partition_by="hour"
    )
    for load_id in range(3):
        table.upsert(
            make_df(spark, [(-1, load_id), (load_id, load_id)], schema), load_id
        )
    assert collect_sorted_rows(table.read([-1, 1, 9])) == [(-1, 2), (1, 1)]
    assert (collect_sorted_rows(table.read([])), table.read().count()) == ([], 4)


def test_partition_pruning_applies_to_every_load(spark, tmp_path):
    schema = "hour long, value long"
    table = KeyedTable(spark, str(tmp_path), schema, ["hour"], partition_by="hour")
    for load_id, updates in enumerate(
        [[(1, 0), (2, 0), (None, 0)], [], [(1, 2), (3, 2)]]
    ):
        table.upsert(make_df(spark, updates, schema), load_id)
    assert collect_sorted_rows(table.read()) == [(None, 0), (1, 2), (2, 0), (3, 2)]
    # Deliberately corrupt this file so the read fails unless its partition is pruned.
    next(tmp_path.glob("*/partition=2/*.parquet")).write_text("not Parquet")
    pruned_df = table.rows_before(3, [1, 3])
    plan = pruned_df._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"PartitionFilters: \[partition#\w+ IN \(1,3\)\]", plan)) == 2
    assert collect_sorted_rows(pruned_df) == [(1, 0), (1, 2), (3, 2)]


def test_scratch_cleanup_deletes_only_scratch_tables(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(storage, "shared_folder", lambda session: str(tmp_path))
    (tmp_path / "mine").mkdir()
    with storage.Scratch(spark) as scratch:
        first_df = scratch.store(spark.range(1))
        second_df = scratch.store(spark.range(2))
        scratch.release(first_df)
        assert (len(list(tmp_path.iterdir())), second_df.count()) == (2, 2)
    assert [path.name for path in tmp_path.iterdir()] == ["mine"]


def test_graph_operators_clean_up_intermediate_tables(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(storage, "shared_folder", lambda session: str(tmp_path))
    edges_df = spark.range(20).select("id", F.col("id") + 1)
    assert connected_components(edges_df.toDF("a", "b")).count() == 21
    assert follow_chains(edges_df).count() == 20
    assert len(list(tmp_path.iterdir())) == 2
