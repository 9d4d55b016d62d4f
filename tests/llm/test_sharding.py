"""Test that sharding produces exact shard sizes, preserves all rows and shuffles uniformly."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from biotally.llm import sharding
from tests.helpers import get_executed_plan, sort_rows, collect_sorted_rows
from tests.llm.corpora import (
    assert_extra_columns_intact,
    assert_no_python_udfs,
    make_documents_df,
    with_clashing_columns,
)


def test_communication_matrix_follows_hypergeometric_distribution():
    top_left_counts = Counter(
        sharding.sample_communication_matrix([2, 4], 2, seed)[0, 0]
        for seed in range(3000)
    )
    assert [top_left_counts[count] / 3000 for count in range(3)] == pytest.approx(
        [0.2, 0.6, 0.2], abs=0.03
    )


def test_communication_matrix_has_exact_marginals_and_expected_variance_at_scale():
    sizes = [2 * 10**9, 0, 2 * 10**9 + 1]
    matrices = [
        sharding.sample_communication_matrix(sizes, 2, seed) for seed in range(60)
    ]
    for matrix in matrices:
        assert matrix.sum(axis=1).tolist() == sizes
        assert matrix.sum(axis=0).tolist() == [2 * 10**9 + 1, 2 * 10**9]
    z_scores = [(matrix[0, 0] - 10**9) / (4e9 / 16) ** 0.5 for matrix in matrices]
    assert abs(np.mean(z_scores)) < 0.5 and 0.7 < np.std(z_scores) < 1.3


def test_assigns_all_edge_case_rows_to_contiguous_slots(spark):
    data = [(1, "same")] * 40 + [(None, None), (2, ""), (3, "long " * 300_000)]
    docs = with_clashing_columns(make_documents_df(spark, data)).withColumn(
        "Shard", F.lit("mine")
    )
    sharded_df = sharding.shuffle_into_shards(docs, 8)
    rows = sharded_df.collect()
    assert sort_rows((row.doc_id, row.text) for row in rows) == sort_rows(data)
    assert sorted((row.shard, row.slot) for row in rows) == [
        (shard, slot) for shard in range(8) for slot in range(6 if shard < 3 else 5)
    ]
    assert_extra_columns_intact(rows)
    assert_no_python_udfs(sharded_df)


def test_shard_and_slot_are_independent_of_input_order(spark):
    def shuffle_with_seed(seed):
        return np.array(
            collect_sorted_rows(
                sharding.shuffle_into_shards(spark.range(0, 8000, 1, 5), 4, seed)
            )
        )

    row_ids, shards, slots = shuffle_with_seed(0).T
    bin_counts = np.histogram2d(row_ids, shards * 2000 + slots, bins=20)[0]
    # Chi-squared test with 361 degrees of freedom; the bounds are four standard deviations from the mean.
    assert 253 < ((bin_counts - 20) ** 2 / 20).sum() < 469
    assert (shuffle_with_seed(0)[:, 2] == slots).all() and (
        shuffle_with_seed(1)[:, 2] != slots
    ).any()


@pytest.mark.parametrize("count", [0, 3])
def test_fewer_rows_than_shards(spark, count):
    sharded_df = sharding.shuffle_into_shards(spark.range(count), 8)
    assert collect_sorted_rows(sharded_df.select("shard", "slot")) == [
        (shard, 0) for shard in range(count)
    ]


def test_single_shard_is_written_by_multiple_tasks(spark, settings, tmp_path):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    sharded_df = sharding.shuffle_into_shards(spark.range(4000), 1)
    assert "SinglePartition" not in get_executed_plan(sharded_df)
    sharding.write_shards(sharded_df, str(tmp_path / "shards"))
    assert len(list(tmp_path.glob("shards/shard=0/*.parquet"))) == 8
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_sorted_rows(
        written_df.select(*sharded_df.columns)
    ) == collect_sorted_rows(sharded_df)
