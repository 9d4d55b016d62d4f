"""Verify that chunked window operations match a single window partitioned by key."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from biotally.operators.sequences import ChunkedOrder, with_global_row_number
from biotally.storage import Scratch
from tests.helpers import make_df, collect_sorted_rows


@pytest.mark.parametrize("bits", [0, 3, 40, None])
def test_results_are_independent_of_chunk_size(spark, bits):
    rng = random.Random(bits or 0)
    keys = ["hot", "hot", "cold", None]
    rows = [
        (rng.choice(keys), position, rng.choice([None] * 3 + [position % 17]))
        for position in rng.sample(range(-500, 500), 600)
    ]
    df = make_df(spark, rows, "key string, place long, value long")
    value_col = F.col("value")
    if bits is None:
        order = ChunkedOrder.by_id(df, ["key"], "place")
    else:
        order = ChunkedOrder(["key"], "place", F.shiftright("place", bits))
    key_window = Window.partitionBy("key").orderBy("place")
    preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    for chunked_op, expected_col in [
        (order.previous, F.last(value_col, ignorenulls=True).over(preceding_window)),
        (order.running_sum, F.sum(value_col).over(key_window)),
        (order.running_max, F.max(value_col).over(key_window)),
    ]:
        assert collect_sorted_rows(
            chunked_op(df, result=value_col)
        ) == collect_sorted_rows(df.withColumn("result", expected_col))


@pytest.mark.parametrize(
    "ids", ["id", "(1700000000000000 + id * 5000000) * 1024", "id * id * id"]
)
def test_chunks_are_balanced_regardless_of_id_distribution(spark, ids):
    fetches_df = spark.range(20_000).selectExpr("1 AS run_id", f"{ids} AS fetch_id")
    chunk_col = ChunkedOrder.by_id(fetches_df, ["run_id"], "fetch_id").chunk
    sizes = [size for _, size in fetches_df.groupBy(chunk_col).count().collect()]
    assert len(sizes) == 32 and max(sizes) < 2 * 20_000 / 32


def test_chunked_running_sum_handles_empty_input(spark):
    df = make_df(spark, [], "key string, place long")
    assert (
        ChunkedOrder.by_id(df, ["key"], "place").running_sum(df, n=F.lit(1)).isEmpty()
    )


def test_rows_are_numbered_across_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    with Scratch(spark) as scratch:
        actual = collect_sorted_rows(
            with_global_row_number(spark.range(1000), [F.desc("id")], "rank", scratch)
        )
    assert actual == [(row_id, 999 - row_id) for row_id in range(1000)]
