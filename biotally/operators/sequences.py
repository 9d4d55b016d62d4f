"""Lagged values and running aggregates per key, without shuffling a whole key to one task."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from biotally.functions.arrays import bisect_right
from biotally.functions.times import floor_time
from biotally.session import get_shuffle_partitions
from biotally.storage import Scratch

Aggregate = Callable[[Column], Column]

# Chunks are hash-partitioned, so several per task are needed to balance the load.
CHUNKS_PER_TASK = 4

# Number of low bits that ``monotonically_increasing_id`` uses for the row index in a partition.
_ROW_BITS = 33


def with_partition_positions(df: DataFrame) -> DataFrame:
    """Add each row's ``partition`` ID and its zero-based index in that partition as ``place``.

    The values are stable only once the result is materialised.
    """
    row_index = F.monotonically_increasing_id() % 2**_ROW_BITS
    return df.withColumns({"partition": F.spark_partition_id(), "place": row_index})


def with_partition_offsets(df: DataFrame, amount: Column) -> DataFrame:
    """Add ``partition_offset``, the sum of ``amount`` over all rows with a lower ``partition``.

    The single-task running sum and the broadcast handle only one value per partition.
    """
    running_total = F.sum("total").over(Window.orderBy("partition"))
    offsets_df = (
        df.groupBy("partition")
        .agg(F.sum(amount).alias("total"))
        .select("partition", (running_total - F.col("total")).alias("partition_offset"))
    )
    return df.join(F.broadcast(offsets_df), "partition")


def with_global_row_number(
    df: DataFrame, order_by: list[Column | str], output_col: str, scratch: Scratch
) -> DataFrame:
    """Add a zero-based global row number in the given order, using a distributed sort."""
    indexed_df = scratch.store(with_partition_positions(df.orderBy(*order_by)))
    row_number = F.col("partition_offset") + F.col("place")
    return with_partition_offsets(indexed_df, F.lit(1)).select(
        *df.columns, row_number.alias(output_col)
    )


def _array_literal(values: list, element_type: str) -> Column:
    """Build a constant array that is a single query plan node regardless of its length."""
    return F.split(F.lit(",".join(map(str, values))), ",").try_cast(
        f"array<{element_type}>"
    )


@dataclass(frozen=True)
class ChunkedOrder:
    """Per-key window operations, ordered by a column that must be non-null and unique per key.

    Each key's rows are split into consecutive chunks that are processed in parallel. Each chunk is
    first reduced to a partial aggregate. Only these aggregates are scanned per key, and the result
    for all preceding chunks is prepended to each chunk as a seed row. The input is read twice, so
    materialise it if it is expensive to compute.
    """

    keys: list[str]
    order: str
    chunk: Column

    @classmethod
    def by_time(cls, keys: list[str], order: str, chunk_seconds: int) -> "ChunkedOrder":
        """Order by a timestamp column, in chunks spanning ``chunk_seconds`` each."""
        return cls(keys, order, floor_time(F.col(order), chunk_seconds))

    @classmethod
    def by_id(cls, df: DataFrame, keys: list[str], order: str) -> "ChunkedOrder":
        """Order by an integer column, splitting ``df`` into chunks of roughly equal size.

        Chunk boundaries are approximate quantiles of the IDs, computed in one pass over that
        column, so the IDs need not be dense. Each key has at most a few chunks per task.
        """
        num_chunks = CHUNKS_PER_TASK * get_shuffle_partitions(df.sparkSession)
        percentiles = _array_literal(
            [i / num_chunks for i in range(1, num_chunks)], "double"
        )
        bounds = (
            df.select(F.percentile_approx(order, percentiles, 4 * num_chunks)).first()[
                0
            ]
            or []
        )
        return cls(
            keys,
            order,
            bisect_right(_array_literal(bounds, "long"), F.col(order), num_chunks),
        )

    def previous(self, df: DataFrame, **exprs: Column) -> DataFrame:
        """Add each expression's last non-null value before the current row."""

        def last_in_chunk(value: Column) -> Column:
            return F.max_by(value, F.when(value.isNotNull(), F.col(self.order)))

        def last_non_null(value: Column) -> Column:
            return F.last(value, ignorenulls=True)

        return self._scan(df, exprs, last_in_chunk, last_non_null, frame_end=-1)

    def running_sum(self, df: DataFrame, **exprs: Column) -> DataFrame:
        """Add each expression's running sum, including the current row."""
        return self._scan(df, exprs, F.sum, F.sum, frame_end=Window.currentRow)

    def running_max(self, df: DataFrame, **exprs: Column) -> DataFrame:
        """Add each expression's running maximum, including the current row."""
        return self._scan(df, exprs, F.max, F.max, frame_end=Window.currentRow)

    def _scan(
        self,
        df: DataFrame,
        exprs: Mapping[str, Column],
        chunk_agg: Aggregate,
        running_agg: Aggregate,
        frame_end: int,
    ) -> DataFrame:
        frame_start = Window.unboundedPreceding
        prior_chunks_window = (
            Window.partitionBy(*self.keys)
            .orderBy("_chunk")
            .rowsBetween(frame_start, -1)
        )
        chunk_window = (
            Window.partitionBy(*self.keys, "_chunk")
            .orderBy(F.asc_nulls_first(self.order))
            .rowsBetween(frame_start, frame_end)
        )
        chunked_df = df.withColumns({**exprs, "_chunk": self.chunk})
        seeds_df = (
            chunked_df.groupBy(*self.keys, "_chunk")
            .agg(*(chunk_agg(F.col(name)).alias(name) for name in exprs))
            .withColumns(
                {
                    name: running_agg(F.col(name)).over(prior_chunks_window)
                    for name in exprs
                }
            )
            .dropna(how="all", subset=list(exprs))
        )
        return (
            chunked_df.unionByName(seeds_df, allowMissingColumns=True)
            .withColumns(
                {name: running_agg(F.col(name)).over(chunk_window) for name in exprs}
            )
            .filter(F.col(self.order).isNotNull())
            .drop("_chunk")
        )
