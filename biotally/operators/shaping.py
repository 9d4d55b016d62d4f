"""Query plan helpers for expensive expressions and skewed join keys."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_no_pushdown(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add or replace expensive columns so that downstream filters do not recompute them.

    Predicate pushdown inlines projected expressions into the filter, which would parse each
    payload several times. Wrapping the columns in a generator blocks that pushdown.
    """
    return (
        df.withColumns(dict(columns))
        .withColumn("_computed", F.explode(F.array(F.struct(*columns))))
        .withColumns({name: F.col(f"_computed.{name}") for name in columns})
        .drop("_computed")
    )


def join_skewed_lookup(
    df: DataFrame, lookup_df: DataFrame, on: str | list[str]
) -> DataFrame:
    """Left-join a lookup table with one row per key to a DataFrame whose join key may be skewed.

    Adaptive query execution broadcasts the lookup table if it is small, and otherwise splits the
    skewed partition across tasks. Splitting requires both sides of the join to come directly from
    a shuffle, so the lookup table is rebalanced to discard partitioning from earlier aggregations.
    """
    return df.join(lookup_df.hint("rebalance"), on, "left")
