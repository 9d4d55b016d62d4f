"""A generalized suffix array with longest common prefix (LCP) lengths, built by prefix doubling.

Round ``k`` ranks the first ``2 ** k`` symbols of every suffix by sorting the distinct rank pairs
from the previous round (Manber and Myers, 1993). A sequence is excluded from later rounds once all
its suffixes are fully ranked (Dementiev et al., 2008). Only distinct pairs are sorted, so even a
prefix shared by a third of all suffixes adds just one row to the sort. A task never needs more
than one whole sequence.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from biotally.operators.sequences import with_global_row_number
from biotally.storage import Scratch

_SUFFIX_KEY = ["sequence", "position"]


def _materialize_and_split(
    df: DataFrame, scratch: Scratch
) -> tuple[DataFrame, DataFrame | None]:
    """Materialize ``df`` and return its finished rows and its ``open`` rows (None if empty)."""
    materialized = scratch.store(df)
    pending = materialized.filter("open")
    return materialized.filter(~F.col("open")), None if pending.isEmpty() else pending


def _rank_prefixes(sequences: DataFrame, depth: float, scratch: Scratch) -> DataFrame:
    """Return each suffix's ``length`` and the ``ranks`` of its first 1, 2, 4, ... symbols.

    A rank list ends once it distinguishes its suffix from all unequal suffixes, so the lists sort
    in the same order as the suffixes, up to ``depth`` symbols.
    """
    by_sequence = Window.partitionBy("sequence")
    rank = F.col("rank")
    symbols = F.col("symbols")
    pending = sequences.select(
        "*", F.posexplode(symbols).alias("position", "rank")
    ).select(
        *_SUFFIX_KEY,
        (F.size(symbols) - F.col("position")).alias("length"),
        F.array(rank).alias("ranks"),
        F.struct(rank, F.get(symbols, F.col("position") + 1).alias("next")).alias(
            "halves"
        ),
        F.lit(True).alias("was_tied"),
    )
    prefix_len, finished_parts = 1, []
    while pending is not None:
        prefix_len *= 2
        is_tied = (
            (F.count("*") > 1)
            & (F.max("length") > prefix_len)
            & F.lit(prefix_len < depth)
        )
        # The pairs are distinct and sorted, so ranks are deterministic across task retries.
        pair_ranks = (
            pending.groupBy("halves")
            .agg(is_tied.alias("tied"))
            .repartitionByRange("halves")
            .sortWithinPartitions("halves")
            .withColumn("rank", F.monotonically_increasing_id())
        )
        next_rank = (
            F.lead(rank, prefix_len).over(by_sequence.orderBy("position")).alias("next")
        )
        ranks = F.when(F.col("was_tied"), F.array_append("ranks", rank)).otherwise(
            F.col("ranks")
        )
        ranked = pending.join(pair_ranks, "halves").select(
            *_SUFFIX_KEY,
            "length",
            ranks.alias("ranks"),
            F.struct(rank, next_rank).alias("halves"),
            F.col("tied").alias("was_tied"),
            F.max("tied").over(by_sequence).alias("open"),
        )
        finished, pending = _materialize_and_split(ranked, scratch)
        finished_parts.append(finished.select(*_SUFFIX_KEY, "length", "ranks"))
    return reduce(DataFrame.unionByName, finished_parts)


def _extend_lcp(pairs: DataFrame) -> DataFrame:
    """Extend ``lcp`` by the longest prefix for which ``ranks`` and ``other_ranks`` match."""
    rank_matches = F.zip_with("ranks", "other_ranks", lambda left, right: left == right)
    first_mismatch = F.array_position(rank_matches, False).cast("int")
    step = F.shiftright(F.expr("shiftleft(1L, differs_at)"), 2)
    lcp = F.least(F.when(F.col("differs_at") > 0, F.col("lcp") + step), "limit")
    return pairs.withColumn("differs_at", first_mismatch).select(
        *_SUFFIX_KEY,
        "slot",
        "other",
        "limit",
        lcp.alias("lcp"),
        ((lcp < F.col("limit")) & (step > 1)).alias("open"),
    )


def _lcp_join_condition(sequence_col: str, position_col: str) -> Column:
    return (F.col("at.sequence") == F.col(sequence_col)) & (
        F.col("at.position") == F.col(position_col) + F.col("lcp")
    )


def build_suffix_array(
    sequences: DataFrame, scratch: Scratch, depth: float = math.inf
) -> DataFrame:
    """Return each suffix's ``slot`` in sorted order and its ``lcp`` with the preceding suffix.

    ``sequences`` has a unique ``sequence`` and an array of longs, ``symbols``. A suffix is keyed by
    sequence and ``position``. It sorts before any longer suffix it is a prefix of, and ties are
    broken by sequence. The result is backed by tables in ``scratch``.

    Set ``depth`` if only the first ``depth`` symbols matter. Doubling then stops at that length,
    however long the repeats are, and ``lcp`` is capped at ``depth``.
    """
    with Scratch(sequences.sparkSession) as rank_scratch:
        ranked = _rank_prefixes(sequences, depth, rank_scratch)
        slots = with_global_row_number(
            ranked, ["ranks", *_SUFFIX_KEY], "slot", rank_scratch
        )
        previous = slots.select(
            (F.col("slot") + 1).alias("slot"),
            F.struct(*_SUFFIX_KEY, "length").alias("other"),
            F.col("ranks").alias("other_ranks"),
        )
        limit = F.least(
            "length", F.coalesce("other.length", F.lit(0)), F.lit(depth)
        ).cast("long")
        pairs = slots.join(previous, "slot", "left").withColumns(
            {"lcp": F.lit(0), "limit": limit}
        )
        rank_lookup = ranked.select(F.struct(*_SUFFIX_KEY).alias("at"), "ranks")

        # Each iteration finds the next set bit of a pair's LCP length.
        finished_parts = []
        while True:
            finished, pairs = _materialize_and_split(_extend_lcp(pairs), scratch)
            finished_parts.append(finished.select(*_SUFFIX_KEY, "slot", "lcp"))
            if pairs is None:
                return reduce(DataFrame.unionByName, finished_parts)
            other_condition = _lcp_join_condition("other.sequence", "other.position")
            pairs = pairs.join(rank_lookup, _lcp_join_condition(*_SUFFIX_KEY)).drop(
                "at"
            )
            pairs = pairs.join(rank_lookup.toDF("at", "other_ranks"), other_condition)
