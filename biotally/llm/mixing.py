"""Mix sources to target weights using systematic sampling.

Within a source, each document covers an interval of the cumulative sum of expected copies. The
intervals are shifted by a single random offset, and a document is sampled once per integer in its
interval. Unlike independent sampling, this gives every document its expected copies rounded up or
down. Documents are sorted by size, so a source misses its target by less than its longest document.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biotally.llm.corpus import (
    row_identity,
    unpack_row,
    text_or_empty,
    join_source_rows,
    split_words,
)
from biotally.operators.sequences import ChunkedOrder, with_global_row_number
from biotally.operators.shaping import join_skewed_lookup
from biotally.storage import Scratch, materialize

# Expected copies are summed as decimals, so the sums do not depend on how rows are partitioned.
_COPIES_TYPE = "decimal(18, 12)"


def _source_join_key() -> Column:
    """Wrap ``source`` in a struct to make a null-safe join key."""
    return F.struct("source").alias("origin")


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign ``weight_cycle`` round-robin to the sources, sorted by code point with nulls last."""
    sources = docs.select("source").distinct()
    ranked = with_global_row_number(
        sources, [F.asc_nulls_last("source")], "rank", Scratch(docs.sparkSession)
    )
    weight = F.get(
        F.lit(list(weight_cycle)), (F.col("rank") % len(weight_cycle)).cast("int")
    )
    return ranked.select("source", weight.alias("weight"))


def _allocate_word_targets(
    sources: DataFrame, fraction: float, max_copies: int
) -> DataFrame:
    """Allocate the word budget by weight, redistributing the excess from capped sources."""
    size = F.col("source_size")
    weight = F.col("weight")
    max_words = size * max_copies
    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight >= max_words
        remaining_words = F.sum(size) * fraction - F.sum(
            F.when(is_capped, max_words).otherwise(0)
        )
        next_words_per_weight = sources.select(
            F.try_divide(remaining_words, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            return sources.withColumn(
                "target", F.least(weight * words_per_weight, max_words)
            )
        words_per_weight = next_words_per_weight


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    fraction: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many ``copies`` of each row of ``docs`` to include in the mix.

    The word budget is ``fraction`` times the corpus word count, split according to ``weights``
    (``source``, ``weight``). Each source is capped at ``max_copies`` times its word count, and the
    excess is redistributed by weight. The result has ``doc_id``, ``source``, ``size`` in words, the
    per-source ``source_size`` and ``target``, ``copies``, and the row identity ``doc``.

    Null is treated as a regular source. Sources without a positive weight are not sampled, and
    multiple weights for one source are summed. Texts without words are never sampled. Duplicate rows
    are sampled individually, and a hash breaks ties in size. The plan is deterministic for the same
    rows and seed.
    """
    if fraction < 0 or max_copies < 1:
        raise ValueError(
            "share must not be negative, and max_copies must be at least 1"
        )
    size = F.col("size")
    expected_copies = F.col("expected")
    source_weights = (
        weights.filter(F.col("weight") > 0)
        .groupBy(_source_join_key())
        .agg(F.sum("weight").cast("double").alias("weight"))
    )
    with Scratch(docs.sparkSession) as scratch:
        word_count = F.size(split_words(text_or_empty())).cast("long").alias("size")
        doc_sizes = scratch.store(
            docs.select(row_identity(docs), _source_join_key(), word_count)
        )
        source_sizes = doc_sizes.groupBy("origin").agg(F.sum(size).alias("source_size"))
        sources = scratch.store(
            source_sizes.join(source_weights, "origin", "left").fillna({"weight": 0.0})
        )

        tiebreaker = F.xxhash64(F.lit(seed), "doc.key.doc_id", "doc.key.text_hash")
        ranked = with_global_row_number(
            doc_sizes, ["origin", size, tiebreaker, "doc"], "rank", scratch
        )
        sampling_rate = F.when(
            size > 0, F.col("target") / F.col("source_size")
        ).otherwise(0)
        with_targets = join_skewed_lookup(
            ranked, _allocate_word_targets(sources, fraction, max_copies), "origin"
        )
        running_totals = ChunkedOrder.by_id(ranked, ["origin"], "rank").running_sum(
            with_targets.withColumn("expected", sampling_rate.cast(_COPIES_TYPE)),
            reach=expected_copies,
        )

        offset = (
            F.pmod(F.xxhash64(F.lit(seed), "origin"), F.lit(10**9)) / 10**9
        ).cast(_COPIES_TYPE)
        interval_end = F.col("reach") + offset
        copies = (
            (F.floor(interval_end) - F.floor(interval_end - expected_copies))
            .cast("int")
            .alias("copies")
        )
        return materialize(
            running_totals.select(
                "doc.key.doc_id",
                "origin.source",
                size,
                "source_size",
                "target",
                copies,
                "doc",
            )
        )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    fraction: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Replicate rows according to ``plan_mix``, randomly ordering each partition to spread copies."""
    plan = plan_mix(docs, weights, fraction, max_copies, seed)
    sampled = join_source_rows(
        plan.select("doc", "copies").filter(F.col("copies") > 0), docs, plan
    )
    replicated = sampled.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
    return unpack_row(
        replicated.sortWithinPartitions(F.xxhash64(F.lit(seed), "doc.key", "copy"))
    )
