"""Scientific name statistics: top-N rankings, accumulation curves, overlap, diversity and sketches.

Names are compared as exact strings; ``taxonomy`` handles spelling variants and synonyms. Records
are pre-aggregated by name, so frequent names do not skew the shuffle.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from biotally.functions.measures import sum_columns
from biotally.functions.times import DAY_SECONDS, HOUR_SECONDS, floor_time, utc_date
from biotally.operators.selection import (
    drop_missing_name,
    drop_missing_source,
    filter_sources,
    with_tumbling_window,
)
from biotally.operators.sequences import ChunkedOrder
from biotally.operators.window_reports import explode_rollup_groups
from biotally.storage import materialize


def _filter_complete_records(occurrences_df: DataFrame) -> DataFrame:
    return drop_missing_name(drop_missing_source(occurrences_df)).filter(
        F.col("timestamp").isNotNull()
    )


def top_species(occurrences_df: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the most frequent names per window and source, with their share of named records.

    Ties are broken by name. Spark applies the top-N limit within each task before shuffling.
    """
    group_cols = ["window_start", "source"]
    counts_df = (
        with_tumbling_window(_filter_complete_records(occurrences_df))
        .groupBy(*group_cols, "scientific_name")
        .agg(F.count("*").alias("record_count"))
    )
    totals_df = counts_df.groupBy(*group_cols).agg(F.sum("record_count").alias("named"))
    rank_window = Window.partitionBy(*group_cols).orderBy(
        F.desc("record_count"), "scientific_name"
    )
    return (
        counts_df.withColumn("position", F.row_number().over(rank_window))
        .filter(F.col("position") <= top_n)
        .join(totals_df, group_cols)
        .select(
            *group_cols,
            "position",
            "scientific_name",
            "record_count",
            (F.col("record_count") / F.col("named")).alias("share"),
        )
    )


def species_accumulation(occurrences_df: DataFrame) -> DataFrame:
    """Count first-seen names per window and source, with running name and record totals."""
    group_cols = ["window_start", "source"]
    windowed_df = with_tumbling_window(drop_missing_source(occurrences_df))
    records_df = windowed_df.select(
        *group_cols, F.lit(1).alias("records"), F.lit(0).alias("new_species")
    )
    first_seen_df = (
        drop_missing_name(windowed_df)
        .groupBy("source", "scientific_name")
        .agg(F.min("window_start").alias("window_start"))
        .select(*group_cols, F.lit(0).alias("records"), F.lit(1).alias("new_species"))
    )
    increments_df = (
        records_df.unionByName(first_seen_df)
        .groupBy(*group_cols)
        .agg(*sum_columns("new_species", "records"))
    )
    return (
        ChunkedOrder.by_time(["source"], "window_start", DAY_SECONDS)
        .running_sum(
            increments_df,
            cumulative_species=F.col("new_species"),
            cumulative_records=F.col("records"),
        )
        .drop("records")
    )


def fit_species_discovery_model(
    occurrences_df: DataFrame, min_points: int = 3
) -> DataFrame:
    """Fit Heaps' law per source and predict the species count at twice the record count.

    The model is ``names = coefficient * records ** exponent``, fitted to the species accumulation
    curve by least squares on a log-log scale.
    """
    x = F.log("cumulative_records")
    y = F.log("cumulative_species")
    predicted_species = F.col("coefficient") * F.pow(
        F.col("record_count") * 2, "exponent"
    )
    return (
        species_accumulation(drop_missing_name(occurrences_df))
        .groupBy("source")
        .agg(
            F.count("*").alias("point_count"),
            F.max("cumulative_records").alias("record_count"),
            F.max("cumulative_species").alias("species_count"),
            F.exp(F.regr_intercept(y, x)).alias("coefficient"),
            F.regr_slope(y, x).alias("exponent"),
        )
        .filter(F.col("point_count") >= min_points)
        .withColumn("predicted_species", predicted_species)
    )


def source_overlap(occurrences_df: DataFrame) -> DataFrame:
    """Compute the shared name count and Jaccard index for each pair of sources per UTC day.

    To avoid a self-join on names, each name is reduced to the set of sources that reported it.
    Source pairs are then derived from the small number of distinct sets.
    """
    date_col = "arrival_date"
    source_sets_df = materialize(
        _filter_complete_records(occurrences_df)
        .select(
            utc_date(F.col("timestamp")).alias(date_col), "scientific_name", "source"
        )
        .distinct()
        .groupBy(date_col, "scientific_name")
        .agg(F.sort_array(F.collect_list("source")).alias("sources"))
        .groupBy(date_col, "sources")
        .agg(F.count("*").alias("names"))
    )
    is_ordered_pair = F.col("source_a") < F.col("source_b")
    exploded_df = source_sets_df.withColumn("source_a", F.explode("sources"))
    species_counts_df = exploded_df.groupBy(date_col, "source_a").agg(
        F.sum("names").alias("species_a")
    )
    shared_counts_df = (
        exploded_df.withColumn("source_b", F.explode("sources"))
        .filter(is_ordered_pair)
        .groupBy(date_col, "source_a", "source_b")
        .agg(F.sum("names").alias("shared_species"))
    )
    union_size = F.col("species_a") + F.col("species_b") - F.col("shared_species")
    return (
        species_counts_df.join(
            species_counts_df.toDF(date_col, "source_b", "species_b"), date_col
        )
        .filter(is_ordered_pair)
        .join(shared_counts_df, [date_col, "source_a", "source_b"], "left")
        .fillna(0, ["shared_species"])
        .withColumn("jaccard", F.col("shared_species") / union_size)
    )


def species_diversity(occurrences_df: DataFrame) -> DataFrame:
    """Compute richness, Shannon and Simpson diversity and bias-corrected Chao1 per hour and source.

    All metrics derive from sums over per-name counts, so group totals need not be joined back.
    """
    hour = floor_time(F.col("timestamp"), HOUR_SECONDS).alias("hour_start")
    count = F.col("count").cast("double")
    total, richness = F.sum(count), F.count("*")
    entropy = F.log(total) - F.sum(count * F.log(count)) / total
    singletons = F.count_if(count == 1).cast("double")
    doubletons = F.count_if(count == 2)
    return (
        _filter_complete_records(occurrences_df)
        .groupBy(hour, "source", "scientific_name")
        .count()
        .groupBy("hour_start", "source")
        .agg(
            F.sum("count").alias("record_count"),
            richness.alias("richness"),
            F.when(richness > 1, entropy).otherwise(0.0).alias("shannon"),
            (1 - F.sum(count * count) / (total * total)).alias("simpson"),
            (richness + singletons * (singletons - 1) / ((doubletons + 1) * 2)).alias(
                "chao1"
            ),
        )
    )


def frequent_species(
    occurrences_df: DataFrame, min_share: float = 0.002, tolerance: float = 0.001
) -> DataFrame:
    """Find names with at least ``min_share`` of a source's named records, using bounded memory.

    Counts come from a frequent-items sketch, with an error of at most ``tolerance`` times the
    source's record count. No name below ``min_share - tolerance`` is returned. Only the sketches
    are shuffled.
    """
    if not 0 < tolerance < min_share <= 1:
        raise ValueError("Expected 0 < tolerance < min_share <= 1")
    # With m counters, the error is at most 3.5 / m of the row count. Size for half the tolerance.
    max_error = tolerance / 2
    num_counters = math.ceil(3.5 / max_error)
    share_threshold = min_share - max_error
    top_names = F.call_function(
        "approx_top_k",
        F.col("scientific_name"),
        F.lit(num_counters),
        F.lit(num_counters),
    )
    return (
        drop_missing_name(filter_sources(occurrences_df))
        .groupBy("source")
        .agg(top_names.alias("leaders"), F.count("*").alias("source_records"))
        .select(
            "source",
            F.inline("leaders").alias("scientific_name", "estimated_count"),
            "source_records",
        )
        .filter(F.col("estimated_count") >= F.col("source_records") * share_threshold)
    )


def build_name_sketches(occurrences_df: DataFrame, precision: int = 13) -> DataFrame:
    """Build a mergeable HyperLogLog sketch (``2 ** precision`` registers) per window and source."""
    # Hash names first because the sketch ignores empty strings, which count as names here.
    name_sketch = F.hll_sketch_agg(F.xxhash64("scientific_name"), precision)
    return (
        with_tumbling_window(_filter_complete_records(occurrences_df))
        .groupBy("window_start", "source")
        .agg(F.count("*").alias("record_count"), name_sketch.alias("names"))
    )


def roll_up_sketches(sketches_df: DataFrame) -> DataFrame:
    """Roll up record counts and distinct name estimates by hour, by day and overall.

    Only the output of ``build_name_sketches`` is needed.
    """
    hour = floor_time(F.col("window_start"), HOUR_SECONDS).alias("hour")
    merged_sketch = F.hll_union_agg("names")
    hourly_df = sketches_df.groupBy(hour, "source").agg(
        *sum_columns("record_count"), merged_sketch.alias("names")
    )
    return (
        explode_rollup_groups(hourly_df)
        .groupBy("grain", "period_start", "source")
        .agg(
            *sum_columns("record_count"),
            F.hll_sketch_estimate(merged_sketch).alias("species"),
        )
    )
