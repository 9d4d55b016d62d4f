"""Match scientific name variants that differ in authorship or by a single-character edit."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from biotally.functions.measures import top_value_by_score, sum_columns
from biotally.functions.names import binomial
from biotally.operators.graphs import connected_components
from biotally.operators.selection import drop_missing_name
from biotally.operators.shaping import with_columns_no_pushdown, join_skewed_lookup
from biotally.storage import materialize

# Shorter names produce too many false positives at edit distance 1.
MIN_VARIANT_LENGTH = 12


def name_counts(occurrences_df: DataFrame) -> DataFrame:
    """Return the ``record_count`` for each distinct non-null ``scientific_name``."""
    grouped = drop_missing_name(occurrences_df).groupBy("scientific_name")
    return grouped.agg(F.count("*").alias("record_count"))


def binomial_groups(occurrences_df: DataFrame) -> DataFrame:
    """Count records and spellings per genus and epithet, parsing each distinct spelling once."""
    binomial_exprs = {"binomial": binomial(F.col("scientific_name"))}
    return (
        with_columns_no_pushdown(name_counts(occurrences_df), binomial_exprs)
        .filter(F.col("binomial").isNotNull())
        .groupBy("binomial")
        .agg(
            *sum_columns("record_count"),
            F.count("*").alias("spelling_count"),
            top_value_by_score("scientific_name", "record_count").alias(
                "commonest_spelling"
            ),
        )
    )


def _prefix_and_suffix(start: Column, stop: Column) -> list[Column]:
    """Return the text before and after ``[start, stop)``, taking ``width`` as the name's length."""
    return [
        F.left("scientific_name", start).alias("before"),
        F.right("scientific_name", F.col("width") - stop).alias("after"),
    ]


def find_single_edit_links(name_counts_df: DataFrame) -> DataFrame:
    """Link names to a more frequent ``neighbour`` one insertion, deletion or substitution away.

    ``name_counts_df`` has the schema of ``name_counts`` and is read twice. Two names are neighbours
    if and only if they share the prefix and suffix around one position, treating the shorter name
    as one character longer. Names in such a group are linked only to the most frequent member,
    which keeps them connected with far fewer edges than linking every pair. A group has at most
    one name per character of the alphabet.

    To avoid generating a key for every position, a blocking pass first masks whole segments. Only
    segments whose blocking key is shared with another name are expanded to individual positions.
    """
    length = F.length("scientific_name")
    width = F.col("width")
    start = F.col("first")
    stride = F.ceil(F.sqrt(width)).cast("int")
    # Each name explodes into dozens of rows, so the input size understates the partitions needed.
    num_partitions = int(
        name_counts_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    segments_df = (
        name_counts_df.repartition(num_partitions, "scientific_name")
        .withColumn("width", F.explode(F.array(length, length + 1)))
        .filter(width > 0)
        .withColumn("first", F.explode(F.sequence(F.lit(0), width - 1, stride)))
        .withColumn("stop", F.least(start + stride, width))
        .withColumn(
            "outline",
            F.xxhash64(width, start, *_prefix_and_suffix(start, F.col("stop"))),
        )
    )
    shared_keys_df = segments_df.groupBy("outline").count().filter(F.col("count") > 1)
    affix_cols = _prefix_and_suffix(F.col("slip"), F.col("slip") + 1)
    # The hash makes partitioning and sorting cheap; comparing the text guards against collisions.
    frequency_window = Window.partitionBy("gap", "before", "after").orderBy(
        F.desc("record_count"), "scientific_name"
    )
    return (
        join_skewed_lookup(segments_df, shared_keys_df, "outline")
        .filter(F.col("count").isNotNull())
        .withColumn("slip", F.explode(F.sequence(start, F.col("stop") - 1)))
        .withColumn("gap", F.xxhash64(*affix_cols))
        .repartition("gap")
        .select("scientific_name", "record_count", "gap", *affix_cols)
        .select(
            "scientific_name",
            "record_count",
            F.first("scientific_name").over(frequency_window).alias("neighbour"),
            F.first("record_count").over(frequency_window).alias("neighbour_count"),
        )
        .filter(F.col("scientific_name") != F.col("neighbour"))
    )


def cluster_name_variants(
    occurrences_df: DataFrame, min_length: int = MIN_VARIANT_LENGTH
) -> DataFrame:
    """Cluster names connected by single edits, adding each cluster's most frequent spelling."""
    eligible_df = occurrences_df.filter(F.length("scientific_name") >= min_length)
    name_counts_df = materialize(name_counts(eligible_df))
    clusters_df = connected_components(
        find_single_edit_links(name_counts_df).select("scientific_name", "neighbour")
    )
    members_df = clusters_df.toDF("scientific_name", "cluster").join(
        name_counts_df, "scientific_name"
    )
    cluster_stats_df = members_df.groupBy("cluster").agg(
        top_value_by_score("scientific_name", "record_count").alias("preferred_name"),
        F.count("*").alias("cluster_size"),
    )
    return join_skewed_lookup(members_df, cluster_stats_df, "cluster").drop("cluster")


def find_likely_misspellings(
    name_counts_df: DataFrame,
    min_count_ratio: int = 2,
    min_length: int = MIN_VARIANT_LENGTH,
) -> DataFrame:
    """Return likely misspellings, each with its most frequent neighbour as the ``correction``.

    The neighbour must be at least ``min_count_ratio`` times as frequent. Two valid species can
    differ by one character, so names with similar frequencies are not merged.
    """
    return (
        find_single_edit_links(
            name_counts_df.filter(F.length("scientific_name") >= min_length)
        )
        .filter(F.col("neighbour_count") >= F.col("record_count") * min_count_ratio)
        .groupBy("scientific_name")
        .agg(top_value_by_score("neighbour", "neighbour_count").alias("correction"))
    )
