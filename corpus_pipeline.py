"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the previous stage's full output. All but
the last preserve the ``documents`` schema. ``run`` materializes each stage's output as Parquet in
the shared directory, so losing an executor never causes an earlier stage to be recomputed.
"""

from pyspark.sql import DataFrame, SparkSession

from biotally.llm import jobs, line_dedup, mixing, near_duplicates, packing, quality
from biotally.storage import Scratch


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the standard quality policy."""
    return quality.filter_by_quality(docs, quality.STANDARD_POLICY)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate line sequences, keeping the first occurrence, and drop documents left blank.

    ``n_chars`` is recomputed for modified documents.
    """
    return line_dedup.deduplicate_lines(docs, length_column="n_chars")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each cluster of exact and near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match each source's target share of the word count."""
    return mixing.mix_sources(
        docs, mixing.assign_cyclic_weights(docs, jobs.SOURCE_WEIGHT_CYCLE)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack into sequences, returning one row per document segment with its IDs."""
    return packing.pack_documents(docs, jobs.get_tokenizer_path(), jobs.END_OF_DOCUMENT)


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    scratch = Scratch(spark)
    docs = jobs.read(spark, sf_dir)
    previous_outputs = []
    for _, stage in STAGES:
        docs = scratch.store(stage(spark, docs, sf_dir))
        scratch.release(*previous_outputs)
        previous_outputs = [docs]
    return docs
