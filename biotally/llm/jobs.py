"""Jobs that run the operators with production settings on a directory of Parquet tables.

The directory contains ``documents.parquet`` (``doc_id``, ``text``, ``source``), ``pages.parquet``
(``page_id``, ``url``) and ``embeddings.parquet`` (``vec_id``, ``embedding``). Most jobs return a
compact summary of the operator's results, which is cheap to store and to compare between runs.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from biotally.llm import (
    line_dedup,
    mixing,
    near_duplicates,
    neighbours,
    packing,
    personal_data,
    quality,
    sharding,
    url_filter,
)
from biotally.llm.corpus import text_or_empty
from biotally.storage import create_literal_df

URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
SOURCE_WEIGHT_CYCLE = (1, 2, 3)
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
SHARDS = 8
QUERY_ID_STRIDE = 20


def read(spark: SparkSession, data_dir: str, table: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def get_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the production tokenizer's path in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allow/block verdict and the matching URL rule for each page."""
    rules = create_literal_df(spark, URL_RULES, url_filter.RULE_SCHEMA)
    verdicts = url_filter.apply_url_rules(read(spark, data_dir, "pages"), rules)
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a corpus-sized mix and report the number of words sampled per document (``taken``)."""
    docs = read(spark, data_dir)
    plan = mixing.plan_mix(
        docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHT_CYCLE)
    )
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without the runs of lines that occur earlier in the corpus."""
    return line_dedup.remove_repeated_lines(
        read(spark, data_dir).select("doc_id", "text")
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the packed sequences and its token id checksum."""
    docs = read(spark, data_dir)
    pieces = packing.pack_documents(
        docs, get_tokenizer_path(tokenizer_dir), END_OF_DOCUMENT
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's key metrics and verdicts under the minimal and standard policies."""
    metrics = quality.write_quality_metrics(read(spark, data_dir))
    return quality.apply_policy(metrics, quality.STANDARD_POLICY).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        (~quality.MINIMAL_POLICY.keeps()).alias("base_failed"),
        *("kept", "failures", "failed_rules", "policy"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for every 20th vector id."""
    vectors = read(spark, data_dir, "embeddings")
    queries = vectors.filter(F.col("vec_id") % QUERY_ID_STRIDE == 0)
    return neighbours.search(neighbours.build_index(vectors), queries, k=20)


def _format_spans(spans: Column) -> Column:
    def format_span(span: Column) -> Column:
        return F.concat_ws(":", span["kind"], span["start"], span["end"])

    return F.array_join(F.transform(spans, format_span), ",")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a digest of the well-formed ones."""

    def filter_by_kind(spans: Column, kind: str) -> Column:
        return F.filter(spans, lambda span: span["kind"] == kind)

    spans = F.col("spans")
    kinds = personal_data.PII_FORMATS
    well_formed = F.filter(spans, lambda span: ~span["learned"])
    base_spans_str, all_spans_str = (
        _format_spans(F.concat(*(filter_by_kind(subset, kind) for kind in kinds)))
        for subset in (well_formed, spans)
    )
    return personal_data.find_personal_data(read(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(well_formed, kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(base_spans_str, 256).alias("base_sha256"),
        all_spans_str.alias("spans"),
    )


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard, slot and text checksum after a uniform shuffle."""
    sharded = sharding.shuffle_into_shards(
        read(spark, data_dir).select("doc_id", "text"), SHARDS
    )
    text_bytes = text_or_empty().cast("binary")
    return sharded.select(
        "doc_id",
        (F.length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster of exact and near duplicates, and whether it is kept."""
    return near_duplicates.cluster_near_duplicates(read(spark, data_dir)).drop("doc")
