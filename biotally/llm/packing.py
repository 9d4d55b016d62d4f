"""Pack documents into training sequences by concatenating tokens and splitting at a fixed length.

The first pass tokenizes documents and counts tokens within each partition. Prefix sums of the
partition totals give each document a global token offset, and the second pass splits documents at
sequence boundaries. No document is tokenized twice or shuffled.
"""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biotally.llm.corpus import valid_utf8_text, slice_text_batches
from biotally.llm.tokens import ID_BYTES, BatchEncoder, serialize_ids
from biotally.operators.sequences import with_partition_offsets
from biotally.storage import materialize

_SLICE_BYTES = 4 * 2**20


def _tokenize(docs: DataFrame, tokenizer_path: str, eos_id: int) -> DataFrame:
    """Tokenize each document into ``ids``; ``before`` is its token offset in its ``partition``."""
    tokenizer_json = Path(tokenizer_path).read_text("utf-8")
    # Workers reuse broadcast values across tasks, which preserves the encoder's word cache.
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        {"definition": tokenizer_json}
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        worker_cache = tokenizer_broadcast.value
        batch_offset = 0
        if "encoder" not in worker_cache:
            worker_cache["encoder"] = BatchEncoder(worker_cache["definition"])
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            encoded = worker_cache["encoder"].encode(batch["text"])
            ids = pc.binary_join_element_wise(encoded, serialize_ids(eos_id), b"")
            counts = pc.binary_length(ids).to_numpy().astype(np.int64) // ID_BYTES
            offsets = batch_offset + np.cumsum(counts) - counts
            batch_offset += counts.sum()
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "ids": ids,
                    "doc_tokens": counts,
                    "before": offsets,
                }
            )

    return (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), valid_utf8_text())
        .mapInArrow(encode, "doc_id long, ids binary, doc_tokens long, before long")
        .withColumn("partition", F.spark_partition_id())
    )


def pack_documents(
    docs: DataFrame, tokenizer_path: str, eos_id: int, seq_len: int = 4096
) -> DataFrame:
    """Pack documents into sequences of ``seq_len`` tokens, returning one row per document segment.

    Each document is tokenized and terminated with ``eos_id``. A row contains the ``doc_id``, the
    segment's ``start`` and ``length`` within the document's ``doc_tokens`` tokens, its
    ``sequence_id``, its ``offset`` in that sequence, and its ``ids`` as little-endian 32-bit
    integers. Every sequence except the last is full.

    Input order is preserved. Null or empty text produces only ``eos_id``, long documents span as
    many sequences as needed, and duplicate rows are packed separately.
    ``tokenizer_path`` points to a ``tokenizers`` JSON file, which is broadcast to the executors.
    """
    if seq_len < 1:
        raise ValueError("length must be at least 1")
    tokens = materialize(_tokenize(docs, tokenizer_path, eos_id))
    doc_len = F.col("doc_tokens")
    doc_start = F.col("first")
    sequence_ids = F.expr(
        f"sequence(first div {seq_len}, (first + doc_tokens - 1) div {seq_len})"
    )
    seq_start = F.col("sequence_id") * seq_len
    start = F.greatest(doc_start, seq_start)
    end = F.least(doc_start + doc_len, seq_start + seq_len)
    segment = F.substring(
        "ids",
        ((start - doc_start) * ID_BYTES + 1).cast("int"),
        ((end - start) * ID_BYTES).cast("int"),
    )
    return (
        with_partition_offsets(tokens, doc_len)
        .withColumn("first", F.col("partition_offset") + F.col("before"))
        .withColumn("sequence_id", F.explode(sequence_ids))
        .select(
            "doc_id",
            (start - doc_start).alias("start"),
            (end - start).alias("length"),
            "doc_tokens",
            "sequence_id",
            (start - seq_start).alias("offset"),
            segment.alias("ids"),
        )
    )


def assemble_sequences(
    segments: DataFrame, pad_id: int, seq_len: int = 4096
) -> DataFrame:
    """Group segments into training rows: ``sequence_id``, ``ids``, ``n_tokens``, ``boundaries``.

    The boundaries give each segment's ``offset``, ``doc_id`` and ``start``, for attention masks and
    position IDs. A short sequence is padded to ``seq_len`` unless its length is a power of two.
    """
    sorted_segments = F.col("ordered")
    n_tokens = F.col("n_tokens")
    padded_bytes = (
        F.when(F.bit_count(n_tokens) == 1, n_tokens).otherwise(seq_len) * ID_BYTES
    )
    ids = F.aggregate(
        sorted_segments["ids"], F.lit(b""), lambda acc, x: F.concat(acc, x)
    )
    return (
        segments.groupBy("sequence_id")
        .agg(
            F.collect_list(F.struct("offset", "doc_id", "start", "ids")).alias(
                "ordered"
            ),
            F.sum("length").alias("n_tokens"),
        )
        .withColumn("ordered", F.sort_array(sorted_segments))
        .select(
            "sequence_id",
            F.rpad(ids, padded_bytes.cast("int"), F.lit(serialize_ids(pad_id))).alias(
                "ids"
            ),
            n_tokens,
            F.transform(
                sorted_segments, lambda segment: segment.dropFields("ids")
            ).alias("boundaries"),
        )
    )
