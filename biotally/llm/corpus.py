"""Shared operator utilities for tokenization, row identity and size-bounded batching."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biotally.storage import materialize

ASCII_WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def valid_utf8_text() -> Column:
    """Return ``text_or_empty`` with invalid UTF-8 replaced by U+FFFD, for use in Python workers."""
    return F.make_valid_utf8(text_or_empty()).alias("text")


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def digest(text: Column) -> Column:
    """Return a 128-bit fingerprint, making collisions unlikely even across trillions of texts."""
    return F.struct(
        F.xxhash64(text).alias("high"), F.xxhash64(F.lit(1), text).alias("low")
    )


def pack_row() -> Column:
    """Pack all columns into a ``row`` struct to avoid column name collisions."""
    return F.struct("*").alias("row")


def unpack_row(df: DataFrame, **results: Column) -> DataFrame:
    """Expand the ``row`` struct and add ``results``, replacing any columns with the same name."""
    columns = []
    for name in df.schema["row"].dataType.names:
        if name.lower() in results:
            columns.append(results.pop(name.lower()).alias(name.lower()))
        else:
            columns.append(F.col("row")[name].alias(name))
    return df.select(*columns, *(value.alias(name) for name, value in results.items()))


def row_key(docs: DataFrame) -> Column:
    """Build a compact ``key`` shared only by identical rows. It sorts by ``doc_id``, nulls last."""
    columns = [F.col("`" + name.replace("`", "``") + "`") for name in docs.columns]
    non_text_fields = F.struct(*columns, F.lit(0)).dropFields("text").cast("string")
    return F.struct(
        F.isnull("doc_id").alias("no_id"),
        "doc_id",
        F.xxhash64(F.isnull("text"), "text").alias("text_hash"),
        F.xxhash64(non_text_fields, *map(F.isnull, columns)).alias("rest_hash"),
    ).alias("key")


def row_identity(docs: DataFrame) -> Column:
    """Build a ``doc`` struct of ``row_key`` and a unique number that distinguishes duplicate rows.

    The numbers are nondeterministic until the rows are materialized.
    """
    return F.struct(
        row_key(docs), F.monotonically_increasing_id().alias("number")
    ).alias("doc")


def join_source_rows(
    decisions: DataFrame, docs: DataFrame, identities: DataFrame
) -> DataFrame:
    """Join ``decisions`` back to ``docs`` on ``doc.key``, adding the source row as ``row``.

    Operators work on compact keys, so this is the only join that shuffles the full text.
    ``identities`` must contain the ``doc`` of every row. Source rows are deduplicated before the
    join, so each decision appears exactly once in the result.
    """
    rows = docs.select(row_key(docs), pack_row())
    key_counts = identities.groupBy(F.col("doc.key").alias("key")).count()
    duplicate_keys = materialize(key_counts.filter(F.col("count") > 1).select("key"))
    if not duplicate_keys.isEmpty():
        deduplicated = rows.join(duplicate_keys, "key", "left_semi").dropDuplicates(
            ["key"]
        )
        rows = rows.join(duplicate_keys, "key", "left_anti").unionByName(deduplicated)
    return decisions.withColumn("key", F.col("doc.key")).join(rows, "key").drop("key")


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about ``target_bytes`` of ``text`` each."""
    for batch in batches:
        end_offsets = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64
        )
        _, starts, lengths = np.unique(
            end_offsets // target_bytes, return_index=True, return_counts=True
        )
        for start, length in zip(starts, lengths):
            yield batch.slice(start, length)
