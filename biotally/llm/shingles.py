"""TF-IDF vectors of word shingles, with exact document frequencies over the whole corpus.

Most shingles occur in only one document. They contribute to that document's weight but can never
match, so they are counted and then dropped. This requires one shuffle of all shingle hashes, as
packed arrays; downstream stages process only the shared shingles.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biotally.llm.corpus import slice_text_batches
from biotally.operators.shaping import join_skewed_lookup
from biotally.session import get_shuffle_partitions

_SLICE_BYTES = 4 * 2**20

# Approximate bytes of text per cell (hash bucket). Each cell is sorted in one task's memory.
_CELL_BYTES = 8 * 2**20

# A posting holds a shingle's count in one document. Its columns are shuffled as packed arrays.
_POSTING_DTYPES = {
    "shingle": np.int64,
    "node": np.int64,
    "count": np.int32,
    "state": np.int8,
}

# Posting states. _TOTAL marks one extra posting per document that holds its total shingle count.
_MAYBE_SHARED, _SHARED, _TOTAL = range(3)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _hash_shingles(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each shingle's hash and row index. A text shorter than a shingle counts as one."""
    word_lists = pc.ascii_split_whitespace(pc.utf8_lower(texts))
    is_word = pc.not_equal(word_lists.flatten(), "")
    dict_encoded = word_lists.flatten().filter(is_word).dictionary_encode()
    rows = pc.list_parent_indices(word_lists).filter(is_word).to_numpy()
    vocabulary = dict_encoded.dictionary.cast(pa.binary()).to_numpy(
        zero_copy_only=False
    )
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )

    # Pad each text with zeros so that shingles do not cross document boundaries.
    positions = np.arange(len(rows)) + rows * shingle_size
    padded = np.zeros(len(rows) + len(texts) * shingle_size, np.uint64)
    padded[positions] = word_hashes[dict_encoded.indices.to_numpy()]
    is_start = (padded[positions + shingle_size - 1] != 0) | (
        np.diff(rows, prepend=-1) != 0
    )
    positions = positions[is_start]
    hashes = np.uint64(0)
    for offset in range(shingle_size):
        hashes = splitmix64(hashes + padded[positions + offset])
    return hashes.view(np.int64), rows[is_start]


def _build_postings(batch: pa.RecordBatch, shingle_size: int) -> dict[str, np.ndarray]:
    """Build the postings for a batch, marking all but the first two per shingle as shared."""
    shingles, rows = _hash_shingles(batch["text"], shingle_size)
    totals = np.bincount(rows, minlength=len(batch))
    distinct_shingles, codes = np.unique(shingles, return_inverse=True)
    pairs, counts = np.unique(codes * len(batch) + rows, return_counts=True)
    codes, rows = np.divmod(pairs, len(batch))
    states = np.full(len(pairs), _MAYBE_SHARED)
    states[2:][codes[2:] == codes[:-2]] = _SHARED
    nodes = batch["node"].to_numpy()
    return {
        "shingle": np.concatenate([distinct_shingles[codes], np.zeros_like(nodes)]),
        "node": np.concatenate([nodes[rows], nodes]),
        "count": np.concatenate([counts, totals]),
        "state": np.concatenate([states, np.full(len(nodes), _TOTAL)]),
    }


def _partition_postings(postings: dict[str, np.ndarray], cells: int) -> pa.RecordBatch:
    """Hash-partition postings into one row per cell, co-locating possibly unique ones by shingle.

    The rest are salted by node to avoid skew, so even the most frequent shingle sends only two
    unsalted postings per batch to its cell.
    """
    key = postings["shingle"] + np.where(
        postings["state"] == _MAYBE_SHARED, 0, postings["node"]
    )
    cell = (splitmix64(key.view(np.uint64)) % np.uint64(cells)).astype(np.int64)
    # Sort by node within each cell, since runs of equal values compress well.
    order = np.argsort((cell << 24) | (postings["node"] & (2**24 - 1)))
    used_cells, starts = np.unique(cell[order], return_index=True)
    bounds = np.append(starts, len(order))
    columns = {"cell": pa.array(used_cells)}
    for name, dtype in _POSTING_DTYPES.items():
        values = postings[name].astype(dtype, copy=False)[order]
        offsets = (bounds * values.itemsize).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
        columns[name] = pa.Array.from_buffers(pa.binary(), len(used_cells), buffers)
    return pa.record_batch(columns)


def _drop_unique_shingles(cell: pa.Table) -> pa.Table:
    shingle, node, count, state = (
        np.frombuffer(b"".join(cell[name].to_pylist()), dtype)
        for name, dtype in _POSTING_DTYPES.items()
    )
    keep = state != _MAYBE_SHARED
    candidates = np.flatnonzero(~keep)
    candidates = candidates[np.argsort(shingle[candidates])]
    duplicates = np.flatnonzero(np.diff(shingle[candidates]) == 0)
    keep[candidates[duplicates]] = keep[candidates[duplicates + 1]] = True
    nullable_shingles = pa.array(shingle[keep], mask=state[keep] == _TOTAL)
    return pa.table(
        {"shingle": nullable_shingles, "node": node[keep], "count": count[keep]}
    )


def build_shared_postings(
    texts: DataFrame, text_bytes: int, shingle_size: int
) -> DataFrame:
    """Return the ``count`` per ``shingle`` and ``node`` for shingles found in multiple documents.

    ``texts`` has a unique ``node`` and a ``text`` column whose total size is ``text_bytes``. An
    output row with a null shingle holds the total shingle count of its document.
    """
    cells = max(
        math.ceil(text_bytes / _CELL_BYTES),
        2 * get_shuffle_partitions(texts.sparkSession),
    )

    def pack_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            yield _partition_postings(_build_postings(batch, shingle_size), cells)

    return (
        texts.select("node", "text")
        .mapInArrow(
            pack_postings,
            "cell long, " + ", ".join(f"{name} binary" for name in _POSTING_DTYPES),
        )
        .groupBy("cell")
        .applyInArrow(_drop_unique_shingles, "shingle long, node long, count int")
    )


def _idf(doc_freq: Column, num_docs: int) -> Column:
    """Return the square root of the smoothed inverse document frequency.

    Without the square root, the text common to a large cluster of near-duplicates would be
    down-weighted until a few edits dominate, and the cluster would no longer be detected.
    """
    return F.sqrt(1 + F.log((1 + num_docs) / (1 + doc_freq)))


def build_tfidf_vectors(postings: DataFrame, num_docs: int) -> DataFrame:
    """Aggregate ``build_shared_postings`` output into ``shingles`` and ``weights`` per ``node``.

    ``shared`` is the total weight of these shared shingles, and ``private`` is the total weight of
    the shingles unique to the document.
    """
    count = F.col("count")
    is_total = F.isnull("shingle")
    shared_postings = postings.filter(~is_total)
    idf_lookup = shared_postings.groupBy("shingle").agg(
        _idf(F.count("*"), num_docs).alias("idf")
    )
    entry = F.when(
        ~is_total, F.struct("shingle", (count * F.col("idf")).alias("weight"))
    )
    private_weight = F.sum(F.when(is_total, count).otherwise(-count)) * _idf(
        F.lit(1), num_docs
    )
    return (
        join_skewed_lookup(shared_postings, idf_lookup, "shingle")
        .unionByName(postings.filter(is_total), allowMissingColumns=True)
        .groupBy("node")
        .agg(
            F.sort_array(F.collect_list(entry)).alias("entries"),
            private_weight.alias("private"),
        )
        .select(
            "node",
            F.col("entries.shingle").alias("shingles"),
            F.col("entries.weight").alias("weights"),
            F.aggregate("entries.weight", F.lit(0.0), lambda acc, x: acc + x).alias(
                "shared"
            ),
            "private",
        )
    )
