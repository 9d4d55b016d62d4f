"""Line-level deduplication, using a suffix array to find repeated runs of lines.

A unique line cannot be part of a repeat, so documents are split into spans of repeated lines. Each
distinct span is added to the suffix array once, as a sequence of line ids. Suffixes that start with
the same run are adjacent, forming an interval whose longest common prefix (LCP) covers the run. The
earliest occurrence in each interval is kept, and the others are removed.

A short run may repeat by chance, so it is only removed if it occurs in many documents or makes up
an entire text.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from biotally.functions.arrays import let
from biotally.llm.corpus import (
    ASCII_WHITE_SPACE,
    WORD_PATTERN,
    digest,
    row_identity,
    unpack_row,
    text_or_empty,
    join_source_rows,
)
from biotally.llm.suffix_array import build_suffix_array
from biotally.operators.sequences import ChunkedOrder
from biotally.operators.shaping import with_columns_no_pushdown
from biotally.storage import Scratch, materialize


def _split_lines(text: Column) -> Column:
    """Split before each non-blank line, so blank lines stay attached to the preceding line."""
    return F.split(text, r"\n(?=[^\S\n]*+\S)")


def _fingerprint_line(line: Column) -> Column:
    def fingerprint(trimmed: Column) -> Column:
        return F.struct(
            digest(trimmed).alias("digest"), F.length(trimmed).alias("chars")
        )

    return let(F.btrim(line, F.lit(ASCII_WHITE_SPACE)), fingerprint)


def _explode_non_blank_lines(fingerprinted_docs: DataFrame) -> DataFrame:
    """Return one row per non-blank line, with its document's non-blank line count (``n_lines``)."""
    n_lines = F.size(F.array_remove("lines.chars", 0))
    return (
        fingerprinted_docs.withColumn("n_lines", n_lines)
        .select("doc", "n_lines", F.posexplode("lines").alias("line", "about"))
        .select("doc", "doc.number", "n_lines", "line", "about.*")
        .filter(F.col("chars") > 0)
    )


def _find_common_line_duplicates(
    lines: DataFrame, min_docs: int, scratch: Scratch
) -> DataFrame:
    """Return later occurrences of lines found in at least ``min_docs`` documents, as one-line runs.

    Documents that share a run share each of its lines, so this covers common runs of any length.
    """
    location = F.struct("doc", "line")
    common_lines = scratch.store(
        lines.groupBy("digest")
        .agg(F.count_distinct("number").alias("n_docs"), F.min(location).alias("first"))
        .filter(F.col("n_docs") >= min_docs)
    )
    duplicates = lines.join(common_lines, "digest").filter(location > F.col("first"))
    return duplicates.select("doc", "line", F.lit(1).alias("depth"))


def _find_repeated_spans(
    lines: DataFrame, min_chars: int, scratch: Scratch
) -> DataFrame:
    """Return maximal spans of repeated lines that reach ``min_chars`` or cover an entire text."""
    repeated = lines.groupBy("digest").count().filter(F.col("count") > 1)
    symbol_ids = scratch.store(
        repeated.select("digest", F.monotonically_increasing_id().alias("symbol"))
    )
    island_id = F.col("line") - F.row_number().over(
        Window.partitionBy("number").orderBy("line")
    )
    line_entry = F.struct("line", F.struct("symbol", "chars").alias("of"))
    sorted_entries = F.sort_array(F.collect_list(line_entry))
    return scratch.store(
        lines.join(symbol_ids, "digest")
        .withColumn("gaps", island_id)
        .groupBy("number", "gaps", "doc", "n_lines")
        .agg(
            F.min("line").alias("line"),
            sorted_entries["of"].alias("content"),
            F.sum("chars").alias("n"),
        )
        .filter((F.col("n") >= min_chars) | (F.size("content") == F.col("n_lines")))
        .select(
            "doc", "line", "content", F.monotonically_increasing_id().alias("sequence")
        )
    )


def _find_shortest_runs(symbols: DataFrame, min_chars: int) -> DataFrame:
    """For each line, find the shortest runs reaching ``min_chars`` that start and that end there.

    Every longer run is the union of the shortest runs it contains, so deduplicating these also
    deduplicates all maximal repeats. Each run starts at ``position`` and is ``depth`` lines long.
    """
    span_window = Window.partitionBy("sequence")
    end, position = F.col("end"), F.col("position")
    start = end - F.col("chars")
    forward_depth = F.count("*").over(
        span_window.orderBy(start).rangeBetween(0, min_chars - 1)
    )
    backward_depth = F.count("*").over(
        span_window.orderBy(end).rangeBetween(1 - min_chars, 0)
    )

    def make_run(is_valid: Column, start_position: Column, depth: Column) -> Column:
        return F.when(
            is_valid,
            F.struct(
                start_position.cast("int").alias("position"), depth.alias("depth")
            ),
        )

    runs = F.array(
        make_run(
            F.sum("chars").over(span_window) - start >= min_chars,
            position,
            forward_depth,
        ),
        make_run(end >= min_chars, position - backward_depth + 1, backward_depth),
    )
    return (
        symbols.withColumn("end", F.sum("chars").over(span_window.orderBy(position)))
        .withColumn("runs", F.array_compact(runs))
        .select("sequence", "doc", "line", F.inline("runs"))
        .distinct()
        .withColumn("line", F.col("line") + position)
    )


def _find_duplicate_runs(
    spans: DataFrame, min_chars: int, scratch: Scratch
) -> DataFrame:
    """Return ``doc``, start ``line`` and ``depth`` of all but the earliest run per LCP interval."""
    symbols = spans.select("*", F.posexplode("content").alias("position", "of")).select(
        "sequence", "position", "of.*", "doc", "line"
    )
    shortest_runs = scratch.store(_find_shortest_runs(symbols, min_chars))
    # These runs have at most ``min_chars`` lines, bounding the suffix array rounds for any corpus.
    max_depth, n_runs = shortest_runs.select(F.max("depth"), F.count("*")).first()
    if not n_runs:
        return shortest_runs.select("doc", "line", "depth")
    sequences = spans.select("sequence", F.col("content.symbol").alias("symbols"))
    suffixes = build_suffix_array(sequences, scratch, max_depth)
    runs = scratch.store(shortest_runs.join(suffixes, ["sequence", "position"]))
    interval_start = F.when(F.col("lcp") < F.col("depth"), F.col("slot"))
    first_occurrences = (
        ChunkedOrder.by_id(runs, ["depth"], "slot")
        .running_max(runs, interval=interval_start)
        .groupBy("depth", "interval")
        .agg(F.min_by("slot", F.struct("doc", "line")).alias("slot"))
    )
    return runs.join(first_occurrences, ["depth", "slot"], "left_anti").select(
        "doc", "line", "depth"
    )


def find_repeated_lines(
    docs: DataFrame, min_chars: int = 50, min_docs: int = 10
) -> DataFrame:
    """Return the row identity ``doc`` and sorted ``removed_lines`` for each row of ``docs``.

    Line indices are zero-based, and blank lines count as part of the preceding line. See
    ``remove_repeated_lines`` for the removal criteria.
    """
    if min_chars < 1:
        raise ValueError("min_chars must be at least 1")
    if min_docs < 1:
        raise ValueError("min_docs must be at least 1")
    with Scratch(docs.sparkSession) as scratch:
        fingerprints = F.transform(
            _split_lines(text_or_empty()), _fingerprint_line
        ).alias("lines")
        fingerprinted_docs = scratch.store(
            docs.select(row_identity(docs), fingerprints)
        )
        lines = _explode_non_blank_lines(fingerprinted_docs)
        short_lines = lines.filter(F.col("chars") < min_chars)
        spans = _find_repeated_spans(lines, min_chars, scratch)
        first_occurrence = F.min(F.struct("doc", "line", "sequence")).alias("first")
        distinct_spans = scratch.store(
            spans.groupBy("content").agg(first_occurrence).select("content", "first.*")
        )
        duplicate_spans = spans.join(distinct_spans, "sequence", "left_anti").select(
            "doc", "line", F.size("content").alias("depth")
        )
        last_line = (F.col("line") + F.col("depth") - 1).cast("int")
        removed_lines = (
            duplicate_spans.unionByName(
                _find_duplicate_runs(distinct_spans, min_chars, scratch)
            )
            .unionByName(_find_common_line_duplicates(short_lines, min_docs, scratch))
            .select("doc", F.explode(F.sequence("line", last_line)).alias("line"))
            .unionByName(fingerprinted_docs.select("doc"), allowMissingColumns=True)
        )
        return materialize(
            removed_lines.groupBy("doc").agg(
                F.sort_array(F.collect_set("line")).alias("removed_lines")
            )
        )


def _strip_repeated_lines(docs: DataFrame, min_chars: int, min_docs: int) -> DataFrame:
    """Return each ``row`` with its deduplicated ``text`` and the number of lines ``removed``."""
    plan = find_repeated_lines(docs, min_chars, min_docs)
    text = F.col("row.text")
    removed_lines = F.col("removed_lines")

    def rebuild_text(lines: Column) -> Column:
        kept_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), removed_lines
        )
        return F.concat_ws("\n", F.transform(kept_indices, lambda line: lines[line]))

    new_text = F.when(
        F.size(removed_lines) > 0, let(_split_lines(text), rebuild_text)
    ).otherwise(text)
    output_columns = {"text": new_text, "removed": F.size(removed_lines)}
    return with_columns_no_pushdown(join_source_rows(plan, docs, plan), output_columns)


def remove_repeated_lines(
    docs: DataFrame, min_chars: int = 50, min_docs: int = 10
) -> DataFrame:
    """Remove duplicate runs of lines from each ``text`` and add ``n_removed_lines``.

    A line is removed if it belongs to a run of consecutive lines that also starts earlier, either
    in a document with a lower ``doc_id`` or in the same document. The run must total at least
    ``min_chars`` characters, occur in at least ``min_docs`` documents, or be the entire text in both
    locations. Only repeats that are both short and rare are therefore retained, and the first
    occurrence of every line is always kept. Comparison ignores leading and trailing whitespace.
    Blank lines do not interrupt a run and are removed along with the preceding line.

    All input rows are returned. A text with no lines removed is unchanged, including null, and one
    with all lines removed is blank. Null ids sort last, and a hash breaks ties between equal ids.
    Among duplicate rows, one is treated as the first, and each counts as a separate document.
    """
    deduplicated = _strip_repeated_lines(docs, min_chars, min_docs)
    return unpack_row(
        deduplicated, text=F.col("text"), n_removed_lines=F.col("removed")
    )


def deduplicate_lines(
    docs: DataFrame,
    min_chars: int = 50,
    length_column: str | None = None,
    min_docs: int = 10,
) -> DataFrame:
    """Like ``remove_repeated_lines``, but add no columns and drop rows that become blank.

    If ``length_column`` exists in ``docs``, it is updated to the new length of each modified text.
    """
    is_changed = F.col("removed") > 0
    output_columns = {"text": F.col("text")}
    if length_column in docs.columns:
        original_length = F.col("row")[length_column]
        output_columns[length_column] = F.when(is_changed, F.length("text")).otherwise(
            original_length
        )
    deduplicated = _strip_repeated_lines(docs, min_chars, min_docs).filter(
        ~is_changed | F.col("text").rlike(WORD_PATTERN)
    )
    return unpack_row(deduplicated, **output_columns)
