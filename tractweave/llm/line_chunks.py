"""Deduplicate multi-line chunks across a corpus, using only built-in Spark functions.

Chunking is content-defined: a rolling hash over consecutive line hashes selects windows, and both ends of
a selected window become boundaries, so a passage is split the same way wherever it appears. By default
every window is selected, because a repeated passage with fewer than two boundaries would be missed.
A chunk extends from a boundary to the first boundary that meets the minimum size. Chunks overlap where
boundaries are closer than that, because skipping one would make later chunks depend on the preceding text.

Hashes are used only to rule out unique chunks. The remaining candidates are grouped by their exact bytes,
and the first occurrence in each group is kept. Both steps use partial aggregation before the shuffle,
so frequent chunks do not become hot keys.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tractweave.execution import evaluate_once
from tractweave.llm.columns import (
    document_key,
    let,
    positions,
    prefix_sums,
    unpack_struct,
)


@dataclass(frozen=True)
class ChunkingConfig:
    """Settings for splitting text into chunks. Blank lines are ignored, and line sizes include the newline.

    The rolling hash covers ``window`` lines and selects a window with probability (its bytes / ``spacing_bytes``).
    With a spacing of 1, every window is selected and repeated passages are removed in full. A larger spacing
    produces fewer chunks but misses duplicates among short lines.
    A chunk has at least ``min_lines`` lines, regardless of their size in bytes.
    A line with more than ``paragraph_words`` words is treated as an unwrapped paragraph and also forms its own
    chunk; None disables this.
    """

    window: int = 2
    spacing_bytes: int = 1
    min_lines: int = 2
    paragraph_words: int | None = 50


def remove_repeated_chunks(
    docs: DataFrame,
    chunking: ChunkingConfig = ChunkingConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove duplicate chunks from ``docs``, keeping the first occurrence by id and then by line.

    Adds or replaces ``n_lines``, ``n_chunks``, ``n_removed_chunks`` and ``n_removed_lines``; all rows and
    other columns are preserved. Lines are split on ``\\n``, and a chunk is removed together with its trailing
    blank lines. A text with no removed chunks is unchanged, a duplicate of an earlier text becomes empty,
    and the first occurrence of every non-blank line is kept.

    Null texts, empty texts and texts shorter than a chunk are unchanged; there is no length limit.
    Null ids sort first. Rows with the same id and text are treated as one document and get the same result.
    """
    # Wrapping the row in an array prevents column pruning, so both consumers reuse the same shuffle.
    chunked_df = docs.select(
        document_key(id_column, text_column).alias("doc"),
        F.array(F.struct("*")).alias("row"),
        _build_chunks(F.col(text_column), chunking).alias("chunks"),
    )
    row = F.element_at("row", 1)
    lines = _split_lines(row[text_column])

    unique_df = _collect_chunk_numbers(
        _find_unique_chunks_by_hash(chunked_df), "unique"
    )
    candidates_df = chunked_df.join(unique_df, "doc", "left").withColumn(
        "suspect", _array_except_nullable(positions(F.col("chunks")), "unique")
    )
    first_seen_df = _collect_chunk_numbers(
        _first_occurrences_by_content(candidates_df, lines), "firsts"
    )
    marked_df = candidates_df.join(first_seen_df, "doc", "left").withColumn(
        "removed", _array_except_nullable(F.col("suspect"), "firsts")
    )

    removed_chunks = F.transform("removed", lambda index: F.col("chunks")[index])
    removed_indices = F.array_distinct(
        F.flatten(
            F.transform(
                removed_chunks, lambda chunk: F.sequence(chunk.first, chunk.stop - 1)
            )
        )
    )
    marked_df = evaluate_once(marked_df, gone=removed_indices, lines=lines)
    retained_lines = F.transform(
        F.array_except(positions(F.col("lines")), "gone"),
        lambda index: F.col("lines")[index],
    )
    output_columns = {
        text_column: F.when(
            F.size("gone") > 0, F.array_join(retained_lines, "\n")
        ).otherwise(row[text_column]),
        "n_lines": F.size("lines").cast("long"),
        "n_chunks": F.size("chunks").cast("long"),
        "n_removed_chunks": F.size("removed").cast("long"),
        "n_removed_lines": F.size("gone").cast("long"),
    }
    return marked_df.select(unpack_struct(row, docs.columns, output_columns))


def _split_lines(text: Column) -> Column:
    return F.coalesce(F.split(text, "\n"), F.array())


def _build_chunks(text: Column, chunking: ChunkingConfig) -> Column:
    """Split a text into chunks.

    Each has its ``first`` and ``last`` non-blank line, the ``stop`` index after its trailing blank lines, and a hash.
    """

    def describe_line(line: Column, index: Column) -> Column:
        return F.struct(
            index.alias("no"),
            _hash(line).alias("hash"),
            (F.octet_length(line) + 1).alias("n_bytes"),
        )

    def chunk_nonblank_lines(lines: Column, nonblank: Column) -> Column:
        def build_chunk(span: Column) -> Column:
            return F.struct(
                nonblank[span.start].no.alias("first"),
                nonblank[span.end - 1].no.alias("last"),
                F.coalesce(F.get(nonblank, span.end).no, F.size(lines)).alias("stop"),
                F.xxhash64(
                    F.slice(nonblank, span.start + 1, span.end - span.start).hash
                ).alias("hash"),
            )

        offsets = F.array_prepend(prefix_sums(nonblank.n_bytes), 0)
        ranges = let(
            offsets,
            lambda offsets: _candidate_chunk_ranges(
                _find_chunk_boundaries(nonblank, offsets, chunking), offsets, chunking
            ),
        )
        if chunking.paragraph_words is not None:
            ranges = F.concat(
                ranges, _paragraph_ranges(lines, nonblank, chunking.paragraph_words)
            )
        return F.transform(_deduplicate_ranges(ranges), build_chunk)

    def chunk_lines(lines: Column) -> Column:
        nonblank = F.filter(
            F.transform(lines, describe_line), lambda line: lines[line.no].rlike(r"\S")
        )
        return let(nonblank, lambda nonblank: chunk_nonblank_lines(lines, nonblank))

    return let(_split_lines(text), chunk_lines)


def _hash(line: Column) -> Column:
    return F.xxhash64(line)


def _find_chunk_boundaries(
    nonblank: Column, offsets: Column, chunking: ChunkingConfig
) -> Column:
    """Return the sorted start and end positions of the text and of every selected window.

    ``offsets`` holds the number of bytes before each position.
    """

    def is_selected(index: Column) -> Column:
        bucket = F.pmod(
            _buzhash(nonblank, index, chunking.window), F.lit(chunking.spacing_bytes)
        )
        return bucket < offsets[index + 1] - F.get(offsets, index + 1 - chunking.window)

    window_bounds = F.transform(
        F.filter(positions(nonblank), is_selected),
        lambda i: F.array(i + 1 - chunking.window, i + 1),
    )
    return F.sort_array(
        F.array_union(F.flatten(window_bounds), F.array(F.lit(0), F.size(nonblank)))
    )


def _buzhash(nonblank: Column, index: Column, window: int) -> Column:
    """Compute the cyclic polynomial hash of the ``window`` line hashes ending at ``index``, each rotated by its lag."""

    def rotate_hash(lag: int) -> Column:
        line_hash = F.coalesce(F.get(nonblank, index - lag).hash, F.lit(0))
        return F.shiftleft(line_hash, lag).bitwiseOR(
            F.shiftrightunsigned(line_hash, 64 - lag)
        )

    return reduce(
        lambda acc, lag: acc.bitwiseXOR(rotate_hash(lag)),
        range(1, window),
        nonblank[index].hash,
    )


def _candidate_chunk_ranges(
    boundaries: Column, offsets: Column, chunking: ChunkingConfig
) -> Column:
    """Return the shortest range of at least ``min_lines`` from each boundary to a later one.

    A copy of the last range, extended to the end of the text, is also included.
    """
    text_end = F.size(offsets) - 1

    def has_min_lines(start: Column, end: Column) -> Column:
        return end - start >= chunking.min_lines

    def build_ranges(boundaries: Column) -> Column:
        def build_shortest_range(start: Column, index: Column) -> Column:
            ends = F.filter(
                F.slice(boundaries, index + 2, chunking.min_lines),
                lambda end: has_min_lines(start, end),
            )
            return _run(start, F.array_min(ends))

        return F.transform(
            F.filter(boundaries, lambda start: has_min_lines(start, text_end)),
            build_shortest_range,
        )

    def append_tail_range(ranges: Column) -> Column:
        return F.concat(
            ranges,
            F.transform(
                F.slice(ranges, -1, 1), lambda last: _run(last.start, text_end)
            ),
        )

    return let(let(boundaries, build_ranges), append_tail_range)


def _paragraph_ranges(lines: Column, nonblank: Column, n_words: int) -> Column:
    paragraph_pattern = rf"^\s*+(?:\S++\s++){{{n_words:d}}}\S"
    paragraph_indices = F.filter(
        positions(nonblank), lambda i: lines[nonblank[i].no].rlike(paragraph_pattern)
    )
    return F.transform(paragraph_indices, lambda i: _run(i, i + 1))


def _run(start: Column, end: Column) -> Column:
    return F.struct(start.alias("start"), end.alias("end"))


def _deduplicate_ranges(ranges: Column) -> Column:
    """Sort and deduplicate ranges. Avoids ``array_distinct``, which takes quadratic time on structs."""
    return let(
        F.sort_array(ranges),
        lambda ranges: F.filter(
            ranges, lambda span, i: ~span.eqNullSafe(F.get(ranges, i - 1))
        ),
    )


def _find_unique_chunks_by_hash(chunked_df: DataFrame) -> DataFrame:
    occurrences_df = chunked_df.select(
        "doc.*", F.posexplode_outer("chunks.hash").alias("number", "hash")
    )
    location_aggs = (F.min(name).alias(name) for name in ("id", "text_hash", "number"))
    unique_df = (
        occurrences_df.groupBy("hash")
        .agg(F.count("number").alias("n_places"), *location_aggs)
        .filter("n_places = 1")
    )
    # A nullable text_hash would change the join key's type, and the resulting cast would shuffle the texts again.
    return unique_df.selectExpr(
        "struct(id, coalesce(text_hash, 0) AS text_hash) AS doc", "number"
    )


def _first_occurrences_by_content(candidates_df: DataFrame, lines: Column) -> DataFrame:
    def extract_candidates(lines: Column) -> Column:
        def extract_content(index: Column) -> Column:
            chunk = F.col("chunks")[index]
            text = F.array_join(
                F.slice(lines, chunk.first + 1, chunk.last - chunk.first + 1), "\n"
            )
            return F.struct(index.alias("number"), text.cast("binary").alias("content"))

        return F.transform("suspect", extract_content)

    occurrences_df = candidates_df.filter(F.size("suspect") > 0).select(
        "doc", F.inline(let(lines, extract_candidates))
    )
    return (
        occurrences_df.groupBy("content")
        .agg(F.min(F.struct("doc", "number")).alias("place"))
        .select("place.*")
    )


def _collect_chunk_numbers(occurrences_df: DataFrame, name: str) -> DataFrame:
    return occurrences_df.groupBy("doc").agg(F.collect_list("number").alias(name))


def _array_except_nullable(values: Column, exclude_column: str) -> Column:
    return F.array_except(values, F.coalesce(exclude_column, F.array()))
