import random
from itertools import combinations
from math import inf

import pytest
import xxhash
from pyspark.sql import functions as F

from tests.builders import configured
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_jvm_only_plan,
    documents,
    get_executed_plan,
    random_text,
    with_conflicting_columns,
)
from tractweave.llm import jobs, line_chunks
from tractweave.llm.line_chunks import ChunkingConfig, remove_repeated_chunks


def cleaned(spark, texts, chunking=ChunkingConfig()):
    return [
        row.text
        for row in sorted(
            remove_repeated_chunks(documents(spark, texts), chunking).collect()
        )
    ]


def get_chunk_ranges(lines, chunking):
    """Return the ``(start, end)`` range of each chunk in a list of non-blank lines."""

    def byte_size(start, end):
        return sum(len(line.encode()) + 1 for line in lines[start:end])

    boundaries = {0, len(lines)}
    for end in range(chunking.window, len(lines) + 1):
        rolling_hash, start = 0, end - chunking.window
        for shift, line in enumerate(reversed(lines[start:end])):
            line_hash = xxhash.xxh64_intdigest(line.encode(), seed=42)
            rolling_hash ^= (line_hash << shift | line_hash >> 64 - shift) % 2**64
        if (
            rolling_hash - (rolling_hash >> 63 << 64)
        ) % chunking.spacing_bytes < byte_size(start, end):
            boundaries |= {start, end}
    end_by_start = {}
    for start, end in combinations(sorted(boundaries), 2):
        if start not in end_by_start and end - start >= chunking.min_lines:
            end_by_start[start] = end
    tail_ranges = [(max(end_by_start), len(lines))] if end_by_start else []
    paragraph_ranges = [
        (i, i + 1)
        for i, line in enumerate(lines)
        if len(line.split()) > (chunking.paragraph_words or inf)
    ]
    return sorted({*end_by_start.items(), *tail_ranges, *paragraph_ranges})


def deduplicate_sequentially(texts, chunking):
    """Deduplicate chunks with a single set of those seen so far, as a reference implementation."""
    seen, results = set(), []
    for text in texts:
        lines, removed_indices = text.split("\n"), set()
        non_blank_indices = [i for i, line in enumerate(lines) if line.strip()]
        for start, end in get_chunk_ranges(
            [lines[i] for i in non_blank_indices], chunking
        ):
            chunk = tuple(
                lines[non_blank_indices[start] : non_blank_indices[end - 1] + 1]
            )
            if chunk in seen:
                removed_indices.update(
                    range(
                        non_blank_indices[start], [*non_blank_indices, len(lines)][end]
                    )
                )
            seen.add(chunk)
        results.append(
            "\n".join(line for i, line in enumerate(lines) if i not in removed_indices)
        )
    return results


@pytest.mark.parametrize(
    "chunking",
    [
        ChunkingConfig(),
        ChunkingConfig(spacing_bytes=200),
        ChunkingConfig(window=3, spacing_bytes=900, min_lines=3, paragraph_words=None),
        ChunkingConfig(window=1, spacing_bytes=200, min_lines=1),
    ],
)
def test_matches_sequential_reference(spark, many_partitions, chunking):
    rng = random.Random(2)
    line_pool = [
        "",
        " ",
        "é",
        *(random_text(rng, n_words) for n_words in (1, 3, 3, 3, 3, 8, 20, 50, 51)),
    ]
    texts = [
        "\n".join(rng.choices(line_pool, k=rng.randint(1, 25))) for _ in range(200)
    ]
    expected = deduplicate_sequentially(texts, chunking)
    assert expected != texts and cleaned(spark, texts, chunking) == expected
    assert set("\n".join(expected).split("\n")) == set(line_pool)


def test_fully_removes_duplicate_passage_over_fifty_words_regardless_of_line_layout(
    spark,
):
    rng = random.Random(4)
    texts, expected = [], []
    long_line_layouts = [
        (51,),
        (1, 50),
        (50, 1),
        (26, 26),
        (2, 48, 2),
        (24, 24, 24),
        (1, 70, 1, 1, 70, 1),
    ]
    short_line_layouts = [18 * (3,), 9 * (6,), 7 * (8,)]
    for word_counts in 10 * long_line_layouts + 10 * short_line_layouts:
        passage = [random_text(rng, n_words) for n_words in word_counts]
        for is_first in (True, False, False):
            before, after = (
                [random_text(rng, rng.randint(3, 60)) for _ in range(rng.randint(0, 3))]
                for _ in range(2)
            )
            texts.append("\n".join(before + passage + after))
            expected.append(texts[-1] if is_first else "\n".join(before + after))
    assert cleaned(spark, texts) == expected


@pytest.mark.parametrize("n_copies", [2, 300])
def test_removes_duplicate_block_regardless_of_byte_size(spark, n_copies):
    rng = random.Random(5)
    unique_lines = [[random_text(rng, 40) for _ in range(4)] for _ in range(n_copies)]
    texts = [
        "\n".join([*lines[:2], "Share this.", "Top", *lines[2:]])
        for lines in unique_lines
    ]
    assert cleaned(spark, texts) == [texts[0], *map("\n".join, unique_lines[1:])]


def test_removes_duplicate_short_line_pairs_at_any_position(spark):
    rng = random.Random(5)
    unique_lines = [(random_text(rng, 40), random_text(rng, 40)) for _ in range(50)]
    texts = [
        "\n".join(["Yes.", "No.", first, "}", "}", second, "The", "End"])
        for first, second in unique_lines
    ]
    assert cleaned(spark, texts) == [texts[0], *map("\n".join, unique_lines[1:])]


def test_removes_shifted_passage_and_preserves_surrounding_lines(spark):
    rng = random.Random(3)
    passage = [random_text(rng, 8) for _ in range(30)]
    unique_lines = [
        [random_text(rng, 8) for _ in range(shift + 2)] for shift in range(6)
    ]
    texts = ["\n".join([*lines[:-2], *passage, *lines[-2:]]) for lines in unique_lines]
    first, *rest = cleaned(spark, texts)
    assert first == texts[0]
    for text, lines in zip(rest, unique_lines[1:]):
        assert [line for line in text.split("\n") if line not in passage] == lines
        assert not set(text.split("\n")) & set(passage[5:-5])


def test_hash_collisions_do_not_remove_distinct_chunks(spark, monkeypatch):
    monkeypatch.setattr(line_chunks, "_hash", lambda line: F.lit(0).cast("long"))
    assert cleaned(spark, ["a\nb", "c\nd", "a\nB", "a\nb"]) == [
        "a\nb",
        "c\nd",
        "a\nB",
        "",
    ]


def test_preserves_edge_case_texts_and_single_duplicate_lines(spark):
    texts = [*EDGE_CASE_TEXTS, "one", "menu\nfirst page", "menu\nsecond page"]
    assert cleaned(spark, texts) == texts
    assert cleaned(spark, []) == []


def test_deduplicates_very_long_text(spark):
    text = "\n".join(f"line {i}" for i in range(60_000))
    assert cleaned(spark, [text, text]) == [text, ""]


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    docs = documents(
        spark, [(1, "a\nb"), (1, "a\nb"), (2, "a\nb"), (None, "c\nd"), (2, "c\nd")]
    )
    rows = remove_repeated_chunks(
        with_conflicting_columns(docs, "row doc chunks lines gone N_LINES")
    ).collect()
    expected = [
        (1, "a\nb", 0),
        (1, "a\nb", 0),
        (2, "", 2),
        (2, "", 2),
        (None, "c\nd", 0),
    ]
    assert (
        sorted(((row.doc_id, row.text, row.n_removed_lines) for row in rows), key=str)
        == expected
    )
    assert {(row.chunks, row["odd.name"], row.n_lines) for row in rows} == {
        ("clutter", "clutter", 2)
    }


def test_plan_shuffles_texts_once_and_is_jvm_only(spark, data_root):
    sf_dir = str(data_root / "sf0.001")
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = remove_repeated_chunks(jobs.read_table(spark, sf_dir, "documents"))
        assert any(row.n_removed_lines for row in result_df.collect())
    final_plan = get_executed_plan(result_df).split("== Initial Plan ==")[0]
    assert final_plan.count("FileScan") == 2 and "ReusedExchange" in final_plan
    assert "hashpartitioning(cast(" not in final_plan
    assert_jvm_only_plan(jobs.deduplicated_lines(spark, sf_dir))
