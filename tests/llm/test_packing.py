import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_conflicting_columns,
)
from tractweave.llm import jobs, word_cache
from tractweave.llm.packing import PackingLayout, assemble_sequences, pack_documents

SMALL_LAYOUT = PackingLayout(tiers=(128, 64, 16), devices=2, shard_bytes=30_000)


@pytest.fixture(scope="module")
def tokenizer_file():
    return word_cache.tokenizer_path(jobs.BYTE_BPE_FILE)


@pytest.fixture(scope="module")
def encode(tokenizer_file):
    tokenizer = Tokenizer.from_file(str(tokenizer_file))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    alphabet = [
        " ",
        " ",
        " ",
        "\n",
        "a",
        "é",
        "'s",
        "7",
        ".",
        "\u00a0",
        "\u2003",
        "<",
        "<|endoftext|>",
    ]
    fuzz_texts = [
        "".join(rng.choices(alphabet, k=rng.randint(1, 12))) for _ in range(300)
    ]
    return [
        *EDGE_CASE_TEXTS,
        *fuzz_texts,
        random_text(rng, 5000),
        *(random_text(rng, int(rng.lognormvariate(2.5, 1))) for _ in range(600)),
    ]


@pytest.fixture(scope="module")
def pieces(spark, texts, tokenizer_file):
    return pack_documents(
        documents(spark, texts), tokenizer_file, 1, SMALL_LAYOUT
    ).collect()


def group_pieces(pieces, group_col, sort_col):
    groups = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece[sort_col]):
        groups[piece[group_col]].append(piece)
    return groups


def get_token_ids(pieces):
    return np.frombuffer(b"".join(piece.ids for piece in pieces), "<u4").tolist()


def test_concatenated_pieces_match_reference_token_ids(pieces, texts, encode):
    pieces_by_doc = group_pieces(pieces, "doc_id", "start")
    assert len(pieces_by_doc) == len(texts)
    for doc_id, doc_pieces in pieces_by_doc.items():
        assert get_token_ids(doc_pieces) == encode(texts[doc_id])
        assert [piece.start for piece in doc_pieces] == np.cumsum(
            [0] + [piece.length for piece in doc_pieces[:-1]]
        ).tolist()
        assert {piece.doc_tokens for piece in doc_pieces} == {
            len(get_token_ids(doc_pieces))
        }


def test_sequences_are_contiguous_with_at_most_one_partial_per_shard(pieces):
    partial_sequences = []
    for sequence_id, seq_pieces in group_pieces(
        pieces, "sequence_id", "offset"
    ).items():
        ends = np.cumsum([piece.length for piece in seq_pieces]).tolist()
        assert [piece.offset for piece in seq_pieces] == [0, *ends[:-1]] and ends[
            -1
        ] <= seq_pieces[0].context_length
        if ends[-1] < seq_pieces[0].context_length:
            partial_sequences.append((sequence_id >> 32, seq_pieces[0].context_length))
    assert len(partial_sequences) == len(set(partial_sequences)) and {
        size for _, size in partial_sequences
    } <= {16}


def test_all_tiers_are_used_and_short_documents_fill_long_windows(pieces):
    assert {piece.context_length for piece in pieces} == {128, 64, 16}
    assert any(
        piece.doc_tokens <= 16 and piece.context_length == 128 for piece in pieces
    )
    piece_counts = Counter(piece.doc_id for piece in pieces if piece.doc_tokens <= 128)
    assert sum(count > 1 for count in piece_counts.values()) < 0.05 * len(piece_counts)


def test_steps_have_uniform_context_length_and_balanced_load(pieces):
    idle_cost = busy_cost = 0
    for step in group_pieces(pieces, "step_id", "sequence_id").values():
        assert len({piece.context_length for piece in step}) == 1
        device_batches = group_pieces(step, "device", "sequence_id").values()
        assert all(
            sum(piece.length for piece in batch) <= 128 for batch in device_batches
        )
        costs = [sum(piece.length**2 for piece in batch) for batch in device_batches]
        idle_cost = idle_cost + SMALL_LAYOUT.devices * max(costs) - sum(costs)
        busy_cost = busy_cost + sum(costs)
    assert idle_cost < 0.03 * busy_cost


def test_output_is_independent_of_partitioning_cache_size_and_extra_columns(
    spark, pieces, texts, tokenizer_file, monkeypatch
):
    monkeypatch.setattr(word_cache, "MAX_CACHED_IDS", 0)
    docs = with_conflicting_columns(
        documents(spark, texts).repartition(7), "shard start length ids offset"
    )
    assert sorted(
        pack_documents(docs, tokenizer_file, 1, SMALL_LAYOUT).collect()
    ) == sorted(pieces)


def test_packs_duplicate_rows_and_null_ids(spark, tokenizer_file, encode):
    docs = documents(
        spark, [(5, "same text"), (5, "same text"), (None, "no id"), (None, None)]
    )
    [sequence] = assemble_sequences(pack_documents(docs, tokenizer_file, 1)).collect()
    assert Counter(sequence.doc_ids) == {5: 2, None: 2}
    assert sorted(get_token_ids([sequence])) == sorted(
        2 * encode("same text") + encode("no id") + [1]
    )


@pytest.mark.parametrize("row", [(5, "the same row again"), (None, None)])
def test_duplicate_rows_do_not_skew_shards(spark, tokenizer_file, encode, row):
    packed_df = pack_documents(
        documents(spark, 10_000 * [row]), tokenizer_file, 1, SMALL_LAYOUT
    )
    tokens_per_shard = [
        total
        for _, total in packed_df.groupBy(F.shiftright("sequence_id", 32))
        .sum("length")
        .collect()
    ]
    assert (
        sum(tokens_per_shard) == 10_000 * len(encode(row[1]))
        and max(tokens_per_shard) < sum(tokens_per_shard) / 4
    )


def test_handles_large_eos_id_and_empty_input(spark, tokenizer_file):
    assert get_token_ids(
        pack_documents(documents(spark, [""]), tokenizer_file, 70_000).collect()
    ) == [70_000]
    assert pack_documents(documents(spark, []), tokenizer_file, 1).count() == 0


def test_rejects_incompatible_tiers():
    with pytest.raises(ValueError):
        PackingLayout(tiers=(512, 2048))


def test_packing_job_checksums_cover_all_sample_tokens(spark, data_root, encode):
    data_dir = str(data_root / "sf0.001")
    expected = {
        row.doc_id: encode(row.text)
        for row in jobs.read_table(spark, data_dir, "documents").collect()
    }
    packed_rows = jobs.packed_pieces(spark, data_dir).collect()
    assert sum(piece.length for piece in packed_rows) == sum(
        map(len, expected.values())
    )
    for piece in packed_rows:
        ids = expected[piece.doc_id][piece.start : piece.start + piece.length]
        assert piece.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
