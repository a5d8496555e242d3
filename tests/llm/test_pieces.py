import hashlib
import random

import numpy as np
import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from tests.builders import make_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_conflicting_columns,
)
from tractweave.llm import jobs
from tractweave.llm.pieces import decode, encode_with_offsets
from tractweave.llm.word_cache import tokenizer_path

ALPHABET = ["the", "é", *"  \t\n\x01aéﬁ①ｶﾞ㈱¨　▁🦩"]


@pytest.fixture(scope="module", params=["as published", "with a character map"])
def model_file(request, tmp_path_factory):
    published_path = tokenizer_path(jobs.PIECE_MODEL_FILE)
    if request.param == "as published":
        return published_path
    options = {
        "add_dummy_prefix": True,
        "escape_whitespaces": True,
        "remove_extra_whitespaces": True,
    }
    normalizer = SentencePieceNormalizer(
        rule_name="nmt_nfkc", **options
    ).serialized_model_proto()
    path = tmp_path_factory.mktemp("model") / "normalizing.model"
    path.write_bytes(published_path.read_bytes() + normalizer)
    return path


def test_ids_offsets_and_decoded_text_match_sentencepiece(spark, model_file):
    rng = random.Random(4)
    fuzz_texts = [
        "".join(rng.choices(ALPHABET, k=rng.randint(1, 15))) for _ in range(500)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *fuzz_texts,
        random_text(rng, 200_000),
        " " * 100 + "x" * 5000,
    ]
    processor = SentencePieceProcessor(model_file=str(model_file))
    rows = sorted(
        decode(
            encode_with_offsets(documents(spark, texts), model_file), model_file
        ).collect()
    )
    assert len(rows) == len(texts)
    for row, text in zip(rows, texts):
        text_bytes = (text or "").encode()
        expected = processor.encode_as_offset_mapping(text_bytes)
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert ids == [processor.bos_id(), *expected["ids"], processor.eos_id()], text
        assert list(zip(row.starts, row.ends)) == [
            (0, 0),
            *expected["offsets"],
            (len(text_bytes), len(text_bytes)),
        ], text
        assert row.decoded == processor.decode(ids)


def test_published_model_offsets_reconstruct_source_text(spark):
    text = "naïve 🦩\tflamingo"
    [row] = encode_with_offsets(
        documents(spark, [text]), tokenizer_path(jobs.PIECE_MODEL_FILE)
    ).collect()
    assert (
        "".join(
            text.encode()[start:end].decode()
            for start, end in zip(row.starts, row.ends)
        )
        == text
    )


def test_handles_duplicates_nulls_conflicting_columns_and_empty_input(spark):
    model_path = tokenizer_path(jobs.PIECE_MODEL_FILE)
    docs = with_conflicting_columns(
        documents(spark, [(1, "twice"), (1, "twice"), (None, "no id")]),
        "ids starts decoded",
    )
    rows = decode(encode_with_offsets(docs, model_path), model_path).collect()
    assert sorted((row.decoded, row.doc_id) for row in rows) == [
        ("no id", None),
        ("twice", 1),
        ("twice", 1),
    ]
    assert [
        row.decoded
        for row in decode(
            make_dataframe(spark, [(None,), (b"",)], "ids binary"), model_path
        ).collect()
    ] == ["", ""]
    assert (
        decode(
            encode_with_offsets(documents(spark, []), model_path), model_path
        ).collect()
        == []
    )


def test_rejects_model_without_byte_fallback(spark, tmp_path):
    no_fallback_proto = bytes.fromhex("1203 980200")
    (tmp_path / "plain.model").write_bytes(
        tokenizer_path(jobs.PIECE_MODEL_FILE).read_bytes() + no_fallback_proto
    )
    with pytest.raises(ValueError, match="byte fallback"):
        encode_with_offsets(documents(spark, ["text"]), tmp_path / "plain.model")


def test_round_trip_job_hashes_match_sentencepiece_on_sample_data(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    processor = SentencePieceProcessor(
        model_file=str(tokenizer_path(jobs.PIECE_MODEL_FILE))
    )
    expected = []
    for row in jobs.read_table(spark, data_dir, "documents").collect():
        ids = processor.encode(row.text, add_bos=True, add_eos=True)
        payloads = np.array(ids, "<u4").tobytes(), processor.decode(ids).encode()
        expected.append(
            (
                row.doc_id,
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert sorted(
        row[:4] for row in jobs.piece_round_trip(spark, data_dir).collect()
    ) == sorted(expected)
