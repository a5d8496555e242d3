"""Byte-level BPE tokenization of documents into bounded-length chunks of token IDs."""

import json
import os
from collections.abc import Iterable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tractweave.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
    lengths_to_row_indices,
    iter_row_slices,
)
from tractweave.llm.columns import text_or_empty
from tractweave.llm.word_cache import WordCache
from tractweave.llm.worker_memory import returning_memory

# UTF-8 lead bytes of all non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]
_WORDS_PER_CALL = 256


def tokenize_into_chunks(
    docs: DataFrame,
    tokenizer_file: str | Path,
    eos_id: int,
    max_length: int,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Tokenize each document, append ``eos_id`` and split the result into chunks of at most ``max_length`` tokens.

    Token IDs match the ``tokenizers`` library with ``add_special_tokens=False``. Output columns are ``doc_id``,
    ``start``, ``length``, ``doc_tokens`` and ``ids``, which is packed as little-endian uint16 if the
    vocabulary fits and uint32 otherwise. The tokenizer file is read once and broadcast.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    _validate_byte_level_tokenizer(json.loads(tokenizer_json))
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    @returning_memory
    def tokenize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            encoder = encoder or _Encoder(tokenizer_broadcast.value)
            for row_slice in iter_row_slices(batch["text"]):
                ids, offsets = encoder.encode(batch["text"][row_slice])
                dtype = "<u2" if max(encoder.n_ids - 1, eos_id) < 1 << 16 else "<u4"
                ids = np.insert(ids.astype(dtype), offsets[1:], eos_id)
                yield _build_chunk_batch(
                    batch["doc_id"][row_slice], ids, np.diff(offsets) + 1, max_length
                )

    texts = docs.select(
        F.col(id_column).cast("long").alias("doc_id"),
        text_or_empty(text_column).alias("text"),
    )
    return texts.mapInArrow(
        tokenize, "doc_id long, start long, length long, doc_tokens long, ids binary"
    )


def _validate_byte_level_tokenizer(config: dict) -> None:
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_standard = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    consumes_whitespace = any(
        token["lstrip"] or token["rstrip"] or " " in token["content"]
        for token in config["added_tokens"]
    )
    if (
        not is_standard
        or pre_tokenizer["add_prefix_space"]
        or config["normalizer"]
        or consumes_whitespace
    ):
        raise ValueError(
            "Expected a byte-level BPE with the standard word pattern that leaves white space as it is"
        )


def _build_chunk_batch(
    doc_ids: pa.Array, ids: np.ndarray, doc_tokens: np.ndarray, max_length: int
) -> pa.RecordBatch:
    n_chunks = -(-doc_tokens // max_length)
    doc_indices = lengths_to_row_indices(n_chunks)
    start = concat_ranges(np.zeros_like(n_chunks), n_chunks) * max_length
    length = np.minimum(doc_tokens[doc_indices] - start, max_length)
    columns = {
        "doc_id": doc_ids.take(doc_indices),
        "start": start,
        "length": length,
        "doc_tokens": doc_tokens[doc_indices],
    }
    return pa.record_batch(
        columns | {"ids": to_binary_array(ids, lengths_to_offsets(length))}
    )


class _Encoder(WordCache):
    """Caching encoder that splits at spaces followed by a visible character, which always start a new pre-token."""

    def __init__(self, tokenizer_json: str):
        # Each task has one core, and every extra tokenizer thread would retain its own memory.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        vocabulary = self.tokenizer.get_vocab()
        self.n_ids = max(vocabulary.values()) + 1
        token_byte_lengths = np.zeros(self.n_ids, np.int64)
        token_byte_lengths[list(vocabulary.values())] = list(map(len, vocabulary))
        self.is_visible = np.arange(256) > ord(" ")
        self.is_visible[_UNICODE_SPACE_LEAD_BYTES] = False
        for token_id, token in self.tokenizer.get_added_tokens_decoder().items():
            token_byte_lengths[token_id] = len(token.content.encode())
            self.is_visible[token.content.encode()[0]] = False
        super().__init__(token_byte_lengths)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = flatten_bytes(texts)
        is_word_start = data == ord(" ")
        is_word_start[:-1] &= self.is_visible[data[1:]]
        is_word_start[offsets[offsets > 0] - 1] = False
        return self.lookup(data, is_word_start, offsets)

    def encode_words(self, words: list[bytes]) -> np.ndarray:
        """Encode words, concatenating those that start at a split point to avoid one tokenizer call per word."""
        word_groups: list[list[bytes]] = []
        for word in words:
            can_append = (
                len(word) > 1 and word[0] == ord(" ") and self.is_visible[word[1]]
            )
            if word_groups and can_append and len(word_groups[-1]) < _WORDS_PER_CALL:
                word_groups[-1].append(word)
            else:
                word_groups.append([word])
        texts = [b"".join(group).decode() for group in word_groups]
        encodings = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.int32
        )
