"""SentencePiece encoding with source byte offsets for every token, and decoding.

Texts are normalized here, using the model's compiled character map, so that each normalized byte can be
mapped to its source offset. The ``sentencepiece`` library then only tokenizes the normalized words.
Tokens cover the normalized text without gaps or overlaps, so their byte lengths give spans in the original.
"""

from collections.abc import Iterable, Iterator
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tractweave.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    lengths_to_row_indices,
    iter_row_slices,
)
from tractweave.llm.columns import text_or_empty
from tractweave.llm.normalizer import (
    NORMALIZER_SPEC,
    SPACE,
    TRAINER_SPEC,
    WORD_MARK,
    Normalizer,
    iter_protobuf_fields,
    parse_submessage,
)
from tractweave.llm.word_cache import WordCache
from tractweave.llm.worker_memory import returning_memory

# Protobuf field numbers and enum values in a SentencePiece model file.
_PIECES, _PIECE_TYPE, _USER_DEFINED = 1, 3, 4
_MARK_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_ESCAPE_SPACES = 5
# Appending this to a model clears its character map and disables the dummy prefix and whitespace collapsing.
_NO_NORMALIZATION = bytes.fromhex("1a06 1200 1800 2000")


def encode_with_offsets(
    docs: DataFrame,
    model_file: str | Path,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, token ``ids`` and their byte spans in ``starts`` and ``ends``.

    The ids match the library's and are packed as little-endian 32-bit integers between BOS and EOS tokens.
    BOS and EOS have empty spans, as do all but the last token of a multi-token character. A null or empty
    text yields only BOS and EOS, and texts are never truncated. Null document ids and duplicate rows are
    preserved; other columns are ignored. The model file is read once and broadcast.
    """
    model = Path(model_file).read_bytes()
    _validate_model(model)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    @returning_memory
    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            encoder = encoder or _Encoder(broadcast_model.value)
            for rows in iter_row_slices(batch["text"]):
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][rows],
                        **encoder.encode(batch["text"][rows]),
                    }
                )

    texts = docs.select(
        F.col(id_column).cast("long").alias("doc_id"),
        text_or_empty(text_column).alias("text"),
    )
    return texts.mapInArrow(
        encode, "doc_id long, ids binary, starts array<int>, ends array<int>"
    )


def decode(
    encoded: DataFrame,
    model_file: str | Path,
    ids_column: str = "ids",
    output_column: str = "decoded",
) -> DataFrame:
    """Add or replace ``output_column`` with the decoded text. Null or empty ids decode to an empty string."""
    broadcast_model = encoded.sparkSession.sparkContext.broadcast(
        Path(model_file).read_bytes()
    )

    @F.arrow_udf("string")
    def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        processor = SentencePieceProcessor(model_proto=broadcast_model.value)
        for batch in batches:
            data, offsets = flatten_bytes(batch)
            rows = (
                data[start:stop].view("<u4").tolist()
                for start, stop in pairwise(offsets)
            )
            yield pa.array(
                (processor.decode(row) if row else "" for row in rows),
                pa.string(),
                size=len(batch),
            )

    return encoded.withColumn(
        output_column, decode_ids(F.coalesce(ids_column, F.lit(b"")))
    )


def _validate_model(model: bytes) -> None:
    """Check that every piece has a known byte length and the character map applies everywhere, as offsets require."""
    trainer = parse_submessage(model, TRAINER_SPEC)
    normalizer = parse_submessage(model, NORMALIZER_SPEC)
    if (
        not trainer.get(_BYTE_FALLBACK)
        or trainer.get(_MARK_AS_SUFFIX)
        or not normalizer.get(_ESCAPE_SPACES, 1)
    ):
        raise ValueError(
            "Expected a model with byte fallback that marks the beginnings of words"
        )
    pieces = (
        dict(iter_protobuf_fields(piece))
        for field, piece in iter_protobuf_fields(model)
        if field == _PIECES
    )
    has_char_map = len(Normalizer.of_model(model).characters.labels)
    if has_char_map and any(
        piece.get(_PIECE_TYPE) == _USER_DEFINED for piece in pieces
    ):
        raise ValueError("User-defined symbols cannot be combined with a character map")


class _Encoder(WordCache):
    def __init__(self, model: bytes):
        self.normalizer = Normalizer.of_model(model)
        self.merger = SentencePieceProcessor(model_proto=model + _NO_NORMALIZATION)
        vocab_ids = list(range(self.merger.get_piece_size()))
        pieces = [
            piece.replace(WORD_MARK, " ").encode()
            for piece in self.merger.id_to_piece(vocab_ids)
        ]
        self.stays_in_words = not any(b" " in piece.lstrip(b" ") for piece in pieces)
        super().__init__(
            np.where(self.merger.is_byte(vocab_ids), 1, list(map(len, pieces)))
        )

    def encode(self, texts: pa.Array) -> dict[str, pa.Array]:
        data, offsets = flatten_bytes(texts)
        normalized, alignments = zip(
            *(
                self.normalizer.align(data[start:stop])
                for start, stop in pairwise(offsets)
            )
        )
        text = np.concatenate(normalized)
        source_offsets = np.concatenate(alignments)
        is_word_start = (
            (text == SPACE) & (np.roll(text, 1) != SPACE) & self.stays_in_words
        )
        ids, id_offsets = self.lookup(
            text, is_word_start, lengths_to_offsets(list(map(len, normalized)))
        )

        # Each text has one more source offset than it has bytes, so shift positions by the row index.
        counts = np.diff(id_offsets)
        widths = self.widths[ids]
        token_ends = np.cumsum(widths) + lengths_to_row_indices(counts)
        row_offsets = lengths_to_offsets(counts + 2)
        token_indices = concat_ranges(row_offsets[:-1] + 1, counts)

        def add_bos_eos(
            bos: int, values: np.ndarray, eos: int | np.ndarray
        ) -> np.ndarray:
            result = np.empty(row_offsets[-1], "<i4")
            (
                result[row_offsets[:-1]],
                result[token_indices],
                result[row_offsets[1:] - 1],
            ) = (bos, values, eos)
            return result

        return {
            "ids": to_binary_array(
                add_bos_eos(self.merger.bos_id(), ids, self.merger.eos_id()),
                row_offsets,
            ),
            "starts": to_list_array(
                add_bos_eos(0, source_offsets[token_ends - widths], np.diff(offsets)),
                row_offsets,
            ),
            "ends": to_list_array(
                add_bos_eos(0, source_offsets[token_ends], np.diff(offsets)),
                row_offsets,
            ),
        }

    def encode_words(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(
            chain.from_iterable(self.merger.encode(words, num_threads=1)), np.int32
        )
