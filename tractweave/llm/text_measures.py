"""Per-document word, character and line counts used by the quality rules."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from tractweave.llm.arrays import flatten_bytes, lengths_to_row_indices, iter_row_slices
from tractweave.llm.columns import text_or_empty
from tractweave.llm.words import WordWindows, Words, split_words
from tractweave.llm.worker_memory import returning_memory

MEASURES = {
    "n_words": "runs of characters other than ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters among #*$%&|<>",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in a three-word window that the text has more than once",
    "n_lines": "lines with a word",
    "n_letterless_words": "words without a letter",
    "n_punctuation": "ASCII punctuation characters",
    "n_capitals": "characters among A-Z",
    "n_digits": "characters among 0-9",
}
_CHARACTER_SETS = {
    "n_symbols": "#*$%&|<>",
    "n_punctuation": string.punctuation,
    "n_capitals": string.ascii_uppercase,
    "n_digits": string.digits,
}
_REPEAT_WIDTH = 3


def measure_text(text: str | Column) -> Column:
    """Compute all ``MEASURES`` as a struct column. Every field is 0 for a null text."""

    @F.arrow_udf(f"struct<{', '.join(f'{name}: long' for name in MEASURES)}>")
    @returning_memory
    def text_measures(texts: pa.Array) -> pa.Array:
        chunks = [_measure_slice(texts[rows]) for rows in iter_row_slices(texts)]
        columns = [
            np.concatenate([chunk[name] for chunk in chunks], dtype=np.int64)
            for name in MEASURES
        ]
        return pa.StructArray.from_arrays(columns, list(MEASURES))

    return text_measures(text_or_empty(text))


def _measure_slice(texts: pa.Array) -> dict[str, np.ndarray]:
    words = split_words(texts)
    row_indices = lengths_to_row_indices(words.counts)
    has_letter = pc.match_substring_regex(words.vocabulary, r"\pL").to_numpy(
        zero_copy_only=False
    )
    return {
        "n_words": words.counts,
        "n_repeat_words": np.bincount(
            row_indices[_in_repeated_window(words)], minlength=len(texts)
        ),
        "n_letterless_words": np.bincount(
            row_indices[~has_letter[words.ids]], minlength=len(texts)
        ),
        **_count_characters(texts),
        **_count_lines(texts),
    }


def _count_characters(texts: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = flatten_bytes(texts)
    histograms = np.bincount(
        lengths_to_row_indices(np.diff(offsets)) << 8 | data, minlength=len(texts) << 8
    ).reshape(-1, 256)
    lead_bytes = [
        byte
        for byte in (*range(0x80), *range(0xC0, 0x100))
        if chr(byte) not in string.whitespace
    ]
    byte_sets = {name: list(chars.encode()) for name, chars in _CHARACTER_SETS.items()}
    return {
        name: histograms[:, codes].sum(axis=1)
        for name, codes in (byte_sets | {"word_chars": lead_bytes}).items()
    }


def _count_lines(texts: pa.Array) -> dict[str, np.ndarray]:
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten()
    has_word = pc.binary_length(pc.ascii_ltrim_whitespace(lines)).to_numpy() > 0
    row_indices = pc.list_parent_indices(line_lists).to_numpy()[has_word]
    distinct_keys = np.unique(
        row_indices << 32 | lines.dictionary_encode().indices.to_numpy()[has_word]
    )
    n_lines = np.bincount(row_indices, minlength=len(texts))
    return {
        "n_lines": n_lines,
        "n_dup_lines": n_lines - np.bincount(distinct_keys >> 32, minlength=len(texts)),
    }


def _in_repeated_window(words: Words) -> np.ndarray:
    windows = WordWindows(words, _REPEAT_WIDTH)
    keys = windows.keys(per_text=True)
    order = np.argsort(keys)
    duplicate_indices = np.flatnonzero(np.diff(keys[order]) == 0)
    repeated_starts = windows.starts[
        order[np.append(duplicate_indices, duplicate_indices + 1)]
    ]
    is_repeated = np.zeros(len(words.ids), bool)
    for offset in range(_REPEAT_WIDTH):
        is_repeated[repeated_starts + offset] = True
    return is_repeated
