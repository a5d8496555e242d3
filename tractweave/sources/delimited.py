"""Readers for raw CSV files, with per-file headers and encodings."""

import codecs
import csv
import io
import re
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from typing import BinaryIO

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.csv as pacsv
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractweave.functions.numbers import NUMBER_PATTERN
from tractweave.sources.files import (
    OK,
    DecodeResult,
    ColumnBatch,
    UnreadableFileError,
    decode_files,
    count_batch_rows,
    repartition_by_size,
)

UTF_8, LATIN_1 = "UTF-8", "ISO-8859-1"
CHARACTERS_PER_BLOCK = 1 << 22

# Field values that are parsed as null.
NULL_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None")

CENSUS_CODE_COLUMNS = ("entidad", "mun", "loc", "nom_loc", "ageb", "mza")
COORDINATE_COLUMNS = ("latitud", "longitud")
CRIME_COLUMNS = ("categoria_delito", *COORDINATE_COLUMNS)

# A quote opens a quoted field only at the start of a field. Elsewhere it is a literal character.
_QUOTE_PATTERN = rb'(?:(?<![^,\r\n])"[^"]*+(?:""[^"]*+)*+"|(?<=[^,\r\n])")'
_RECORD_PATTERN = rb'[^"\r\n]*+(?:' + _QUOTE_PATTERN + rb'[^"\r\n]*+)*+'
_ALL_QUOTES_CLOSED = re.compile(rb'[^"]*+(?:' + _QUOTE_PATTERN + rb'[^"]*+)*+')
_COMPLETE_RECORDS = re.compile(rb"(?:" + _RECORD_PATTERN + rb"[\r\n])*+")
_NEXT_RECORD = re.compile(rb"(?:[ \t]*+[\r\n]|(" + _RECORD_PATTERN + rb"[\r\n]++))")
_OPEN_QUOTE_TO_LINE_END = re.compile(_RECORD_PATTERN + rb'"[^\r\n]*+')


def build_string_schema(names: Sequence[str]) -> str:
    return ", ".join(f"`{name}` string" for name in names)


def is_utf8(content: bytes) -> bool:
    blocks = iter(partial(io.BytesIO(content).read, CHARACTERS_PER_BLOCK), b"")
    try:
        for _ in codecs.iterdecode(blocks, "utf-8"):
            pass
    except UnicodeDecodeError:
        return False
    return True


class CsvFile:
    """A CSV reader that exposes the file's ``header`` and streams its records as Arrow batches.

    Records may have any length and any number of fields. Blank lines are skipped. A quote that is
    still open at EOF is closed at the end of the line where it was opened.
    """

    def __init__(self, stream: BinaryIO, encoding: str):
        self._text = io.TextIOWrapper(
            stream,
            "utf-8-sig" if encoding == UTF_8 else encoding,
            "replace",
            newline="",
        )
        csv.field_size_limit(2**31 - 1)
        self.header = next(
            (
                row
                for row in csv.reader(self._text)
                if len(row) > 1 or "".join(row).strip()
            ),
            [],
        )

    def position_of(self, header: str) -> int | None:
        return self.header.index(header) if header in self.header else None

    def batches(self, positions: Mapping[str, int | None]) -> Iterator[ColumnBatch]:
        """Yield batches of the fields at the given positions. Null tokens and missing fields become null."""
        column_mapping = {
            name: "absent" if i is None else f"f{i}" for name, i in positions.items()
        }
        for block in self._blocks():
            try:
                tables = [_parse_records(block, column_mapping)]
            except pa.ArrowInvalid:
                tables = (
                    _parse_records(group, column_mapping)
                    for group in _group_by_field_count(block)
                )
            for table in tables:
                yield {
                    name: table[column].combine_chunks()
                    for name, column in column_mapping.items()
                }

    def _blocks(self) -> Iterator[bytes]:
        """Yield UTF-8 blocks of complete records. The buffer doubles until it holds at least one record."""
        buffer = b""
        while text := self._text.read(max(CHARACTERS_PER_BLOCK, len(buffer))):
            buffer += text.encode()
            end = max(buffer.rfind(b"\n"), buffer.rfind(b"\r")) + 1
            if not _ALL_QUOTES_CLOSED.fullmatch(buffer, 0, end):
                end = _COMPLETE_RECORDS.match(buffer).end()
            if buffer[:end].strip():
                yield buffer[:end]
            buffer = buffer[end:]
        while buffer.strip():
            if unclosed_quote := _OPEN_QUOTE_TO_LINE_END.match(buffer):
                buffer = unclosed_quote[0] + b'"' + buffer[unclosed_quote.end() :]
            end = _COMPLETE_RECORDS.match(buffer := buffer + b"\n").end()
            yield buffer[:end]
            buffer = buffer[end:]


def _parse_records(records: bytes | pa.Buffer, wanted: Mapping[str, str]) -> pa.Table:
    """Parse CSV records with Arrow, which names fields ``f0``, ``f1``, etc. and raises if field counts differ."""
    column_types = dict.fromkeys(wanted.values(), pa.string())
    return pacsv.read_csv(
        pa.BufferReader(records),
        pacsv.ReadOptions(
            use_threads=False,
            block_size=len(records) + 1,
            autogenerate_column_names=True,
        ),
        pacsv.ParseOptions(newlines_in_values=True),
        pacsv.ConvertOptions(
            column_types=column_types,
            include_columns=list(column_types),
            include_missing_columns=True,
            null_values=NULL_TOKENS,
            strings_can_be_null=True,
        ),
    )


def _group_by_field_count(block: bytes) -> Iterator[pa.Buffer]:
    """Group a block's records by field count and yield one buffer per group."""
    records = pa.array(
        list(filter(None, _NEXT_RECORD.findall(block))), pa.large_binary()
    )
    unquoted = (
        pc.replace_substring_regex(records, r'(^|,)(?:"[^"]*")+', r"\1")
        if b'"' in block
        else records
    )
    n_commas = pc.count_substring(unquoted, ",")
    for count in n_commas.unique():
        group = records.filter(pc.equal(n_commas, count))
        yield group.buffers()[2][: pc.sum(pc.binary_length(group)).as_py()]


def read_census_files(files: DataFrame, measures: Sequence[str]) -> DecodeResult:
    """Read census rows as strings, falling back to Latin-1 for files that are not entirely valid UTF-8."""
    columns = [*CENSUS_CODE_COLUMNS, *measures]
    return decode_files(
        repartition_by_size(files),
        partial(_decode_census_file, columns=columns),
        build_string_schema(["text_encoding", *columns]),
        "absent_columns array<string>",
    )


def _decode_census_file(
    content: bytes, columns: Sequence[str]
) -> Iterator[ColumnBatch]:
    encoding = UTF_8 if is_utf8(content) else LATIN_1
    csv_file = CsvFile(io.BytesIO(content), encoding)
    positions = {name: csv_file.position_of(name.upper()) for name in columns}
    for batch in csv_file.batches(positions):
        yield batch | {"text_encoding": pa.repeat(encoding, count_batch_rows(batch))}
    yield {
        "outcome": [OK],
        "absent_columns": [[name for name in columns if positions[name] is None]],
    }


def read_crime_files(files: DataFrame) -> DecodeResult:
    """Read crime report categories and numeric coordinates. Invalid files are skipped entirely."""
    files = repartition_by_size(files)
    records, audit = decode_files(
        files,
        _decode_crime_file,
        build_string_schema(CRIME_COLUMNS),
        "n_records bigint",
    )
    return DecodeResult(
        records.withColumns(
            {name: F.col(name).cast("double") for name in COORDINATE_COLUMNS}
        ),
        audit,
    )


def _decode_crime_file(content: bytes) -> Iterator[ColumnBatch]:
    if not is_utf8(content):
        raise UnreadableFileError("not_utf8")
    csv_file = CsvFile(io.BytesIO(content), UTF_8)
    if not set(CRIME_COLUMNS) <= set(csv_file.header):
        raise UnreadableFileError("missing_column")
    n_records = 0
    for batch in csv_file.batches(
        {name: csv_file.position_of(name) for name in CRIME_COLUMNS}
    ):
        if any(
            pc.match_substring_regex(batch[name], NUMBER_PATTERN).false_count
            for name in COORDINATE_COLUMNS
        ):
            raise UnreadableFileError("bad_coordinate")
        n_records += count_batch_rows(batch)
        yield batch
    yield {"outcome": [OK], "n_records": [n_records]}
