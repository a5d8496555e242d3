"""Readers for business directory ZIP archives, handling header drift between releases."""

import codecs
import io
import lzma
import zipfile
import zlib
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from typing import BinaryIO, Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tractweave.functions.snapshots import file_name, with_snapshot
from tractweave.functions.text import match_headers
from tractweave.settings import Settings
from tractweave.sources.delimited import LATIN_1, UTF_8, CsvFile, build_string_schema
from tractweave.sources.files import (
    OK,
    DecodeResult,
    ColumnBatch,
    UnreadableFileError,
    decode_files,
    count_batch_rows,
    run_decoder,
    repartition_by_size,
)

_AUDIT_SCHEMA = (
    "member_name string, text_encoding string, n_records bigint, "
    "headers array<struct<standard_name: string, source_header: string, column_no: int>>"
)
_ZIP_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    RuntimeError,
    ValueError,
)


def _is_release_archive() -> Column:
    name = file_name(F.col("file_path"))
    return name.startswith("denue_") & name.endswith(".zip")


def catalog_archives(files: DataFrame, settings: Settings) -> DataFrame:
    """List files matching the release naming pattern, with their snapshot month. No content is read."""
    return with_snapshot(
        files.select("file_path").filter(_is_release_archive()), "file_path", settings
    )


def audit_archives(
    files: DataFrame, settings: Settings, count_records: bool = True
) -> DataFrame:
    """Return each file's ``outcome`` and, if it is ``ok``, its main CSV and ``headers`` mapping."""
    decoder = partial(
        _decode_archive,
        aliases=settings.header_aliases,
        wanted="count" if count_records else "header",
    )
    return _mark_ignored_files(
        run_decoder(_with_snapshot(files, settings), decoder, _AUDIT_SCHEMA)
    )


def read_archives(files: DataFrame, settings: Settings) -> DecodeResult:
    """Read records from all dated, readable archives as strings with standard column names."""
    decoder = partial(
        _decode_archive, aliases=settings.header_aliases, wanted="records"
    )
    record_schema = build_string_schema(list(settings.header_aliases))
    records, audit = decode_files(
        _with_snapshot(files, settings), decoder, record_schema, _AUDIT_SCHEMA
    )
    return DecodeResult(records, _mark_ignored_files(audit))


def _with_snapshot(files: DataFrame, settings: Settings) -> DataFrame:
    dated_files = with_snapshot(repartition_by_size(files), "file_path", settings)
    snapshot = F.when(_is_release_archive(), F.col("snapshot"))
    content = F.when(snapshot.isNotNull(), F.col("file_bytes"))
    return dated_files.select(
        "file_path", snapshot.alias("snapshot"), content.alias("file_bytes")
    )


def _mark_ignored_files(audit: DataFrame) -> DataFrame:
    return audit.withColumn(
        "outcome", F.when(_is_release_archive(), F.col("outcome")).otherwise("ignored")
    )


def _decode_archive(
    content: bytes | None,
    aliases: Mapping[str, Sequence[str]],
    wanted: Literal["header", "count", "records"],
) -> Iterator[ColumnBatch]:
    """Stream the largest CSV in an archive. Each member is decompressed once, in chunks and never to disk."""
    if content is None:
        raise UnreadableFileError("undated")
    try:
        yield from _read_main_csv(zipfile.ZipFile(io.BytesIO(content)), aliases, wanted)
    except _ZIP_ERRORS as error:
        raise UnreadableFileError("corrupt") from error


def _read_main_csv(
    archive: zipfile.ZipFile, aliases: Mapping[str, Sequence[str]], wanted: str
) -> Iterator[ColumnBatch]:
    csv_members = [
        member for member in archive.infolist() if member.filename.endswith(".csv")
    ]
    main_member = min(
        csv_members,
        key=lambda member: (-member.file_size, member.filename),
        default=None,
    )
    for member in archive.infolist():
        if member is not main_member:
            _verify_checksum(archive.open(member))
    if main_member is None:
        raise UnreadableFileError("no_csv")
    stream = archive.open(main_member)
    encoding = UTF_8 if stream.peek(3).startswith(codecs.BOM_UTF8) else LATIN_1
    csv_file = CsvFile(stream, encoding)
    positions = match_headers(csv_file.header, aliases)

    n_records = None
    if wanted != "header":
        n_records = 0
        for batch in csv_file.batches(
            positions if wanted == "records" else {"first": 0}
        ):
            n_records += count_batch_rows(batch)
            if wanted == "records":
                yield batch
    _verify_checksum(stream)
    header_mapping = [
        (name, None, None) if i is None else (name, csv_file.header[i], i + 1)
        for name, i in positions.items()
    ]
    yield {
        "outcome": [OK],
        "member_name": [main_member.filename],
        "text_encoding": [encoding],
        "n_records": [n_records],
        "headers": [header_mapping],
    }


def _verify_checksum(member: BinaryIO) -> None:
    """Read an archive member to EOF to trigger its CRC check."""
    while member.read(1 << 20):
        pass
