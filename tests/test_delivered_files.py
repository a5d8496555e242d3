"""Tests for the raw file readers. Every file here, including the corrupt ones, is synthetic."""

import csv
import io
import math
import random
import zipfile
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from tests.builders import (
    LON_LAT_WKT,
    UTM_WKT,
    append_rows,
    box,
    configured,
    make_files_dataframe,
    file_rows,
    make_shapefile,
    make_zip_archive,
)
from tests.comparison import assert_same_rows
from tractweave.jobs import ingest
from tractweave.settings import DEFAULT_SETTINGS
from tractweave.sources import csv_folders, delimited
from tractweave.sources.archives import read_archives
from tractweave.sources.files import ROWS_PER_BATCH, skipped_files

OLD_RELEASE_CSV = (
    " Código Postal ,cod_postal,Nombre de la Unidad Económica,LATITUD,Longitud,spare,AGEB\r\n"
    '01000,x,"Café ""Peña"",\nsur", 19.5 ,-99.1,x,12.0\r\n'
    "\r\n"
    'NA,x,"null",0,0\r\n'
    "1,x,no place,91,-99,x,1\r\n"
    "1,x,no number,1d,-99,x,1,surplus"
).encode("latin-1")
NEW_RELEASE_CSV = '"id",nom_estab,latitud,longitud\n007,Ñu,19,-99\n'.encode("utf-8-sig")
ARCHIVES = {
    "a/denue_09_2010_csv.zip": make_zip_archive(
        {
            "x.csv": b"id\n1",
            "notes.txt": b"." * 999,
            "deep/er/main.csv": OLD_RELEASE_CSV,
        }
    ),
    "a/denue_09_csv (1).zip": make_zip_archive(
        {"b.csv": b"?" * len(NEW_RELEASE_CSV), "a.csv": NEW_RELEASE_CSV}
    ),
    "b/denue_09_2011.zip": make_zip_archive({"header only.csv": b"id,latitud"}),
    "b/denue_09_2012.zip": make_zip_archive({"empty.csv": b""}),
    "c/denue_09_2013.zip": make_zip_archive({"MAIN.CSV": NEW_RELEASE_CSV}),
    "c/denue_09_2014.zip": b"",
    "c/denue_09_2015.zip": make_zip_archive({"a.csv": NEW_RELEASE_CSV})[:-30],
    "c/denue_09_2016.zip": make_zip_archive(
        {"a.csv": NEW_RELEASE_CSV}, zipfile.ZIP_STORED
    ).replace(b"007", b"008"),
    "c/denue_09_2026.zip": b"",
    "c/backup_2020.zip": make_zip_archive({"a.csv": NEW_RELEASE_CSV}),
}
CENSUS_FILES = {
    "a/census.csv": '"NOM_LOC",POBTOT,MZA,EXTRA\r\n"Cañada, ""alta""", 12 ,001,x\r\n\r\nNA,*,"",x\r\n'.encode(
        "utf-8-sig"
    ),
    "b/census.csv": b"MZA,NOM_LOC\n"
    + b"1,plain\n" * 300
    + "2,Peñón\n3".encode("latin-1"),
    "c/census.csv": b"",
}
CRIME_FILES = {
    "ok/reports.csv": (
        'longitud,calle,categoria_delito,latitud\n-99.1,"a, b",VIOLACIÓN, 19.5 \n-inf,,"NA",nan\n'.encode()
    ),
    "not_utf8/reports.csv": "categoria_delito,latitud,longitud\nVIOLACIÓN,1,1\n".encode(
        "latin-1"
    ),
    "missing_column/reports.csv": b"categoria_delito,LATITUD,longitud\nA,1,1\n",
    "bad_coordinate/reports.csv": b"\n".join(
        [
            b"categoria_delito,latitud,longitud",
            *[b"A,1,1"] * (ROWS_PER_BATCH + 1),
            b"A,1,7f",
        ]
    ),
}


@pytest.fixture(scope="module")
def archives(spark, tmp_path_factory):
    return append_rows(
        tmp_path_factory.mktemp("archives"), business_archives=file_rows(ARCHIVES)
    )


@pytest.fixture
def csv_folder(spark, tmp_path):
    """Write the CSV files to disk and configure input splits far smaller than a file."""
    for path, content in (CENSUS_FILES | CRIME_FILES).items():
        (tmp_path / path).parent.mkdir()
        (tmp_path / path).write_bytes(content)
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        yield str(tmp_path)


def test_audit_reports_status_for_every_archive(spark, archives):
    loaded = [
        ("ok", "deep/er/main.csv", "ISO-8859-1", 4),
        ("ok", "a.csv", "UTF-8", 1),
        ("ok", "header only.csv", "ISO-8859-1", 0),
        ("ok", "empty.csv", "ISO-8859-1", 0),
    ]
    skipped = [
        (reason, None, None, None)
        for reason in ("no_csv", "corrupt", "corrupt", "corrupt", "undated", "ignored")
    ]
    assert_same_rows(
        ingest.archive_audit(spark, archives),
        [(path, *row) for path, row in zip(ARCHIVES, loaded + skipped)],
    )


def test_headers_are_matched_per_archive(spark, archives):
    headers = ingest.harmonize_headers(spark, archives).collect()
    assert len(headers) == 4 * 9
    old_headers = {
        row.standard_name: (row.source_header, row.column_no)
        for row in headers
        if "2010" in row.file_path
    }
    assert old_headers["codigo_postal"] == (" Código Postal ", 1)
    assert old_headers["cve_ageb"] == ("AGEB", 7)
    assert old_headers["id_denue"] == (None, None)


def test_consolidation_preserves_text_and_overwrites_output(spark, archives, tmp_path):
    ingest.consolidate_snapshots(spark, archives, str(tmp_path))
    expected = [
        (
            None,
            'Café "Peña",\nsur',
            None,
            None,
            19.5,
            -99.1,
            "01000",
            "12.0",
            None,
            datetime(2010, 1, 1),
        ),
        (None, None, None, None, 0.0, 0.0, None, None, None, datetime(2010, 1, 1)),
        ("007", "Ñu", None, None, 19.0, -99.0, None, None, None, datetime(2025, 5, 1)),
    ]
    assert_same_rows(
        ingest.consolidate_snapshots(spark, archives, str(tmp_path)), expected
    )
    assert spark.read.parquet(str(tmp_path / "skipped_files")).count() == 6


def test_archive_larger_than_one_block_is_fully_read(spark, tmp_path):
    names = [
        "x" * 200_000,
        '5" pipe',
        *['"' + "line\n" * 80 + '"'] * (delimited.CHARACTERS_PER_BLOCK // 150),
    ]
    lines = [
        f"{i},{name},19,-99" + ",surplus" * (i % 2) for i, name in enumerate(names)
    ]
    archive = make_zip_archive(
        {"a.csv": "\n".join(["id,nom_estab,latitud,longitud", *lines]).encode()}
    )
    history_df = ingest.consolidate_snapshots(
        spark,
        append_rows(tmp_path, business_archives=file_rows({"denue_2020.zip": archive})),
    )
    stats_df = history_df.selectExpr(
        "count(DISTINCT id_denue)", "max(length(nombre_establecimiento))"
    )
    assert stats_df.first() == (len(lines), 200_000)


def test_readers_handle_20_mb_field_without_dropping_records(spark):
    lines = (
        [b"short,1,1\n"] * 500
        + [b'"' + b'long, ""field""\n' * 1_250_000 + b'",2,2\n']
        + [b"short,1,1\n"] * 500
    )

    def make_csv(first_header: str) -> bytes:
        return f"{first_header},latitud,longitud\n".encode() + b"".join(lines)

    archive_df = make_files_dataframe(
        spark, {"denue_2020.zip": make_zip_archive({"a.csv": make_csv("nom_estab")})}
    )
    results_by_column = {
        "nombre_establecimiento": read_archives(archive_df, DEFAULT_SETTINGS),
        "nom_loc": delimited.read_census_files(
            make_files_dataframe(spark, {"a": make_csv("NOM_LOC")}), []
        ),
        "categoria_delito": delimited.read_crime_files(
            make_files_dataframe(spark, {"a": make_csv("categoria_delito")})
        ),
    }
    for column, (records_df, _) in results_by_column.items():
        assert records_df.selectExpr("count(*)", f"max(length({column}))").first() == (
            1001,
            14 * 1_250_000,
        )


def parse_csv_rows(content: bytes, n_fields: int) -> list[tuple]:
    csv_file = delimited.CsvFile(io.BytesIO(content), delimited.UTF_8)
    batches = csv_file.batches({str(i): i for i in range(n_fields)})
    return [
        row
        for batch in batches
        for row in zip(*(column.to_pylist() for column in batch.values()))
    ]


@pytest.mark.parametrize("n_after", [0, 3, 5000])
def test_unclosed_quote_ends_at_line_break_for_any_file_size(monkeypatch, n_after):
    monkeypatch.setattr(delimited, "CHARACTERS_PER_BLOCK", 100)
    actual = parse_csv_rows(b'a,b\n1,"x\ny"\n2,"open' + b"\n3,z" * n_after, 2)
    assert actual == [("1", "x\ny"), ("2", "open")] + n_after * [("3", "z")]


def test_parser_matches_csv_module_on_random_quoting_and_field_counts(monkeypatch):
    monkeypatch.setattr(delimited, "CHARACTERS_PER_BLOCK", 37)
    rng = random.Random(1)
    fields = [
        "",
        "a",
        "é b",
        '5" pipe',
        '"q,\r\nr"',
        '""""',
        '"x"y"',
        '"a"",""b"',
        '""',
    ]
    for _ in range(200):
        lines = (
            ",".join(rng.choices(fields, k=rng.randint(0, 5)))
            for _ in range(rng.randint(0, 12))
        )
        body = rng.choice(["\n", "\r\n"]).join(lines)
        rows = (row for row in csv.reader(io.StringIO(body, newline="")) if row)
        expected = [
            tuple(field or None for field in [*row, "", "", ""][:3]) for row in rows
        ]
        assert_same_rows(parse_csv_rows(f"a,b,c\n{body}".encode(), 3), expected)


def test_archive_with_late_checksum_failure_yields_no_records(spark):
    csv_bytes = (
        b"latitud,longitud\n"
        + b"19,-99\n" * (delimited.CHARACTERS_PER_BLOCK // 5)
        + b"20,-98\n"
    )
    corrupt_archive = make_zip_archive(
        {"a.csv": csv_bytes}, zipfile.ZIP_STORED
    ).replace(b"20,-98", b"21,-98")
    files_df = make_files_dataframe(
        spark,
        {
            "denue_2020.zip": corrupt_archive,
            "denue_2021.zip": make_zip_archive({"a.csv": NEW_RELEASE_CSV}),
        },
    )
    records_df, audit_df = read_archives(files_df, DEFAULT_SETTINGS)
    assert_same_rows(records_df.select("id_denue"), [("007",)])
    assert_same_rows(skipped_files(audit_df), [("denue_2020.zip", "corrupt")])


def test_multiline_csv_is_split_across_tasks(spark, tmp_path):
    rng = random.Random(2)
    names = [
        "".join(rng.choices('añ,"\r\n', k=rng.choice([1, 5, 9000]))) for _ in range(60)
    ]
    with open(tmp_path / "census.csv", "w", encoding="latin-1", newline="") as file:
        csv.writer(file).writerows([("MZA", "NOM_LOC"), (), *enumerate(names)])
    (tmp_path / "broken.txt").write_text('MZA\n"open\n1\n')
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "7000"}):
        records_df, _ = csv_folders.scan_census_folder(
            spark, str(tmp_path), "*.csv", [], multi_line=True
        )
        assert_same_rows(records_df.selectExpr("int(mza)", "nom_loc"), enumerate(names))
        with pytest.raises(ValueError, match="never closed"):
            csv_folders.scan_census_folder(
                spark, str(tmp_path), "*.txt", [], multi_line=True
            )


def test_lines_of_one_split_are_merged_across_multiple_tasks(spark, monkeypatch):
    monkeypatch.setattr(csv_folders, "LINES_PER_RUN", 7)
    records = [f'{i},"' + i % 20 * "a\n" + '"' for i in range(200)]
    rows = [
        ("file", (0, line_no), line)
        for line_no, line in enumerate("\n".join(records).split("\n"))
    ]
    lines_df = spark.createDataFrame(
        rows, "file_path string, place struct<split: long, line_no: long>, value string"
    )
    merged_rows = (
        csv_folders._merge_multiline_records(lines_df)
        .selectExpr("value", "spark_partition_id() AS task")
        .collect()
    )
    assert sorted(row.value for row in merged_rows) == sorted(records)
    assert len({row.task for row in merged_rows if "\n" not in row.value}) > 1


def test_reads_census_files_in_utf8_and_latin1(spark, csv_folder):
    expected = [("UTF-8", 'Cañada, "alta"', "001", " 12 "), ("UTF-8", None, None, "*")]
    expected += [
        ("ISO-8859-1", name, block, None)
        for name, block in [("plain", "1")] * 300 + [("Peñón", "2"), (None, "3")]
    ]
    for records_df, _ in (
        delimited.read_census_files(
            make_files_dataframe(spark, CENSUS_FILES), ["pobtot"]
        ),
        csv_folders.scan_census_folder(spark, csv_folder, "census.csv", ["pobtot"]),
    ):
        assert_same_rows(
            records_df.select("text_encoding", "nom_loc", "mza", "pobtot"), expected
        )


def test_invalid_crime_files_are_skipped_with_reason(spark, csv_folder):
    for records_df, audit_df in (
        delimited.read_crime_files(make_files_dataframe(spark, CRIME_FILES)),
        csv_folders.scan_crime_folder(spark, csv_folder, "reports.csv"),
    ):
        assert_same_rows(
            records_df.drop("file_path"),
            [("VIOLACIÓN", 19.5, -99.1), (None, None, -math.inf)],
        )
        skipped = skipped_files(audit_df).collect()
        assert len(skipped) == 3 and all(
            path.endswith(f"{reason}/reports.csv") for path, reason in skipped
        )


def test_census_reader_matches_csv_module_on_sample_files(spark, data_root):
    expected = []
    for file in pq.read_table(
        data_root / "sf0.01" / "census_files.parquet"
    ).to_pylist():
        try:
            text = file["file_bytes"].decode("utf-8-sig")
        except UnicodeDecodeError:
            text = file["file_bytes"].decode("latin-1")
        for record in csv.DictReader(io.StringIO(text, newline="")):
            fields = (
                record.get(header) for header in ("NOM_LOC", "AGEB", "MZA", "VPH_INTER")
            )
            expected.append(
                (
                    file["file_path"],
                    *(None if f in delimited.NULL_TOKENS else f for f in fields),
                )
            )
    records_df = ingest.read_census_files(spark, str(data_root / "sf0.01"))
    assert_same_rows(
        records_df.select("file_path", "nom_loc", "ageb", "mza", "vph_inter"), expected
    )


def test_layers_are_fully_read_or_skipped_with_reason(spark, tmp_path):
    records = [
        ("Peña", "9", [box(0, 0, 2, 1), box(0.2, 0.2, 0.4, 0.4)]),
        ("gone", "1", None),
        (None, "007", None),
    ]

    def make_layer_files(
        path: str,
        corrupt_extension: str = "",
        truncate_at: int | None = None,
        **options,
    ) -> dict:
        files = make_shapefile(
            path, ["NomUT", "CVE_ENT"], records, deleted=(2,), **options
        )
        removed_content = files.pop(f"{path}.{corrupt_extension}", None)
        return (
            files
            if truncate_at is None
            else files | {f"{path}.{corrupt_extension}": removed_content[:truncate_at]}
        )

    files = make_layer_files("v1.2/utf8") | make_layer_files(
        "v1.2/latin", "cpg", encoding="ISO-8859-1", wkt=LON_LAT_WKT
    )
    for extension in ("shp", "dbf", "prj"):
        files |= (
            make_layer_files(f"missing_{extension}/a", extension)
            | make_layer_files(f"cut_short/{extension}", extension, -2)
            | make_layer_files(f"cut_short/no_{extension}", extension, 0)
        )
    files |= make_layer_files(
        "unsupported_crs/zone", wkt=UTM_WKT.replace("-99.0", "-93.0")
    )
    files |= make_layer_files(
        "unsupported_crs/datum",
        wkt=LON_LAT_WKT.replace("D_WGS_1984", "D_North_American_1927"),
    )

    polygons_df = ingest.read_polygon_layers(
        spark,
        append_rows(tmp_path, layer_files=file_rows(files)),
        str(tmp_path / "out"),
    )
    expected_shapes = [(1, "Peña", "9", 1, 1, 10, 2.0), (3, None, "007", 0, 0, 0, None)]
    assert_same_rows(
        polygons_df.select(
            "layer_path",
            "crs",
            "record_no",
            "nomut",
            "cve_ent",
            "n_pieces",
            "n_holes",
            "n_points",
            "max_x",
        ),
        [
            (*layer, *shape)
            for layer in [("v1.2/utf8", "EPSG:32614"), ("v1.2/latin", "EPSG:4326")]
            for shape in expected_shapes
        ],
    )
    skipped = spark.read.parquet(str(tmp_path / "out" / "skipped_files")).collect()
    assert len(skipped) == 11
    assert [reason for _, reason in skipped] == [
        path.split("/")[0] for path, _ in skipped
    ]
