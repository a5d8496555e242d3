"""Builders for test geometries, tables and input files. All data is synthetic."""

import io
import struct
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tractweave.functions.polygons import POLYGON_TYPE
from tractweave.operators.grid import index_layer
from tractweave.operators.layers import project_layer
from tractweave.settings import DEFAULT_SETTINGS
from tractweave.sources.tables import FILE_SCHEMA, SCHEMAS

METRES, DEGREES = "EPSG:32614", "EPSG:4326"
TABLE_SCHEMAS = SCHEMAS | {
    "unit_polygons": f"unit_fid bigint, cveut string, nomut string, nomdt string, crs string, geom {POLYGON_TYPE}"
}
LANDED_AT = datetime(2024, 6, 1)

LON_LAT_WKT = (
    'GEOGCS["GCS_WGS_1984",DATUM["D_WGS_1984",SPHEROID["WGS_1984",6378137.0,298.257223563]],'
    'PRIMEM["Greenwich",0.0],UNIT["Degree",0.0174532925199433]]'
)
UTM_WKT = (
    f'PROJCS["WGS_1984_UTM_Zone_14N",{LON_LAT_WKT},PROJECTION["Transverse_Mercator"],'
    'PARAMETER["False_Easting",500000.0],PARAMETER["False_Northing",0.0],PARAMETER["Central_Meridian",-99.0],'
    'PARAMETER["Scale_Factor",0.9996],PARAMETER["Latitude_Of_Origin",0.0],UNIT["Meter",1.0]]'
)


@contextmanager
def configured(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def ring(*coordinates: float) -> list[tuple[float, float]]:
    """Build a closed ring from flat coordinates x, y, x, y, ..."""
    points = [(float(x), float(y)) for x, y in zip(coordinates[::2], coordinates[1::2])]
    return points + points[:1]


def box(
    west: float, south: float, east: float, north: float
) -> list[tuple[float, float]]:
    """Build a counter-clockwise rectangular ring."""
    return ring(west, south, east, south, east, north, west, north)


def scale_and_translate(
    polygon: list,
    scale: float = 1.0,
    east: float = 480_000.0,
    north: float = 2_140_000.0,
) -> list:
    return [
        [[(east + scale * x, north + scale * y) for x, y in points] for points in part]
        for part in polygon
    ]


def make_arrow_table(rows: list[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_dataframe(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_indexed_layer(
    spark: SparkSession,
    polygons: list,
    id_col: str = "fid",
    cell_m: float = DEFAULT_SETTINGS.cell_m,
) -> DataFrame:
    """Build a grid-indexed layer from polygons in metres, with ids starting at 0."""
    rows = [
        (feature_id, METRES, polygon) for feature_id, polygon in enumerate(polygons)
    ]
    layer_df = make_dataframe(
        spark, rows, f"{id_col} bigint, crs string, geom {POLYGON_TYPE}"
    )
    return index_layer(project_layer(layer_df, DEFAULT_SETTINGS.utm, "area_m2"), cell_m)


def append_rows(data_dir: Path, **tables: list[tuple]) -> str:
    """Append one Parquet file to each named table in ``data_dir``."""
    for name, rows in tables.items():
        table_dir = data_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table(rows, TABLE_SCHEMAS[name]),
            table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
        )
    return str(data_dir)


def file_rows(files: dict[str, bytes], landed_at: datetime = LANDED_AT) -> list[tuple]:
    return [(path, landed_at, content) for path, content in files.items()]


def make_files_dataframe(spark: SparkSession, files: dict[str, bytes]) -> DataFrame:
    return make_dataframe(spark, file_rows(files), FILE_SCHEMA)


def make_zip_archive(
    members: dict[str, bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, member in members.items():
            archive.writestr(name, member)
    return buffer.getvalue()


def make_shapefile(
    path: str,
    fields: list[str],
    records: list[tuple],
    wkt: str = UTM_WKT,
    encoding: str = "UTF-8",
    deleted: tuple = (),
) -> dict[str, bytes]:
    """Build a shapefile's component files. Each record holds field values, then rings (None for a null shape)."""
    field_width = 24
    shp_records = b""
    dbf_records = b""
    for record_number, (*values, rings) in enumerate(records, 1):
        shape = struct.pack("<i", 0)
        if rings is not None:
            offsets = [sum(map(len, rings[:i])) for i in range(len(rings))]
            coords = [value for points in rings for point in points for value in point]
            shape = struct.pack(
                f"<i32xii{len(rings)}i{len(coords)}d",
                5,
                len(rings),
                len(coords) // 2,
                *offsets,
                *coords,
            )
        shp_records += struct.pack(">ii", record_number, len(shape) // 2) + shape
        dbf_records += b"*" if record_number in deleted else b" "
        dbf_records += b"".join(
            (value or "").encode(encoding).ljust(field_width) for value in values
        )
    field_descriptors = (
        b"".join(
            struct.pack("<11sc4xB15x", name.encode(), b"C", field_width)
            for name in fields
        )
        + b"\r"
    )
    return {
        f"{path}.shp": struct.pack(">i20xi", 9994, 50 + len(shp_records) // 2)
        + struct.pack("<ii64x", 1000, 5)
        + shp_records,
        f"{path}.dbf": struct.pack(
            "<B3xIHH20x",
            3,
            len(records),
            32 + len(field_descriptors),
            1 + field_width * len(fields),
        )
        + field_descriptors
        + dbf_records,
        f"{path}.prj": wkt.encode(),
        f"{path}.cpg": encoding.encode(),
    }
