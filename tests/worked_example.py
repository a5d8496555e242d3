"""A synthetic territory of five zones and five units, small enough to verify by hand.

Coordinates are in metres from its south-west corner. The point (1000, 1000) is exactly 99° W, 19° N,
so points on the line x = 1000 stay exactly on the boundary between two zones when projected.
"""

from datetime import datetime

from pyspark.sql import SparkSession

from tests.builders import (
    METRES,
    box,
    make_dataframe,
    scale_and_translate,
    ring,
    make_shapefile,
    make_zip_archive,
)
from tractweave.functions.projection import reproject_points, project_points_to_utm
from tractweave.settings import DEFAULT_SETTINGS

NEWEST = "denue_09_csv.zip"
OLDER = "denue_09_1124_csv.zip"

# Municipality, zone code, bounds, and census blocks as (number, population, schooling, dwellings, with internet).
ZONES = [
    (
        "002",
        "0010",
        (0, 0, 1000, 1000),
        ["0 9999 9 999 999", "1 100 10 40 30", "2 300 12 60 *"],
    ),
    ("002", "002A", (1000, 0, 2000, 1000), ["1 200 8 80 20"]),
    ("003", "0010", (0, 1000, 2000, 2000), ["1 800 14 400 360"]),
    ("003", "0044", (2000, 0, 3000, 1000), []),
    ("003", "0059", (2000, 1000, 3000, 2000), ["1 40 * N/D *"]),
]
UNITS = [
    box(0, 0, 1500, 1000),
    box(1500, 0, 3000, 1500),
    box(0, 1000, 1500, 2000),
    box(3000, 1000, 4000, 2000),
    ring(0, 0, 1000, 1000, 1000, 0, 0, 1000),
]
BUSINESSES = [
    (NEWEST, "b1", "461110", (200, 200)),
    (NEWEST, "b2", "722511", (1000, 500)),
    (NEWEST, "b3", "722511", (1700, 300)),
    (NEWEST, "b4", "461110", (500, 1500)),
    (NEWEST, None, "812110", (1200, 200)),
    (NEWEST, "b6", "461110", (2500, 500)),
    (OLDER, "b7", "111111", (300, 300)),
    (NEWEST, "b8", "461110", (9000, 9000)),
]
INCIDENTS = [(100, 100), (1000, 1000), (1800, 200), (2500, 1500)]

# Expected features for the first three units; the fourth only touches a zone and the fifth is invalid.
EXPECTED = {
    "pob_total": [500, 220, 600],
    "viviendas_totales": [140, 90, 300],
    "viv_con_internet": [40, 55, 270],
    "escolaridad_x_pob": [5200, 2200, 8400],
    "num_negocios": [4, 1.375, 2.25],
    "indice_diversidad": [3, 1.25, 1.5],
    "densidad_negocios": [2.666667, 1.1, 1.5],
    "densidad_diversidad": [2, 1, 1],
    "tasa_delitos_km2": [1.999998, 1.299999, 0.5],
    "escolaridad_promedio": [10.4, 10, 14],
    "porc_viv_con_internet": [28.57, 61.11, 90],
}
EXPECTED_BY_FULL_KEY = EXPECTED | {
    "num_negocios": [3, 1.125, 0.75],
    "indice_diversidad": [3, 1.125, 0.75],
    "densidad_negocios": [2, 0.9, 0.5],
    "densidad_diversidad": [2, 0.9, 0.5],
}


def make_example_tables(spark: SparkSession) -> dict[str, list[tuple]]:
    anchor = project_points_to_utm(
        make_dataframe(spark, [(-99.0, 19.0)], "longitud double, latitud double"),
        DEFAULT_SETTINGS.utm,
    ).first()
    origin = {"east": anchor.x - 1000, "north": anchor.y - 1000}
    points_df = make_dataframe(
        spark, [row[-1] for row in BUSINESSES] + INCIDENTS, "x int, y int"
    )
    utm_exprs = (f"x + {origin['east']!r}D", f"y + {origin['north']!r}D")
    lat_lon_by_point = {
        (x, y): (lat, lon)
        for x, y, lon, lat in reproject_points(
            points_df, DEFAULT_SETTINGS.utm.to_degrees(), utm_exprs, ("lon", "lat")
        ).collect()
    }
    lat_lon_by_point[1000, 1000] = (19.0, -99.0)
    incident_date = datetime(2024, 1, 1)
    return {
        "zone_polygons": [
            (
                fid,
                "09",
                municipality,
                "0001",
                code,
                METRES,
                scale_and_translate([[box(*bounds)]], **origin),
            )
            for fid, (municipality, code, bounds, _) in enumerate(ZONES, 1)
        ],
        "unit_polygons": [
            (
                fid,
                f"u{fid}",
                f'Peña "{fid}"',
                "Sur",
                METRES,
                scale_and_translate([[shell]], **origin),
            )
            for fid, shell in enumerate(UNITS, 1)
        ],
        "census_blocks": [
            ("9", municipality, "1", "Centro", code, *block.split())
            for municipality, code, _, blocks in ZONES
            for block in blocks
        ],
        "business_records": [
            (
                release,
                business_id,
                "Shop",
                activity,
                "1",
                *map(repr, lat_lon_by_point[point]),
                "01000",
                "1",
                None,
            )
            for release, business_id, activity, point in BUSINESSES
        ],
        "crime_reports": [
            (
                report_id,
                incident_date,
                incident_date,
                "SECUESTRO",
                None,
                *lat_lon_by_point[point],
            )
            for report_id, point in enumerate(INCIDENTS)
        ],
    }


def make_example_files(spark: SparkSession) -> dict[str, dict[str, bytes]]:
    """Return the example territory as raw source files, keyed by file table and then by path."""
    tables = make_example_tables(spark)

    def to_csv(header: str, rows: list[tuple]) -> bytes:
        return "\n".join(
            [header, *(",".join(str(value or "") for value in row) for row in rows)]
        ).encode()

    def to_shapefile(path: str, fields: str, rows: list[tuple]) -> dict[str, bytes]:
        return make_shapefile(
            path, fields.split(), [(*row[1:-2], row[-1][0]) for row in rows]
        )

    business_header = (
        "id,nom_estab,codigo_act,per_ocu,latitud,longitud,cod_postal,ageb,fecha_alta"
    )
    census_header = "ENTIDAD,MUN,LOC,NOM_LOC,AGEB,MZA,POBTOT,GRAPROES,VIVTOT,VPH_INTER"
    return {
        "layer_files": to_shapefile(
            "a/zones", "CVE_ENT CVE_MUN CVE_LOC CVE_AGEB", tables["zone_polygons"]
        )
        | to_shapefile("b/units", "CVEUT NOMUT NOMDT", tables["unit_polygons"]),
        "census_files": {
            "a/census.csv": to_csv(census_header, tables["census_blocks"])
        },
        "crime_files": {
            "a/reports.csv": to_csv(
                "categoria_delito,calle,latitud,longitud",
                [row[3:] for row in tables["crime_reports"]],
            ),
            "b/reports.csv": b"wrong,header\n",
        },
        "business_archives": {
            f"a/{release}": make_zip_archive(
                {
                    "a.csv": to_csv(
                        business_header,
                        [r[1:] for r in tables["business_records"] if r[0] == release],
                    )
                }
            )
            for release in (NEWEST, OLDER)
        },
    }
