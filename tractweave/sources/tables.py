"""Input table schemas and readers. Each table is a Parquet file or folder ``<name>.parquet`` in the input folder."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tractweave.functions.polygons import POLYGON_TYPE
from tractweave.operators.tabular import require_columns, union_all
from tractweave.storage.folders import is_folder

FILE_SCHEMA = "file_path string, landed_at timestamp_ntz, file_bytes binary"

SCHEMAS = {
    "zone_polygons": (
        "zone_fid bigint, cve_ent string, cve_mun string, cve_loc string, cve_ageb string, "
        f"crs string, geom {POLYGON_TYPE}"
    ),
    "unit_polygons": f"unit_fid bigint, cveut string, nomut string, crs string, geom {POLYGON_TYPE}",
    "census_blocks": (
        "entidad string, mun string, loc string, nom_loc string, ageb string, mza string, "
        "pobtot string, graproes string, vivtot string, vph_inter string"
    ),
    "business_records": (
        "source_file string, id_denue string, nombre_establecimiento string, cve_scian string, "
        "personal_ocupado_estrato string, latitud string, longitud string, codigo_postal string, "
        "cve_ageb string, fecha_alta string"
    ),
    "crime_reports": (
        "report_id bigint, fecha_hecho timestamp_ntz, received_at timestamp_ntz, "
        "categoria_delito string, calle_hecho string, latitud double, longitud double"
    ),
    "property_prices": (
        "price_id bigint, observed_on date, property_type string, area_m2 double, price double, "
        "latitud double, longitud double"
    ),
    "layer_files": FILE_SCHEMA,
    "census_files": FILE_SCHEMA,
    "crime_files": FILE_SCHEMA,
    "business_archives": FILE_SCHEMA,
}


@dataclass(frozen=True)
class InputTables:
    """Reader for the input tables in a folder."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{str(self.folder).rstrip('/')}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read all columns of a table and validate that those declared in ``SCHEMAS`` are present."""
        return require_columns(
            self.read_as_stored(name),
            StructType.fromDDL(SCHEMAS[name]).names,
            self.path(name),
        )

    def read_as_stored(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def stream(self, name: str, files_per_batch: int = 1000) -> DataFrame:
        """Read a table as a stream of its existing and newly arriving files."""
        reader = self.spark.readStream.schema(SCHEMAS[name]).option(
            "maxFilesPerTrigger", files_per_batch
        )
        path = self.path(name)
        # The file stream source accepts a folder or a glob pattern, but not a single file path.
        return reader.parquet(
            path if is_folder(self.spark, path) else f"{path[:-1]}[{path[-1]}]"
        )

    def fingerprints(self, *names: str) -> dict[str, str]:
        """Return a hash of each table's file paths, sizes and modification times. No content is read."""
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", "true"
        )
        listing = union_all(
            reader.load(self.path(name)).withColumn("table", F.lit(name))
            for name in names
        )
        digest = F.hex(F.bit_xor(F.xxhash64("path", "length", "modificationTime")))
        return dict.fromkeys(names, "") | dict(
            listing.groupBy("table").agg(digest).collect()
        )
