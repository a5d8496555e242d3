"""Feature build configuration, with defaults for Mexico City's public data."""

import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field

from tractweave.functions.projection import UtmZone

# Crime categories that count as high-impact, spelled as the prosecutor's office publishes them.
HIGH_IMPACT_CATEGORIES = (
    "ROBO A TRANSEUNTE EN VÍA PÚBLICA CON Y SIN VIOLENCIA",
    "ROBO DE VEHÍCULO CON Y SIN VIOLENCIA",
    "ROBO A NEGOCIO CON VIOLENCIA",
    "VIOLACIÓN",
    "HOMICIDIO DOLOSO",
    "LESIONES DOLOSAS POR DISPARO DE ARMA DE FUEGO",
    "ROBO A CASA HABITACIÓN CON VIOLENCIA",
    "ROBO A CUENTAHABIENTE SALIENDO DEL CAJERO CON VIOLENCIA",
    "ROBO A REPARTIDOR CON Y SIN VIOLENCIA",
    "SECUESTRO",
    "FEMINICIDIO",
    "PLAGIO O SECUESTRO",
)

# Census columns, their standard names, and how each is aggregated from blocks to zones.
CENSUS_COLUMNS = {
    "pobtot": "pob_total",
    "graproes": "escolaridad_promedio",
    "vivtot": "viviendas_totales",
    "vph_inter": "viv_con_internet",
}
CENSUS_AGGREGATION = {
    "pob_total": "sum",
    "viviendas_totales": "sum",
    "viv_con_internet": "sum",
    "escolaridad_promedio": "mean",
}

# Header aliases for each standard column across business directory releases.
HEADER_ALIASES = {
    "id_denue": ("id", "llave denue"),
    "nombre_establecimiento": ("nom_estab", "nombre de la unidad economica"),
    "cve_scian": (
        "codigo_act",
        "codigo de la clase de actividad scian",
        "codigo de la clase de actividad",
    ),
    "personal_ocupado_estrato": (
        "per_ocu",
        "descripcion estrato personal ocupado",
        "personal ocupado (estrato)",
    ),
    "latitud": ("latitud",),
    "longitud": ("longitud",),
    "codigo_postal": ("cod_postal", "codigo postal"),
    "cve_ageb": ("ageb", "area geoestadistica basica"),
    "fecha_alta": ("fecha_alta", "fecha de incorporacion al denue"),
}

# Snapshot months for releases whose month cannot be parsed from the file name.
SNAPSHOT_OVERRIDES = {
    "denue_09_csv": "2025-05",
    "denue_inegi_09": "2016-01",
    "denue_09_25022015_csv": "2015-02",
}

# Staff-size bands, keyed by the lowercase code or label used in a release.
STAFF_BANDS = {
    "1": "0-5",
    "2": "6-10",
    "3": "11-30",
    "4": "31-50",
    "5": "51-100",
    "6": "101-250",
    "7": "251 y más",
    "13": "No especificado",
    "0 a 5 personas": "0-5",
    "6 a 10 personas": "6-10",
    "11 a 30 personas": "11-30",
    "31 a 50 personas": "31-50",
    "51 a 100 personas": "51-100",
    "101 a 250 personas": "101-250",
    "251 y mas personas": "251 y más",
    "251 y más personas": "251 y más",
    "no especificado": "No especificado",
}

BUSINESS_KEYS = ("cve_ageb", "cvegeo")


@dataclass(frozen=True)
class Settings:
    """Configuration that can vary by territory or by run.

    Attributes:
        crs: The WGS84 UTM zone in which areas and distances are measured.
        epsilon: Added to the denominator of crime densities and unit ratios, so that 0 / 0 is 0.
        business_key: The zone column used as the grouping key for business counts. The short code
            ``cve_ageb`` is the traditional choice; use ``cvegeo`` if short codes are not unique.
        control_total: The official population total. Defaults to the 2020 census figure.
        cell_m: The grid cell size for spatial joins, in meters. It affects only performance and
            works best at about twice the width of a typical polygon.
        zone_layer, unit_layer: The shapefile names of the two layers, without extension.
        snapshot_years: The inclusive year range accepted when parsing four digits in a file name.
        first_short_year: The minimum ``YY`` accepted when those digits are parsed as ``MMYY``.
    """

    crs: str = "EPSG:32614"
    epsilon: float = 1e-6
    business_key: str = "cve_ageb"
    control_total: int = 9_209_944
    cell_m: float = 1024
    zone_layer: str = "zones"
    unit_layer: str = "units"
    high_impact_categories: Sequence[str] = HIGH_IMPACT_CATEGORIES
    census_columns: Mapping[str, str] = field(default_factory=CENSUS_COLUMNS.copy)
    census_aggregation: Mapping[str, str] = field(
        default_factory=CENSUS_AGGREGATION.copy
    )
    header_aliases: Mapping[str, Sequence[str]] = field(
        default_factory=HEADER_ALIASES.copy
    )
    snapshot_exceptions: Mapping[str, str] = field(
        default_factory=SNAPSHOT_OVERRIDES.copy
    )
    snapshot_years: Sequence[int] = (2010, 2025)
    first_short_year: int = 15
    staff_bands: Mapping[str, str] = field(default_factory=STAFF_BANDS.copy)

    def __post_init__(self) -> None:
        UtmZone(self.crs)
        if (
            not isinstance(self.epsilon, (int, float))
            or not 0 < self.epsilon < math.inf
        ):
            raise ValueError(f"epsilon must be a positive number, not {self.epsilon!r}")
        if self.business_key not in BUSINESS_KEYS:
            raise ValueError(
                f"business_key must be one of {BUSINESS_KEYS}, not {self.business_key!r}"
            )

    @property
    def utm(self) -> UtmZone:
        return UtmZone(self.crs)

    @classmethod
    def from_json(cls, text: str) -> "Settings":
        """Parse settings from a JSON object, using defaults for omitted fields."""
        return cls(**json.loads(text))

    def to_json(self) -> str:
        return json.dumps(asdict(self), ensure_ascii=False)


DEFAULT_SETTINGS = Settings()
