"""The canonical schema, and the column aliases and null tokens that map source files onto it."""

from pyspark.sql.types import StringType, StructField, StructType

# The registry's name, as it appears in URLs, member names, the count badge and table names.
DATASET = "padron"

# The historical store identifies each file by this prefix, followed by its URL's host and path.
MIRROR_ROOT = "data/downloads/"

SCHEMA_VERSION = "v1"
UNKNOWN = "unknown"

# The columns that describe an establishment, in stored order.
SOURCE_COLUMNS = (
    "id",
    "nom_estab",
    "raz_social",
    "codigo_act",
    "nombre_act",
    "per_ocu",
    "tipo_vial",
    "nom_vial",
    "tipo_v_e_1",
    "nom_v_e_1",
    "tipo_v_e_2",
    "nom_v_e_2",
    "tipo_v_e_3",
    "nom_v_e_3",
    "numero_ext",
    "letra_ext",
    "edificio",
    "edificio_e",
    "numero_int",
    "letra_int",
    "tipo_asent",
    "nomb_asent",
    "tipocencom",
    "nom_cencom",
    "num_local",
    "cod_postal",
    "cve_ent",
    "entidad",
    "cve_mun",
    "municipio",
    "cve_loc",
    "localidad",
    "ageb",
    "manzana",
    "telefono",
    "correoelec",
    "www",
    "tipounieco",
    "latitud",
    "longitud",
    "fecha_alta",
    "clee",
)

# Where a row came from and when it was loaded.
LINEAGE_COLUMNS = (
    "snapshot_period",
    "source_file",
    "federation",
    "schema_version",
    "extraction_ts",
)

# Holds a file's unknown columns as one JSON object.
OVERFLOW_COLUMN = "raw_extra_json"

CANONICAL_COLUMNS = (*SOURCE_COLUMNS, *LINEAGE_COLUMNS, OVERFLOW_COLUMN)
CANONICAL_SCHEMA = StructType(
    [StructField(name, StringType()) for name in CANONICAL_COLUMNS]
)

# A file missing any of these columns is reported, but still loaded.
REQUIRED_COLUMNS = ("id", "nom_estab", "codigo_act", "cve_ent", "entidad")

# Maps header names from past releases, in snake case, to canonical column names.
DEFAULT_ALIASES = {
    "codigodeactividad": "codigo_act",
    "nombre_de_la_actividad": "nombre_act",
    "nombreact": "nombre_act",
    "tipo_v_e1": "tipo_v_e_1",
    "nom_v_e1": "nom_v_e_1",
    "tipo_v_e2": "tipo_v_e_2",
    "nom_v_e2": "nom_v_e_2",
    "tipo_v_e3": "tipo_v_e_3",
    "nom_v_e3": "nom_v_e_3",
    "tipo_de_asentamiento_humano": "tipo_asent",
    "nombre_asentamiento_humano": "nomb_asent",
    "tipo_cencom": "tipocencom",
    "nom_cen_com": "nom_cencom",
    "nomcencom": "nom_cencom",
    "tipo_unidad_economica": "tipounieco",
    "correo_electronico": "correoelec",
    "correo_e": "correoelec",
    "cve_municipio": "cve_mun",
    "municipio_delegacion": "municipio",
    "codigo_postal": "cod_postal",
}

# Cell values treated as null on an exact match. These are the pandas.read_csv defaults.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)
