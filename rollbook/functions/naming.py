"""Parse links, archive member names and periods using the portal's naming conventions."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollbook.functions.expressions import ColumnOrName
from rollbook.functions.text import first_match, null_if_empty, trim_whitespace
from rollbook.functions.urls import last_segment, url_path, strip_query_and_fragment
from rollbook.schema import DATASET, UNKNOWN

# Portal naming conventions. DATASET and DATE are placeholders for the registry name and a date pattern.
_ARCHIVE_PATH = (
    r"(?i)/contenidos/masiva/DATASET/\d{4}/DATASET_\d\d(?:-\d\d)?_(?:DATE)_csv\.zip\z"
)
_FULL_DATE = r"\d{8}"
_ANY_DATE = r"\d{8}|\d{4}|\d{4}_\d\d"
_FEDERATION_PATTERN = r"(?i)DATASET_(\d{1,2}(?:-\d{1,2})?)_"
_YEAR_PATTERN = r"(20\d\d)"
_DEFAULT_FILE_NAME = "DATASET_download_csv.zip"
_CSV_MEMBER = ".csv"
_DICTIONARY_MEMBER = "diccionario_de_datos"
_METADATA_MEMBER = "metadatos_DATASET"
_METADATA_LABEL = "Identifier:"

# CSV member types.
DATA, DICTIONARY = "data", "dictionary"

# Inclusive range of plausible years for dates in file names.
_RELEASE_YEARS = (2000, 2030)


def is_archive_link(
    url: ColumnOrName, dataset: str = DATASET, strict: bool = False
) -> Column:
    """Check whether the URL path points to a CSV archive, ignoring host, query and fragment.

    The date in the name must have eight digits. Unless ``strict``, ``YYYY`` and ``YYYY_MM`` also match.
    """
    pattern = _ARCHIVE_PATH.replace("DATE", _FULL_DATE if strict else _ANY_DATE)
    return url_path(url).rlike(pattern.replace("DATASET", re.escape(dataset)))


def url_federation(url: ColumnOrName, dataset: str = DATASET) -> Column:
    """Extract the federation code, such as ``09`` or ``31-33``, from a URL; null if there is none."""
    token = first_match(url, _FEDERATION_PATTERN.replace("DATASET", re.escape(dataset)))
    return F.regexp_replace(token, r"^\d\z", "0$0")


def file_name(url: ColumnOrName, dataset: str = DATASET) -> Column:
    """Return the download file name: the URL's last path segment, or a default."""
    return F.coalesce(
        last_segment(url), F.lit(_DEFAULT_FILE_NAME.replace("DATASET", dataset))
    )


def mirrored_path(url: ColumnOrName, root: str) -> Column:
    """Map a URL to its location under ``root``, which mirrors the portal's hosts and paths."""
    return F.concat(
        F.lit(root), F.regexp_replace(strip_query_and_fragment(url), "^[^:/]*://", "")
    )


def classify_csv_member(member: str) -> str | None:
    """Classify a member as ``DATA`` or ``DICTIONARY`` by its full path, ignoring case; None if not a CSV."""
    if not member.lower().endswith(_CSV_MEMBER):
        return None
    return DICTIONARY if _DICTIONARY_MEMBER in member.lower() else DATA


def metadata_marker(dataset: str = DATASET) -> str:
    """Return the substring that identifies a metadata member by its lowercased name."""
    return _METADATA_MEMBER.replace("DATASET", dataset.lower())


def period_from_name(url: ColumnOrName) -> Column:
    """Extract the first ``20dd`` year from the URL's file name; null if there is none."""
    return first_match(last_segment(url), _YEAR_PATTERN)


def period_from_metadata(first_line: ColumnOrName) -> Column:
    """Extract the normalized period label from a metadata member's first line; null if there is none."""
    label = trim_whitespace(F.replace(first_line, F.lit(_METADATA_LABEL)))
    return null_if_empty(F.lower(F.translate(label, ".-", "__")))


def table_name(period: ColumnOrName, dataset: str = DATASET) -> Column:
    """Build a period's table name, sanitized for SQL and paths. Different periods can map to the same name."""
    sanitized = F.btrim(
        F.regexp_replace(F.lower(period), "[^a-z0-9_]+", "_"), F.lit("_")
    )
    return F.concat(
        F.lit(f"{dataset.lower()}_"),
        F.coalesce(null_if_empty(sanitized), F.lit(UNKNOWN)),
    )


def release_date(path: ColumnOrName) -> Column:
    """Parse the eight-digit date in a file name as ``YYYYMMDD``, falling back to ``DDMMYYYY``.

    Return null if neither format yields a valid date in a plausible year.
    """
    digits = first_match(F.substring_index(path, "/", -1), f"_({_FULL_DATE})_")

    def parse_date(pattern: str, iso_replacement: str) -> Column:
        date = F.regexp_replace(digits, pattern, iso_replacement).try_cast("date")
        return F.when(F.year(date).between(*_RELEASE_YEARS), date)

    return F.coalesce(
        parse_date("(....)(..)(..)", "$1-$2-$3"),
        parse_date("(..)(..)(....)", "$3-$2-$1"),
    )
