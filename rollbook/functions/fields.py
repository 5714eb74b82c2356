"""Parse the canonical string columns into typed values.

The store keeps raw values as published, and all parsing rules are defined here. Malformed values
parse to null and never fail a job.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollbook.functions.text import first_match, folded
from rollbook.functions.times import from_iso

# Bounding box of the registry's coverage area, in degrees.
LATITUDE_RANGE = (14, 33)
LONGITUDE_RANGE = (-119, -86)


def _full_match_or_null(column: str, pattern: str) -> Column:
    value = F.col(column)
    return F.when(value.rlike(rf"^(?:{pattern})\z"), value)


def _parse_location_code(column: str) -> Column:
    # Early releases went through a numeric parser, which dropped leading zeros and appended ".0".
    return first_match(column, r"^([0-9]{1,4})(?:\.0)?\z").cast("int")


def year() -> Column:
    """Parse the snapshot period as a year; null for non-year labels."""
    return _full_match_or_null("snapshot_period", "[0-9]{4}").cast("int")


def numeric_id() -> Column:
    return _full_match_or_null("id", "[0-9]{1,18}").cast("bigint")


def name() -> Column:
    return folded("nom_estab")


def company() -> Column:
    """Normalize the legal name, removing periods and commas, which vary in suffixes like ``S.A. DE C.V.``."""
    return folded(F.translate("raz_social", ".,", ""))


def state() -> Column:
    return _parse_location_code("cve_ent")


def municipality() -> Column:
    return _parse_location_code("cve_mun")


def locality() -> Column:
    return _parse_location_code("cve_loc")


def block() -> Column:
    return _parse_location_code("manzana")


def activity() -> Column:
    return _full_match_or_null("codigo_act", "[0-9]{6}")


def sector() -> Column:
    return F.substring(activity(), 1, 2)


def size() -> Column:
    """Parse the lower bound of an employee size band such as ``5 a 9 empleados``."""
    return first_match("per_ocu", "^([0-9]{1,9})(?![0-9])").cast("int")


def point() -> Column:
    """Return ``struct<lat, lon>`` if both coordinates are plain decimals within the bounding box."""
    lat, lon = (
        _full_match_or_null(column, r"-?[0-9]++(?:\.[0-9]++)?").cast("double")
        for column in ("latitud", "longitud")
    )
    in_bounds = lat.between(*LATITUDE_RANGE) & lon.between(*LONGITUDE_RANGE)
    return F.when(in_bounds, F.struct(lat.alias("lat"), lon.alias("lon")))


def registered() -> Column:
    """Return the first day of the registration month."""
    return _full_match_or_null("fecha_alta", "[0-9]{4}-(?:0[1-9]|1[0-2])").cast("date")


def age_months(as_of_year: Column, start_date: Column) -> Column:
    """Return the number of months from ``start_date`` to December of ``as_of_year``."""
    return (as_of_year - F.year(start_date)) * 12 + 12 - F.month(start_date)


def load_time() -> Column:
    return from_iso("extraction_ts")


def phone() -> Column:
    """Extract the phone number's significant digits; null unless there are nine or ten."""
    digits = F.regexp_replace("telefono", r"\.0\z|[^0-9]", "")
    return first_match(digits, r"^0*+([0-9]{9,10})\z")


def mail() -> Column:
    """Normalize the email address; null for placeholders without an ``@``."""
    return F.when(F.col("correoelec").contains("@"), folded("correoelec"))


def parse_field(field: str) -> Column:
    """Return the parsed field, or the raw column of that name if it has no parser."""
    return (
        _FIELD_PARSERS[field]().alias(field)
        if field in _FIELD_PARSERS
        else F.col(field)
    )


_FIELD_PARSERS = {
    "year": year,
    "name": name,
    "company": company,
    "state": state,
    "municipality": municipality,
    "locality": locality,
    "block": block,
    "activity": activity,
    "sector": sector,
    "size": size,
    "point": point,
    "registered": registered,
    "load_time": load_time,
    "phone": phone,
    "mail": mail,
}
