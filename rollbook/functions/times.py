"""UTC date and ISO-8601 conversions, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollbook.functions.expressions import ColumnOrName
from rollbook.functions.text import first_match

MICROS_PER_SECOND = 1_000_000

_ISO_UTC = r"^((?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{6})?\+00:00)\z"


def _to_utc_timestamp_ntz(instant: ColumnOrName) -> Column:
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), epoch)


def utc_month(instant: ColumnOrName) -> Column:
    """Truncate a timestamp to the first day of its UTC month."""
    return F.trunc(_to_utc_timestamp_ntz(instant).cast("date"), "month")


def to_iso(instant: ColumnOrName) -> Column:
    """Format a timestamp like ``2024-01-01T00:05:00+00:00``, with six-digit microseconds if nonzero."""
    text = F.translate(_to_utc_timestamp_ntz(instant).cast("string"), " ", "T")
    padded = F.rpad(text, len("YYYY-MM-DDThh:mm:ss.ffffff"), "0")
    return F.concat(F.when(text.contains("."), padded).otherwise(text), F.lit("+00:00"))


def from_iso(text: ColumnOrName) -> Column:
    """Parse a timestamp formatted by :func:`to_iso`; null for any other format."""
    return first_match(text, _ISO_UTC).try_cast("timestamp")
