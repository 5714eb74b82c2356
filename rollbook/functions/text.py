"""Text normalization and encoding repair."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollbook.functions.expressions import ColumnOrName, as_column

# Spark's trim only strips U+0020, and \s only matches ASCII whitespace.
WHITE_SPACE = r"\p{IsWhite_Space}"


def null_if_empty(text: ColumnOrName) -> Column:
    return F.nullif(text, F.lit(""))


def first_match(text: ColumnOrName, pattern: str) -> Column:
    """Extract the first capture group of the first match; null if unmatched or empty."""
    return null_if_empty(F.regexp_extract(text, pattern, 1))


def has_content(text: ColumnOrName) -> Column:
    """Check whether the text contains a non-whitespace character."""
    return as_column(text).rlike(f"[^{WHITE_SPACE}]")


def trim_whitespace(text: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return F.regexp_extract(text, f"(?s)[^{WHITE_SPACE}](?:.*[^{WHITE_SPACE}])?", 0)


def folded(text: ColumnOrName) -> Column:
    """Trim, collapse whitespace and uppercase the text, preserving accents; null if blank."""
    single_spaced = F.regexp_replace(text, f"{WHITE_SPACE}+", " ")
    return F.when(has_content(text), F.upper(F.trim(single_spaced)))


def strip_accents(normalized_text: ColumnOrName) -> Column:
    """Remove Spanish accents from the output of :func:`folded`, for accent-insensitive comparison."""
    return F.translate(normalized_text, "ÁÉÍÓÚÑ", "AEIOUN")


def trigrams(text: ColumnOrName) -> Column:
    """Return the distinct character trigrams of the text."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit("(?s)(?=(...))."), 1))


def may_be_mojibake(text: ColumnOrName) -> Column:
    """Check for the start of a UTF-8 sequence decoded as Latin-1. A cheap prefilter with no false negatives."""
    return as_column(text).rlike(r"[\xC2-\xF4][\x80-\xBF]")


def ungarbled(text: ColumnOrName) -> Column:
    """Repair mojibake caused by decoding UTF-8 as Latin-1; null for any other text."""
    text = as_column(text)
    has_non_ascii = F.octet_length(text) > F.length(text)
    return F.when(
        has_non_ascii & text.rlike(r"^[\x00-\xFF]*+\z"),
        F.try_validate_utf8(F.encode(text, "ISO-8859-1")),
    )
