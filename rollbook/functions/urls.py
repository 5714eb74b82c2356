"""URL parsing and resolution per RFC 3986.

URLs are parsed with regexes because ``parse_url`` rejects the spaces found in real-world hrefs.
No trimming, case normalization or percent-decoding is applied.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollbook.functions.expressions import ColumnOrName, as_column, bind_once
from rollbook.functions.text import null_if_empty

_SCHEME = r"[A-Za-z][A-Za-z0-9+.\-]*+:"
_ORIGIN = rf"(?:{_SCHEME})?+(?://[^/?#]*+)?+"
_PARTS = rf"(?s)^({_ORIGIN})([^?#]*+)(.*)"
_DOT_SEGMENT = r"/\.\.?(?:[/?#]|\z)"


def _origin(url: Column) -> Column:
    return F.regexp_extract(url, f"^{_ORIGIN}", 0)


def url_path(url: ColumnOrName) -> Column:
    return F.regexp_extract(url, _PARTS, 2)


def strip_query_and_fragment(url: ColumnOrName) -> Column:
    """Remove the query string and fragment from a URL."""
    return F.substring_index(F.substring_index(url, "#", 1), "?", 1)


def last_segment(url: ColumnOrName) -> Column:
    """Return the last non-empty segment of the URL path; null if there is none."""
    return null_if_empty(F.substring_index(F.btrim(url_path(url), F.lit("/")), "/", -1))


def _remove_dot_segments(url: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        # Keep the empty first segment (the root), since ".." cannot go above it.
        parent = F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(1)))
        return (
            F.when(segment == "..", parent)
            .when(segment == ".", acc)
            .otherwise(F.array_append(acc, segment))
        )

    # A trailing "." or ".." refers to a directory, so the result must end in a slash.
    segments = F.split(F.regexp_replace(url_path(url), r"/\.\.?\z", "$0/"), "/")
    path = F.array_join(
        F.aggregate(segments, F.array().cast("array<string>"), apply_segment), "/"
    )
    normalized_url = F.concat(_origin(url), path, F.regexp_extract(url, _PARTS, 3))
    return F.when(
        url.contains("/.") & url.rlike(_DOT_SEGMENT), normalized_url
    ).otherwise(url)


def resolve_url(base: ColumnOrName, href: ColumnOrName) -> Column:
    """Resolve ``href`` against ``base`` to an absolute URL; null for an empty href.

    An href with a scheme other than HTTP, HTTPS or that of ``base`` is returned unchanged.
    """
    base, href = as_column(base), as_column(href)
    scheme = F.regexp_extract(base, f"^{_SCHEME}", 0)
    base_dir = F.regexp_extract(url_path(base), "(?s)^(.*)/", 1)
    is_absolute = href.rlike(f"^{_SCHEME}")
    prefix = (
        F.when(href.startswith("//"), scheme)
        .when(href.startswith("/"), _origin(base))
        .when(href.startswith("?"), strip_query_and_fragment(base))
        .when(href.startswith("#"), F.substring_index(base, "#", 1))
        .when(is_absolute, "")
        .otherwise(F.concat(_origin(base), base_dir, F.lit("/")))
    )
    has_other_scheme = (
        is_absolute & ~href.startswith(scheme) & ~href.rlike("(?i)^https?:")
    )
    return F.when(has_other_scheme, href).when(
        href != "", bind_once(F.concat(prefix, href), _remove_dot_segments)
    )
