"""Parse the JSON overflow objects that hold columns outside the canonical schema."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollbook.functions.expressions import ColumnOrName, bind_once

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END_SENTINEL = "end of overflow"

# Capture a JSON string value's opening quote and remainder. Keys (followed by a colon) are skipped.
_STRING_REST = r'(?:[^"\\]++|\\.)*+"'
_VALUE_STRING = rf'(?s)\G((?:[^"]++|"{_STRING_REST}\s*+:)*+")({_STRING_REST})'
_STRING_MARKER = "="


def json_entries(text: ColumnOrName) -> Column:
    """Parse a JSON object into ``(key, value)`` entries in reverse order, with values as strings.

    Return null unless the input is exactly one complete object. ``from_json`` ignores trailing
    content, so the input is wrapped in an array with a sentinel that must parse as the second item.
    """
    items = F.from_json(
        F.concat(F.lit("["), text, F.lit(f',{{"{_END_SENTINEL}":""}}]')),
        "array<map<string,string>>",
        _STRICT_JSON_OPTIONS,
    )

    def extract_entries(parsed: Column) -> Column:
        is_valid = (F.size(parsed) == 2) & F.map_contains_key(
            F.get(parsed, 1), _END_SENTINEL
        )
        return F.when(is_valid, F.reverse(F.map_entries(F.get(parsed, 0))))

    return bind_once(items, extract_entries)


def json_string_entries(text: ColumnOrName) -> Column:
    """Like :func:`json_entries`, but values other than non-empty JSON strings are null.

    ``7`` and ``"7"`` parse to the same value, so strings are prefixed with a marker before parsing.
    """
    marked_json = F.regexp_replace(text, _VALUE_STRING, f"$1{_STRING_MARKER}$2")

    def strip_marker(entry: Column) -> Column:
        value = entry["value"]
        is_nonempty_string = value.startswith(_STRING_MARKER) & (
            value != _STRING_MARKER
        )
        return entry.withField(
            "value", F.when(is_nonempty_string, F.substr(value, F.lit(2)))
        )

    return F.transform(json_entries(marked_json), strip_marker)


def entry_value(entries: Column, key: Column) -> Column:
    """Look up the value for ``key``. For duplicate keys, use the last occurrence in the JSON object."""
    return F.get(
        entries["value"], (F.array_position(entries["key"], key) - 1).cast("int")
    )
