"""Parse CSV records and normalize headers as variable-length arrays."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollbook.functions.expressions import (
    ColumnOrName,
    as_column,
    bind_once,
    string_array,
)
from rollbook.schema import CANONICAL_COLUMNS, REQUIRED_COLUMNS

_QUOTED_TEXT = '(?:[^"]++|"")*+'
_CELL = rf'\G((?:"{_QUOTED_TEXT}")?+[^,]*+),'
_QUOTED_CELL = f'(?s)^"({_QUOTED_TEXT})"(.*)'


def _unquote_cell(cell: Column) -> Column:
    inner = F.substring(cell, 2, F.length(cell) - 2)
    unescaped = F.concat(
        F.replace(F.regexp_extract(cell, _QUOTED_CELL, 1), F.lit('""'), F.lit('"')),
        F.regexp_extract(cell, _QUOTED_CELL, 2),
    )
    return (
        F.when(~cell.startswith('"'), cell)
        .when(inner.contains('"'), unescaped)
        .otherwise(inner)
    )


def split_cells(record: ColumnOrName) -> Column:
    """Split a CSV record into cells, unquoted but otherwise unchanged.

    ``from_csv`` requires a fixed schema, but the number of columns varies by file.
    """
    record = as_column(record)
    cells = F.regexp_extract_all(F.concat(record, F.lit(",")), F.lit(_CELL), 1)
    return F.when(record.contains('"'), F.transform(cells, _unquote_cell)).otherwise(
        F.split(record, ",")
    )


def snake_case(name: ColumnOrName) -> Column:
    """Convert a name to snake_case, treating anything but ASCII letters and digits as a separator."""
    separated = F.regexp_replace(F.coalesce(name, F.lit("")), "[^a-zA-Z0-9]+", "_")
    return F.lower(F.btrim(separated, F.lit("_")))


def canonical_name(name: Column, aliases: Mapping[str, str]) -> Column:
    """Map a snake_case alias to its canonical name, leaving other names unchanged."""
    alias_map = F.map_from_arrays(string_array(aliases), string_array(aliases.values()))
    return F.coalesce(F.try_element_at(alias_map, name), name)


def number_repeats(names: Column) -> Column:
    """Suffix duplicate names with ``__2``, ``__3`` and so on. Occurrences are counted by sorting."""

    def add_suffix(entry: Column, occurrence: Column) -> Column:
        name = F.when(occurrence == 1, entry["name"]).otherwise(
            F.format_string("%s__%d", entry["name"], occurrence)
        )
        return F.struct(entry["at"], name.alias("name"))

    def rename_duplicates(sorted_entries: Column) -> Column:
        def number_occurrences(ends: Column) -> Column:
            run_lengths = F.transform(
                ends,
                lambda end, index: end - F.coalesce(F.get(ends, index - 1), F.lit(0)),
            )
            return F.flatten(
                F.transform(run_lengths, lambda length: F.sequence(F.lit(1), length))
            )

        def is_run_end(position: Column) -> Column:
            return ~F.get(sorted_entries, position)["name"].eqNullSafe(
                sorted_entries[position - 1]["name"]
            )

        run_ends = F.filter(F.sequence(F.lit(1), F.size(sorted_entries)), is_run_end)
        return F.sort_array(
            F.zip_with(
                sorted_entries, bind_once(run_ends, number_occurrences), add_suffix
            )
        )["name"]

    entries = F.transform(
        names, lambda name, index: F.struct(name.alias("name"), index.alias("at"))
    )
    has_duplicates = F.size(F.array_distinct(names)) < F.size(names)
    return F.when(
        has_duplicates, bind_once(F.sort_array(entries), rename_duplicates)
    ).otherwise(names)


def resolve_column_names(header: ColumnOrName, aliases: Mapping[str, str]) -> Column:
    """Resolve header cells to unique column names.

    Each cell is converted to snake_case and mapped through ``aliases`` once. On a collision, the
    leftmost keeps the name and the others get ``__2``, ``__3`` and so on, so that no value is lost.
    """
    names = F.transform(
        F.transform(header, snake_case), lambda name: canonical_name(name, aliases)
    )
    return bind_once(names, number_repeats)


def find_unknown_columns(names: ColumnOrName) -> Column:
    """Return the resolved names that are not in the canonical schema, in header order."""
    return F.array_except(names, string_array(CANONICAL_COLUMNS))


def find_missing_columns(names: ColumnOrName) -> Column:
    """Return the required columns missing from the resolved names."""
    return F.array_except(string_array(REQUIRED_COLUMNS), names)
