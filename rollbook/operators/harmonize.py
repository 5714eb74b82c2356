"""Map records with varying headers onto the canonical schema.

Headers are treated as data. Each file's header is resolved once into cell positions, and a single
projection handles every layout, so the query plan does not grow with the number of files or layouts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.expressions import to_sql_literals, string_array
from rollbook.functions.records import find_unknown_columns
from rollbook.operators.headers import Aliases, with_resolved_names
from rollbook.operators.joins import join_lookup
from rollbook.schema import (
    CANONICAL_COLUMNS,
    DEFAULT_ALIASES,
    NULL_TOKENS,
    OVERFLOW_COLUMN,
    SCHEMA_VERSION,
    SOURCE_COLUMNS,
)

_FILE_LINEAGE_COLUMNS = ("snapshot_period", "source_file", "federation")
_CELL_DERIVED_COLUMNS = (*SOURCE_COLUMNS, OVERFLOW_COLUMN)


def nullify_tokens_sql(cell_expr: str, null_tokens: Sequence[str] = NULL_TOKENS) -> str:
    """Wrap the SQL expression ``cell_expr`` so that null tokens evaluate to NULL."""
    return (
        f"if({cell_expr} IN ({to_sql_literals(null_tokens)}), NULL, {cell_expr})"
        if null_tokens
        else cell_expr
    )


def _with_column_positions(files: DataFrame, aliases: Aliases) -> DataFrame:
    """Replace ``header_cells`` with the positions of the canonical (-1 if absent) and unknown columns."""

    def find_positions(column_names: Column) -> Column:
        return F.transform(
            column_names, lambda name: (F.array_position("names", name) - 1).cast("int")
        )

    extra_names = find_unknown_columns("names")
    layout = {
        "positions": find_positions(string_array(_CELL_DERIVED_COLUMNS)),
        "extra_names": extra_names,
        "extra_positions": find_positions(extra_names),
    }
    return (
        with_resolved_names(files, aliases)
        .withColumns(layout)
        .drop("names", "header_cells")
    )


def _canonical_column_exprs(
    extraction_ts: str, null_tokens: Sequence[str]
) -> list[str]:
    """Build SQL expressions for the canonical columns from a row's ``cells``, layout and file lineage."""

    def build_cell_expr(position: str) -> str:
        return nullify_tokens_sql(f"get(cells, {position})", null_tokens)

    exprs = {
        name: build_cell_expr(f"get(positions, {index})")
        for index, name in enumerate(_CELL_DERIVED_COLUMNS)
    }
    extra_values = f"transform(extra_positions, position -> coalesce({build_cell_expr('position')}, ''))"
    exprs[OVERFLOW_COLUMN] = f"""if(
        size(extra_names) = 0,
        {exprs[OVERFLOW_COLUMN]},
        to_json(map_from_arrays(extra_names, {extra_values}))
    )"""
    exprs["schema_version"] = to_sql_literals([SCHEMA_VERSION])
    exprs["extraction_ts"] = to_sql_literals([extraction_ts])
    return [f"{exprs.get(name, name)} AS {name}" for name in CANONICAL_COLUMNS]


def harmonize(
    files: DataFrame,
    rows: DataFrame,
    extraction_ts: str,
    aliases: Aliases = DEFAULT_ALIASES,
    null_tokens: Sequence[str] = NULL_TOKENS,
) -> DataFrame:
    """Convert raw records to the canonical schema.

    ``files`` has ``file_id``, ``header_cells``, ``snapshot_period``, ``source_file`` and
    ``federation``. ``rows`` has ``file_id`` and ``cells``. The result has every column of ``rows``
    except ``cells``, followed by the canonical columns. Values are preserved, except that absent
    cells and null tokens become null. Unknown columns are serialized into the overflow JSON column,
    and lineage columns are always overwritten.

    Rows are not shuffled as long as the files' layouts are small enough to broadcast.
    """
    layouts = _with_column_positions(
        files.select("file_id", "header_cells", *_FILE_LINEAGE_COLUMNS), aliases
    )
    return join_lookup(rows, layouts, "file_id", stored=True).selectExpr(
        *(name for name in rows.columns if name != "cells"),
        *_canonical_column_exprs(extraction_ts, null_tokens),
    )


def harmonize_wide_table(
    df: DataFrame,
    snapshot_period: str,
    source_file: str,
    federation: str,
    extraction_ts: str,
    aliases: Aliases = DEFAULT_ALIASES,
    null_tokens: Sequence[str] = NULL_TOKENS,
) -> DataFrame:
    """Harmonize a wide DataFrame, using its column names as the header."""
    file_metadata = df.sparkSession.range(0, 1, 1, 1).select(
        string_array(df.columns).alias("header_cells"),
        F.lit(snapshot_period).alias("snapshot_period"),
        F.lit(source_file).alias("source_file"),
        F.lit(federation).alias("federation"),
    )
    layout = (
        _with_column_positions(file_metadata, aliases).select(F.struct("*")).scalar()
    )
    names = [f"cell_{position}" for position in range(len(df.columns))]
    cells = F.expr(
        "array(" + ", ".join(f"CAST({name} AS string)" for name in names) + ")"
    )
    rows = df.toDF(*names).select(cells.alias("cells"), layout.alias("file"))
    return rows.select("cells", "file.*").selectExpr(
        *_canonical_column_exprs(extraction_ts, null_tokens)
    )
