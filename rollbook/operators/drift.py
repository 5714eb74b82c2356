"""Detect drift from the canonical schema in the headers and cells of staged files.

``files`` has one row per ``file_id`` with its ``header_cells``; ``rows`` has ``file_id`` and ``cells``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.expressions import sort_and_join, string_array
from rollbook.functions.records import (
    find_missing_columns,
    snake_case,
    find_unknown_columns,
)
from rollbook.operators.headers import Aliases, build_alias_table, with_resolved_names
from rollbook.operators.joins import join_lookup
from rollbook.schema import CANONICAL_COLUMNS, NULL_TOKENS, SOURCE_COLUMNS

ABSENT = "(absent)"

# Approximate number of known spellings per block when fuzzy matching unknown column names.
SPELLINGS_PER_BLOCK = 10_000


def explode_header_columns(files: DataFrame, aliases: Aliases) -> DataFrame:
    """Return one row per header cell with its raw, snake_case and resolved names."""
    return (
        with_resolved_names(files, aliases)
        .select(
            "file_id",
            F.posexplode(F.arrays_zip("header_cells", "names")).alias(
                "col_pos", "cell"
            ),
        )
        .select(
            "file_id",
            "col_pos",
            F.col("cell.header_cells").alias("raw_name"),
            snake_case("cell.header_cells").alias("snake_name"),
            F.col("cell.names").alias("resolved_name"),
            F.array_contains(
                string_array(CANONICAL_COLUMNS), F.col("cell.names")
            ).alias("is_known"),
        )
    )


def findings(files: DataFrame, aliases: Aliases) -> DataFrame:
    """Return one row per file and drifted ``column_name``, with ``kind`` set to ``missing`` or ``unknown``."""
    columns_by_kind = F.create_map(
        F.lit("missing"),
        find_missing_columns("names"),
        F.lit("unknown"),
        find_unknown_columns("names"),
    )
    return (
        with_resolved_names(files, aliases)
        .select(
            *files.columns, F.explode(columns_by_kind).alias("kind", "column_names")
        )
        .select(*files.columns, "kind", F.explode("column_names").alias("column_name"))
    )


def build_drift_report(files: DataFrame, aliases: Aliases) -> DataFrame:
    """Report the missing required columns and the unknown columns for each file."""
    missing = find_missing_columns("names")
    unknown = find_unknown_columns("names")
    return with_resolved_names(files, aliases).select(
        "file_id",
        "snapshot_period",
        sort_and_join(missing).alias("missing_required"),
        sort_and_join(unknown).alias("unknown_columns"),
        F.size(missing).alias("n_missing"),
        F.size(unknown).alias("n_unknown"),
    )


def _with_row_counts(files: DataFrame, rows: DataFrame) -> DataFrame:
    counts = rows.groupBy("file_id").agg(F.count("*").alias("n_rows"))
    return files.join(counts, "file_id", "left").fillna(0, "n_rows")


def summarize_layouts(files: DataFrame, rows: DataFrame, aliases: Aliases) -> DataFrame:
    """Summarize the file count, row count and period range for each distinct set of resolved column names."""
    absent_columns = F.array_except(string_array(SOURCE_COLUMNS), "names")
    return (
        _with_row_counts(with_resolved_names(files, aliases), rows)
        .groupBy(sort_and_join("names").alias("layout"))
        .agg(
            F.count("*").alias("n_files"),
            F.sum("n_rows").alias("n_rows"),
            F.countDistinct("header_cells").alias("n_spellings"),
            F.min("snapshot_period").alias("first_period"),
            F.max("snapshot_period").alias("last_period"),
            F.max(F.size(absent_columns)).alias("n_absent"),
        )
    )


def suggest_aliases(files: DataFrame, aliases: Aliases) -> DataFrame:
    """Match each unknown column name to the nearest known spelling by Levenshtein distance.

    An alias is suggested only if the distance is at most a third of the longer name's length.
    """
    unknown_name = F.col("unknown_name")

    def score_match(known: Column) -> Column:
        return F.struct(
            F.levenshtein(unknown_name, known["nearest"]).alias("edit_distance"),
            known.alias("known"),
        )

    spark = files.sparkSession
    n_aliases = aliases.count() if isinstance(aliases, DataFrame) else len(aliases)
    n_blocks = n_aliases // SPELLINGS_PER_BLOCK + 1
    columns = build_alias_table(
        spark, {column: column for column in SOURCE_COLUMNS}
    ).withColumn("is_column", F.lit(True))
    candidate_blocks = (
        columns.unionByName(
            build_alias_table(spark, aliases).withColumn("is_column", F.lit(False))
        )
        .groupBy(F.pmod(F.hash("alias_name"), n_blocks).alias("block"))
        .agg(
            F.expr(
                "collect_list(struct(alias_name AS nearest, is_column, canonical_name)) AS spellings"
            )
        )
    )
    unknown_columns = (
        with_resolved_names(files, aliases)
        .select(F.explode(find_unknown_columns("names")).alias("unknown_name"))
        .groupBy("unknown_name")
        .agg(F.count("*").alias("n_files"))
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))))
    )
    is_close_match = 3 * F.col("edit_distance") <= F.greatest(
        F.length(unknown_name), F.length("nearest")
    )
    return (
        join_lookup(unknown_columns, candidate_blocks, "block")
        .groupBy("unknown_name", "n_files")
        .agg(F.min(F.array_min(F.transform("spellings", score_match))).alias("best"))
        .select(
            "unknown_name",
            "n_files",
            "best.known.nearest",
            "best.edit_distance",
            "best.known.canonical_name",
        )
        .withColumn("suggestion", F.when(is_close_match, F.col("canonical_name")))
        .drop("canonical_name")
    )


def count_null_tokens(files: DataFrame, rows: DataFrame, aliases: Aliases) -> DataFrame:
    """Count the cells that harmonization converts to null, per resolved column name and null token.

    Cells are pre-aggregated by file and position, so only the counts are joined to the headers.
    The absent cell count is the file's row count minus the number of cells present at that position.
    """
    token = F.when(F.col("cell").isin(*NULL_TOKENS), F.col("cell"))
    present_counts = (
        rows.select("file_id", F.posexplode("cells").alias("col_pos", "cell"))
        .filter("cell IS NOT NULL")
        .groupBy("file_id", "col_pos", token.alias("token"))
        .agg(F.count("*").alias("n_cells"))
        .groupBy("file_id", "col_pos")
        .agg(
            F.collect_list(F.struct("token", "n_cells")).alias("tallies"),
            F.sum("n_cells").alias("n_present"),
        )
    )
    absent_entry = F.struct(
        F.lit(ABSENT).alias("token"),
        F.expr("n_rows - coalesce(n_present, 0)").alias("n_cells"),
    )
    token_counts = (
        _with_row_counts(with_resolved_names(files, aliases), rows)
        .select(
            "file_id", "n_rows", F.posexplode("names").alias("col_pos", "resolved_name")
        )
        .join(present_counts, ["file_id", "col_pos"], "left")
        .select(
            "resolved_name",
            F.inline(F.array_append(F.coalesce("tallies", F.array()), absent_entry)),
        )
        .filter("n_cells > 0")
    )
    # ``token`` is NULL for cells with a real value. They count toward the share's denominator, so filter last.
    return (
        token_counts.groupBy("resolved_name", "token")
        .agg(F.sum("n_cells").alias("n_cells"), F.count("*").alias("n_files"))
        .withColumn(
            "share", F.expr("n_cells / sum(n_cells) OVER (PARTITION BY resolved_name)")
        )
        .filter("token IS NOT NULL")
    )
