"""Jobs that harmonize staged records and track schema drift in staged files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.records import snake_case
from rollbook.jobs import FIXED_TIMESTAMP
from rollbook.operators import drift, harmonize
from rollbook.schema import CANONICAL_COLUMNS, LINEAGE_COLUMNS, OVERFLOW_COLUMN, UNKNOWN
from rollbook.sources.store import CatalogStore, ParquetStore, write_store
from rollbook.sources.tables import read_aliases, read_table
from rollbook.workspace import resolve_output_folder


def _read_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_files")


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_rows")


def _harmonize_staged(
    spark: SparkSession, data_dir: str, extraction_ts: str = FIXED_TIMESTAMP
) -> DataFrame:
    files = _read_raw_files(spark, data_dir)
    rows = _rows(spark, data_dir)
    return harmonize.harmonize(
        files, rows, extraction_ts, read_aliases(spark, data_dir)
    )


def _get_schema_issues(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    issues = drift.findings(
        _read_raw_files(spark, data_dir), read_aliases(spark, data_dir)
    )
    return issues.filter(F.col("kind") == kind).select(
        "file_id", "source_file", "column_name"
    )


def _append_staged(store: ParquetStore, data_dir: str) -> DataFrame:
    store.append(_harmonize_staged(store.spark, data_dir))
    return (
        store.read()
        .groupBy("table_name")
        .agg(
            F.count("*").alias("n_rows"),
            F.countDistinct("source_file").alias("n_files"),
        )
    )


def harmonize_raw_rows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    extraction_ts: str = FIXED_TIMESTAMP,
) -> DataFrame:
    """Map staged records of every layout to the canonical schema and store them by period."""
    rows = _harmonize_staged(spark, data_dir, extraction_ts)
    return write_store(rows, f"{resolve_output_folder(spark, output_dir)}/store")


def normalize_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staged record as a JSON array, with null tokens replaced by null."""
    cells = F.expr(f"transform(cells, cell -> {harmonize.nullify_tokens_sql('cell')})")
    return _rows(spark, data_dir).select(
        "file_id", "row_no", F.to_json(cells).alias("cells")
    )


def pack_extra_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overflow JSON of each staged record that has one."""
    return (
        _harmonize_staged(spark, data_dir)
        .select("file_id", "row_no", OVERFLOW_COLUMN)
        .dropna()
    )


def stamp_lineage(
    spark: SparkSession, data_dir: str, extraction_ts: str = FIXED_TIMESTAMP
) -> DataFrame:
    """Return the lineage values assigned to each staged file's records, overriding any in the source data."""
    harmonized = _harmonize_staged(spark, data_dir, extraction_ts)
    return harmonized.groupBy("file_id", *LINEAGE_COLUMNS).agg(
        F.count("*").alias("n_rows")
    )


def conform_schema(
    spark: SparkSession, data_dir: str, extraction_ts: str = FIXED_TIMESTAMP
) -> DataFrame:
    """Conform the ``customer`` table, an external typed business list, to the canonical schema."""
    return harmonize.harmonize_wide_table(
        spark.read.parquet(f"{data_dir}/customer.parquet"),
        snapshot_period=UNKNOWN,
        source_file="customer.parquet",
        federation=UNKNOWN,
        extraction_ts=extraction_ts,
        aliases={
            "c_custkey": "id",
            "c_name": "nom_estab",
            "c_mktsegment": "nombre_act",
        },
    )


def union_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview per-period counts for the union of stored and staged rows, without deduplication."""
    staged = _harmonize_staged(spark, data_dir).selectExpr(
        *CANONICAL_COLUMNS, "true AS is_staged"
    )
    stored = read_table(spark, data_dir, "establishments").withColumn(
        "is_staged", F.lit(False)
    )
    return (
        stored.unionByName(staged)
        .groupBy("snapshot_period")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if("is_staged").alias("n_staged"),
            F.countDistinct("id").alias("n_ids"),
        )
    )


def append_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the staged records to catalog tables, creating them if needed, and return counts per table."""
    return _append_staged(
        CatalogStore(spark, f"{resolve_output_folder(spark, output_dir)}/store"),
        data_dir,
    )


def append_parquet(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the staged records to a Parquet store, preserving existing files, and return counts per table."""
    return _append_staged(
        ParquetStore(spark, f"{resolve_output_folder(spark, output_dir)}/store"),
        data_dir,
    )


def normalize_header_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each raw header name with its snake_case form and the number of files that use it."""
    headers = _read_raw_files(spark, data_dir).select(
        F.explode(F.array_distinct("header_cells")).alias("raw_name")
    )
    return headers.groupBy("raw_name").agg(
        snake_case("raw_name").alias("snake_name"), F.count("*").alias("n_files")
    )


def resolve_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each header name in each staged file to its canonical column, if any."""
    return drift.explode_header_columns(
        _read_raw_files(spark, data_dir), read_aliases(spark, data_dir)
    )


def missing_required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the required columns missing from each staged file's header."""
    return _get_schema_issues(spark, data_dir, "missing")


def unknown_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns of each staged file that are not in the canonical schema."""
    return _get_schema_issues(spark, data_dir, "unknown")


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the missing and unknown columns of each staged file."""
    return drift.build_drift_report(
        _read_raw_files(spark, data_dir), read_aliases(spark, data_dir)
    )


def header_layout_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the column layouts in staging, with the files, rows and periods of each."""
    aliases = read_aliases(spark, data_dir)
    return drift.summarize_layouts(
        _read_raw_files(spark, data_dir), _rows(spark, data_dir), aliases
    )


def suggest_header_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest aliases for unknown headers by fuzzy matching against known names."""
    return drift.suggest_aliases(
        _read_raw_files(spark, data_dir), read_aliases(spark, data_dir)
    )


def null_token_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the staged values that harmonization would convert to null, by column and token."""
    aliases = read_aliases(spark, data_dir)
    return drift.count_null_tokens(
        _read_raw_files(spark, data_dir), _rows(spark, data_dir), aliases
    )
