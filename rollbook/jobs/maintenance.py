"""Jobs that repair, migrate or compact the store. Each writes a new copy and leaves the original intact."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.jobs import FIXED_TIMESTAMP
from rollbook.operators import repairs, run_history, versions
from rollbook.operators.harmonize import harmonize
from rollbook.sources.keyed_table import KeyedTable
from rollbook.sources.store import CatalogStore, ParquetStore, write_store
from rollbook.sources.tables import read_aliases, read_table, spread
from rollbook.workspace import checkpoint, resolve_output_folder, save


def _read_establishments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "establishments")


def _count_rows_per_file(rows: DataFrame, count_column: str) -> DataFrame:
    return rows.groupBy("source_file").agg(F.count("*").alias(count_column))


def route_snapshot_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the stored rows into one catalog table per period, with sanitized names, and return row counts."""
    store = CatalogStore(spark, f"{resolve_output_folder(spark, output_dir)}/store")
    store.append(_read_establishments(spark, data_dir))
    periods = F.array_join(F.sort_array(F.collect_set("snapshot_period")), "|")
    return (
        store.read()
        .groupBy("table_name")
        .agg(F.count("*").alias("n_rows"), periods.alias("periods"))
    )


def compact_snapshots(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compact the store into fewer files and remove duplicates left by reruns."""
    compacted = repairs.compact(_read_establishments(spark, data_dir))
    return write_store(compacted, f"{resolve_output_folder(spark, output_dir)}/store")


def promote_extra_columns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Migrate the store to schema v2, promoting overflow JSON fields to columns."""
    migrated = repairs.promote_overflow_fields(
        spread(_read_establishments(spark, data_dir))
    )
    write_store(
        migrated.drop("n_filled"), f"{resolve_output_folder(spark, output_dir)}/store"
    )
    return migrated.select(
        "id",
        "source_file",
        "extraction_ts",
        *repairs.V2_PROMOTIONS,
        "n_filled",
        "schema_version",
    )


def repair_numeric_codes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rewrite the store, restoring the leading zeros that early loads stripped from codes."""
    repaired = repairs.repair_codes(_read_establishments(spark, data_dir))
    write_store(
        repaired.drop("n_repaired"), f"{resolve_output_folder(spark, output_dir)}/store"
    )
    return repaired.select("id", "source_file", *repairs.CODE_WIDTHS, "n_repaired")


def repair_garbled_text(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rewrite the store, repairing incorrectly decoded UTF-8 (mojibake), and return the replacement log."""
    folder = resolve_output_folder(spark, output_dir)
    stored = spread(_read_establishments(spark, data_dir))
    write_store(repairs.repair_text(stored), f"{folder}/store")
    return save(repairs.summarize_text_repairs(stored), f"{folder}/replacements")


def reroute_misdated_snapshots(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rewrite the store, correcting the year of files with day-first dates, and return the corrections."""
    folder = resolve_output_folder(spark, output_dir)
    stored = _read_establishments(spark, data_dir)
    corrections = save(repairs.find_period_corrections(stored), f"{folder}/corrections")
    write_store(
        repairs.apply_period_corrections(stored, corrections), f"{folder}/store"
    )
    return corrections


def rollback_failed_loads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rewrite the store without rows from failed loads and return per-file row counts before and after."""
    stored = _read_establishments(spark, data_dir)
    retained = repairs.roll_back_failed_loads(
        stored, run_history.file_reports(read_table(spark, data_dir, "run_reports"))
    )
    written = write_store(retained, f"{resolve_output_folder(spark, output_dir)}/store")
    return (
        _count_rows_per_file(stored, "rows_before")
        .join(_count_rows_per_file(written, "rows_after"), "source_file", "left")
        .fillna(0, "rows_after")
        .selectExpr(
            "source_file",
            "rows_before",
            "rows_before - rows_after AS rows_removed",
            "rows_after",
        )
    )


def typed_establishments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cast and publish valid rows, quarantine invalid rows with their raw values, and return both typed."""
    folder = resolve_output_folder(spark, output_dir)
    validated = repairs.with_validation_problems(
        spread(_read_establishments(spark, data_dir))
    )
    published = save(
        repairs.typed(validated.filter("problems = ''")), f"{folder}/typed"
    )
    quarantined = save(validated.filter("problems != ''"), f"{folder}/quarantine")
    return published.unionByName(repairs.typed(quarantined))


def replace_reissued_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replace all stored rows of each reissued source file with its latest staged version.

    Only the loads containing those files are rewritten, and the operation is idempotent.
    """
    stored = _read_establishments(spark, data_dir)
    store = ParquetStore(spark, f"{resolve_output_folder(spark, output_dir)}/store")
    if not store.table_names():
        store.append(stored, load_id="history")

    latest_files = checkpoint(
        versions.get_latest_staged_files(read_table(spark, data_dir, "raw_files"))
    )
    rows = read_table(spark, data_dir, "raw_rows")
    replacement_rows = harmonize(
        latest_files, rows, FIXED_TIMESTAMP, read_aliases(spark, data_dir)
    )
    store.replace_files(latest_files, replacement_rows)

    counts_after = (
        store.read()
        .groupBy("source_file")
        .agg(F.count("*").alias("rows_after"), F.countDistinct("id").alias("ids_after"))
    )
    action = F.when(F.isnull("file_id"), "kept").when(F.isnull("rows_before"), "added")
    return (
        _count_rows_per_file(stored, "rows_before")
        .join(latest_files, "source_file", "full")
        .join(counts_after, "source_file", "left")
        .withColumn("action", action.otherwise("replaced"))
        .select("source_file", "action", "rows_before", "rows_after", "ids_after")
        .fillna(0)
    )


def upsert_current_registry(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the staged release into the table of each business's latest record.

    Older releases never overwrite a newer record. Staged rows missing an id or a year are quarantined.
    """
    folder = resolve_output_folder(spark, output_dir)
    registry = KeyedTable(spark, f"{folder}/registry", ["id"])
    latest_records = versions.get_latest_records(
        _read_establishments(spark, data_dir)
    ).drop("first_year")
    registry.replace(latest_records.withColumn("action", F.lit("kept")), version=0)

    files, rows = (
        read_table(spark, data_dir, name) for name in ("raw_files", "raw_rows")
    )
    staged = harmonize(files, rows, FIXED_TIMESTAMP, read_aliases(spark, data_dir))
    versions.get_rows_missing_id_or_year(staged).write.parquet(
        f"{folder}/set_aside", mode="append"
    )
    changes = versions.compute_registry_upserts(registry.read(), staged, files)
    registry.upsert(changes)
    return registry.read().select(changes.columns)


def establishment_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build each business's version history with validity ranges (SCD Type 2) from the yearly snapshots."""
    history = versions.build_version_history(_read_establishments(spark, data_dir))
    return save(history, f"{resolve_output_folder(spark, output_dir)}/history")


def snapshot_change_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the businesses added, removed and changed since the previous snapshot, partitioned by year."""
    feed = versions.build_change_feed(_read_establishments(spark, data_dir))
    return save(
        feed, f"{resolve_output_folder(spark, output_dir)}/feed", partition_by="year"
    )
