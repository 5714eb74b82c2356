"""End-to-end ingest runs against ``portal_archives``, a recording of the portal.

These runs are reproducible: they retry without backoff and use a fixed extraction timestamp.
To ingest from a live portal, use ``rollbook.plans.ingest`` or ``python -m rollbook ingest``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.expressions import sort_and_join
from rollbook.functions.text import first_match
from rollbook.jobs import FIXED_TIMESTAMP
from rollbook.operators import accounting
from rollbook.operators.joins import join_selective
from rollbook.operators.link_history import find_missing_archives
from rollbook.operators.manifest import Federations
from rollbook.plans.ingest import IngestOptions, IngestRun
from rollbook.plans.load import ReadOptions, load_landed
from rollbook.session import clone_session
from rollbook.sources import folders
from rollbook.sources.downloads import FetchPolicy, export_archives_to_landing
from rollbook.sources.reports import completeness_ratio, read_latest, read_problems
from rollbook.sources.store import CatalogStore, ParquetStore
from rollbook.sources.tables import read_aliases, read_table, spread
from rollbook.streaming.ingest import IncrementalIngest
from rollbook.streaming.sinks import await_all
from rollbook.workspace import checkpoint, load_or_compute, resolve_output_folder


def _build_ingest_options(
    spark: SparkSession, data_dir: str, output_dir: str | None, **choices
) -> IngestOptions:
    folder = resolve_output_folder(spark, output_dir)
    return IngestOptions(
        landing_dir=f"{folder}/landing",
        store_dir=f"{folder}/store",
        report_dir=f"{folder}/reports",
        run_dir=f"{folder}/runs/{folders.unique_name()}",
        extraction_ts=FIXED_TIMESTAMP,
        fetch=FetchPolicy(first_wait_seconds=0),
        read=ReadOptions(aliases=read_aliases(spark, data_dir)),
        **choices,
    )


def _create_ingest_run(
    spark: SparkSession, data_dir: str, options: IngestOptions
) -> IngestRun:
    pages = read_table(spark, data_dir, "catalog_pages")
    return IngestRun(
        pages, options, portal=read_table(spark, data_dir, "portal_archives")
    )


def _ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None, **choices
) -> IngestRun:
    return _create_ingest_run(
        spark, data_dir, _build_ingest_options(spark, data_dir, output_dir, **choices)
    ).finish()


def _select_schema_issues(outcomes: DataFrame) -> DataFrame:
    return outcomes.select(
        "url",
        "federation",
        "snapshot_period",
        "written_rows",
        sort_and_join("missing_required_columns").alias("missing_required"),
        sort_and_join("unknown_columns").alias("unknown_columns"),
        "error",
    )


def ingest_to_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest all linked archives into one catalog table per period and return the stored rows.

    ``source_file`` is stored as the landing path but returned as just the file name.
    """
    stored = _ingest(spark, data_dir, output_dir, sink="table").store.read()
    return stored.withColumn("source_file", F.substring_index("source_file", "/", -1))


def ingest_to_parquet(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest all linked archives into a Parquet store and return counts by period and federation."""
    stored = _ingest(spark, data_dir, output_dir, sink="parquet").store.read()
    return stored.groupBy("snapshot_period", "federation", "table_name").agg(
        F.count("*").alias("n_rows"),
        F.countDistinct("id").alias("n_ids"),
        F.count("nom_estab").alias("n_named"),
        F.count("raw_extra_json").alias("n_with_extras"),
    )


def ingest_selected_federations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    federations: Federations = "09, 15,31-33",
    max_files: int | None = None,
    sink: str = "parquet",
) -> DataFrame:
    """Ingest the selected federations and return the outcome for each file."""
    run = _ingest(
        spark,
        data_dir,
        output_dir,
        federations=federations,
        max_files=max_files,
        sink=sink,
    )
    return _select_schema_issues(run.outcomes()).withColumnRenamed("url", "href")


def ingest_run_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest all linked archives and return the totals from the saved JSON report."""
    run = _ingest(spark, data_dir, output_dir, sink="parquet")
    return read_latest(spark, run.options.report_dir).selectExpr(
        "discovered_links",
        "selected_links",
        "expected_files",
        "downloaded_files",
        "processed_files",
        "expected_files - processed_files AS failed_files",
        "total_rows",
        "written_rows",
        "badge_mismatches",
        "completeness_ratio",
    )


def ingest_warning_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest all linked archives and return the saved log of failed requests, failed files and badge warnings."""
    run = _ingest(spark, data_dir, output_dir, sink="parquet")
    return (
        read_problems(spark, run.options.report_dir)
        .filter(F.col("run_id") == run.run_id)
        .drop("run_id")
    )


def _count_stored_rows(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Return ``stored_rows`` and ``stored_ids`` per ``source_file`` and ``snapshot_period`` in ``files``.

    Files without rows are omitted. The distinct count holds each (file, id) pair in task memory,
    so only the given files are counted, grouped by a numeric surrogate key instead of the path.
    """
    join_keys = ["source_file", "snapshot_period"]
    file_ids = checkpoint(
        files.select(join_keys)
        .distinct()
        .withColumn("file_no", F.monotonically_increasing_id())
    )
    counts = (
        join_selective(rows.select(*join_keys, "id"), file_ids, join_keys)
        .groupBy("file_no")
        .agg(
            F.count("*").alias("stored_rows"), F.countDistinct("id").alias("stored_ids")
        )
    )
    return file_ids.join(counts, "file_no").drop("file_no")


def ingest_backfill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill listed archives that are absent from the historical store and flag those still missing.

    The snapshot period comes from the year folder in each archive's URL, regardless of its file name.
    """
    anchors, portal = (
        read_table(spark, data_dir, name)
        for name in ("page_anchors", "portal_archives")
    )
    options = _build_ingest_options(spark, data_dir, output_dir, sink="parquet")
    store = ParquetStore(spark, options.store_dir)
    store.append(read_table(spark, data_dir, "establishments"), load_id="history")

    def find_missing_urls() -> DataFrame:
        return find_missing_archives(
            anchors, store.read(), portal, store.origins()
        ).select("url")

    backfill_links = find_missing_urls().withColumn(
        "snapshot_period", first_match("url", r"/([0-9]{4})/[^/]*\z")
    )
    outcomes = IngestRun(backfill_links, options, portal).finish().outcomes()
    stored_counts = _count_stored_rows(store.read(), outcomes)
    return (
        outcomes.join(stored_counts, ["source_file", "snapshot_period"], "left")
        .join(
            find_missing_urls().withColumn("still_missing", F.lit(True)), "url", "left"
        )
        .withColumn("status", F.coalesce("error", F.lit("loaded")))
        .select(
            "url",
            "federation",
            "snapshot_period",
            "status",
            "stored_rows",
            "stored_ids",
            "still_missing",
        )
        .fillna({"stored_rows": 0, "stored_ids": 0, "still_missing": False})
    )


def file_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest all linked archives and return each file's decoded and written row counts and any error."""
    outcomes = _ingest(spark, data_dir, output_dir, sink="parquet").outcomes()
    schema_issue_columns = {
        name: sort_and_join(name)
        for name in ("missing_required_columns", "unknown_columns")
    }
    return outcomes.withColumns(schema_issue_columns).drop(
        "source_file", "request_errors"
    )


def run_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest all linked archives and return the totals and completeness ratio per federation."""
    outcomes = _ingest(spark, data_dir, output_dir, sink="parquet").outcomes()
    totals = accounting.summarize(outcomes, "federation")
    return totals.withColumn("completeness_ratio", completeness_ratio(totals))


def append_release_to_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the portal's current release to the historical store and count the rows added per table."""
    run = _create_ingest_run(
        spark,
        data_dir,
        _build_ingest_options(spark, data_dir, output_dir, sink="table"),
    )
    run.store.append(read_table(spark, data_dir, "establishments"), load_id="history")
    counts_before = checkpoint(
        run.store.read().groupBy("table_name").agg(F.count("*").alias("rows_before"))
    )
    counts_after = (
        run.finish()
        .store.read()
        .groupBy("table_name")
        .agg(F.count("*").alias("rows_after"), F.countDistinct("id").alias("ids_after"))
    )
    return (
        counts_after.join(counts_before, "table_name", "left")
        .fillna(0, "rows_before")
        .withColumn("rows_added", F.expr("rows_after - rows_before"))
        .select("table_name", "rows_before", "rows_added", "rows_after", "ids_after")
    )


def resume_stopped_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stop an ingest halfway, resume it, and count the stored rows and ids per link.

    A third run simulates a scheduler retry and is a no-op.
    """
    options = _build_ingest_options(spark, data_dir, output_dir, sink="parquet")
    partial_run = _create_ingest_run(spark, data_dir, options)
    partial_run.load_wave(max_links=partial_run.selected_links // 2)
    _create_ingest_run(spark, data_dir, options).finish()
    retry_run = _create_ingest_run(spark, data_dir, options).finish()
    stored_counts = (
        retry_run.store.read()
        .groupBy("source_file")
        .agg(
            F.count("*").alias("stored_rows"), F.countDistinct("id").alias("stored_ids")
        )
    )
    return (
        retry_run.outcomes()
        .join(stored_counts, "source_file", "left")
        .selectExpr(
            "url AS href",
            "coalesce(error, 'loaded') AS status",
            "stored_rows",
            "stored_ids",
        )
        .fillna(0)
    )


def _land_archives(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Export the portal's files to a landing folder and return their ``url``, ``path`` and ``n_bytes``."""
    archives = spread(read_table(spark, data_dir, "portal_archives"))
    return load_or_compute(
        spark,
        f"{folder}/origins",
        lambda: export_archives_to_landing(archives, f"{folder}/landing"),
    )


def _land_and_load(
    spark: SparkSession, data_dir: str, folder: str, store: ParquetStore | None = None
) -> DataFrame:
    return load_landed(
        landing_dir=f"{folder}/landing",
        store=store or ParquetStore(spark, f"{folder}/store"),
        quarantine_dir=f"{folder}/quarantine",
        extraction_ts=FIXED_TIMESTAMP,
        options=ReadOptions(aliases=read_aliases(spark, data_dir)),
        origins=_land_archives(spark, data_dir, folder),
    )


def load_landed_archives(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load a folder of downloaded archives, quarantine invalid ones, and return each file's outcome."""
    return _select_schema_issues(
        _land_and_load(spark, data_dir, resolve_output_folder(spark, output_dir))
    )


def quarantine_failed_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load a folder of downloaded archives and return the quarantined files with their error messages."""
    folder = resolve_output_folder(spark, output_dir)
    _land_and_load(spark, data_dir, folder)
    return spark.read.parquet(f"{folder}/quarantine").drop("source_file")


def reopen_snapshot_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the history, append the portal's archives in a second session, and count table rows in a third.

    Each session opens the store from its path alone and registers the tables in its own database.
    """
    folder = resolve_output_folder(spark, output_dir)

    def open_store() -> CatalogStore:
        return CatalogStore(
            clone_session(spark), f"{folder}/store", f"rollbook_{folders.unique_name()}"
        )

    history_store = open_store()
    ingest_store = open_store()
    query_store = open_store()
    history_store.append(
        read_table(history_store.spark, data_dir, "establishments"), load_id="history"
    )
    _land_and_load(ingest_store.spark, data_dir, folder, ingest_store)
    return (
        query_store.read()
        .groupBy("table_name", "snapshot_period", "federation")
        .agg(F.count("*").alias("n_rows"), F.countDistinct("id").alias("n_ids"))
    )


def incremental_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the landed archives into the store across a restart and count rows and ids per archive.

    About half of the files are enqueued before the first run, and all of them before the second.
    """
    folder = resolve_output_folder(spark, output_dir)
    store = ParquetStore(spark, f"{folder}/store")
    landed = _land_archives(spark, data_dir, folder)
    options = ReadOptions(aliases=read_aliases(spark, data_dir))
    for batch in (landed.filter(F.hash("url") < 0), landed):
        job = IncrementalIngest(store, f"{folder}/state", options, FIXED_TIMESTAMP)
        job.announce(batch)
        await_all(job.start())
    counts = (
        store.read()
        .groupBy("source_file", "snapshot_period", "federation")
        .agg(F.count("*").alias("n_rows"), F.countDistinct("id").alias("n_ids"))
    )
    return store.origins().join(counts, "source_file").drop("source_file")
