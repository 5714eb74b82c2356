"""Jobs that audit the store's data quality and the ingest run history."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.operators import locations, quality, run_history
from rollbook.sources import reports
from rollbook.sources.tables import read_table
from rollbook.workspace import resolve_output_folder, save


def snapshot_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, businesses, files and loads per snapshot and federation."""
    return quality.compute_row_counts(read_table(spark, data_dir, "establishments"))


def snapshot_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the years in which a federation is missing or its size changes sharply."""
    return quality.check_coverage(read_table(spark, data_dir, "establishments"))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the values of every source column in every snapshot."""
    return quality.profile_columns(read_table(spark, data_dir, "establishments"))


def extra_column_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the unknown columns in the overflow JSON per period, with their completeness."""
    return quality.summarize_overflow_keys(
        read_table(spark, data_dir, "establishments")
    )


def conflicting_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate ids within each loaded file, and the columns in which their rows conflict."""
    return quality.find_id_conflicts(read_table(spark, data_dir, "establishments"))


def field_change_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each column's yearly change rate to detect format drift not visible in the headers."""
    return quality.compute_change_rates(read_table(spark, data_dir, "establishments"))


def coordinate_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the businesses located more than 50 km from the centre of their municipality."""
    return locations.find_location_outliers(
        read_table(spark, data_dir, "establishments")
    )


def code_name_dimensions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write state, municipality and activity lookup tables, using each code's most common name."""
    names = quality.get_most_common_code_names(
        read_table(spark, data_dir, "establishments")
    )
    return save(
        names,
        f"{resolve_output_folder(spark, output_dir)}/lookups",
        partition_by="dimension",
    )


def write_run_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the archived run reports as JSON and read back their key metrics."""
    folder = f"{resolve_output_folder(spark, output_dir)}/reports"
    reports.write_reports(
        run_history.dedupe_runs(read_table(spark, data_dir, "run_reports")), folder
    )
    return reports.read_reports(spark, folder).selectExpr(
        "run_id",
        "started_at",
        "finished_at",
        "expected_files",
        "processed_files",
        "written_rows",
        "completeness_ratio",
        "size(file_reports) AS n_file_reports",
        "size(errors) AS n_errors",
        "get(file_reports, 0).source_file AS first_source_file",
    )


def run_completeness_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate run completeness, volume and duration by month."""
    return run_history.compute_monthly_trend(read_table(spark, data_dir, "run_reports"))


def failing_file_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinguish repeatedly failing files from recovered ones, to decide which to retry."""
    return run_history.compute_failure_streaks(
        run_history.file_reports(read_table(spark, data_dir, "run_reports"))
    )


def reconcile_reports_with_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each file's stored row count with the written row counts in the run reports."""
    file_reports = run_history.file_reports(read_table(spark, data_dir, "run_reports"))
    return run_history.reconcile_with_store(
        file_reports, read_table(spark, data_dir, "establishments")
    )
