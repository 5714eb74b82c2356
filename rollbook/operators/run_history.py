"""Historical ingestion metrics computed from archived run reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.times import MICROS_PER_SECOND, utc_month
from rollbook.operators.ordering import compute_exact_medians, with_row_number
from rollbook.schema import MIRROR_ROOT
from rollbook.sources.reports import completeness


def dedupe_runs(run_reports: DataFrame) -> DataFrame:
    """Deduplicate by ``run_id``. Reports archived twice are identical, so either can be kept."""
    return run_reports.dropDuplicates(["run_id"])


def file_reports(run_reports: DataFrame) -> DataFrame:
    """Flatten nested run reports to one row per file report, with the run's timestamps and a ``link_no``.

    Unlike in ``reports.read_file_reports``, ``url`` is always null because nested reports omit it.
    """
    run_columns = ["run_id", "started_at", "finished_at"]
    reports = run_reports.select(
        *run_columns, F.posexplode("file_reports").alias("pos", "report")
    )
    return reports.selectExpr(
        *run_columns, "pos + 1L AS link_no", "CAST(NULL AS string) AS url", "report.*"
    )


def _select_distinct_file_reports(reports: DataFrame, *exprs: str) -> DataFrame:
    """Select ``exprs`` from each file report, dropping duplicates from runs that were archived twice."""
    return reports.selectExpr("run_id", "link_no", *exprs).distinct()


def compute_monthly_trend(
    run_reports: DataFrame, trailing_months: int = 12
) -> DataFrame:
    """Compute run counts, row volume, completeness and median duration for each UTC month with runs."""
    duration_micros = F.unix_micros("finished_at") - F.unix_micros("started_at")
    runs = dedupe_runs(run_reports).withColumns(
        {
            "run_month": utc_month("started_at"),
            "median_seconds": duration_micros / MICROS_PER_SECOND,
        }
    )
    monthly_totals = runs.groupBy("run_month").agg(
        F.count("*").alias("n_runs"),
        F.expr("count_if(processed_files < expected_files) AS n_incomplete"),
        F.sum("written_rows").alias("written_rows"),
        F.sum("processed_files").alias("processed"),
        F.sum("expected_files").alias("expected"),
    )
    month_metrics = F.struct(
        "n_runs",
        "n_incomplete",
        "written_rows",
        completeness(F.col("processed"), F.col("expected")).alias("completeness"),
    )
    # Explode each month so its file counts contribute to every trailing window that includes it.
    trailing_metrics = (
        monthly_totals.withColumn(
            "later", F.explode(F.sequence(F.lit(0), F.lit(trailing_months - 1)))
        )
        .groupBy(F.add_months("run_month", "later").alias("run_month"))
        .agg(
            F.max(F.when(F.col("later") == 0, month_metrics)).alias("own"),
            completeness(F.sum("processed"), F.sum("expected")).alias("trailing"),
        )
        .filter("own IS NOT NULL")
        .select(
            "run_month",
            "own.*",
            F.col("trailing").alias(f"completeness_{trailing_months}m"),
        )
    )
    median_durations = compute_exact_medians(
        runs, ["run_month"], ["median_seconds"], tie="run_id"
    )
    return trailing_metrics.join(median_durations, "run_month", "left")


def compute_failure_streaks(
    reports: DataFrame, mirror_root: str = MIRROR_ROOT
) -> DataFrame:
    """Compute the attempt count and the longest and current failure streaks for each file that ever failed.

    ``reports`` has one row per file report. Files are keyed by URL, falling back to the mirror path,
    with the scheme or root stripped so that failed downloads and mirrored copies share a key.

    Streaks are found with gaps and islands: the difference between the attempt number and the failure
    number is constant within a streak. This avoids a window partitioned by file.
    """
    file_key = F.regexp_replace("source_file", rf"^(?:\Q{mirror_root}\E|https://)", "")
    reports = _select_distinct_file_reports(
        reports,
        "started_at",
        "coalesce(url, source_file) AS source_file",
        "(size(errors) > 0) IS TRUE AS failed",
        "get(errors, 0) AS error",
    )
    attempts = with_row_number(
        reports.filter("source_file IS NOT NULL")
        .withColumn("file", file_key)
        .drop("source_file"),
        ["file", "started_at", "run_id", "link_no"],
        "attempt_no",
    )
    streaks = (
        with_row_number(attempts.filter("failed"), ["attempt_no"], "failure_no")
        .groupBy("file", F.expr("attempt_no - failure_no"))
        .agg(
            F.count("*").alias("length"),
            F.max(F.struct("attempt_no", "started_at", "error")).alias("end"),
        )
        .groupBy("file")
        .agg(
            F.sum("length").alias("n_failures"),
            F.max("length").alias("longest_streak"),
            F.max_by("length", "end.attempt_no").alias("last_streak"),
            F.max("end").alias("end"),
        )
    )
    attempt_totals = attempts.groupBy("file").agg(
        F.count("*").alias("n_attempts"), F.max("attempt_no").alias("last_attempt")
    )
    return streaks.join(attempt_totals, "file").selectExpr(
        "file",
        "n_attempts",
        "n_failures",
        "longest_streak",
        "if(end.attempt_no = last_attempt, last_streak, 0) AS open_streak",
        "end.started_at AS last_failed_at",
        "end.error AS last_error",
    )


def reconcile_with_store(reports: DataFrame, establishments: DataFrame) -> DataFrame:
    """Reconcile reported and stored row counts, labeling each file ``match``, ``unreported`` or ``lost``."""
    reported = _select_distinct_file_reports(
        reports, "source_file", "written_rows"
    ).selectExpr("source_file", "coalesce(written_rows, 0) AS reported", "0 AS stored")
    stored = establishments.selectExpr("source_file", "0 AS reported", "1 AS stored")
    row_count_diff = F.col("stored_rows") - F.col("reported_rows")
    status = (
        F.when(row_count_diff > 0, "unreported")
        .when(row_count_diff < 0, "lost")
        .otherwise("match")
    )
    return (
        reported.unionByName(stored)
        .filter("source_file IS NOT NULL")
        .groupBy("source_file")
        .agg(
            F.sum("reported").alias("reported_rows"),
            F.sum("stored").alias("stored_rows"),
        )
        .filter("reported_rows != 0 OR stored_rows != 0")
        .withColumn("status", status)
    )
