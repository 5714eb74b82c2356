"""Read and write run reports, with ISO timestamps and the completeness ratio.

Every ingest, regardless of size, writes the following to its report directory::

    latest.json           the full report of the latest run, as a single JSON document
    runs/<run>.json       each run's totals; written last to mark the report as complete
    files/run-<run>/      each run's file reports as a table, for audits
    problems/run-<run>/   each run's failed requests, failed files and badge mismatches
"""

import json
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.times import from_iso, to_iso
from rollbook.operators import accounting
from rollbook.sources import folders
from rollbook.sources.tables import SCHEMAS
from rollbook.workspace import new_folder_path

_TIMESTAMP_COLUMNS = ("started_at", "finished_at")
_PUBLISHED_SCHEMA = (
    SCHEMAS["run_reports"].replace("timestamp", "string")
    + ", badge_mismatches bigint, completeness_ratio double"
)


def completeness(processed: Column, expected: Column) -> Column:
    """Return the fraction of expected files that were processed, or 1 if none were expected."""
    return F.coalesce(F.try_divide(processed, expected), F.lit(1.0))


def completeness_ratio(totals: Mapping[str, Column] | DataFrame) -> Column:
    """Return the published completeness ratio for a report's totals, rounded half up to four decimals."""
    return F.round(completeness(totals["processed_files"], totals["expected_files"]), 4)


def write_reports(reports: DataFrame, folder: str) -> None:
    """Write nested reports as JSON Lines, overwriting any previous output."""
    fields = {name: to_iso(name) for name in _TIMESTAMP_COLUMNS} | {
        "completeness_ratio": completeness_ratio(reports)
    }
    reports.withColumns(fields).write.json(
        folder, mode="overwrite", ignoreNullFields=False
    )


def read_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Read published reports, leaving timestamps as strings."""
    return spark.read.json(folder, _PUBLISHED_SCHEMA, mode="FAILFAST")


def _build_json_lines(
    summary: Mapping[str, object], files: DataFrame, first_failure: int | None
) -> DataFrame:
    """Build the ordered lines of a single JSON document, with one row per file report and per error."""
    mismatches = summary["badge_mismatches"]
    mismatch_error = (
        json.dumps(f"The link count did not match the badge on {mismatches} page(s)")
        if mismatches
        else ""
    )
    envelope = [
        json.dumps(summary)[:-1] + ', "file_reports": [',
        f'], "errors": [{mismatch_error}',
        "]}",
    ]
    report = F.to_json(
        F.struct(*accounting.FILE_REPORT_COLUMNS, "errors"),
        {"ignoreNullFields": "false"},
    )
    failure = F.regexp_replace(
        F.to_json(F.array(accounting.format_failure_message(F.col("errors")[0]))),
        r"^\[|\]\z",
        "",
    )

    def build_array_lines(
        df: DataFrame, section: int, item: Column, first_link: int | None
    ) -> DataFrame:
        separator = F.when(F.col("link_no").eqNullSafe(first_link), " ").otherwise(",")
        return df.select(
            F.lit(section).alias("section"),
            "link_no",
            F.concat(separator, item).alias("line"),
        )

    envelope_df = files.sparkSession.range(0, 1, 1, 1).select(
        F.posexplode(F.lit(envelope))
    )
    return (
        build_array_lines(files, 1, report, first_link=1)
        .union(
            build_array_lines(
                files.filter("size(errors) > 0"),
                3,
                failure,
                None if mismatches else first_failure,
            )
        )
        .union(envelope_df.selectExpr("2 * pos", "0", "col"))
        .orderBy("section", "link_no")
        .select("line")
    )


def publish_run(
    report_dir: str, run_metadata: Mapping[str, object], outcomes: DataFrame
) -> None:
    """Write a run's report from ``outcomes``, which must have a 1-based ``link_no``.

    ``run_metadata`` supplies the remaining fields: ``run_id``, the ISO start and finish times, link counts
    and ``badge_mismatches``. Tasks write the JSON as part files, which are then merged into one file.
    """
    spark = outcomes.sparkSession
    totals = accounting.summary_aggregations()
    observation = Observation()
    totals["completeness_ratio"] = completeness_ratio(totals)
    totals["first_failure"] = F.min(F.when(F.isnotnull("error"), F.col("link_no")))
    files_dir = f"{report_dir}/files/run-{run_metadata['run_id']}"
    lines_dir = new_folder_path(spark, "report")
    files = outcomes.observe(
        observation, *(expr.alias(name) for name, expr in totals.items())
    ).select(
        F.lit(run_metadata["run_id"]).cast("bigint").alias("run_id"),
        *(
            from_iso(F.lit(run_metadata[name])).alias(name)
            for name in _TIMESTAMP_COLUMNS
        ),
        "link_no",
        "url",
        *accounting.FILE_REPORT_COLUMNS,
        F.array_compact(F.array("message")).alias("errors"),
    )
    files.write.parquet(files_dir, mode="overwrite")
    summary = {**run_metadata, **observation.get}
    first_failure = summary.pop("first_failure")
    _build_json_lines(
        summary, spark.read.schema(files.schema).parquet(files_dir), first_failure
    ).write.text(lines_dir, compression="none")
    folders.merge_part_files(spark, lines_dir, f"{report_dir}/latest.json")
    folders.write_text(
        spark,
        f"{report_dir}/runs/{run_metadata['run_id']}.json",
        json.dumps(summary) + "\n",
    )


def is_published(spark: SparkSession, report_dir: str, run_id: int) -> bool:
    return folders.exists(spark, f"{report_dir}/runs/{run_id}.json")


def write_problems(report_dir: str, run_id: int, problems: DataFrame) -> DataFrame:
    """Write a run's problem log to Parquet and return a DataFrame that reads it back."""
    folder = f"{report_dir}/problems/run-{run_id}"
    output_df = problems.withColumn("run_id", F.expr(f"{run_id:d}L"))
    output_df.write.parquet(folder, mode="overwrite")
    return problems.sparkSession.read.schema(problems.schema).parquet(folder)


def read_latest(spark: SparkSession, report_dir: str) -> DataFrame:
    """Read the latest run's report as a single row. Unselected array columns are pruned rather than loaded."""
    return spark.read.json(
        f"{report_dir}/latest.json", _PUBLISHED_SCHEMA, mode="FAILFAST", multiLine=True
    )


def read_runs(spark: SparkSession, report_dir: str) -> DataFrame:
    """Read the totals of every run, as input for ``run_history.compute_monthly_trend``."""
    runs = read_reports(spark, f"{report_dir}/runs").drop("file_reports", "errors")
    return runs.withColumns({name: from_iso(name) for name in _TIMESTAMP_COLUMNS})


def read_file_reports(spark: SparkSession, report_dir: str) -> DataFrame:
    """Read one row per run and link, in the ``run_history.file_reports`` format that the audits expect."""
    return spark.read.parquet(f"{report_dir}/files", recursiveFileLookup=True)


def read_problems(spark: SparkSession, report_dir: str) -> DataFrame:
    """Read the problem logs of all runs, including ``run_id``."""
    return spark.read.parquet(f"{report_dir}/problems", recursiveFileLookup=True)
