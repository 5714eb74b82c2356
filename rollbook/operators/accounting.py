"""Run reporting: per-file outcomes, summary totals, and error and warning logs.

An outcome has ``url``, ``source_file``, ``federation``, ``snapshot_period``, ``total_rows``,
``written_rows``, ``missing_required_columns`` and ``unknown_columns``. Failed files also have an
``error`` (``download`` or the archive's ``fault`` code) and a ``message``.
"""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.expressions import string_array
from rollbook.functions.records import find_missing_columns, find_unknown_columns
from rollbook.operators.headers import Aliases, with_resolved_names
from rollbook.schema import UNKNOWN

log = logging.getLogger(__name__)

DOWNLOAD_FAILED = "download"

# Maximum number of problems written to the driver log. The saved table contains all of them.
MAX_LOGGED_PROBLEMS = 20

FILE_REPORT_COLUMNS = (
    "source_file",
    "federation",
    "snapshot_period",
    "total_rows",
    "written_rows",
    "missing_required_columns",
    "unknown_columns",
)


def decoded_outcomes(
    files: DataFrame, aliases: Aliases, *passthrough_columns: str
) -> DataFrame:
    """Build an outcome per decoded archive. Invalid archives report no written rows or schema drift."""
    is_valid = F.isnull("fault")

    def sort_if_valid(names: Column) -> Column:
        return F.when(is_valid, F.sort_array(names)).otherwise(string_array([]))

    return with_resolved_names(files, aliases).select(
        *passthrough_columns,
        "url",
        "source_file",
        "federation",
        "snapshot_period",
        F.col("n_records").alias("total_rows"),
        F.when(is_valid, F.col("n_records")).otherwise(0).alias("written_rows"),
        sort_if_valid(find_missing_columns("names")).alias("missing_required_columns"),
        sort_if_valid(find_unknown_columns("names")).alias("unknown_columns"),
        F.col("fault").alias("error"),
        "message",
    )


def failed_download_outcomes(
    downloads: DataFrame, *passthrough_columns: str
) -> DataFrame:
    """Build an outcome per failed download, using its URL as ``source_file``."""
    return downloads.filter("path IS NULL").select(
        *passthrough_columns,
        F.col("href").alias("url"),
        F.col("href").alias("source_file"),
        "federation",
        F.lit(UNKNOWN).alias("snapshot_period"),
        F.lit(0).alias("total_rows"),
        F.lit(0).alias("written_rows"),
        string_array([]).alias("missing_required_columns"),
        string_array([]).alias("unknown_columns"),
        F.lit(DOWNLOAD_FAILED).alias("error"),
        F.col("download_error").alias("message"),
    )


def summary_aggregations() -> dict[str, Column]:
    """Return the aggregate expressions used to summarize outcomes in a report."""
    return {
        "downloaded_files": F.count_if(~F.col("error").eqNullSafe(DOWNLOAD_FAILED)),
        "processed_files": F.count_if(F.isnull("error")),
        "expected_files": F.count("*"),
        "total_rows": F.coalesce(F.sum("total_rows"), F.lit(0)),
        "written_rows": F.coalesce(F.sum("written_rows"), F.lit(0)),
    }


def summarize(outcomes: DataFrame, *keys: str) -> DataFrame:
    """Compute file and row totals, optionally grouped by ``keys``."""
    return outcomes.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in summary_aggregations().items())
    )


def format_failure_message(message: Column) -> Column:
    return F.concat(F.lit("Failed file "), "url", F.lit(": "), message)


def _problems(
    df: DataFrame, kind: str, level: str, message: Column, **exprs: str
) -> DataFrame:
    detail_types = {
        "page_id": "bigint",
        "href": "string",
        "attempt": "int",
        "cause": "string",
    }
    return df.select(
        F.lit(kind).alias("kind"),
        *(
            F.expr(exprs.get(name, "NULL")).cast(column_type).alias(name)
            for name, column_type in detail_types.items()
        ),
        F.lit(level).alias("level"),
        message.alias("message"),
    )


def failed_files(outcomes: DataFrame) -> DataFrame:
    """Return an error record for each file that could not be downloaded or loaded."""
    failed = outcomes.filter("error IS NOT NULL")
    return _problems(
        failed,
        "file",
        "ERROR",
        format_failure_message(F.col("message")),
        href="url",
        cause="error",
    )


def failed_request_problems(outcomes: DataFrame) -> DataFrame:
    """Return a warning record for each entry in ``request_errors``, even if a retry succeeded."""
    attempts = outcomes.select(
        "url", F.posexplode("request_errors").alias("earlier", "reason")
    )
    message = F.format_string(
        "Attempt %d for %s failed: %s", F.col("earlier") + 1, "url", "reason"
    )
    return _problems(
        attempts, "attempt", "WARNING", message, href="url", attempt="earlier + 1"
    )


def badge_count_problems(checked_pages: DataFrame) -> DataFrame:
    """Return a warning record for each page whose count badge is unreadable or differs from its link count."""
    unreadable = F.format_string("Page %d has no readable count badge", "page_id")
    mismatch = F.format_string(
        "Page %d has %d archive links, not %d", "page_id", "n_links", "expected_links"
    )
    flagged_pages = checked_pages.filter("badge IS NULL OR NOT is_ok")
    message = F.nvl2("badge", mismatch, unreadable)
    cause = "nvl2(badge, 'mismatch', 'unreadable')"
    return _problems(
        flagged_pages, "badge", "WARNING", message, page_id="page_id", cause=cause
    )


def log_problems(problems: DataFrame, table_location: str) -> None:
    """Log up to ``MAX_LOGGED_PROBLEMS`` problems, errors first, and point to ``table_location`` for the rest."""
    top_problems = problems.orderBy("level", "message").take(MAX_LOGGED_PROBLEMS + 1)
    for problem in top_problems[:MAX_LOGGED_PROBLEMS]:
        log.log(logging.getLevelNamesMapping()[problem.level], "%s", problem.message)
    if len(top_problems) > MAX_LOGGED_PROBLEMS:
        log.warning("More problems are listed in %s", table_location)
