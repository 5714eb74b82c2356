"""Schemas and readers for the input tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rollbook.operators.headers import Aliases
from rollbook.operators.ordering import with_row_number
from rollbook.schema import CANONICAL_SCHEMA

FILE_REPORT_SCHEMA = """struct<
    source_file: string, federation: string, snapshot_period: string,
    total_rows: bigint, written_rows: bigint,
    missing_required_columns: array<string>, unknown_columns: array<string>, errors: array<string>
>"""

SCHEMAS: dict[str, str | StructType] = {
    "catalog_pages": "page_id bigint, url string, fetched_at timestamp, html string",
    "page_anchors": """
        visit_id bigint, pos int, page_url string, seen_at timestamp, href string, link_text string
    """,
    "portal_archives": "url string, modified_at timestamp, failing_requests int, body binary",
    "column_aliases": "alias_name string, canonical_name string",
    "raw_files": """
        file_id bigint, source_file string, federation string, snapshot_period string,
        staged_at timestamp, header_cells array<string>
    """,
    "raw_rows": "file_id bigint, row_no bigint, cells array<string>",
    "establishments": CANONICAL_SCHEMA,
    "run_reports": f"""
        run_id bigint, started_at timestamp, finished_at timestamp,
        discovered_links bigint, selected_links bigint, downloaded_files bigint,
        processed_files bigint, expected_files bigint, total_rows bigint, written_rows bigint,
        file_reports array<{FILE_REPORT_SCHEMA}>, errors array<string>
    """,
}

# Up to this many aliases, inlining them as literals in the query plan is cheaper than a join.
CONSTANT_ALIASES = 1000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_pages(
    spark: SparkSession, path: str, page_url: str | None = None
) -> DataFrame:
    """Read pages from a Parquet table, or from HTML files if their source URL is given as ``page_url``.

    HTML files are assigned a ``page_id`` in file path order.
    """
    if page_url is None:
        return spark.read.parquet(path)
    files = spark.read.text(path, wholetext=True).select(
        F.lit(page_url).alias("url"),
        F.col("value").alias("html"),
        "_metadata.file_path",
    )
    return with_row_number(files, ["file_path"], "page_id").drop("file_path")


def spread(df: DataFrame) -> DataFrame:
    """Repartition ``df`` to the default parallelism if it has fewer than half that many partitions.

    Use right after a read, before expensive per-row work. Large tables are returned unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() < parallelism
        else df
    )


def read_aliases(spark: SparkSession, data_dir: str) -> Aliases:
    """Read the header aliases as a dict if there are few enough to inline, otherwise as a DataFrame to join."""
    aliases_df = read_table(spark, data_dir, "column_aliases")
    first_rows = aliases_df.take(CONSTANT_ALIASES + 1)
    return (
        aliases_df if len(first_rows) > CONSTANT_ALIASES else dict(sorted(first_rows))
    )
