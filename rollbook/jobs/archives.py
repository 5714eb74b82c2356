"""Jobs that download or inspect archives before they are loaded."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions import naming
from rollbook.operators import inventory, manifest
from rollbook.operators.joins import join_lookup
from rollbook.plans.load import stage_archives
from rollbook.sources import downloads
from rollbook.sources.tables import read_aliases, read_table, spread
from rollbook.workspace import resolve_output_folder, save


def _read_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "portal_archives"))


def fetch_archives(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Download every manifest link from the recorded portal and save the download log."""
    folder = resolve_output_folder(spark, output_dir)
    fetched = downloads.fetch_archives(
        manifest.discover_links(read_table(spark, data_dir, "catalog_pages")),
        f"{folder}/landing",
        downloads.FetchPolicy(first_wait_seconds=0),
        read_table(spark, data_dir, "portal_archives"),
    )
    return save(fetched, f"{folder}/downloads").selectExpr(
        "href",
        "file_name",
        "path IS NOT NULL AS downloaded",
        "attempts",
        "n_bytes",
        "sha256",
    )


def list_archive_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the members of each archive and flag the data file."""
    return inventory.list_members(_read_archives(spark, data_dir), "body")


def select_data_member(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the CSV to load from each archive and count the data CSVs that would be skipped."""
    n_candidates = F.array_size(
        F.filter("members.content", lambda content: content == naming.DATA)
    )
    return inventory.inspect_archives(_read_archives(spark, data_dir), "body").select(
        "url",
        F.get(F.filter("members", lambda member: member["is_data"]), 0)["member"].alias(
            "member"
        ),
        F.greatest(n_candidates - 1, F.lit(0)).alias("n_skipped"),
        "fault",
    )


def infer_snapshot_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each archive's snapshot period and target table before loading, and report the rule used."""
    return inventory.inspect_archives(_read_archives(spark, data_dir), "body").select(
        "url",
        "snapshot_period",
        "taken_from",
        naming.table_name("snapshot_period").alias("table_name"),
    )


def scan_zipped_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode each archive's data CSV into staged headers and records.

    Each staged file has a record count or an error in ``fault``. Returns the records of the valid
    archives, padded to the header width and delimited by ``|``.
    """
    folder = resolve_output_folder(spark, output_dir)
    archives = _read_archives(spark, data_dir).select("url", "body")
    staging = stage_archives(archives, "body", f"{folder}/decoded")
    files = save(staging.files, f"{folder}/files")
    rows = save(staging.rows, f"{folder}/rows")
    valid_files = files.filter("fault IS NULL").selectExpr(
        "file_id", "url", "size(header_cells) AS width"
    )
    return join_lookup(rows, valid_files, "file_id", stored=True).selectExpr(
        "url",
        "row_no",
        "size(cells) AS n_cells",
        "concat(array_join(cells, '|'), repeat('|', width - size(cells))) AS cells",
    )


def find_duplicate_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find archives with the same data under different URLs, so that only one is loaded."""
    return inventory.find_copies(_read_archives(spark, data_dir), "body")


def detect_archive_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each archive's encoding to find those that the Latin-1 default would decode incorrectly."""
    return inventory.detect_encodings(_read_archives(spark, data_dir), "body")


def check_dictionary_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the columns in each archive's data dictionary with its CSV header."""
    aliases = read_aliases(spark, data_dir)
    return inventory.compare_dictionaries(
        _read_archives(spark, data_dir), "body", aliases
    )
