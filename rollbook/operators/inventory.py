"""Profile archives: members, snapshot period, encoding, duplicates and data dictionary coverage.

Input rows have a ``url`` column and a column named by ``source_col`` that holds the archive's path or bytes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions import naming
from rollbook.functions.expressions import sort_and_join
from rollbook.functions.records import split_cells
from rollbook.functions.text import trim_whitespace
from rollbook.operators.headers import Aliases, with_resolved_names
from rollbook.operators.joins import join_lookup
from rollbook.schema import DATASET, UNKNOWN
from rollbook.sources.archives import (
    BAD_ZIP,
    NO_CSV,
    data_digest,
    members,
    read_records,
)
from rollbook.workspace import checkpoint


def inspect_archives(
    archives: DataFrame, source_col: str, dataset: str = DATASET
) -> DataFrame:
    """Read each archive's directory and determine how to load it.

    Adds ``members``, ``snapshot_period``, ``taken_from`` (the rule that supplied the period) and
    ``fault``, which is set if there is nothing to load.
    """
    metadata = F.get(F.filter("members", lambda member: member["is_metadata"]), 0)
    name_period = naming.period_from_name("url")
    metadata_period = naming.period_from_metadata(metadata["first_line"])
    period_source = F.when(name_period.isNotNull(), "name").when(
        metadata_period.isNotNull(), "metadata"
    )
    has_data = F.array_contains("members.is_data", True)
    return archives.withColumn("members", members(source_col, dataset)).withColumns(
        {
            "snapshot_period": F.coalesce(name_period, metadata_period, F.lit(UNKNOWN)),
            "taken_from": period_source.otherwise("none"),
            "fault": F.when(F.isnull("members"), BAD_ZIP).when(~has_data, NO_CSV),
        }
    )


def list_members(
    archives: DataFrame, source_col: str, dataset: str = DATASET
) -> DataFrame:
    """Return one row per archive member, or a single row at position -1 for an empty or unreadable archive."""
    return (
        inspect_archives(archives, source_col, dataset)
        .select("url", F.posexplode_outer("members").alias("position", "entry"))
        .select(
            "url",
            F.coalesce("position", F.lit(-1)).alias("member_pos"),
            "entry.member",
            "entry.n_bytes",
            F.expr("entry.is_data IS TRUE").alias("is_data"),
            trim_whitespace("entry.first_line").alias("first_line"),
        )
    )


def _with_data_digest(archives: DataFrame, source_col: str) -> DataFrame:
    """Add the data member's checksum and byte statistics as ``digest``, dropping archives where extraction fails."""
    return archives.withColumn("digest", data_digest(source_col)).filter(
        "digest IS NOT NULL"
    )


def detect_encodings(archives: DataFrame, source_col: str) -> DataFrame:
    """Classify each data member as ``ascii``, ``utf8`` or ``latin1`` by scanning all of its bytes."""
    encoding = F.when(F.col("digest.high_bytes") == 0, "ascii").when(
        F.col("digest.is_utf8"), "utf8"
    )
    return _with_data_digest(archives, source_col).select(
        "url",
        "digest.n_bytes",
        "digest.high_bytes",
        encoding.otherwise("latin1").alias("encoding"),
        "digest.has_bom",
    )


def find_copies(archives: DataFrame, source_col: str) -> DataFrame:
    """Group duplicate archives by the SHA-256 of their extracted data member, with the oldest as ``keeper_url``."""
    digests = checkpoint(
        _with_data_digest(archives, source_col).selectExpr(
            "url", "modified_at", "digest.sha256 AS data_sha256"
        )
    )
    sort_key = F.struct(F.isnull("modified_at"), "modified_at", "url")
    duplicate_groups = digests.groupBy("data_sha256").agg(
        F.count("*").alias("n_copies"), F.min_by("url", sort_key).alias("keeper_url")
    )
    return join_lookup(digests, duplicate_groups, "data_sha256").select(
        "url", *duplicate_groups.columns
    )


def compare_dictionaries(
    archives: DataFrame, source_col: str, aliases: Aliases
) -> DataFrame:
    """For each valid archive, list the columns found only in its data or only in its data dictionary."""
    requests = archives.select(
        "url",
        source_col,
        F.explode(F.lit([naming.DATA, naming.DICTIONARY])).alias("content"),
    )
    is_data = F.col("content") == naming.DATA
    decoded = checkpoint(
        read_records(
            requests, source_col, content=F.col("content"), keep_records=~is_data
        )
    )
    valid_files = decoded.filter("row_no = 0 AND file.fault IS NULL").select(
        "file_id", "file.*"
    )
    headers = valid_files.filter(is_data).select(
        "url", split_cells("header").alias("header_cells")
    )
    delivered = with_resolved_names(headers, aliases).selectExpr(
        "url", "names AS delivered"
    )
    # A dictionary has one record per column. The set of resolved names does not depend on collect_list order.
    entries = decoded.groupBy("file_id").agg(
        F.collect_list(split_cells("record")[0]).alias("header_cells")
    )
    dictionaries = (
        valid_files.filter(~is_data)
        .join(entries, "file_id")
        .select("url", "header_cells")
    )
    documented = with_resolved_names(dictionaries, aliases).selectExpr(
        "url", "names AS documented"
    )
    return delivered.join(documented, "url", "left").select(
        "url",
        F.isnotnull("documented").alias("has_dictionary"),
        sort_and_join(F.array_except("delivered", "documented")).alias("undocumented"),
        sort_and_join(F.array_except("documented", "delivered")).alias("undelivered"),
    )
