"""Entity resolution and record linkage jobs."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.jobs import FIXED_TIMESTAMP
from rollbook.operators import identity, linkage, mastering, similarity
from rollbook.operators.harmonize import harmonize
from rollbook.operators.joins import join_lookup
from rollbook.sources.tables import read_aliases, read_table, spread
from rollbook.workspace import resolve_output_folder, save


def link_establishment_identities(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a mapping from each id to an identity that is stable across reissued ids and keys."""
    identities = identity.assign_stable_ids(
        read_table(spark, data_dir, "establishments")
    )
    return save(identities, f"{resolve_output_folder(spark, output_dir)}/identities")


def contact_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group businesses that probably share an owner, based on phone numbers and email addresses."""
    return identity.find_owner_networks(read_table(spark, data_dir, "establishments"))


def near_duplicate_establishments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate businesses within a year: different ids, nearby locations and similar names."""
    return similarity.near_duplicates(read_table(spark, data_dir, "establishments"))


def build_master_establishments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one master record per resolved business, and the mapping from stored records to masters."""
    folder = resolve_output_folder(spark, output_dir)
    masters, assignments = mastering.resolve_entities(
        spread(read_table(spark, data_dir, "establishments"))
    )
    save(assignments, f"{folder}/assignments")
    return save(masters, f"{folder}/masters")


def match_records_to_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match staged records to stored businesses without using their ids, which are returned only for evaluation."""
    files, rows, stored = (
        read_table(spark, data_dir, name)
        for name in ("raw_files", "raw_rows", "establishments")
    )
    records = harmonize(files, rows, FIXED_TIMESTAMP, read_aliases(spark, data_dir))
    join_keys = ["file_id", "row_no"]
    matches = linkage.match_to_registry(
        records.drop("id", "clee"), join_keys, spread(stored)
    )
    known_ids = stored.selectExpr("id", "true AS is_known").distinct()
    return (
        join_lookup(records.select(*join_keys, "id"), known_ids, "id", "left")
        .join(matches, join_keys, "left")
        .selectExpr(
            *join_keys,
            "id AS own_id",
            "is_known IS TRUE AS is_known",
            "matched_id",
            "confidence",
        )
    )
