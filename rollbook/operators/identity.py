"""Entity resolution: group ids that refer to the same business or share an owner."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions import fields
from rollbook.functions.text import folded
from rollbook.operators.components import (
    connected_components,
    build_shared_key_edges,
    with_component,
)
from rollbook.operators.joins import join_lookup
from rollbook.workspace import checkpoint


def assign_stable_ids(establishments: DataFrame) -> DataFrame:
    """Assign the same ``identity_id`` to all ids linked, directly or transitively, by a shared ``clee``."""
    node_keys = checkpoint(
        establishments.filter("id IS NOT NULL")
        .withColumn("year", fields.year())
        .groupBy(F.col("id").alias("node"), folded("clee").alias("key"))
        .agg(F.min("year").alias("first_year"), F.max("year").alias("last_year"))
    )
    year_aggs = [
        F.min("first_year").alias("first_year"),
        F.max("last_year").alias("last_year"),
    ]
    ids = node_keys.groupBy(F.col("node").alias("id")).agg(*year_aggs)
    members = with_component(
        ids,
        "id",
        connected_components(build_shared_key_edges(node_keys)),
        "identity_id",
    )
    identities = members.groupBy("identity_id").agg(
        F.count("*").alias("n_ids"), *year_aggs
    )
    enriched_members = join_lookup(
        members.select("id", "identity_id"), identities, "identity_id"
    )
    return enriched_members.select("id", *identities.columns)


def find_owner_networks(establishments: DataFrame) -> DataFrame:
    """Group ids linked, directly or transitively, by a shared phone number or email address."""
    # Email addresses contain "@" and phone numbers do not, so the two key types never collide.
    contacts = F.explode(F.array(fields.phone(), fields.mail()))
    node_keys = checkpoint(
        establishments.filter("id IS NOT NULL")
        .select(F.col("id").alias("node"), contacts.alias("key"))
        .distinct()
    )
    ids = node_keys.select(F.col("node").alias("id")).distinct()
    members = with_component(
        ids, "id", connected_components(build_shared_key_edges(node_keys)), "network_id"
    )
    networks = members.groupBy("network_id").agg(F.count("*").alias("n_ids"))
    return join_lookup(members, networks, "network_id").select("id", *networks.columns)
