"""Entity resolution: consolidate all stored rows into one master record per business.

Rows with the same id form a *record*; rows without an id are grouped with their exact duplicates.
Two records match if the total weight of the fields they agree on, in any two snapshots, meets a
threshold. To avoid pairwise comparison, each minimal field combination that meets the threshold
becomes a match key, and records that share a key are linked. Every match key contains a *blocking
key*, and is only generated for records that share that blocking key with another record.
"""

import math
from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.expressions import column_array
from rollbook.functions.geo import cell_index, metres_to_degrees
from rollbook.functions.text import folded, strip_accents
from rollbook.operators.components import (
    connected_components,
    build_shared_key_edges,
    with_component,
)
from rollbook.operators.joins import join_lookup, apply_bloom_filter
from rollbook.operators.proximity import find_sites_within_radius
from rollbook.operators.similarity import find_similar_neighbours
from rollbook.operators.snapshots import select_fields
from rollbook.schema import SOURCE_COLUMNS
from rollbook.workspace import checkpoint

# The weight of an exact match on each field, and the total weight required for two records to match.
WEIGHTS = {
    "clee": 8,
    "point": 4,
    "name": 3,
    "address": 3,
    "activity": 2,
    "contact": 2,
    "registered": 2,
}
MATCH_WEIGHT = 10

# Every field combination that reaches MATCH_WEIGHT contains all fields of at least one blocking key.
BLOCKING_KEYS = (("clee",), ("point",), ("name", "address"))

# A similar name within a small radius substitutes for an exact name and point match, at a lower weight.
FUZZY_MATCH_WEIGHT = 5
FUZZY_MATCH_RADIUS_M = 30
FUZZY_MATCH_SIMILARITY = 0.6

# Grid cell size, chosen so that the cell diagonal is just under the fuzzy match radius.
_CELL_M = 0.999 * FUZZY_MATCH_RADIUS_M / math.sqrt(2)

# Sorts after digits and letters, so that a real id is preferred as the master_id.
_NO_ID_PREFIX = "~"
_SURVIVORSHIP_FIELDS = (
    "name",
    "company",
    "activity",
    "size",
    "state",
    "municipality",
    "address",
    "point",
    "phone",
    "mail",
    "clee",
)


def get_minimal_match_combinations(
    weights: Mapping[str, int], threshold: int
) -> list[tuple[str, ...]]:
    """Return the field combinations that meet the threshold but fall below it if any field is removed."""
    minimal_combinations = []
    for size in range(1, len(weights) + 1):
        for fields in combinations(weights, size):
            field_weights = [weights[field] for field in fields]
            if (
                sum(field_weights)
                >= threshold
                > sum(field_weights) - min(field_weights)
            ):
                minimal_combinations.append(fields)
    return minimal_combinations


def get_block_index(
    fields: Sequence[str], blocking_keys: Sequence[Sequence[str]]
) -> int:
    """Return the index of the first blocking key contained in ``fields``. Raise ``ValueError`` if there is none."""
    return [set(block) <= set(fields) for block in blocking_keys].index(True)


def _explode_match_keys(
    weights: Mapping[str, int],
    threshold: int,
    blocking_keys: Sequence[Sequence[str]] = (),
) -> Column:
    """Explode to one match key per minimal combination: a hash of its values, or null if any is null.

    With ``blocking_keys``, the key is also null for combinations that do not belong to the row's ``block``.
    """

    def build_key_sql(index: int, fields: tuple[str, ...]) -> str:
        concat_args = ", ".join(f"chr(0), CAST({field} AS string)" for field in fields)
        digest = f"unhex(md5(concat('{index}', {concat_args})))"
        return (
            f"if(block = {get_block_index(fields, blocking_keys)}, {digest}, NULL)"
            if blocking_keys
            else digest
        )

    key_exprs = (
        build_key_sql(index, fields)
        for index, fields in enumerate(
            get_minimal_match_combinations(weights, threshold)
        )
    )
    return F.expr(f"explode(array({', '.join(key_exprs)})) AS key")


def _filter_possibly_shared(df: DataFrame, value_hash: Column) -> DataFrame:
    """Keep rows whose value another ``node`` shares, plus Bloom filter false positives. The rest could only self-link."""
    hash_stats = df.groupBy(value_hash).agg(
        F.expr("min(node) != max(node) AS is_shared")
    )
    return apply_bloom_filter(
        df, value_hash, hash_stats.filter("is_shared").drop("is_shared")
    )


def _explode_candidate_blocks(match_fields: DataFrame) -> DataFrame:
    """Explode each row to one row per ``block`` whose values may be shared with another record."""
    hash_exprs = (
        f"if({' OR '.join(f'{field} IS NULL' for field in block)}, NULL, xxhash64({index}, {', '.join(block)}))"
        for index, block in enumerate(BLOCKING_KEYS)
    )
    blocked = match_fields.selectExpr(
        "*", f"posexplode(array({', '.join(hash_exprs)})) AS (block, block_hash)"
    )
    return _filter_possibly_shared(
        blocked.filter("block_hash IS NOT NULL"), F.col("block_hash")
    )


def record_key() -> Column:
    """Return a stored row's record key: its id, or a hash of its values if the id is null."""
    digest = F.md5(F.to_json(column_array(SOURCE_COLUMNS)))
    return F.coalesce("id", F.concat(F.lit(_NO_ID_PREFIX), digest))


def street_address() -> Column:
    """Return the normalised street name, followed by the street number if present."""
    street_number = F.regexp_replace(folded("numero_ext"), r"\.0\z", "")
    return F.concat(
        strip_accents(folded("nom_vial")),
        F.coalesce(F.concat(F.lit(" "), street_number), F.lit("")),
    )


def aggregate_observations(establishments: DataFrame) -> DataFrame:
    """Return each distinct version of each record, with its row count and when it was first and last seen."""
    df = select_fields(
        establishments,
        record_key().alias("record"),
        street_address().alias("address"),
        folded("clee").alias("clee"),
        *(field for field in _SURVIVORSHIP_FIELDS if field not in ("address", "clee")),
        *("registered", "year", "extraction_ts"),
    )
    return df.groupBy("record", *_SURVIVORSHIP_FIELDS, "registered").agg(
        F.count("*").alias("n_rows"),
        F.min("year").alias("first_year"),
        F.max(F.struct("year", "extraction_ts")).alias("seen"),
    )


def _name_cell_key() -> Column:
    """Return the ``spot`` key, (grid cell centre, name). Records that share it match on name and proximity."""
    centre = (
        (cell_index(F.col("point")[axis], _CELL_M) + 0.5) * metres_to_degrees(_CELL_M)
        for axis in ("lat", "lon")
    )
    return F.struct(
        F.struct(*centre).cast("struct<lat: double, lon: double>").alias("point"),
        "name",
    )


def _build_fuzzy_match_edges(match_fields: DataFrame) -> DataFrame:
    """Build edges between nearby records that have similar names and agree on enough other fields.

    Names are compared per ``spot`` (grid cell and name) rather than per record. Records with the same
    spot and match key form a star graph. Each is also linked to the nearest record with that key in
    every similar spot within the radius. Dense areas therefore produce only a few edges per record,
    with the same connected components as linking all pairs.
    """
    geocoded = match_fields.filter(
        "point IS NOT NULL AND length(name) >= 3"
    ).withColumn("spot", _name_cell_key())
    pairs = find_similar_neighbours(
        geocoded.select("spot.*"), [], 2 * FUZZY_MATCH_RADIUS_M, FUZZY_MATCH_SIMILARITY
    )
    similar_names = checkpoint(
        pairs.selectExpr("stack(2, a, b.name, b, a.name) AS (spot, sought)").distinct()
    )
    has_multiple_points = F.expr(
        "min(point.lat) != max(point.lat) OR min(point.lon) != max(point.lon) AS varies"
    )
    spot_hash = F.xxhash64("spot")
    multi_point_spots = (
        geocoded.groupBy(spot_hash)
        .agg(has_multiple_points)
        .filter("varies")
        .drop("varies")
    )
    # False positives are harmless: any other spot is a single point with no similar neighbour, so it yields no edge.
    candidates = apply_bloom_filter(
        geocoded, spot_hash, similar_names.select(spot_hash).union(multi_point_spots)
    )
    other_weights = {
        field: weight
        for field, weight in WEIGHTS.items()
        if field not in ("point", "name")
    }
    match_keys = candidates.select(
        "spot",
        "point",
        "name",
        "node",
        _explode_match_keys(other_weights, MATCH_WEIGHT - FUZZY_MATCH_WEIGHT),
    )
    # Records with the same point, name and key already match exactly, so keep one representative.
    sites = checkpoint(
        _filter_possibly_shared(match_keys.filter("key IS NOT NULL"), F.xxhash64("key"))
        .groupBy("spot", "point", "name", F.hex("key").alias("key"))
        .agg(F.min("node").alias("site"), F.count("*").alias("weight"))
    )
    same_spot_edges = build_shared_key_edges(
        sites.selectExpr("site AS node", "struct(spot, key) AS key"), stored=True
    )
    probes = join_lookup(sites, similar_names, "spot", stored=True).selectExpr(
        "key", "sought AS name", "point", "site"
    )
    cross_spot_matches = find_sites_within_radius(
        probes, sites, ["key", "name"], FUZZY_MATCH_RADIUS_M, _CELL_M
    )
    return same_spot_edges.union(
        cross_spot_matches.filter("site IS NOT NULL").select("probe", "site")
    )


def build_match_edges(observations: DataFrame) -> DataFrame:
    """Build exact and fuzzy match edges between the records from :func:`aggregate_observations`."""
    match_fields = checkpoint(
        observations.select(
            F.col("record").alias("node"),
            "clee",
            "point",
            strip_accents("name").alias("name"),
            F.expr("concat(state, '/', municipality, '/', address) AS address"),
            "activity",
            F.coalesce("phone", "mail").alias("contact"),
            "registered",
        ).distinct()
    )
    match_keys = _explode_candidate_blocks(match_fields).select(
        "node", _explode_match_keys(WEIGHTS, MATCH_WEIGHT, BLOCKING_KEYS)
    )
    distinct_keys = checkpoint(match_keys.dropna().distinct())
    return build_shared_key_edges(distinct_keys, stored=True).unionByName(
        _build_fuzzy_match_edges(match_fields)
    )


def resolve_entities(establishments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the master records and the mapping from each :func:`record_key` to its ``master_id``.

    The ``master_id`` is the entity's smallest record key. Each field takes its latest non-null value.
    """
    observations = checkpoint(aggregate_observations(establishments))
    resolved = with_component(
        observations,
        "record",
        connected_components(build_match_edges(observations)),
        "master_id",
        stored=True,
    )
    latest_values = (
        F.max(F.when(F.isnotnull(field), F.struct("seen", field)))[field].alias(field)
        for field in _SURVIVORSHIP_FIELDS
    )
    assignments = checkpoint(resolved.select("record", "master_id").distinct())
    id_counts = assignments.groupBy("master_id").agg(
        F.count_if(~F.col("record").startswith(_NO_ID_PREFIX)).alias("n_ids")
    )
    masters = (
        resolved.groupBy("master_id")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.min("first_year").alias("first_year"),
            F.max("seen.year").alias("last_year"),
            *latest_values,
        )
        .withColumns({"latitude": F.col("point.lat"), "longitude": F.col("point.lon")})
        .drop("point")
    )
    return id_counts.join(masters, "master_id"), assignments
