"""Record linkage: match input records that have no usable ids to businesses in the registry.

Candidates are scored by the total weight of their matching fields, and the best is accepted if it reaches the
match threshold. Any such match covers one of a few *blocking keys*, so a record is compared only with registry
rows in the same block. Oversized blocks skip pairwise comparison, however common a name or a point is: each
field combination becomes a lookup key that resolves to the business that had it most recently.

A lower score is accepted if the business matches every populated field of the record and is the only one ever to
have had one of its minimal keys (keys with no redundant field). Such sparse records also use key lookups.
"""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions import fields
from rollbook.functions.expressions import with_pushdown_barrier
from rollbook.functions.text import strip_accents
from rollbook.operators.joins import join_lookup, apply_bloom_filter
from rollbook.operators.mastering import (
    get_block_index,
    street_address,
    get_minimal_match_combinations,
)
from rollbook.schema import SOURCE_COLUMNS
from rollbook.workspace import checkpoint, checkpoint_with_metric

# Agreement weight of each match field, and the minimum total weights for a lookup key and for a match.
WEIGHTS = {
    "point": 4,
    "name": 3,
    "address": 3,
    "activity": 2,
    "contact": 2,
    "registered": 2,
}
KEY_WEIGHT = 4
MATCH_WEIGHT = 8

# Every field combination that reaches MATCH_WEIGHT contains one of these blocking keys in full.
# A block with more than CROWD registry rows is oversized.
BLOCKING_KEYS = (("point",), ("name", "address"), ("activity", "contact", "registered"))
CROWD = 32

# Sentinel block index for lookup keys whose weight is below MATCH_WEIGHT.
_LOW_WEIGHT_BLOCK = -1


def _hash_match_fields() -> Column:
    """Return a struct with the hash of each match field, or null if missing. Ids and secondary keys are not used."""
    address = F.concat(
        fields.state(), F.lit("/"), fields.municipality(), F.lit("/"), street_address()
    )
    values = {
        "point": fields.point(),
        "name": strip_accents(fields.name()),
        "address": address,
        "activity": fields.activity(),
        "contact": F.coalesce(fields.phone(), fields.mail()),
        "registered": fields.registered(),
    }
    # xxhash64 returns its seed for a null input, so map that value back to null.
    hashes = (
        F.nullif(F.xxhash64(value), F.xxhash64(F.lit(None))).alias(name)
        for name, value in values.items()
    )
    return F.struct(*hashes)


def _explode_blocking_keys(df: DataFrame) -> DataFrame:
    """Emit one row per blocking key fully populated in ``evidence``, adding its ``block`` index and ``block_hash``."""

    def block_hash_sql(index: int, block: tuple[str, ...]) -> str:
        parts = [f"evidence.{name}" for name in block]
        return f"if({' OR '.join(f'{part} IS NULL' for part in parts)}, NULL, xxhash64({index}, {', '.join(parts)}))"

    hashes = ", ".join(
        block_hash_sql(index, block) for index, block in enumerate(BLOCKING_KEYS)
    )
    return df.selectExpr(
        "*", f"posexplode(array({hashes})) AS (block, block_hash)"
    ).filter("block_hash IS NOT NULL")


def _explode_field_combinations(df: DataFrame, light: bool) -> DataFrame:
    """Emit one row per combination of populated ``evidence`` fields that qualifies as a lookup key.

    With ``light``, emits the combinations below ``MATCH_WEIGHT``; otherwise, those that reach it and belong to
    the row's ``block``. Adds ``uses`` (the fields in the combination), ``weight`` and ``is_minimal``.
    """
    minimal_keys = get_minimal_match_combinations(WEIGHTS, KEY_WEIGHT)

    def combination_sql(names: tuple[str, ...], weight: int) -> str:
        uses = ", ".join(f"{name in names} AS {name}" for name in WEIGHTS)
        block = _LOW_WEIGHT_BLOCK if light else get_block_index(names, BLOCKING_KEYS)
        return f"struct(struct({uses}) AS uses, {weight} AS weight, {names in minimal_keys} AS is_minimal, {block} AS owner)"

    struct_exprs = (
        combination_sql(names, weight)
        for size in range(1, len(WEIGHTS) + 1)
        for names in combinations(WEIGHTS, size)
        if (weight := sum(WEIGHTS[name] for name in names)) >= KEY_WEIGHT
        and (weight < MATCH_WEIGHT) == light
    )
    return (
        df.selectExpr("*", f"inline(array({', '.join(struct_exprs)}))")
        .filter(F.col("owner") == (_LOW_WEIGHT_BLOCK if light else F.col("block")))
        .filter(
            " AND ".join(
                f"(NOT uses.{name} OR evidence.{name} IS NOT NULL)" for name in WEIGHTS
            )
        )
        .drop("owner", "block", "block_hash")
    )


def _lookup_latest_matches(input_keys: DataFrame, stored: DataFrame) -> DataFrame:
    """Look up the latest ``year`` and ``id`` for each input key. ``is_only`` is true if no other id has had the key."""
    key_hash = F.expr(
        f"xxhash64({', '.join(f'if(uses.{name}, evidence.{name}, 0L)' for name in WEIGHTS)})"
    )
    # Use MD5 because the key alone determines a match, and 64-bit hashes would collide in a large registry.
    parts = ", '/', ".join(
        f"if(uses.{name}, CAST(evidence.{name} AS string), '')" for name in WEIGHTS
    )
    key = F.expr(f"unhex(md5(concat({parts}))) AS key")
    latest_by_key = (
        apply_bloom_filter(stored, key_hash, input_keys.select(key_hash))
        .groupBy(key)
        .agg(
            F.max(F.struct("year", "id")).alias("business"),
            F.expr("min(id) = max(id) AS is_only"),
        )
        .select("key", "business.*", "is_only")
    )
    return join_lookup(
        input_keys.select("record", "own_weight", "weight", "is_minimal", key),
        latest_by_key,
        "key",
    )


def _sum_weights_where(condition: str) -> Column:
    """Sum the weights of the match fields that satisfy ``condition``, a SQL template with a ``{name}`` placeholder."""
    return F.expr(
        " + ".join(
            f"if({condition.format(name=name)}, {weight}, 0)"
            for name, weight in WEIGHTS.items()
        )
    )


def match_to_registry(
    records: DataFrame, record_key: Sequence[str], establishments: DataFrame
) -> DataFrame:
    """Return ``(record_key, matched_id, confidence)`` for each record that matches a business in the registry.

    ``records`` may have any subset of the source columns. ``confidence`` is the weight of the matching fields
    divided by the weight of the record's populated fields. Ties go to the most recently listed business.
    """
    missing_columns = {
        name: F.lit(None).cast("string")
        for name in SOURCE_COLUMNS
        if name not in records.columns
    }
    inputs = checkpoint(
        records.withColumns(missing_columns)
        .select(
            F.struct(*record_key).alias("record"),
            with_pushdown_barrier(_hash_match_fields().alias("evidence")),
        )
        .withColumn("own_weight", _sum_weights_where("evidence.{name} IS NOT NULL"))
    )
    registry = checkpoint(
        establishments.filter("id IS NOT NULL")
        .groupBy("id", _hash_match_fields().alias("evidence"))
        .agg(F.max(fields.year()).alias("year"))
    )
    # Low-weight keys are only needed for records too sparse to reach the match threshold.
    is_sparse = F.col("own_weight") < MATCH_WEIGHT
    by_key = [
        _explode_field_combinations(df, light=True)
        for df in (inputs.filter(is_sparse), registry)
    ]
    by_block = [
        _explode_blocking_keys(df) for df in (inputs.filter(~is_sparse), registry)
    ]
    oversized_blocks, n_oversized = checkpoint_with_metric(
        _explode_blocking_keys(registry)
        .groupBy("block_hash")
        .count()
        .filter(F.col("count") > CROWD)
        .drop("count")
    )
    if n_oversized:
        oversized_rows = (
            join_lookup(df, oversized_blocks, "block_hash", "left_semi", stored=True)
            for df in by_block
        )
        by_key = [
            keys.unionByName(_explode_field_combinations(df, light=False))
            for keys, df in zip(by_key, oversized_rows)
        ]
        by_block = [
            join_lookup(df, oversized_blocks, "block_hash", "left_anti", stored=True)
            for df in by_block
        ]

    input_blocks, registry_blocks = by_block
    # Force a sort-merge join: the planner underestimates the size of the exploded rows and might broadcast them.
    pairwise_matches = (
        input_blocks.join(
            registry_blocks.selectExpr(
                "block_hash", "year", "id", "evidence AS known"
            ).hint("merge"),
            "block_hash",
        )
        .select(
            "record",
            "own_weight",
            "year",
            "id",
            _sum_weights_where("evidence.{name} = known.{name}").alias("weight"),
        )
        .filter(F.col("weight") >= MATCH_WEIGHT)
    )
    confidence = (F.col("weight") / F.col("own_weight")).alias("confidence")
    return (
        pairwise_matches.unionByName(
            _lookup_latest_matches(*by_key), allowMissingColumns=True
        )
        .groupBy("record")
        .agg(
            F.max(F.struct("weight", "year", "id", confidence)).alias("best"),
            F.expr("bool_or(is_minimal AND is_only) AS is_only"),
        )
        .filter(
            (F.col("best.weight") >= MATCH_WEIGHT)
            | (F.col("is_only") & (F.col("best.confidence") == 1))
        )
        .select("record.*", F.col("best.id").alias("matched_id"), "best.confidence")
    )
