"""Lookup joins for data with skewed join keys.

Adaptive query execution does not split a hot key if the other side is aggregated on that same key,
which is the usual case here, so these helpers choose explicitly between broadcasting and salting.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from rollbook.workspace import checkpoint, checkpoint_with_metric

BROADCAST_BYTES = 64 * 1024 * 1024
ROWS_PER_SLICE = 500_000

# Maximum number of keys to salt. Any remaining key produces less than 1 / _MAX_HOT_KEYS of the join output.
_MAX_HOT_KEYS = 10_000

# Per-row overhead in a join's hash table, and the minimum size of a single value.
_ROW_BYTES, _VALUE_BYTES = 64, 8

# Maximum number of 64-bit words in a Bloom filter, which bounds its broadcast size.
FILTER_WORDS = 2**19


def _estimate_value_bytes(value: Column, kind: DataType) -> Column:
    match kind:
        case StringType() | BinaryType():
            n_bytes = F.octet_length(value)
        case StructType():
            n_bytes = sum(
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in kind
            )
        case ArrayType(elementType=element_type):
            n_bytes = F.aggregate(
                value,
                F.expr("0L"),
                lambda acc, x: acc + _estimate_value_bytes(x, element_type),
            )
        case MapType(keyType=key_type, valueType=value_type):
            key_bytes = _estimate_value_bytes(F.map_keys(value), ArrayType(key_type))
            n_bytes = key_bytes + _estimate_value_bytes(
                F.map_values(value), ArrayType(value_type)
            )
        case _:
            return F.lit(_VALUE_BYTES)
    return F.coalesce(n_bytes.cast("long"), F.lit(0)) + _VALUE_BYTES


def materialize_lookup(lookup: DataFrame) -> tuple[DataFrame, bool]:
    """Return the checkpointed ``lookup`` and whether it is small enough to broadcast."""
    column_sizes = (
        _estimate_value_bytes(F.col(field.name), field.dataType)
        for field in lookup.schema
    )
    lookup, n_bytes = checkpoint_with_metric(
        lookup, F.sum(sum(column_sizes) + _ROW_BYTES)
    )
    return lookup, n_bytes <= BROADCAST_BYTES


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Materialize ``lookup`` and add a broadcast hint if it is small enough. Use for joins without key skew."""
    lookup, can_broadcast = materialize_lookup(lookup)
    return F.broadcast(lookup) if can_broadcast else lookup


def _find_hot_keys(
    df: DataFrame, lookup: DataFrame, keys: list[str], fans_out: bool
) -> DataFrame:
    """Return the keys whose join output is too large for one task, with their salt bucket count as ``_slices``."""
    counts = df.groupBy(keys).agg(F.count("*").alias("_rows"))
    n_joined = F.col("_rows").cast("double")
    if fans_out:
        lookup_counts = lookup.groupBy(keys).agg(F.count("*").alias("_partners"))
        counts = counts.join(lookup_counts, keys, "left")
        n_joined = n_joined * F.coalesce("_partners", F.lit(1))
    n_buckets = F.least(F.ceil(n_joined / ROWS_PER_SLICE), "_rows").alias("_slices")
    return (
        counts.select(*keys, n_buckets)
        .filter("_slices > 1")
        .orderBy(F.desc("_slices"))
        .limit(_MAX_HOT_KEYS)
    )


def join_salted(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join two materialized DataFrames, salting hot keys in ``df`` and replicating their ``lookup`` rows per salt."""
    keys = list(keys)
    hot_keys = checkpoint(
        _find_hot_keys(df, lookup, keys, fans_out=how in ("inner", "left"))
    )
    n_buckets = F.coalesce("_slices", F.lit(1))
    # Unlike a random salt, a row hash is deterministic across task retries.
    row_hash = F.xxhash64(*(name for name, dtype in df.dtypes if "map<" not in dtype))
    salts = (
        F.pmod(row_hash, n_buckets),
        F.explode(F.sequence(F.lit(0), n_buckets - 1)),
    )
    # Salt buckets are sized by join output. By default, Spark would coalesce or broadcast them based on input bytes.
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    df, lookup = (
        side.join(F.broadcast(hot_keys), keys, "left")
        .withColumn("_salt", salt)
        .drop("_slices")
        .repartition(n_partitions, *keys, "_salt")
        for side, salt in zip((df, lookup), salts)
    )
    return df.join(lookup.hint("merge"), [*keys, "_salt"], how).drop("_salt")


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: str | Sequence[str],
    how: str = "inner",
    stored: bool = False,
) -> DataFrame:
    """Run a skew-safe equivalent of ``df.join(lookup, keys, how)`` for an inner, left, semi or anti join.

    ``lookup`` is materialized and its size estimated. If it is small it is broadcast, and ``df`` is not
    shuffled. Otherwise the join is salted. Salting reads ``df`` twice, so it is checkpointed first
    unless ``stored`` indicates that it is already materialized.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    lookup, can_broadcast = materialize_lookup(lookup)
    if can_broadcast:
        return df.join(F.broadcast(lookup), keys, how)
    return join_salted(df if stored else checkpoint(df), lookup, keys, how)


def _build_bloom_filter(
    key_hash: Column, hashes: DataFrame
) -> tuple[DataFrame, Column]:
    """Return a Bloom filter of ``hashes`` as a broadcast table of words, and the join condition for ``key_hash``."""

    def word_index(value: Column) -> Column:
        return F.pmod(value, F.lit(FILTER_WORDS))

    def bit_mask(value: Column) -> Column:
        first_bit, second_bit, third_bit = (
            F.call_function(
                "shiftleft",
                F.expr("1L"),
                F.shiftright(value, offset).bitwiseAND(63).cast("int"),
            )
            for offset in (40, 46, 52)
        )
        return first_bit.bitwiseOR(second_bit).bitwiseOR(third_bit)

    hash_col = F.col("hash")
    words = (
        hashes.toDF("hash")
        .groupBy(word_index(hash_col).alias("_word"))
        .agg(F.bit_or(bit_mask(hash_col)).alias("_bits"))
    )
    might_contain = (word_index(key_hash) == F.col("_word")) & (
        bit_mask(key_hash).bitwiseAND(F.bitwise_not("_bits")) == 0
    )
    return F.broadcast(checkpoint(words)), might_contain


def apply_bloom_filter(df: DataFrame, key_hash: Column, hashes: DataFrame) -> DataFrame:
    """Keep the rows whose 64-bit ``key_hash`` may be in the single-column ``hashes``, without shuffling ``df``.

    The Bloom filter has no false negatives, but its false positive rate grows as it fills:
    about 10% at six million hashes.
    """
    return df.join(*_build_bloom_filter(key_hash, hashes), "left_semi")


def join_selective(df: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run an inner :func:`join_lookup` optimized for a ``df`` in which most rows have no match.

    Few of the unmatched rows are checkpointed or shuffled.
    """
    keys = list(keys)
    lookup, can_broadcast = materialize_lookup(lookup)
    if can_broadcast:
        return df.join(F.broadcast(lookup), keys)
    # The Bloom filter needs matching key types, since equal values of different types hash differently.
    if df.select(keys).dtypes == lookup.select(keys).dtypes:
        df = apply_bloom_filter(df, F.xxhash64(*keys), lookup.select(F.xxhash64(*keys)))
    return join_salted(checkpoint(df), lookup, keys)


def anti_join_selective(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run an anti :func:`join_lookup` optimized for a materialized ``df`` in which most rows have no match.

    Few of the unmatched rows are shuffled.
    """
    keys = list(keys)
    lookup, can_broadcast = materialize_lookup(lookup.select(keys))
    if can_broadcast:
        return df.join(F.broadcast(lookup), keys, "left_anti")
    # The Bloom filter needs matching key types, since equal values of different types hash differently.
    if df.select(keys).dtypes != lookup.dtypes:
        return join_salted(df, lookup, keys, "left_anti")
    bloom_filter, might_contain = _build_bloom_filter(
        F.xxhash64(*keys), lookup.select(F.xxhash64(*keys))
    )
    candidates, unmatched = (
        df.join(bloom_filter, might_contain, how) for how in ("left_semi", "left_anti")
    )
    return join_salted(candidates, lookup, keys, "left_anti").unionByName(unmatched)
