"""Find pairs of 64-bit fingerprints within a Hamming distance, using the generalized pigeonhole principle.

Split the bits into m partitions, and give each a threshold of at least -1 such that the thresholds sum
to ``distance - m + 1``. Two fingerprints within the distance are then within the threshold in some
partition (Qin, Wang, Xiao, Wang, Lin and Ishikawa, ICDE 2018). Any such allocation is exact, so each
fingerprint uses the one with the lowest estimated cost, skipping partitions where it falls in a hot
bucket. Correlated bits share a partition, which confines skew to a few partitions.

A fingerprint that is in a hot bucket in every partition looks up its possible neighbours directly, at a
fixed cost, and is excluded from the partition indexes. This avoids all-pairs comparison in hot buckets.
A bucket that alone would cost more than a direct lookup is never probed and is left out of the index,
which bounds the rows per join key regardless of how much of the corpus falls in one bucket.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.operators.joins import join_lookup
from rollbook.workspace import checkpoint_with_metric

BITS = 64

# Each probe shuffles one row, which costs about as much as verifying this many candidates.
PROBE_COST = 16.0

# A bucket is hot at this multiple of its expected size. Smaller buckets barely affect threshold allocation.
_HOT_BUCKET_THRESHOLD = 8


def unpack_bits(values: np.ndarray) -> np.ndarray:
    """Unpack each 64-bit integer into a row of 64 bits, least significant bit first."""
    return np.unpackbits(values.view(np.uint8), bitorder="little").reshape(-1, BITS)


def _bitmask(bits: Sequence[int]) -> int:
    """Return the signed 64-bit integer with the given bits set."""
    return sum(-(1 << bit) if bit == BITS - 1 else 1 << bit for bit in bits)


def _hamming_ball_size(width: int, radius: int) -> int:
    return sum(math.comb(width, n_flipped) for n_flipped in range(radius + 1))


def _count_probe_buckets(widths: Sequence[int], distance: int) -> np.ndarray:
    """Count the buckets to probe, by partition and threshold."""
    return np.array(
        [
            [_hamming_ball_size(width, radius) for radius in range(distance + 1)]
            for width in widths
        ],
        float,
    )


def _estimate_uniform_cost(
    n_fingerprints: int, widths: Sequence[int], distance: int
) -> np.ndarray:
    """Estimate probe and verification cost by partition and threshold, assuming uniform fingerprints."""
    return (
        _count_probe_buckets(widths, distance)
        * (PROBE_COST + n_fingerprints / np.exp2(widths))[:, None]
    )


def _direct_probe_cost(distance: int) -> float:
    return _hamming_ball_size(BITS, distance) * float(PROBE_COST)


def _count_bit_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    cooccurrence = np.zeros((BITS, BITS), np.int64)
    for batch in batches:
        bits = unpack_bits(batch["fingerprint"].to_numpy()).astype(float)
        cooccurrence += (bits.T @ bits).astype(np.int64)
    yield pa.record_batch({"bit": np.arange(BITS), "both_set": cooccurrence.tolist()})


def bit_correlations(fingerprints: DataFrame, n_fingerprints: int) -> np.ndarray:
    """Compute the absolute correlation matrix of the bits. Pairs of constant bits count as fully correlated."""
    pair_counts = (
        fingerprints.mapInArrow(_count_bit_pairs, "bit long, both_set array<long>")
        .groupBy("bit")
        .agg(
            F.expr(
                "array("
                + ", ".join(f"sum(both_set[{bit}])" for bit in range(BITS))
                + ")"
            )
        )
    )
    joint_prob = (
        np.array([counts for _, counts in sorted(pair_counts.collect())])
        / n_fingerprints
    )
    covariance = joint_prob - np.outer(joint_prob.diagonal(), joint_prob.diagonal())
    is_constant = covariance.diagonal() <= 0
    stddev = np.sqrt(np.where(is_constant, 1, covariance.diagonal()))
    return np.abs(covariance) / np.outer(stddev, stddev) + np.outer(
        is_constant, is_constant
    )


def _partition_widths(n_parts: int) -> list[int]:
    return [len(range(part, BITS, n_parts)) for part in range(n_parts)]


def group_bits(correlations: np.ndarray, n_parts: int) -> list[list[int]]:
    """Greedily fill partitions of near-equal width, adding the unassigned bit most correlated with their members."""
    unassigned, partitions = list(range(BITS)), []
    for width in _partition_widths(n_parts):
        members = []
        while len(members) < width:
            scores = correlations[np.ix_(unassigned, members or unassigned)].sum(axis=1)
            members.append(unassigned.pop(int(scores.argmax())))
        partitions.append(sorted(members))
    return partitions


def allocate_thresholds(costs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's optimal thresholds and total cost, given estimated costs by partition and threshold.

    The last axis of ``costs`` covers thresholds from 0 to the distance. Dynamic programming allocates
    ``distance + 1`` units across the partitions, and each partition's threshold is its units minus one.
    """
    n_rows, distance = len(costs), costs.shape[2] - 1
    units = np.arange(distance + 2)
    min_costs = np.tile(np.where(units == 0, 0.0, np.inf), (n_rows, 1))
    choices = []
    for part_costs in np.insert(costs, 0, 0, axis=2).swapaxes(0, 1):
        options = [
            min_costs[:, total::-1] + part_costs[:, : total + 1] for total in units
        ]
        min_costs = np.column_stack([option.min(axis=1) for option in options])
        choices.append(np.column_stack([option.argmin(axis=1) for option in options]))
    thresholds = []
    remaining_units = np.full(n_rows, distance + 1)
    for choice in reversed(choices):
        part_units = choice[np.arange(n_rows), remaining_units]
        thresholds.insert(0, part_units - 1)
        remaining_units -= part_units
    return np.column_stack(thresholds), min_costs[:, -1]


def choose_partition_count(n_fingerprints: int, distance: int) -> int:
    """Choose the lowest-cost partition count. Larger corpora use wider partitions to limit false positives."""

    def estimate_cost(n_parts: int) -> float:
        costs = _estimate_uniform_cost(
            n_fingerprints, _partition_widths(n_parts), distance
        )
        return n_parts * PROBE_COST + allocate_thresholds(costs[None])[1][0]

    return min(range(1, min(distance + 1, BITS) + 1), key=estimate_cost)


def _bucket_key(partitions: Sequence[Sequence[int]]) -> Column:
    """Mask ``fingerprint`` to the bits of the partition at index ``part``."""
    masks = F.array(*(F.lit(_bitmask(bits)).cast("long") for bits in partitions))
    return F.col("fingerprint").bitwiseAND(F.get(masks, "part"))


def _enumerate_bit_flips(
    spark: SparkSession, partitions: Sequence[Sequence[int]], radii: Sequence[int]
) -> DataFrame:
    """Enumerate the bit-flip masks within each partition's radius. The distance alone bounds their number."""
    flips = [
        {"part": part, "n_flipped": n_flipped, "flip": _bitmask(flipped_bits)}
        for part, (bits, radius) in enumerate(zip(partitions, radii))
        for n_flipped in range(radius + 1)
        for flipped_bits in combinations(bits, n_flipped)
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(flips), "part int, n_flipped int, flip long"
    )


def _count_hot_bucket_candidates(
    entries: DataFrame,
    n_fingerprints: int,
    partitions: Sequence[Sequence[int]],
    distance: int,
) -> DataFrame:
    """Return ``(part, bucket, within)``: the number of hot-bucket candidates a probe would find at each threshold.

    A hot bucket's count is propagated only up to the radius that covers no more buckets than it has members,
    so the result stays linear in corpus size. A bucket too large to probe is reported to every bucket in range.
    """
    widths = [len(bits) for bits in partitions]
    min_hot_size = _HOT_BUCKET_THRESHOLD * max(n_fingerprints / 2 ** min(widths), 1)
    hot_buckets = (
        entries.groupBy("part", "bucket").count().filter(F.col("count") >= min_hot_size)
    )
    hot_buckets, max_bucket_size = checkpoint_with_metric(hot_buckets, F.max("count"))
    min_size_by_radius = np.minimum(
        _count_probe_buckets(widths, distance), _direct_probe_cost(distance)
    )
    flips = _enumerate_bit_flips(
        entries.sparkSession,
        partitions,
        (min_size_by_radius[:, 1:] <= max_bucket_size).sum(axis=1),
    )
    candidate_counts = (
        F.expr(f"sum(if(n_flipped <= {radius}, count, 0))")
        for radius in range(distance + 1)
    )
    return (
        hot_buckets.join(F.broadcast(flips), "part")
        .filter(
            F.col("count")
            >= F.get(F.get(F.lit(min_size_by_radius.tolist()), "part"), "n_flipped")
        )
        .groupBy("part", F.expr("bucket ^ flip AS bucket"))
        .agg(F.array(*candidate_counts).alias("within"))
    )


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def plan_probes(
    fingerprints: DataFrame,
    n_fingerprints: int,
    partitions: Sequence[Sequence[int]],
    distance: int,
) -> DataFrame:
    """Build a probe plan for each fingerprint: ``(fingerprint, thresholds, listed)``.

    ``thresholds`` has one value per partition, plus a final one for the direct lookup on all 64 bits.
    ``listed`` indicates, for each partition, whether the fingerprint must be included in its index.
    """
    widths = [len(bits) for bits in partitions]
    part_ids = list(range(len(partitions)))
    uniform_costs = _estimate_uniform_cost(n_fingerprints, widths, distance)
    direct_cost = _direct_probe_cost(distance)

    def build_plans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hot_counts = (
                batch["in_crowds"]
                .flatten()
                .to_numpy()
                .reshape(-1, *uniform_costs.shape)
            )
            thresholds, cost = allocate_thresholds(uniform_costs + hot_counts)
            use_direct = (cost > direct_cost)[:, None]
            plans = np.hstack(
                [
                    np.where(use_direct, -1, thresholds),
                    np.where(use_direct, distance, -1),
                ]
            ).astype(np.int32)
            is_indexed = ~use_direct & (hot_counts[:, :, 0] <= direct_cost)
            yield pa.record_batch(
                {
                    "fingerprint": batch["fingerprint"],
                    "thresholds": _to_list_array(plans),
                    "listed": _to_list_array(is_indexed),
                }
            )

    entries = fingerprints.withColumn("part", F.explode(F.lit(part_ids))).withColumn(
        "bucket", _bucket_key(partitions)
    )
    hot_bucket_stats = _count_hot_bucket_candidates(
        entries, n_fingerprints, partitions, distance
    )
    hot_count_exprs = (
        F.expr(f"coalesce(max(if(part = {part}, within[{radius}], NULL)), 0)")
        for part, radius in np.ndindex(uniform_costs.shape)
    )
    return (
        join_lookup(entries, hot_bucket_stats, ["part", "bucket"], "left", stored=True)
        .groupBy("fingerprint")
        .agg(F.array(*hot_count_exprs).alias("in_crowds"))
        .mapInArrow(
            build_plans,
            "fingerprint long, thresholds array<int>, listed array<boolean>",
        )
    )


def find_hamming_edges(fingerprints: DataFrame, distance: int) -> DataFrame:
    """Return edges ``(a, b)`` between all pairs of fingerprints within the Hamming distance.

    ``fingerprints`` must be materialized and distinct. An edge is emitted once per partition that finds it.
    Each fingerprint's neighbour count is bounded by the size of the Hamming ball of radius ``distance``.
    """
    spark = fingerprints.sparkSession
    fingerprints = fingerprints.select("fingerprint")
    n_fingerprints = fingerprints.count()
    if not n_fingerprints:
        return fingerprints.selectExpr("fingerprint AS a", "fingerprint AS b")
    n_parts = choose_partition_count(n_fingerprints, distance)
    partitions = group_bits(bit_correlations(fingerprints, n_fingerprints), n_parts)
    plans, radii = checkpoint_with_metric(
        plan_probes(fingerprints, n_fingerprints, partitions, distance),
        F.array(*(F.max(F.col("thresholds")[part]) for part in range(n_parts + 1))),
    )
    partitions = [*partitions, range(BITS)]
    radii = list(radii)
    is_direct = F.col("part") == n_parts
    entries = plans.select("*", F.posexplode("thresholds").alias("part", "threshold"))
    index = entries.filter(
        F.when(is_direct, radii[-1] >= 0).otherwise(F.get("listed", "part"))
    ).select(
        "part", _bucket_key(partitions).alias("bucket"), F.col("fingerprint").alias("b")
    )
    probes = (
        entries.join(
            F.broadcast(_enumerate_bit_flips(spark, partitions, radii)), "part"
        )
        .filter("n_flipped <= threshold")
        .select(
            "part",
            _bucket_key(partitions).bitwiseXOR(F.col("flip")).alias("bucket"),
            F.col("fingerprint").alias("a"),
        )
    )
    within_distance = F.expr("bit_count(a ^ b)").between(1, distance)
    return (
        probes.join(index, ["part", "bucket"])
        .filter(within_distance & (is_direct | F.expr("a < b")))
        .select("a", "b")
    )
