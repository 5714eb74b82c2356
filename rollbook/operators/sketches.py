"""Approximate aggregations using fixed-size, mergeable sketches that avoid shuffling ids or names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions import fields
from rollbook.operators.ordering import with_row_number
from rollbook.operators.snapshots import select_dated_rows, select_fields

# Both give a standard error below 0.8%, so a 5% error is about six standard deviations.
_HLL_BITS = 15
_THETA_BITS = 14

_RANK_ACCURACY = 2_000
_MERGE_GROUPS = 64


def build_id_sketches(establishments: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of the ids for each period and federation."""
    # Hash the ids first because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("id"), _HLL_BITS)
    return (
        establishments.filter("id IS NOT NULL")
        .groupBy("snapshot_period", "federation")
        .agg(sketch.alias("sketch"))
    )


def estimate_distinct_ids(sketches: DataFrame) -> DataFrame:
    """Estimate distinct ids over a cube of period and federation. Null marks a subtotal or grand total."""
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return sketches.cube("snapshot_period", "federation").agg(
        estimate.alias("approx_ids")
    )


def estimate_snapshot_overlaps(establishments: DataFrame) -> DataFrame:
    """Estimate how many ids each pair of periods shares, using one theta sketch per period.

    The result has one row per pair of periods. Only the sketches are joined, never the stored rows.
    """
    sketches = with_row_number(
        establishments.filter("id IS NOT NULL")
        .groupBy("snapshot_period")
        .agg(F.theta_sketch_agg(F.xxhash64("id"), _THETA_BITS).alias("sketch")),
        ["snapshot_period"],
        "period_no",
    )
    later_sketches = (
        sketches.toDF("period_b", "b", "own_no")
        .filter("own_no > 1")
        .withColumn("period_no", F.explode(F.expr("sequence(1L, own_no - 1)")))
    )
    intersection_size = F.theta_sketch_estimate(F.theta_intersection("a", "b"))
    union_size = F.theta_sketch_estimate(F.theta_union("a", "b", _THETA_BITS))
    return later_sketches.join(
        sketches.toDF("period_a", "a", "period_no"), "period_no"
    ).select(
        "period_a",
        "period_b",
        intersection_size.alias("approx_shared"),
        F.least(intersection_size / union_size, F.lit(1.0)).alias("approx_jaccard"),
    )


def estimate_age_quantiles(
    establishments: DataFrame, percentiles: tuple[int, ...] = (25, 50, 75, 95)
) -> DataFrame:
    """Estimate percentiles of months since registration, as of year end, per year and sector."""
    required_fields = ["sector", "registered"]
    quantiles = F.percentile_approx(
        "age", [percentile / 100 for percentile in percentiles], _RANK_ACCURACY
    )
    return (
        select_dated_rows(establishments, *required_fields, required=required_fields)
        .withColumn("age", fields.age_months(F.col("year"), F.col("registered")))
        .filter("age >= 0")
        .select("id", "year", "sector", "age")
        .distinct()
        .groupBy("year", "sector")
        .agg(
            F.count("*").alias("n_ages"),
            *(
                quantiles[index].alias(f"p{percentile}")
                for index, percentile in enumerate(percentiles)
            ),
        )
    )


def find_frequent_names(
    establishments: DataFrame, support_denominator: int = 1000
) -> DataFrame:
    """Find names that occur in at least ``1 / support_denominator`` of named rows, with estimated row counts.

    A frequent-items sketch never underestimates, so there are no false negatives. At this size it
    overestimates by less than a fifth of the threshold. Sketches are merged in two stages.
    """
    max_items_tracked = 24 * support_denominator
    top_k_expr = f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {2 * support_denominator})"
    return (
        select_fields(establishments, "name")
        .filter("name IS NOT NULL")
        .groupBy(F.pmod(F.spark_partition_id(), F.lit(_MERGE_GROUPS)))
        .agg(
            F.expr(f"approx_top_k_accumulate(name, {max_items_tracked}) AS sketch"),
            F.count("*").alias("n_rows"),
        )
        .groupBy(
            F.lit("all")
        )  # Unlike a global aggregate, this returns no rows for empty input.
        .agg(F.expr(top_k_expr).alias("top"), F.sum("n_rows").alias("n_rows"))
        .select("n_rows", F.inline("top").alias("name", "approx_rows"))
        .filter(F.col("approx_rows") * support_denominator >= F.col("n_rows"))
        .drop("n_rows")
    )
