"""Economic composition by geography: country, state, municipality and city block."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollbook.operators.joins import join_lookup
from rollbook.operators.snapshots import select_dated_rows, get_latest_per_year
from rollbook.workspace import checkpoint

_BLOCK_KEYS = ["state", "municipality", "locality", "ageb", "block"]


def roll_up_by_geography(establishments: DataFrame) -> DataFrame:
    """Roll up business counts and minimum headcount at three geographic levels, by sector and in total.

    A null state, municipality or sector forms its own group; ``place_level`` and ``all_sectors``
    distinguish it from a subtotal. All six grouping sets are computed from the finest-grained aggregate.
    """
    keys = ["year", "state", "municipality", "sector"]
    base_counts = (
        get_latest_per_year(establishments, "state", "municipality", "sector", "size")
        .groupBy(keys)
        .agg(
            F.count("*").alias("n_ids"),
            F.sum(F.coalesce("size", F.lit(0))).alias("min_staff"),
        )
    )
    geo_groupings = (["year"], ["year", "state"], ["year", "state", "municipality"])
    level = F.when(F.grouping("state") == 1, "country").when(
        F.grouping("municipality") == 1, "state"
    )
    return (
        base_counts.groupingSets(
            [geo + sector for geo in geo_groupings for sector in ([], ["sector"])],
            *keys,
        )
        .agg(
            level.otherwise("municipality").alias("place_level"),
            (F.grouping("sector") == 1).alias("all_sectors"),
            F.sum("n_ids").alias("n_ids"),
            F.sum("min_staff").alias("min_staff"),
        )
        .select("year", "place_level", "all_sectors", *keys[1:], "n_ids", "min_staff")
    )


def get_top_activities(establishments: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` most common activities per municipality and year, with their location quotients.

    A quotient above 1 means the activity's local share exceeds its national share.
    """
    keys = ["state", "municipality", "activity"]
    counts = checkpoint(
        get_latest_per_year(establishments, *keys, required=keys)
        .groupBy("year", *keys)
        .agg(F.count("*").alias("n_ids"))
    )
    # In both windows, each partition has one row per activity code, regardless of the number of businesses.
    national_shares = (
        counts.groupBy("year", "activity")
        .agg(F.sum("n_ids").alias("n_ids"))
        .selectExpr(
            "year",
            "activity",
            "n_ids / sum(n_ids) OVER (PARTITION BY year) AS national",
        )
    )
    window = Window.partitionBy("year", "state", "municipality")
    return (
        counts.withColumn("local", F.col("n_ids") / F.sum("n_ids").over(window))
        .withColumn(
            "activity_rank",
            F.row_number().over(window.orderBy(F.desc("n_ids"), "activity")),
        )
        .filter(F.col("activity_rank") <= top_n)
        .join(national_shares, ["year", "activity"])
        .selectExpr(
            *("year", "state", "municipality", "activity_rank", "activity", "n_ids"),
            "local / national AS location_quotient",
        )
    )


def find_colocated_activities(
    establishments: DataFrame, min_blocks: int = 5
) -> DataFrame:
    """Mine association rules between activities that occur in the same city block and year.

    To avoid a self-join on businesses, each block is reduced to its set of activity codes, whose size
    is bounded by the classification. Codes with support below ``min_blocks`` are pruned first, and
    identical sets are merged. The data is then shuffled by each code and the codes sorted after it,
    so even a block containing every activity is counted in parallel.
    """
    basket_keys = ["year", *_BLOCK_KEYS]
    rows = select_dated_rows(
        establishments, *_BLOCK_KEYS, "activity", required=[*_BLOCK_KEYS, "activity"]
    )
    items = checkpoint(rows.drop("id").distinct())
    support = checkpoint(
        items.groupBy("activity").count().filter(F.col("count") >= min_blocks)
    )
    pair_counts = (
        join_lookup(items, support, "activity", "left_semi")
        .groupBy(basket_keys)
        .agg(F.sort_array(F.collect_list("activity")).alias("codes"))
        .select("codes", F.posexplode("codes").alias("at", "activity_a"))
        .filter("at + 1 < size(codes)")
        .groupBy("activity_a", F.expr("slice(codes, at + 2, size(codes)) AS later"))
        .count()
        .withColumn("activity_b", F.explode("later"))
        .groupBy("activity_a", "activity_b")
        .agg(F.sum("count").alias("n_both"))
        .filter(F.col("n_both") >= min_blocks)
    )
    return (
        pair_counts.join(support.toDF("activity_a", "with_a"), "activity_a")
        .join(support.toDF("activity_b", "with_b"), "activity_b")
        .withColumn("n_baskets", items.agg(F.countDistinct(*basket_keys)).scalar())
        .selectExpr(
            *("activity_a", "activity_b", "n_both"),
            "n_both / with_a AS confidence",
            "n_both / with_a / (with_b / n_baskets) AS lift",
        )
    )
