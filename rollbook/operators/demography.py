"""Business demography metrics: entry, growth, survival and exit across snapshots."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions import fields
from rollbook.functions.text import WHITE_SPACE, trim_whitespace
from rollbook.operators.snapshots import (
    select_dated_rows,
    get_latest_per_year,
    distinct_years,
    yearly_window,
    pair_consecutive_years,
)
from rollbook.workspace import checkpoint

# Exactly one "@", a non-empty local part, a dot in the domain, and no whitespace.
_EMAIL_PATTERN = rf"^[^@{WHITE_SPACE}]++@[^@.{WHITE_SPACE}]*+\.[^@{WHITE_SPACE}]*+\z"


def count_entries_and_exits(establishments: DataFrame) -> DataFrame:
    """Count active, entering and exiting businesses per year, federation and sector.

    Exits are attributed to the business's last federation and sector. A business that reappears
    counts as a new entry. A change of federation or sector is neither an entry nor an exit.
    """
    return (
        pair_consecutive_years(establishments, "federation", "sector")
        .withColumn("listing", F.coalesce("after", "before"))
        .groupBy("year", "listing.federation", "listing.sector")
        .agg(
            F.count("after").alias("n_active"),
            F.count_if(F.isnull("before")).alias("n_entries"),
            F.count_if(F.isnull("after")).alias("n_exits"),
        )
        .withColumn("entry_rate", F.try_divide("n_entries", "n_active"))
    )


def compute_survival_curves(establishments: DataFrame) -> DataFrame:
    """Compute the share of each entry cohort, by sector, that is still listed in or after each year."""
    lifetimes = (
        select_dated_rows(establishments, "sector")
        .groupBy("id")
        .agg(
            F.min(F.struct("year", F.isnull("sector"), "sector")).alias("first"),
            F.max("year").alias("last_year"),
        )
        .groupBy(F.col("first.year").alias("cohort"), "first.sector", "last_year")
        .count()
    )
    return (
        lifetimes.withColumn("years", distinct_years(establishments))
        .withColumn("year", F.explode("years"))
        .filter("year >= cohort")
        .groupBy("cohort", "sector", "year")
        .agg(
            F.sum("count").alias("cohort_size"),
            F.expr("sum(if(last_year >= year, count, 0)) AS n_surviving"),
        )
        .withColumn("survival", F.expr("n_surviving / cohort_size"))
    )


def compute_size_transitions(establishments: DataFrame) -> DataFrame:
    """Count year-over-year transitions between staff size bands, with each one's share of the origin band."""
    window = yearly_window()
    transitions = checkpoint(
        get_latest_per_year(establishments, "size", required=["size"])
        .withColumns(
            {
                "from_year": F.lag("year").over(window),
                "from_size": F.lag("size").over(window),
            }
        )
        .filter("from_year = year - 1")
        .groupBy("year", "from_size", F.col("size").alias("to_size"))
        .agg(F.count("*").alias("n_ids"))
    )
    band_totals = transitions.groupBy("year", "from_size").agg(
        F.sum("n_ids").alias("in_band")
    )
    return transitions.join(band_totals, ["year", "from_size"]).selectExpr(
        *transitions.columns, "n_ids / in_band AS share"
    )


def compute_chain_footprints(
    establishments: DataFrame, min_outlets: int = 2
) -> DataFrame:
    """Count outlets, states and municipalities per year for each company with at least ``min_outlets`` outlets."""
    window = yearly_window("company")
    is_consecutive_year = F.lag("year").over(window) == F.col("year") - 1
    return (
        select_dated_rows(
            establishments.filter("raz_social IS NOT NULL"),
            *("company", "state", "municipality"),
            required=["company"],
        )
        .groupBy("year", "company")
        .agg(
            F.countDistinct("id").alias("n_outlets"),
            F.countDistinct("state").alias("n_states"),
            F.countDistinct("state", "municipality").alias("n_municipalities"),
        )
        .withColumn(
            "previous_outlets",
            F.when(is_consecutive_year, F.lag("n_outlets").over(window)).otherwise(0),
        )
        .filter(F.col("n_outlets") >= min_outlets)
    )


def compute_contact_coverage(establishments: DataFrame) -> DataFrame:
    """Count businesses with a usable phone number, email address or website, per year, sector and size."""
    channel_checks = {
        "n_phone": fields.phone().isNotNull(),
        "n_mail": trim_whitespace("correoelec").rlike(_EMAIL_PATTERN),
        "n_site": F.col("www").contains("."),
    }
    return (
        get_latest_per_year(
            establishments, "sector", "size", "telefono", "correoelec", "www"
        )
        .withColumns(channel_checks)
        .groupBy("year", "sector", "size")
        .agg(
            F.count("*").alias("n_ids"),
            *(F.count_if(name).alias(name) for name in channel_checks),
            F.expr(
                f"count_if({' OR '.join(channel_checks)}) / count(*) AS reachable_share"
            ),
        )
    )
