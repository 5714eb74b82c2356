"""Geospatial analysis of businesses: grid density, relocations, outliers and coordinate imputation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.expressions import most_frequent
from rollbook.functions.geo import distance_m
from rollbook.operators.joins import join_lookup
from rollbook.operators.ordering import compute_exact_medians
from rollbook.operators.snapshots import (
    get_latest_per_year,
    select_fields,
    yearly_window,
)
from rollbook.workspace import checkpoint

# Area levels used to impute coordinates, from finest to coarsest, with the key columns of each.
_AREA_KEYS = {
    "block": ("state", "municipality", "locality", "block", "ageb"),
    "tract": ("state", "municipality", "locality", "ageb"),
    "locality": ("state", "municipality", "locality"),
    "municipality": ("state", "municipality"),
}


def _floor_hundredths(degrees_col: str) -> Column:
    """Compute ``floor(100 * x)`` from the digits of a plain decimal string. Using a double could be off by one."""
    pattern = r"^(-?[0-9]+(?:\.[0-9]{0,2})?)0*(.*)"
    truncated = (
        F.regexp_extract(degrees_col, pattern, 1).cast("decimal(5, 2)") * 100
    ).cast("int")
    has_remainder = F.regexp_extract(degrees_col, pattern, 2) != ""
    return truncated - (F.col(degrees_col).startswith("-") & has_remainder).cast("int")


def compute_grid_density(establishments: DataFrame) -> DataFrame:
    """Count businesses per year in each 0.01-degree cell and its 3 x 3 neighbourhood, with the cell's top sector."""
    cells = (
        get_latest_per_year(
            establishments, "point", "sector", "latitud", "longitud", required=["point"]
        )
        .groupBy(
            "year",
            _floor_hundredths("latitud").alias("y"),
            _floor_hundredths("longitud").alias("x"),
            "sector",
        )
        .count()
        .groupBy("year", "y", "x")
        .agg(
            F.sum("count").alias("count"),
            most_frequent("sector", "count").alias("sector"),
        )
    )
    is_centre_cell = F.expr("dy = 0 AND dx = 0")
    return (
        cells.withColumn("dy", F.explode(F.lit([-1, 0, 1])))
        .withColumn("dx", F.explode(F.lit([-1, 0, 1])))
        .groupBy("year", F.expr("y + dy AS cell_y"), F.expr("x + dx AS cell_x"))
        .agg(
            F.max(F.when(is_centre_cell, F.col("count"))).alias("n_ids"),
            F.sum("count").alias("n_around"),
            F.max(F.when(is_centre_cell, F.col("sector"))).alias("top_sector"),
        )
        .filter("n_ids IS NOT NULL")
    )


def detect_relocations(
    establishments: DataFrame, min_distance_m: float = 250
) -> DataFrame:
    """Find businesses over ``min_distance_m`` from their last known location. Smaller shifts are measurement noise."""
    previous_location = F.lag(F.struct("year", "point", "state")).over(yearly_window())
    return (
        get_latest_per_year(establishments, "point", "state", required=["point"])
        .withColumn("earlier", previous_location)
        .select(
            "id",
            "year",
            F.col("earlier.year").alias("from_year"),
            distance_m("earlier.point", "point").alias("distance_m"),
            F.col("earlier.state").alias("from_state"),
            F.col("state").alias("to_state"),
        )
        .filter(F.col("distance_m") > min_distance_m)
    )


def find_location_outliers(
    establishments: DataFrame, max_distance_m: float = 50_000
) -> DataFrame:
    """Find points more than ``max_distance_m`` from the median point of their reported municipality."""
    area_keys = ["state", "municipality"]
    locations = checkpoint(
        select_fields(establishments, "id", *area_keys, "point").dropna().distinct()
    )
    medians = compute_exact_medians(
        locations.select("id", *area_keys, "point.*"),
        area_keys,
        ["lat", "lon"],
        tie="id",
    )
    return (
        join_lookup(locations, medians, area_keys)
        .select(
            "id",
            *area_keys,
            F.col("point.lat").alias("latitude"),
            F.col("point.lon").alias("longitude"),
            distance_m("point", F.struct("lat", "lon")).alias("distance_m"),
        )
        .filter(F.col("distance_m") > max_distance_m)
    )


def impute_coordinates(establishments: DataFrame) -> DataFrame:
    """Impute missing coordinates with the median point of the finest area that has donors (geocoded businesses).

    Donors are counted first, so medians are computed only for the areas that are actually used.
    """
    # The key is null if any code is null. Only ageb is free text, and it comes last, so keys cannot collide.
    area_keys = (
        F.expr(
            f"concat('{level}', year, "
            + ", ".join(f"'/', {code}" for code in codes)
            + ")"
        )
        for level, codes in _AREA_KEYS.items()
    )
    codes = ("state", "municipality", "locality", "ageb", "block")
    businesses = checkpoint(get_latest_per_year(establishments, *codes, "point"))
    business_areas = businesses.select(
        "year", "id", "point", F.posexplode(F.array(*area_keys)).alias("level", "area")
    ).filter("area IS NOT NULL")
    donors = business_areas.filter("point IS NOT NULL").select("area", "id", "point.*")
    finest_areas = checkpoint(
        join_lookup(
            business_areas.filter("point IS NULL"),
            donors.groupBy("area").count(),
            "area",
        )
        .groupBy("year", "id")
        .agg(F.min(F.struct("level", "area", "count")).alias("finest"))
        .select("year", "id", "finest.*")
    )
    used_donors = join_lookup(
        donors, finest_areas.select("area").distinct(), "area", "left_semi"
    )
    imputed = join_lookup(
        finest_areas,
        compute_exact_medians(used_donors, ["area"], ["lat", "lon"], tie="id"),
        "area",
    )
    return (
        businesses.filter("point IS NULL")
        .join(imputed, ["year", "id"], "left")
        .select(
            "year",
            "id",
            F.get(F.lit(list(_AREA_KEYS)), "level").alias("area_level"),
            F.coalesce("count", F.lit(0)).alias("n_donors"),
            F.col("lat").alias("latitude"),
            F.col("lon").alias("longitude"),
        )
    )
