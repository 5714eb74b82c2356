"""Temporal and geospatial analytics jobs for registered businesses."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.operators import demography, economy, locations, neighbourhoods, sketches
from rollbook.sources.tables import read_table
from rollbook.workspace import resolve_output_folder, save


def business_demography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active businesses, entries and exits per year, federation and sector."""
    return demography.count_entries_and_exits(
        read_table(spark, data_dir, "establishments")
    )


def cohort_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute survival curves for each annual cohort of new businesses, by sector."""
    return demography.compute_survival_curves(
        read_table(spark, data_dir, "establishments")
    )


def size_band_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-over-year transitions between employee size bands."""
    return demography.compute_size_transitions(
        read_table(spark, data_dir, "establishments")
    )


def chain_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute outlet counts, geographic coverage and growth for multi-establishment companies."""
    return demography.compute_chain_footprints(
        read_table(spark, data_dir, "establishments")
    )


def contact_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how many businesses have a phone number, email address or website."""
    return demography.compute_contact_coverage(
        read_table(spark, data_dir, "establishments")
    )


def place_sector_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up business and employee counts to municipality, state and country level, by sector and year."""
    return economy.roll_up_by_geography(read_table(spark, data_dir, "establishments"))


def top_activities_per_municipality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each municipality's five most common activities and measure its specialization in each."""
    return economy.get_top_activities(read_table(spark, data_dir, "establishments"))


def activity_colocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find activities that tend to co-occur in the same city block."""
    return economy.find_colocated_activities(
        read_table(spark, data_dir, "establishments")
    )


def density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute business density per year and grid cell, with neighbourhood density and the top sector."""
    return locations.compute_grid_density(read_table(spark, data_dir, "establishments"))


def relocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the businesses that moved more than 250 m between snapshots."""
    return locations.detect_relocations(read_table(spark, data_dir, "establishments"))


def impute_missing_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing or invalid coordinates from geolocated businesses in the same area."""
    return locations.impute_coordinates(read_table(spark, data_dir, "establishments"))


def nearest_competitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each business's competitors within 1 km and find the nearest."""
    return neighbourhoods.find_competitors(
        read_table(spark, data_dir, "establishments")
    )


def commercial_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each year's commercial districts by density-based clustering of businesses."""
    return neighbourhoods.cluster_districts(
        read_table(spark, data_dir, "establishments")
    )


def approx_distinct_establishments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save an id sketch per period and federation, and estimate distinct business counts from the sketches."""
    id_sketches = sketches.build_id_sketches(
        read_table(spark, data_dir, "establishments")
    )
    return sketches.estimate_distinct_ids(
        save(id_sketches, f"{resolve_output_folder(spark, output_dir)}/summaries")
    )


def approx_snapshot_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate pairwise business overlap between periods, to date labelled snapshots and detect id renumbering."""
    return sketches.estimate_snapshot_overlaps(
        read_table(spark, data_dir, "establishments")
    )


def approx_age_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate business age quantiles per year and sector."""
    return sketches.estimate_age_quantiles(
        read_table(spark, data_dir, "establishments")
    )


def frequent_business_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find generic and chain names that appear in at least 0.1% of rows."""
    return sketches.find_frequent_names(read_table(spark, data_dir, "establishments"))
