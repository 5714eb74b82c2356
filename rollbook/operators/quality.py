"""Data quality checks for the completeness, consistency and stability of stored rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions import fields
from rollbook.functions.expressions import (
    bind_once,
    column_array,
    most_frequent,
    string_array,
)
from rollbook.functions.overflow import entry_value, json_entries
from rollbook.functions.text import folded, has_content
from rollbook.operators.joins import join_lookup
from rollbook.operators.snapshots import (
    select_dated_rows,
    get_latest_per_year,
    distinct_years,
    yearly_window,
)
from rollbook.schema import OVERFLOW_COLUMN, SOURCE_COLUMNS


def compute_row_counts(establishments: DataFrame) -> DataFrame:
    """Count rows, distinct ids, files and loads per period and federation."""
    keys = ["snapshot_period", "federation"]
    id_counts = establishments.groupBy(keys).agg(F.countDistinct("id").alias("n_ids"))
    # There are few loads, so count them separately to avoid two extra copies of every row in the id shuffle.
    load_counts = (
        establishments.groupBy(*keys, "source_file", "extraction_ts")
        .count()
        .groupBy(keys)
        .agg(
            F.sum("count").alias("n_rows"),
            F.countDistinct("source_file").alias("n_files"),
            F.count("*").alias("n_loads"),
        )
    )
    return load_counts.join(id_counts, keys).select(
        *keys, "n_rows", "n_ids", "n_files", "n_loads"
    )


def check_coverage(
    establishments: DataFrame, max_change_percent: int = 20
) -> DataFrame:
    """Label each federation as ``missing``, ``swing`` or ``ok`` for every year in the table.

    ``swing`` means the distinct id count changed by more than ``max_change_percent`` year over year.
    """
    id_counts = (
        select_dated_rows(establishments, "federation")
        .groupBy("federation", "year")
        .agg(F.countDistinct("id").alias("n_ids"))
        .groupBy("federation")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("year", "n_ids"))).alias(
                "ids_by_year"
            )
        )
    )

    def get_id_count(year: Column) -> Column:
        id_count = F.coalesce(F.try_element_at("ids_by_year", year), F.lit(0))
        return F.when(F.array_contains("years", year), id_count)

    current = F.col("n_ids")
    previous = F.col("previous_ids")
    exceeds_threshold = (previous > 0) & (
        100 * F.abs(current - previous) > max_change_percent * previous
    )
    return (
        id_counts.withColumn("years", distinct_years(establishments))
        .withColumn("year", F.explode("years"))
        .select(
            "federation",
            "year",
            get_id_count(F.col("year")).alias("n_ids"),
            get_id_count(F.col("year") - 1).alias("previous_ids"),
        )
        .withColumn(
            "status",
            F.when(current == 0, "missing")
            .when(exceeds_threshold, "swing")
            .otherwise("ok"),
        )
    )


def profile_columns(establishments: DataFrame) -> DataFrame:
    """Compute null, blank and distinct counts, maximum length and mode per period and column.

    All metrics are exact and are derived from value counts computed in a single pass.
    """
    value = F.col("value")

    def row_count_if(condition: Column) -> Column:
        return F.when(condition, F.col("count")).otherwise(0)

    return (
        establishments.select(
            "snapshot_period",
            F.posexplode(column_array(SOURCE_COLUMNS)).alias("at", "value"),
        )
        .groupBy("snapshot_period", "at", "value")
        .count()
        .groupBy(
            "snapshot_period",
            F.get(string_array(SOURCE_COLUMNS), "at").alias("column_name"),
        )
        .agg(
            F.sum("count").alias("n_rows"),
            F.sum(row_count_if(value.isNull())).alias("n_null"),
            F.sum(row_count_if(~has_content(value))).alias("n_blank"),
            F.count(value).alias("n_distinct"),
            F.max(F.length(value)).alias("max_length"),
            most_frequent(value, "count").alias("top_value"),
            F.max(row_count_if(value.isNotNull())).alias("top_count"),
        )
    )


def summarize_overflow_keys(establishments: DataFrame) -> DataFrame:
    """Summarize overflow JSON keys per period. Text that is not a JSON object counts under a null key."""

    def describe_keys(entries: Column) -> Column:
        return F.transform(
            F.array_distinct(entries["key"]),
            lambda key: F.struct(
                key.alias("extra_name"),
                (entry_value(entries, key) != "").alias("is_filled"),
            ),
        )

    key_info = bind_once(json_entries(OVERFLOW_COLUMN), describe_keys)
    return (
        establishments.filter(F.isnotnull(OVERFLOW_COLUMN))
        .select(
            "snapshot_period",
            "source_file",
            F.inline(F.coalesce(key_info, F.array(F.lit(None)))),
        )
        .groupBy("snapshot_period", "extra_name")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if("is_filled").alias("n_filled"),
            F.countDistinct("source_file").alias("n_files"),
        )
    )


def find_id_conflicts(establishments: DataFrame) -> DataFrame:
    """Find ids duplicated within a load and list the source columns where the duplicates differ.

    Duplicates are detected on three key columns first, so only those rows need a full comparison.
    """
    keys = ["source_file", "extraction_ts", "id"]
    duplicate_keys = (
        establishments.filter("id IS NOT NULL")
        .groupBy(keys)
        .count()
        .filter("count > 1")
    )
    # Wrap the value in a struct so that min and max do not ignore nulls.
    has_conflict = F.min(F.struct("value")) != F.max(F.struct("value"))
    conflicting_columns = F.transform(
        F.sort_array(F.collect_list(F.when(F.col("varies"), F.col("at")))),
        lambda index: F.get(string_array(SOURCE_COLUMNS), index),
    )
    return (
        join_lookup(establishments, duplicate_keys.select(keys), keys, "left_semi")
        .groupBy(*keys, column_array(SOURCE_COLUMNS).alias("variant"))
        .count()
        .select(*keys, "count", F.posexplode("variant").alias("at", "value"))
        .groupBy(*keys, "at")
        .agg(
            F.sum("count").alias("n_rows"),
            F.count("*").alias("n_variants"),
            has_conflict.alias("varies"),
        )
        .groupBy(*keys, "n_rows", "n_variants")
        .agg(F.array_join(conflicting_columns, ",").alias("differing"))
    )


def compute_change_rates(establishments: DataFrame) -> DataFrame:
    """Compute, per column, how often a business's value changed, was filled or became null year over year."""
    compared_columns = [name for name in SOURCE_COLUMNS if name != "id"]
    window = yearly_window()
    return (
        get_latest_per_year(
            establishments, column_array(compared_columns).alias("values")
        )
        .withColumns(
            {
                "last_year": F.lag("year").over(window),
                "last": F.lag("values").over(window),
            }
        )
        .filter("last_year = year - 1")
        .select(
            "year", F.posexplode(F.arrays_zip("last", "values")).alias("at", "pair")
        )
        .selectExpr("year", "at", "pair.last AS old", "pair.values AS new")
        .groupBy("year", "at")
        .agg(
            F.get(string_array(compared_columns), "at").alias("column_name"),
            F.count("*").alias("n_pairs"),
            F.expr("count_if(old != new) AS n_changed"),
            F.expr("count_if(old IS NULL AND new IS NOT NULL) AS n_gained"),
            F.expr("count_if(old IS NOT NULL AND new IS NULL) AS n_lost"),
        )
        .withColumn("change_rate", F.expr("(n_changed + n_gained + n_lost) / n_pairs"))
        .drop("at")
    )


def get_most_common_code_names(establishments: DataFrame) -> DataFrame:
    """Return the most frequent name for each state, municipality and activity code."""
    name_counts = establishments.groupBy(
        "cve_ent", "entidad", "cve_mun", "municipio", "codigo_act", "nombre_act"
    ).count()
    state = fields.state().cast("string")
    dimensions = {
        "state": (state, "entidad"),
        "municipality": (
            F.concat(state, F.lit("-"), fields.municipality().cast("string")),
            "municipio",
        ),
        "activity": (fields.activity(), "nombre_act"),
    }
    code_name_structs = (
        F.struct(
            F.lit(dimension).alias("dimension"),
            code.alias("code"),
            folded(name).alias("name"),
        )
        for dimension, (code, name) in dimensions.items()
    )
    return (
        name_counts.select("count", F.inline(F.array(*code_name_structs)))
        .dropna()
        .groupBy("dimension", "code", "name")
        .agg(F.sum("count").alias("votes"))
        .groupBy("dimension", "code")
        .agg(
            most_frequent("name", "votes").alias("name"),
            F.sum("votes").alias("n_votes"),
            F.count("*").alias("n_names"),
            (F.max("votes") / F.sum("votes")).alias("agreement"),
        )
    )
