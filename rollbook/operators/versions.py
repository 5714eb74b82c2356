"""Current and historical versions of each business, and registry upserts from staged files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions import fields
from rollbook.operators.joins import join_lookup
from rollbook.operators.snapshots import (
    select_dated_rows,
    get_latest_per_year,
    yearly_window,
    pair_consecutive_years,
)

_TRACKED_FIELDS = ("name", "activity", "size")
_REGISTRY_COLUMNS = ("federation", "nom_estab", "codigo_act", "per_ocu")


def build_version_history(establishments: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each business's name, activity and size.

    A gap between snapshots does not by itself start a new version. ``valid_from`` is inclusive,
    ``valid_to`` is exclusive, and ``last_seen`` is the latest snapshot year containing the version.
    """
    window = yearly_window()
    tracked_values = F.struct(*_TRACKED_FIELDS)
    return (
        get_latest_per_year(establishments, *_TRACKED_FIELDS)
        .withColumn(
            "is_new", ~tracked_values.eqNullSafe(F.lag(tracked_values).over(window))
        )
        .withColumn("next_year", F.lead("year").over(window))
        .withColumn("version_no", F.count_if("is_new").over(window).cast("int"))
        .groupBy("id", "version_no", *_TRACKED_FIELDS)
        .agg(
            F.min("year").alias("valid_from"),
            F.max("year").alias("last_seen"),
            F.max_by("next_year", "year").alias("valid_to"),
        )
    )


def build_change_feed(establishments: DataFrame) -> DataFrame:
    """Return businesses ``added``, ``removed`` or ``changed`` year over year, with old and new values."""
    change_type = F.when(F.isnull("before"), "added").when(F.isnull("after"), "removed")
    old_new_columns = (
        F.col(f"{side}.{field}").alias(f"{prefix}_{field}")
        for field in _TRACKED_FIELDS
        for side, prefix in (("before", "old"), ("after", "new"))
    )
    return (
        pair_consecutive_years(establishments, *_TRACKED_FIELDS)
        .filter("NOT before <=> after")
        .select(
            "year",
            "id",
            change_type.otherwise("changed").alias("change"),
            *old_new_columns,
        )
    )


def build_registry_candidates(establishments: DataFrame) -> DataFrame:
    """Project each dated row to candidate ``newest`` and ``first_year`` values for its business."""
    candidate_record = F.struct("year", "extraction_ts", *_REGISTRY_COLUMNS).alias(
        "newest"
    )
    dated_rows = select_dated_rows(establishments, "extraction_ts", *_REGISTRY_COLUMNS)
    return dated_rows.select("id", candidate_record, F.col("year").alias("first_year"))


def latest_record_aggregates() -> list[Column]:
    """Return the aggregate expressions for a business's latest record and first year.

    They apply to the output of :func:`build_registry_candidates`, in one pass or incrementally.
    """
    return [F.max("newest").alias("newest"), F.min("first_year").alias("first_year")]


def flatten_registry_records(aggregated: DataFrame) -> DataFrame:
    return aggregated.select(
        "id",
        "newest.year",
        "first_year",
        *(f"newest.{name}" for name in _REGISTRY_COLUMNS),
    )


def get_latest_records(establishments: DataFrame) -> DataFrame:
    """Return each business's latest record by year and extraction time, with its ``first_year``."""
    return flatten_registry_records(
        build_registry_candidates(establishments)
        .groupBy("id")
        .agg(*latest_record_aggregates())
    )


def get_rows_missing_id_or_year(df: DataFrame) -> DataFrame:
    """Return canonical rows that are excluded from the registry because they have no id or no year."""
    return df.filter(F.isnull("id") | fields.year().isNull())


def compute_registry_upserts(
    registry: DataFrame, staged_rows: DataFrame, staged_files: DataFrame
) -> DataFrame:
    """Return the new registry row and its ``action`` for each business in the harmonized ``staged_rows``.

    New businesses are ``inserted``. Existing ones are ``updated``, unless the staged year is older than
    the registry's, in which case they are ``stale`` and keep their values. Ties within a year are
    resolved in favor of the most recently staged file.
    """
    record = F.struct("year", *_REGISTRY_COLUMNS)
    dated_rows = select_dated_rows(staged_rows, "file_id", "row_no", *_REGISTRY_COLUMNS)
    incoming = (
        join_lookup(dated_rows, staged_files.select("file_id", "staged_at"), "file_id")
        .groupBy("id")
        .agg(
            F.max_by(record, F.struct("year", "staged_at", "file_id", "row_no")).alias(
                "incoming"
            )
        )
    )
    is_stale = F.col("incoming.year") < F.col("stored.year")
    action = (
        F.when(F.isnull("stored"), "inserted")
        .when(is_stale, "stale")
        .otherwise("updated")
    )
    return (
        incoming.join(registry.select("id", record.alias("stored")), "id", "left")
        .withColumn(
            "winner", F.when(is_stale, F.col("stored")).otherwise(F.col("incoming"))
        )
        .select("id", action.alias("action"), "winner.*")
    )


def get_latest_staged_files(staged_files: DataFrame) -> DataFrame:
    """Deduplicate staged files by ``source_file``, keeping the most recently staged one."""
    latest = F.max_by(F.struct("*"), F.struct("staged_at", "file_id"))
    return (
        staged_files.groupBy("source_file")
        .agg(latest.alias("latest"))
        .select("latest.*")
    )
