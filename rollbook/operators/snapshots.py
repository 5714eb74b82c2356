"""Yearly business snapshots built from the store, the starting point for most analyses.

A *dated* row has an id and a period that is a year. The store allows duplicates, so a business can have
many rows in one year: from reruns, from two releases, or from duplicates within a file.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from rollbook.functions import fields
from rollbook.functions.expressions import ColumnOrName, with_pushdown_barrier


def select_fields(establishments: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Select parsed fields and raw columns by name, or aliased expressions."""
    exprs = (
        fields.parse_field(field) if isinstance(field, str) else field
        for field in columns
    )
    return establishments.select(*exprs).select(with_pushdown_barrier("*"))


def select_dated_rows(
    establishments: DataFrame, *columns: ColumnOrName, required: Sequence[str] = ()
) -> DataFrame:
    """Select ``id``, ``year`` and ``columns`` from dated rows whose ``required`` fields are all non-null."""
    df = select_fields(establishments.filter("id IS NOT NULL"), "id", "year", *columns)
    return df.dropna(subset=["year", *required])


def dedupe_by_id_and_year(df: DataFrame) -> DataFrame:
    """Keep the row with the latest ``extraction_ts`` for each ``id`` and ``year``.

    Ties are broken by the greatest values in column order, so the result is deterministic. Using
    ``max`` allows partial aggregation before the shuffle, however many duplicates an id has.
    """
    record = F.struct("extraction_ts", *df.drop("id", "year", "extraction_ts").columns)
    latest = df.groupBy("id", "year").agg(F.max(record).alias("latest"))
    return latest.select("id", "year", "latest.*").drop("extraction_ts")


def get_latest_per_year(
    establishments: DataFrame, *columns: ColumnOrName, required: Sequence[str] = ()
) -> DataFrame:
    """Apply :func:`select_dated_rows` and keep the most recently loaded row per id and year."""
    return dedupe_by_id_and_year(
        select_dated_rows(establishments, "extraction_ts", *columns, required=required)
    )


def distinct_years(establishments: DataFrame) -> Column:
    """Return an array of the years that have dated rows. Years have four digits, so its size is bounded."""
    periods = (
        establishments.filter("id IS NOT NULL").select("snapshot_period").distinct()
    )
    return periods.agg(F.collect_set(fields.year())).scalar()


def yearly_window(key: str = "id") -> WindowSpec:
    """Return a per-key window ordered by year. Assumes one row per key and year, so partitions are small."""
    return Window.partitionBy(key).orderBy("year")


def pair_consecutive_years(establishments: DataFrame, *columns: str) -> DataFrame:
    """Return ``(id, year, before, after)`` for each pair of consecutive years in the table.

    ``before`` and ``after`` are structs of ``columns``, and are null when the id is absent in that year.
    """
    record = F.struct(*columns)
    window = yearly_window()
    yearly_records = get_latest_per_year(establishments, *columns).select(
        "id",
        "year",
        F.when(
            F.lag("year").over(window) == F.col("year") - 1, F.lag(record).over(window)
        ).alias("old"),
        record.alias("new"),
        F.lead("year").over(window).eqNullSafe(F.col("year") + 1).alias("stays"),
    )
    transitions = yearly_records.selectExpr(
        "id",
        "stack(2, year, old, new, if(stays, NULL, year + 1), new, NULL) AS (year, before, after)",
    )
    return (
        transitions.withColumn("years", distinct_years(establishments))
        .filter("array_contains(years, year) AND array_contains(years, year - 1)")
        .drop("years")
    )
