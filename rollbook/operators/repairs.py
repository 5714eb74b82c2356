"""Repairs for stored rows. Each preserves the canonical columns, so the result can be written back."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.functions import fields
from rollbook.functions.expressions import bind_once, column_array, string_array
from rollbook.functions.naming import release_date, table_name
from rollbook.functions.overflow import entry_value, json_string_entries
from rollbook.functions.text import has_content, may_be_mojibake, ungarbled
from rollbook.operators.joins import broadcast_if_small, join_lookup
from rollbook.operators.snapshots import select_fields
from rollbook.schema import CANONICAL_COLUMNS, OVERFLOW_COLUMN, SOURCE_COLUMNS
from rollbook.workspace import checkpoint, checkpoint_with_metric

# Number of digits in each code as published.
CODE_WIDTHS = {
    "cve_ent": 2,
    "cve_mun": 3,
    "cve_loc": 4,
    "manzana": 3,
    "cod_postal": 5,
    "telefono": 10,
}

# Schema v2: maps each column to the overflow key that holds the values of its unmapped header.
V2_PROMOTIONS = {
    "raz_social": "raz_n_social",
    "cod_postal": "c_digo_postal",
    "telefono": "tel_fono",
    "correoelec": "correo_electr_nico",
    "entidad": "nombre_entidad",
    "horario": "horario",
}

_EARLIEST_REGISTRATION = 1900

# A single task sorts each compacted file, so limit both its row count and its in-memory size.
ROWS_PER_COMPACTED_FILE = 1_000_000
BYTES_PER_COMPACTED_FILE = 384 * 1024 * 1024

# Average memory overhead per value, excluding its text.
_VALUE_BYTES = 12

# Rows that match on these columns are duplicates.
_DEDUP_COLUMNS = [name for name in CANONICAL_COLUMNS if name != "extraction_ts"]


def _merge_duplicates(df: DataFrame, *leading_keys: str) -> DataFrame:
    return (
        df.groupBy(*leading_keys, *_DEDUP_COLUMNS)
        .agg(
            F.max("extraction_ts").alias("extraction_ts"),
            F.sum("n_copies").alias("n_copies"),
        )
        .selectExpr(*CANONICAL_COLUMNS, "n_copies")
    )


def _merge_hot_key_duplicates(df: DataFrame) -> DataFrame:
    """Deduplicate ids with more rows in a period than fit in one file, using map-side partial aggregation."""
    keyed = df.withColumn("listing", F.xxhash64("snapshot_period", "id"))
    hot_keys = (
        keyed.groupBy("listing")
        .count()
        .filter(F.col("count") > ROWS_PER_COMPACTED_FILE)
    )
    hot_keys, n_hot_keys = checkpoint_with_metric(hot_keys.select("listing"))
    if not n_hot_keys:
        return df
    hot_keys = broadcast_if_small(hot_keys)
    merged = checkpoint(_merge_duplicates(keyed.join(hot_keys, "listing", "left_semi")))
    return (
        keyed.join(hot_keys, "listing", "left_anti").drop("listing").unionByName(merged)
    )


def _plan_compacted_files(df: DataFrame) -> tuple[DataFrame, int]:
    """Return the ``first_file`` index and ``n_files`` of each period's table, plus the total file count."""
    row_bytes = F.octet_length(
        F.concat_ws("", *CANONICAL_COLUMNS)
    ) + _VALUE_BYTES * len(CANONICAL_COLUMNS)
    estimated_files = F.greatest(
        F.count("*") / ROWS_PER_COMPACTED_FILE,
        F.sum(row_bytes) / BYTES_PER_COMPACTED_FILE,
    )
    tables = (
        df.groupBy("snapshot_period")
        .agg(estimated_files.alias("share"))
        .groupBy(table_name("snapshot_period").alias("table"))
        .agg(
            F.collect_list("snapshot_period").alias("periods"),
            F.ceil(F.sum("share")).alias("n_files"),
        )
        .withColumn(
            "first_file",
            F.sum("n_files").over(Window.orderBy("table")) - F.col("n_files"),
        )
    )
    file_plan = tables.selectExpr(
        "explode(periods) AS snapshot_period", "first_file", "n_files"
    )
    return checkpoint_with_metric(file_plan, F.expr("max(first_file + n_files)"))


def compact(establishments: DataFrame) -> DataFrame:
    """Deduplicate rows that differ only in load time, keeping the latest and counting ``n_copies``.

    Rows are shuffled once, by table and hash bucket, which co-locates duplicates. Each bucket is
    handled by one task and produces one file. The hash is the leading sort key, but all columns are
    compared. Hot keys are deduplicated first, because their duplicates would skew a bucket.
    """
    n_copies_expr = (
        "n_copies" if "n_copies" in establishments.columns else "1L AS n_copies"
    )
    df = _merge_hot_key_duplicates(
        establishments.selectExpr(*CANONICAL_COLUMNS, n_copies_expr)
    )
    file_plan, n_files = _plan_compacted_files(df)
    bucketed = (
        join_lookup(df, file_plan, "snapshot_period", "left", stored=True)
        .withColumn("row_hash", F.expr(f"xxhash64({', '.join(_DEDUP_COLUMNS)})"))
        .withColumn("bucket", F.expr("int(first_file + pmod(row_hash, n_files))"))
        .repartitionById(max(n_files, 1), "bucket")
    )
    return _merge_duplicates(bucketed, "row_hash", "bucket")


def repair_codes(
    establishments: DataFrame, widths: Mapping[str, int] = CODE_WIDTHS
) -> DataFrame:
    """Restore leading zeros and strip ``.0`` in codes that were parsed as numbers, counting ``n_repaired``."""
    repaired_columns = {
        name: F.when(
            F.col(name).rlike(rf"^[0-9]{{1,{width}}}(?:\.0)?\z"),
            F.lpad(F.substring_index(name, ".", 1), width, "0"),
        ).otherwise(F.col(name))
        for name, width in widths.items()
    }
    n_repaired_expr = " + ".join(
        f"CAST(NOT {name} <=> original.{name} AS int)" for name in widths
    )
    return (
        establishments.withColumn("original", F.struct(*widths))
        .withColumns(repaired_columns)
        .withColumn("n_repaired", F.expr(n_repaired_expr))
        .drop("original")
    )


def _may_have_mojibake() -> Column:
    """Check whether any source value may contain mojibake, so most rows can skip the 42 per-column checks."""
    return may_be_mojibake(F.concat_ws(" ", column_array(SOURCE_COLUMNS)))


def repair_text(establishments: DataFrame) -> DataFrame:
    """Repair UTF-8 source values that were incorrectly decoded as Latin-1."""
    values = column_array(SOURCE_COLUMNS)
    repaired_values = F.when(
        _may_have_mojibake(),
        F.transform(values, lambda text: F.coalesce(ungarbled(text), text)),
    )
    repaired_exprs = {
        name: f"get(mended, {index})" for index, name in enumerate(SOURCE_COLUMNS)
    }
    return establishments.withColumn(
        "mended", repaired_values.otherwise(values)
    ).selectExpr(
        *(
            f"{repaired_exprs.get(name, name)} AS {name}"
            for name in establishments.columns
        )
    )


def summarize_text_repairs(establishments: DataFrame) -> DataFrame:
    """Count the rows affected by each replacement that :func:`repair_text` makes, per column."""
    values = F.when(_may_have_mojibake(), column_array(SOURCE_COLUMNS))
    pairs = F.transform(values, lambda text: F.array(text, ungarbled(text)))
    return (
        establishments.select(F.posexplode(pairs).alias("at", "pair"))
        .selectExpr("at", "pair[0] AS garbled", "pair[1] AS repaired")
        .filter("repaired IS NOT NULL")
        .withColumn("column_name", F.get(string_array(SOURCE_COLUMNS), "at"))
        .groupBy("column_name", "garbled", "repaired")
        .agg(F.count("*").alias("n_rows"))
    )


def promote_overflow_fields(
    establishments: DataFrame,
    promotions: Mapping[str, str] = V2_PROMOTIONS,
    version: str = "v2",
) -> DataFrame:
    """Backfill null or new columns from the overflow JSON and count ``n_filled``. The JSON is unchanged."""
    new_columns = {
        name: F.lit(None).cast("string")
        for name in promotions
        if name not in establishments.columns
    }
    keys = string_array(promotions.values())
    overflow_values = bind_once(
        json_string_entries(OVERFLOW_COLUMN),
        lambda entries: F.transform(keys, lambda key: entry_value(entries, key)),
    )
    filled_columns = {
        name: F.expr(f"coalesce({name}, found[{index}])")
        for index, name in enumerate(promotions)
    }
    filled_flags = (
        f"CAST({name} IS NULL AND found[{index}] IS NOT NULL AS int)"
        for index, name in enumerate(promotions)
    )
    return (
        establishments.withColumns(new_columns | {"found": overflow_values})
        .withColumns(
            filled_columns
            | {
                "n_filled": F.expr(" + ".join(filled_flags)),
                "schema_version": F.lit(version),
            }
        )
        .drop("found")
    )


def find_period_corrections(establishments: DataFrame) -> DataFrame:
    """Derive ``new_period`` from the date in the file name, for each file and period.

    The period rule uses the first ``20dd`` in the name, so a file dated 20 May (``20052019``) was
    assigned to 2005. Files without a date keep their period.
    """
    return (
        establishments.groupBy(
            "source_file", F.col("snapshot_period").alias("old_period")
        )
        .count()
        .withColumn("release_date", release_date("source_file"))
        .selectExpr(
            "source_file",
            "old_period",
            "release_date",
            "coalesce(string(year(release_date)), old_period) AS new_period",
            "new_period != old_period AS moved",
            "count AS n_rows",
        )
    )


def apply_period_corrections(
    establishments: DataFrame, corrections: DataFrame
) -> DataFrame:
    """Update each row's period using the output of :func:`find_period_corrections`."""
    join_keys = ["source_file", "snapshot_period"]
    period_updates = corrections.filter("moved").select(
        "source_file", "old_period", "new_period"
    )
    return (
        join_lookup(
            establishments,
            period_updates.toDF(*join_keys, "new_period"),
            join_keys,
            "left",
            stored=True,
        )
        .withColumn("snapshot_period", F.coalesce("new_period", "snapshot_period"))
        .selectExpr(*establishments.columns)
    )


def find_failed_loads(establishments: DataFrame, file_reports: DataFrame) -> DataFrame:
    """Return each ``(source_file, extraction_ts)`` loaded during a run that reported the file as failed.

    This is a bucketed range join. Buckets are sized to roughly the run's duration, so each run overlaps
    one or two. This avoids a cross product of loads and runs for a file that fails in every run.
    """
    start = F.unix_micros("started_at")
    end = F.unix_micros("finished_at")
    failures = (
        file_reports.filter("started_at <= finished_at AND size(errors) > 0")
        .select("source_file", start.alias("start"), end.alias("end"))
        .withColumn("bits", F.expr("length(bin(end - start))"))
    )
    run_buckets = failures.withColumn(
        "bucket",
        F.explode(F.expr("sequence(shiftright(start, bits), shiftright(end, bits))")),
    ).distinct()
    loads = (
        establishments.select("source_file", "extraction_ts")
        .distinct()
        .withColumn("time", F.unix_micros(fields.load_time()))
        .join(failures.select("source_file", "bits").distinct(), "source_file")
    )
    join_condition = F.expr("""
        load.source_file = run.source_file AND load.bits = run.bits
        AND shiftright(load.time, load.bits) = run.bucket AND load.time BETWEEN run.start AND run.end
    """)
    failed_loads = loads.alias("load").join(
        run_buckets.alias("run"), join_condition, "left_semi"
    )
    return failed_loads.select("source_file", "extraction_ts")


def roll_back_failed_loads(
    establishments: DataFrame, file_reports: DataFrame
) -> DataFrame:
    """Filter out the rows written by failed loads."""
    failed_loads = find_failed_loads(establishments, file_reports)
    remaining_rows = join_lookup(
        establishments, failed_loads, failed_loads.columns, "left_anti", stored=True
    )
    return remaining_rows.selectExpr(*establishments.columns)


def with_validation_problems(establishments: DataFrame) -> DataFrame:
    """Add ``problems``, a comma-separated list of required fields that fail validation (empty if none do)."""
    checks = {
        "id": fields.numeric_id().isNotNull(),
        "name": has_content("nom_estab"),
        "activity": fields.activity().isNotNull(),
        "state": fields.state().isNotNull(),
        "state_name": has_content("entidad"),
    }
    problems = (
        F.when(is_valid, None).otherwise(name) for name, is_valid in checks.items()
    )
    return establishments.withColumn("problems", F.concat_ws(",", *problems))


def typed(validated_rows: DataFrame) -> DataFrame:
    """Parse the main fields of the output of :func:`with_validation_problems` into typed columns."""
    passthrough_fields = ("name", "year", "activity", "state", "municipality", "size")
    other_fields = ("source_file", "point", "registered", "load_time", "problems")
    return select_fields(
        validated_rows,
        fields.numeric_id().alias("id"),
        *passthrough_fields,
        *other_fields,
    ).selectExpr(
        "source_file",
        "id",
        *passthrough_fields,
        "point.lat AS latitude",
        "point.lon AS longitude",
        f"if(year(registered) >= {_EARLIEST_REGISTRATION}, registered, NULL) AS registered",
        "load_time AS loaded_at",
        "problems",
    )
