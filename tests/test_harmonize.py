import json

import pytest

from rollbook.cli import discover_jobs
from rollbook.jobs import FIXED_TIMESTAMP, staging
from rollbook.jobs.sql import build_job_queries
from rollbook.operators import drift
from rollbook.operators.harmonize import harmonize_wide_table, harmonize
from rollbook.schema import CANONICAL_COLUMNS, DEFAULT_ALIASES
from rollbook.sources import tables
from rollbook.sources.tables import read_aliases
from tests.support import plain_ingest
from tests.support.compare import assert_same_rows, run_sql


def harmonized(spark, header, cells, **options):
    files_df = spark.createDataFrame(
        [(1, header, "2024", "a.zip", "09")],
        ["file_id", "header_cells", "snapshot_period", "source_file", "federation"],
    )
    rows_df = spark.createDataFrame([(1, cells)], "file_id long, cells array<string>")
    return harmonize(files_df, rows_df, FIXED_TIMESTAMP, **options).first()


def test_preserves_leading_zeros_and_ignores_column_order(spark):
    header = ["ID", "Cve Ent", "CodigoDeActividad"]
    cells = ["007", "09", "461110"]
    row = harmonized(spark, header, cells)
    assert (row.id, row.cve_ent, row.codigo_act, row.raw_extra_json) == (*cells, None)
    assert harmonized(spark, header[::-1], cells[::-1]) == row


def test_unknown_and_duplicate_columns_are_serialized_to_json_in_header_order(spark):
    header = ["Zona", "correo_e", "Correo Electronico", "Código Postal", "short"]
    row = harmonized(spark, header, ['ñ"\n', "first", "second", "NA"])
    assert row.correoelec == "first"
    assert row.raw_extra_json == (
        '{"zona":"ñ\\"\\n","correoelec__2":"second","c_digo_postal":"","short":""}'
    )


def test_lineage_columns_in_source_file_are_overwritten(spark):
    row = harmonized(
        spark, ["federation", "schema_version", "extraction_ts"], ["99", "v9", "then"]
    )
    assert (row.federation, row.schema_version, row.extraction_ts) == (
        "09",
        "v1",
        FIXED_TIMESTAMP,
    )


def test_null_tokens_are_configurable(spark):
    header, cells = ["id", "nom_estab"], ["NA", "-"]
    assert harmonized(spark, header, cells, null_tokens=["-"])[1:3] == ("NA", None)
    assert harmonized(spark, header, cells, null_tokens=[], aliases={})[1:3] == (
        "NA",
        "-",
    )


def test_large_alias_table_can_be_joined(spark):
    aliases_df = spark.range(50_000).selectExpr(
        "concat('a', id) AS alias_name", "'nom_estab' AS canonical_name"
    )
    row = harmonized(
        spark, ["A49999", "ID", "a7"], ["first", "1", "second"], aliases=aliases_df
    )
    assert (row.id, row.nom_estab, row.raw_extra_json) == (
        "1",
        "first",
        '{"nom_estab__2":"second"}',
    )


@pytest.mark.parametrize(
    "name",
    [
        "resolve_headers",
        "schema_drift_report",
        "suggest_header_aliases",
        "stream_schema_drift",
    ],
)
def test_jobs_match_reference_sql_when_aliases_are_joined(
    spark, odd_dir, monkeypatch, name
):
    monkeypatch.setattr(tables, "CONSTANT_ALIASES", 0)
    monkeypatch.setattr(drift, "SPELLINGS_PER_BLOCK", 2)
    assert_same_rows(
        discover_jobs()[name](spark, odd_dir),
        run_sql(build_job_queries()[name], odd_dir),
    )


def test_duplicate_column_suffixing_scales_to_wide_headers(spark):
    df = spark.range(1).selectExpr("array_repeat('x', 200000) AS header_cells")
    assert drift.with_resolved_names(df, {}).selectExpr(
        "names[0]", "names[199999]"
    ).first() == ("x", "x__200000")


def test_mixed_type_wide_table_conforms_to_canonical_schema(spark):
    wide_df = spark.createDataFrame(
        [(1, "A", 2.5, None)], "id long, `Nom.Estab` string, x double, y int"
    )
    conformed_df = harmonize_wide_table(
        wide_df, "2024", "list.csv", "09", FIXED_TIMESTAMP
    )
    assert conformed_df.dtypes == [(name, "string") for name in CANONICAL_COLUMNS]
    row = conformed_df.first()
    assert (row.id, row.nom_estab, row.raw_extra_json) == (
        "1",
        "A",
        '{"x":"2.5","y":""}',
    )
    assert (row.snapshot_period, row.source_file, row.federation) == (
        "2024",
        "list.csv",
        "09",
    )


def test_conforming_external_table_preserves_all_values(spark, small_dir):
    rows_by_id = {
        int(row.id): row for row in staging.conform_schema(spark, small_dir).collect()
    }
    customers = plain_ingest.table(small_dir, "customer")
    assert len(rows_by_id) == len(customers)
    for customer in customers:
        row = rows_by_id[customer["c_custkey"]]
        values = {
            "c_custkey": row.id,
            "c_name": row.nom_estab,
            "c_mktsegment": row.nombre_act,
        }
        values |= json.loads(row.raw_extra_json)
        assert {
            name: type(customer[name])(text) for name, text in values.items()
        } == customer


def test_default_aliases_match_alias_table(spark, small_dir):
    table_aliases = read_aliases(spark, small_dir)
    assert {
        alias: name for alias, name in table_aliases.items() if alias != name
    } == DEFAULT_ALIASES
