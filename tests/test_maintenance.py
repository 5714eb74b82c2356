"""Tests for the stored output and idempotency of maintenance jobs."""

from collections import Counter

import pytest

from rollbook.jobs import maintenance
from rollbook.operators import repairs
from rollbook.operators.run_history import file_reports
from rollbook.schema import CANONICAL_COLUMNS, SOURCE_COLUMNS
from rollbook.sources.store import ParquetStore
from rollbook.sources.tables import read_table
from tests.support.builders import stored_rows
from tests.support.compare import assert_same_rows
from tests.support.plain_ingest import table, table_name


@pytest.fixture
def stored(spark, odd_dir):
    return read_table(spark, odd_dir, "establishments")


def read_store(spark, output_dir):
    return spark.read.parquet(str(output_dir / "store")).drop("table_name", "load_id")


def test_compaction_writes_one_file_per_table_and_is_idempotent(
    spark, odd_dir, tmp_path
):
    compacted_df = maintenance.compact_snapshots(spark, odd_dir, str(tmp_path))
    assert len(list(tmp_path.rglob("*.parquet"))) == len(
        list(tmp_path.glob("store/table_name=*"))
    )
    assert_same_rows(repairs.compact(compacted_df), compacted_df)


def test_compaction_deduplicates_hot_keys_before_bucketing(
    spark, monkeypatch, many_partitions, tmp_path
):
    monkeypatch.setattr(repairs, "ROWS_PER_COMPACTED_FILE", 50)
    rows = [
        {"id": "hot", "nom_estab": f"name {n % 2}", "extraction_ts": f"{n:04}"}
        for n in range(1000)
    ]
    rows += [{"id": None, "extraction_ts": "0001"}] * 100
    rows += [{"id": str(n % 20), "extraction_ts": f"{n:04}"} for n in range(40)]
    expected = [
        ("hot", "name 0", "0998", 500),
        ("hot", "name 1", "0999", 500),
        (None, None, "0001", 100),
    ]
    expected += [(str(n), None, f"{n + 20:04}", 2) for n in range(20)]
    compacted_df = repairs.compact(stored_rows(spark, rows))
    assert_same_rows(
        compacted_df.select("id", "nom_estab", "extraction_ts", "n_copies"), expected
    )
    ParquetStore(spark, str(tmp_path)).append(compacted_df)
    assert len(list(tmp_path.rglob("*.parquet"))) == 1


def test_repaired_codes_are_stored_and_other_columns_are_unchanged(
    spark, odd_dir, stored, tmp_path
):
    result_df = maintenance.repair_numeric_codes(spark, odd_dir, str(tmp_path)).drop(
        "n_repaired"
    )
    store_df = read_store(spark, tmp_path)
    assert tuple(store_df.columns) == CANONICAL_COLUMNS
    assert_same_rows(store_df.select(result_df.columns), result_df)
    assert_same_rows(
        store_df.drop(*repairs.CODE_WIDTHS), stored.drop(*repairs.CODE_WIDTHS)
    )
    assert repairs.repair_codes(store_df).filter("n_repaired > 0").isEmpty()


def test_stored_text_repairs_match_repair_log(spark, odd_dir, tmp_path):
    repair_log = maintenance.repair_garbled_text(
        spark, odd_dir, str(tmp_path)
    ).collect()
    replacements = {
        (entry.column_name, entry.garbled): entry.repaired for entry in repair_log
    }
    assert {name for name, _ in replacements} <= set(SOURCE_COLUMNS)
    expected = [
        [replacements.get((name, value), value) for name, value in row.items()]
        for row in table(odd_dir, "establishments")
    ]
    assert_same_rows(read_store(spark, tmp_path), expected)


def test_schema_migration_adds_promoted_column_and_preserves_overflow(
    spark, odd_dir, stored, tmp_path
):
    result_df = maintenance.promote_extra_columns(spark, odd_dir, str(tmp_path)).drop(
        "n_filled"
    )
    store_df = read_store(spark, tmp_path)
    assert tuple(store_df.columns) == (*CANONICAL_COLUMNS, "horario")
    assert_same_rows(store_df.select(result_df.columns), result_df)
    changed_columns = [*repairs.V2_PROMOTIONS, "schema_version"]
    assert_same_rows(store_df.drop(*changed_columns), stored.drop(*changed_columns))


def test_rerouted_rows_are_stored_only_in_new_period_partition(
    spark, odd_dir, stored, tmp_path
):
    moves = maintenance.reroute_misdated_snapshots(
        spark, odd_dir, str(tmp_path)
    ).collect()
    period_mapping = {
        (move.source_file, move.old_period): move.new_period for move in moves
    }
    expected = []
    for row in table(odd_dir, "establishments"):
        period = period_mapping[row["source_file"], row["snapshot_period"]]
        expected.append(
            (table_name(period), *(row | {"snapshot_period": period}).values())
        )
    assert_same_rows(ParquetStore(spark, str(tmp_path / "store")).read(), expected)


def test_rollback_is_idempotent(spark, odd_dir, stored, tmp_path):
    maintenance.rollback_failed_loads(spark, odd_dir, str(tmp_path))
    store_df = read_store(spark, tmp_path)
    assert (
        0 < store_df.count() < stored.count() and store_df.exceptAll(stored).isEmpty()
    )
    assert_same_rows(
        repairs.roll_back_failed_loads(
            store_df, file_reports(read_table(spark, odd_dir, "run_reports"))
        ),
        store_df,
    )


def test_every_row_is_either_published_or_quarantined_unchanged(
    spark, odd_dir, stored, tmp_path
):
    maintenance.typed_establishments(spark, odd_dir, str(tmp_path))
    typed_df, quarantine_df = (
        spark.read.parquet(str(tmp_path / name)) for name in ("typed", "quarantine")
    )
    assert typed_df.count() + quarantine_df.count() == stored.count()
    assert (
        typed_df.dropna(subset=["id", "name", "activity", "state"]).count()
        == typed_df.count()
        > 0
    )
    assert quarantine_df.filter("problems = ''").isEmpty()
    assert quarantine_df.drop("problems").exceptAll(stored).isEmpty()


@pytest.mark.parametrize(
    "job", [maintenance.replace_reissued_files, maintenance.upsert_current_registry]
)
def test_applying_staged_files_is_idempotent(spark, odd_dir, tmp_path, job):
    first_result = job(spark, odd_dir, str(tmp_path)).drop("action").toArrow()
    assert_same_rows(job(spark, odd_dir, str(tmp_path)).drop("action"), first_result)


def test_compaction_partitions_wide_rows_by_byte_size(spark, monkeypatch):
    monkeypatch.setattr(repairs, "BYTES_PER_COMPACTED_FILE", 200_000)
    rows = [{"id": str(n % 1000), "nom_estab": "x" * 1400} for n in range(2000)]
    compacted_df = repairs.compact(stored_rows(spark, rows)).selectExpr(
        "spark_partition_id() AS task", "n_copies"
    )
    result = compacted_df.collect()
    assert [row.n_copies for row in result] == [2] * 1000
    assert max(Counter(row.task for row in result).values()) < 80
