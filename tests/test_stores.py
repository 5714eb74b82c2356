import pytest
from pyspark.sql import functions as F

from rollbook.schema import CANONICAL_COLUMNS
from rollbook.sources import folders
from rollbook.sources.keyed_table import KeyedTable
from rollbook.sources.store import CatalogStore, ParquetStore, open_store, write_store
from tests.support.builders import stored_rows
from tests.support.compare import assert_same_rows, to_sorted_rows


def periods(spark, *period_names):
    return stored_rows(spark, ({"snapshot_period": name} for name in period_names))


def pairs(spark, *rows):
    return spark.createDataFrame(list(rows), "key string, value int")


@pytest.mark.parametrize("sink", [" Table ", "PARQUET"])
def test_append_adds_rows_without_modifying_existing_files(spark, tmp_path, sink):
    store = open_store(spark, sink, str(tmp_path / "the store"))
    assert store.read().count() == 0
    assert store.append(periods(spark, "2020", "corte a", "corte_a", "")) == 4
    assert store.read().count() == 4
    mtimes = {path: path.stat().st_mtime_ns for path in tmp_path.rglob("*.parquet")}
    assert store.append(periods(spark, "2020")) == 1
    assert store.append(periods(spark)) == 0
    assert mtimes == {path: path.stat().st_mtime_ns for path in mtimes}
    assert to_sorted_rows(
        store.read().select("table_name", "snapshot_period", "federation")
    ) == [
        ("padron_2020", "2020", "09"),
        ("padron_2020", "2020", "09"),
        ("padron_corte_a", "corte a", "09"),
        ("padron_corte_a", "corte_a", "09"),
        ("padron_unknown", "", "09"),
    ]


def test_unknown_sink_is_rejected(spark, tmp_path):
    with pytest.raises(ValueError, match="Unknown sink"):
        open_store(spark, "csv", str(tmp_path))


def test_catalog_tables_are_queryable_by_name(spark, tmp_path):
    input_df = periods(spark, "2020", "2021")
    CatalogStore(spark, str(tmp_path), "by_name").append(
        input_df.select(input_df.columns[::-1])
    )
    table_df = spark.sql("SELECT * FROM by_name.padron_2020")
    assert table_df.dtypes == [(name, "string") for name in CANONICAL_COLUMNS]
    assert_same_rows(table_df, input_df.filter("snapshot_period = '2020'"))


def test_new_catalog_registers_tables_from_existing_store(spark, tmp_path):
    ParquetStore(spark, str(tmp_path)).append(periods(spark, "2020", "2020"))
    assert CatalogStore(spark, str(tmp_path), "adopted").register_tables() == [
        "padron_2020"
    ]
    assert spark.table("adopted.padron_2020").count() == 2


def test_append_rejects_table_registered_to_another_store(spark, tmp_path):
    CatalogStore(spark, str(tmp_path / "one"), "taken").append(periods(spark, "2020"))
    with pytest.raises(ValueError, match="another"):
        CatalogStore(spark, str(tmp_path / "two"), "taken").append(
            periods(spark, "2020")
        )


def test_append_is_idempotent_per_load_id(spark, tmp_path):
    store = ParquetStore(spark, str(tmp_path))
    for load_id in ("1", "2", "2"):
        store.append(periods(spark, "2020", "2021"), load_id)
    assert store.read().count() == 4


@pytest.mark.parametrize("sink", ["table", "parquet"])
def test_table_names_are_not_truncated_for_long_period_names(spark, tmp_path, sink):
    names = ["x" * 140, "x" * 400 + "a", "x" * 400 + "b"]
    store = open_store(spark, sink, str(tmp_path))
    store.append(periods(spark, *names))
    assert to_sorted_rows(store.read().select("table_name", "snapshot_period")) == [
        (f"padron_{n}", n) for n in names
    ]
    assert (
        CatalogStore(spark, str(tmp_path))
        .sql(f"SELECT * FROM padron_{names[1]}")
        .count()
        == 1
    )


def files(spark, *rows):
    return stored_rows(
        spark,
        (dict(zip(("source_file", "snapshot_period", "id"), row)) for row in rows),
    )


@pytest.mark.parametrize("moves_before_stop", [0, 1, 2, 3])
def test_replace_files_rewrites_only_affected_loads_and_recovers_from_crash(
    spark, tmp_path, monkeypatch, moves_before_stop
):
    store = CatalogStore(spark, str(tmp_path))
    store.append(files(spark, ("a", "2020", "old"), ("b", "2020", "kept")), "first")
    store.append(
        files(spark, ("a", "2020", "rerun"), ("c", "2021", "untouched")), "second"
    )
    unaffected_paths = list(tmp_path.glob("table_name=padron_2021/*/*.parquet"))
    reissued_df = files(spark, ("a", "2020", "new"))
    allowed_moves = iter([folders.move] * moves_before_stop)
    with monkeypatch.context() as patch, pytest.raises(StopIteration):
        patch.setattr(folders, "move", lambda *args: next(allowed_moves)(*args))
        store.replace_files(reissued_df, reissued_df)
    store.replace_files(files(spark), files(spark))
    assert to_sorted_rows(store.read().select("source_file", "id")) == [
        ("a", "new"),
        ("b", "kept"),
        ("c", "untouched"),
    ]
    assert (
        all(path.exists() for path in unaffected_paths)
        and len(list(tmp_path.glob("_superseded/*/old/*/*"))) == 2
    )


def test_replace_files_above_broadcast_limit_does_not_shuffle_retained_rows(
    spark, tmp_path, event_log, salted_joins
):
    store = ParquetStore(spark, str(tmp_path))
    retained_rows = [("b", "2020", str(i)) for i in range(2000)]
    store.append(files(spark, ("a", "2020", "old"), *retained_rows))
    reissued_df = files(spark, ("a", "2020", "new"))
    assert (
        event_log.rows_shuffled(lambda: store.replace_files(reissued_df, reissued_df))
        < len(retained_rows) / 10
    )
    assert_same_rows(
        store.read().select("source_file", "snapshot_period", "id"),
        [("a", "2020", "new"), *retained_rows],
    )


def test_write_store_does_not_overwrite_existing_store(spark, tmp_path):
    write_store(periods(spark, "2020"), str(tmp_path))
    with pytest.raises(FileExistsError):
        write_store(periods(spark, "2021"), str(tmp_path))


@pytest.mark.parametrize("max_changes", [1, 16])
def test_upsert_replaces_or_deletes_all_rows_for_a_key(spark, tmp_path, max_changes):
    table = KeyedTable(spark, str(tmp_path), ["key"], max_changes)
    table.upsert(pairs(spark, ("a", 1), ("a", 2), ("b", 1), ("c", 1), ("d", 1)))
    table.upsert(
        pairs(spark, ("a", 3), ("e", 1), ("e", 1)),
        clear=pairs(spark, ("a", 0), ("b", 0)),
    )
    table.upsert(pairs(spark, ("b", 2)), clear=pairs(spark, ("c", 0)))
    table.upsert(pairs(spark))
    assert to_sorted_rows(table.read()) == [
        ("a", 3),
        ("b", 2),
        ("d", 1),
        ("e", 1),
        ("e", 1),
    ]


@pytest.mark.parametrize("max_changes", [1, 16])
def test_merge_aggregates_each_version_exactly_once(spark, tmp_path, max_changes):
    table = KeyedTable(spark, str(tmp_path), ["key"], max_changes)
    for version, keys in ((0, "aab"), (1, "ac"), (1, "ac"), (2, "ab"), (3, "a")):
        table.merge(
            pairs(spark, *((key, 1) for key in keys)),
            [F.sum("value").alias("value")],
            version,
        )
    assert to_sorted_rows(table.read()) == [("a", 5), ("b", 2), ("c", 1)]


def test_upsert_ignores_replayed_versions(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    for version, value in ((0, 1), (1, 2), (1, 3), (0, 4)):
        table.upsert(pairs(spark, ("a", value)), version)
    assert to_sorted_rows(table.read()) == [("a", 2)]


def test_uncommitted_version_is_invisible_and_can_be_rewritten(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.upsert(pairs(spark, ("a", 1)), 0)
    table.upsert(pairs(spark, ("a", 2)), 1)
    max(tmp_path.glob("*/_SUCCESS")).unlink()
    assert to_sorted_rows(table.read()) == [("a", 1)]
    table.upsert(pairs(spark, ("a", 3)), 1)
    assert to_sorted_rows(table.read()) == [("a", 3)]
