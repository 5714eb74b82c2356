"""Tests that physical plans scale to large inputs."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from rollbook import workspace
from rollbook.cli import discover_jobs
from rollbook.jobs import FIXED_TIMESTAMP, analytics, links, maintenance
from rollbook.operators.harmonize import harmonize
from rollbook.sources import folders
from rollbook.sources.store import ParquetStore
from rollbook.sources.tables import read_table
from tests.support.builders import stored_rows


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def get_scanned_columns(plan):
    schemas = re.findall(r"ReadSchema: struct<(.*)>", plan)
    return {field.split(":")[0] for schema in schemas for field in schema.split(",")}


@pytest.mark.slow
@pytest.mark.parametrize("name", discover_jobs())
def test_every_job_accepts_empty_tables(spark, empty_dir, name):
    assert len(discover_jobs()[name](spark, empty_dir).collect()) == (
        name == "ingest_run_report"
    )


def test_event_log_captures_cross_join_upstream_of_materialized_result(
    spark, event_log, tmp_path
):
    workspace.save(
        spark.range(3).crossJoin(spark.range(3).toDF("other")), str(tmp_path / "pairs")
    ).collect()
    assert ["BroadcastNestedLoopJoin" in plan for plan in event_log.new_plans()] == [
        True,
        False,
    ]


def test_compaction_uses_single_shuffle(spark, small_dir, event_log):
    maintenance.compact_snapshots(spark, small_dir)
    (write_plan,) = (plan for plan in event_log.new_plans() if "WriteFiles" in plan)
    assert write_plan.count("Exchange") == 1


def test_limit_links_uses_top_k_instead_of_global_sort(spark, small_dir, plan_of):
    plan = plan_of(links.limit_links(spark, small_dir))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_harmonize_uses_broadcast_join_without_shuffle(
    spark, small_dir, plan_of, many_partitions
):
    files_df, rows_df = (
        read_table(spark, small_dir, name) for name in ("raw_files", "raw_rows")
    )
    plan = plan_of(harmonize(files_df, rows_df, FIXED_TIMESTAMP))
    assert (
        "BroadcastHashJoin" in plan
        and "hashpartitioning" not in plan
        and "Python" not in plan
    )


def test_analytics_jobs_prune_unused_columns(spark, small_dir, plan_of):
    plan = plan_of(analytics.cohort_survival(spark, small_dir))
    assert get_scanned_columns(plan) == {"id", "snapshot_period", "codigo_act"}
    assert "PushedFilters: [IsNotNull(id)" in plan
    assert "body" not in get_scanned_columns(
        plan_of(links.backfill_manifest(spark, small_dir))
    )


def test_table_name_filter_prunes_partitions(spark, tmp_path, plan_of):
    store = ParquetStore(spark, str(tmp_path))
    store.append(
        stored_rows(spark, [{"snapshot_period": "2020"}, {"snapshot_period": "2021"}])
    )
    plan = plan_of(store.read().filter(F.col("table_name") == "padron_2020"))
    assert re.search(r"PartitionFilters: .*padron_2020", plan)


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in workspace.new_folder_path(
        spark, "test"
    )


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_cluster_rejects_local_path_unreadable_by_executors(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(folders, "is_one_machine", lambda spark: False)
    folders.require_shared_storage(spark, str(tmp_path))
    assert not list(tmp_path.iterdir())

    def simulate_driver_only_file(reader, path):
        df = reader.load(path, "text")
        Path(path).unlink()
        return df

    monkeypatch.setattr(type(spark.read), "text", simulate_driver_only_file)
    with pytest.raises(RuntimeError, match="all machines share"):
        folders.require_shared_storage(spark, str(tmp_path))


@pytest.mark.parametrize(
    "name",
    [
        "append_release_to_history",
        "promote_extra_columns",
        "reopen_snapshot_tables",
        "repair_garbled_text",
        "repair_numeric_codes",
        "replace_reissued_files",
        "route_snapshot_tables",
        "ingest_backfill",
    ],
)
def test_store_write_plan_has_no_sort(spark, odd_dir, event_log, monkeypatch, name):
    class WriteCompleted(Exception):
        """Raised to stop the job after it writes to the store."""

    original_write = ParquetStore._write

    def write_and_stop(*args):
        assert original_write(*args) > 0
        raise WriteCompleted

    monkeypatch.setattr(ParquetStore, "_write", write_and_stop)
    with pytest.raises(WriteCompleted):
        discover_jobs()[name](spark, odd_dir)
    assert (
        "Sort"
        not in [plan for plan in event_log.new_plans() if "WriteFiles" in plan][-1]
    )
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"
