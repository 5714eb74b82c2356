"""Jobs that backfill the streaming tables by replaying a stored table across query restarts."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.sources.tables import read_aliases, read_table
from rollbook.streaming.drift import DriftWatcher
from rollbook.streaming.links import LinkWatcher
from rollbook.streaming.monitors import LoadSessionMonitor, RunHealthMonitor
from rollbook.streaming.registry import CurrentRegistry
from rollbook.streaming.replay import replay
from rollbook.workspace import resolve_output_folder


def stream_new_links(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream page anchors, enqueue each extracted archive link once, and return the known links."""
    watcher = LinkWatcher(spark, resolve_output_folder(spark, output_dir))
    replay(
        read_table(spark, data_dir, "page_anchors"),
        f"{watcher.folder}/replay",
        watcher.start,
    )
    return watcher.known()


def stream_schema_drift(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream staged files, alert once per kind of header drift, and return the drift counts."""
    watcher = DriftWatcher(
        spark, resolve_output_folder(spark, output_dir), read_aliases(spark, data_dir)
    )
    replay(
        read_table(spark, data_dir, "raw_files"),
        f"{watcher.folder}/replay",
        watcher.start,
    )
    return watcher.tally()


def stream_current_registry(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream establishments into a table of the latest record per business, and return that table."""
    registry = CurrentRegistry(spark, resolve_output_folder(spark, output_dir))
    replay(
        read_table(spark, data_dir, "establishments"),
        f"{registry.folder}/replay",
        registry.start,
    )
    return registry.read()


def stream_load_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sessionize incoming rows by federation, and return the load sessions."""
    monitor = LoadSessionMonitor(spark, resolve_output_folder(spark, output_dir))
    replay(
        read_table(spark, data_dir, "establishments"),
        f"{monitor.folder}/replay",
        monitor.start,
    )
    return monitor.sessions.read()


def stream_run_health(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate run reports over sliding one-week windows, flagging windows with low completeness."""
    monitor = RunHealthMonitor(spark, resolve_output_folder(spark, output_dir))
    replay(
        read_table(spark, data_dir, "run_reports"),
        f"{monitor.folder}/replay",
        monitor.start,
    )
    return monitor.windows.read()
