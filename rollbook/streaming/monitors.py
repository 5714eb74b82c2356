"""Ingestion monitors for load sessions and run health.

Neither uses a watermark, since late data must not be dropped. Their state grows with the
number of loaded files and runs, not with the number of rows.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rollbook.functions.times import MICROS_PER_SECOND
from rollbook.operators.joins import join_lookup
from rollbook.operators.snapshots import select_fields
from rollbook.sources.keyed_table import KeyedTable
from rollbook.streaming.sinks import start_foreach_batch
from rollbook.workspace import checkpoint

_SLOT_KEYS = ["federation", "slot"]


class LoadSessionMonitor:
    """Groups each federation's incoming rows into ``sessions`` separated by an inactivity gap.

    A state table counts rows per file and time slot. A slot is as long as the gap, so it never spans
    two sessions, and a row can only affect sessions in its own slot and the two adjacent ones. Those
    are recomputed from their counts after each batch, which lets a late row merge two sessions.
    """

    def __init__(self, spark: SparkSession, folder: str, pause_seconds: int = 6 * 3600):
        self.folder = folder
        self.pause_seconds = pause_seconds
        self.sessions = KeyedTable(
            spark, f"{folder}/sessions", ["federation", "session_start"]
        )
        self._counts = KeyedTable(
            spark, f"{folder}/counts", ["federation", "slot", "source_file"]
        )

    def _slot(self, timestamp_col: str) -> Column:
        return F.expr(f"floor(unix_seconds({timestamp_col}) / {self.pause_seconds:d})")

    def start(self, establishments: DataFrame) -> list[StreamingQuery]:
        load_events = (
            select_fields(
                establishments, "federation", "source_file", "id", "load_time"
            )
            .filter("load_time IS NOT NULL")
            .withColumn("slot", self._slot("load_time"))
            .selectExpr(
                *self._counts.keys,
                *(
                    "load_time AS first",
                    "load_time AS last",
                    "1L AS n_rows",
                    "bigint(id IS NULL) AS n_without_id",
                ),
            )
        )
        return [
            start_foreach_batch(load_events, self._update, f"{self.folder}/checkpoint")
        ]

    def _update(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.sessions.has_version(batch_id):
            return
        agg_funcs = {
            "first": F.min,
            "last": F.max,
            "n_rows": F.sum,
            "n_without_id": F.sum,
        }
        agg_exprs = [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]
        counts = checkpoint(batch_df.groupBy(self._counts.keys).agg(*agg_exprs))
        self._counts.merge(counts, agg_exprs, batch_id)
        if not self.sessions.has_version():
            self.sessions.upsert(self._merge_slots(counts), batch_id)
            return

        session_slots = F.explode(
            F.sequence(self._slot("session_start"), self._slot("session_end"))
        )
        nearby_slots = counts.selectExpr(
            "federation", "explode(sequence(slot - 1, slot + 1)) AS slot"
        ).distinct()
        sessions = (
            self.sessions.read()
            .select(*self.sessions.keys, "session_end")
            .withColumn("slot", session_slots)
        )
        affected_sessions = checkpoint(
            sessions.join(nearby_slots, _SLOT_KEYS, "left_semi").drop("slot").distinct()
        )
        slots = (
            affected_sessions.select("federation", session_slots.alias("slot"))
            .union(counts.select(_SLOT_KEYS))
            .distinct()
        )
        affected_counts = checkpoint(
            join_lookup(self._counts.read(), slots, _SLOT_KEYS, "left_semi")
        )
        self.sessions.upsert(
            self._merge_slots(affected_counts), batch_id, clear=affected_sessions
        )

    def _merge_slots(self, counts: DataFrame) -> DataFrame:
        # The window has one row per slot, so its size is bounded by the time range, not by data volume.
        slot_window = Window.partitionBy("federation").orderBy("slot")
        gap_micros = F.unix_micros("first") - F.unix_micros(
            F.lag("last").over(slot_window)
        )
        is_session_start = gap_micros.isNull() | (
            gap_micros > self.pause_seconds * MICROS_PER_SECOND
        )
        session_starts = (
            counts.groupBy("federation", "slot")
            .agg(F.min("first").alias("first"), F.max("last").alias("last"))
            .withColumn("opens", F.when(is_session_start, F.col("first")))
            .select(
                "federation",
                "slot",
                F.max("opens").over(slot_window).alias("session_start"),
            )
        )
        return (
            counts.join(session_starts, ["federation", "slot"])
            .groupBy("federation", "session_start")
            .agg(
                F.max("last").alias("session_end"),
                F.sum("n_rows").alias("n_rows"),
                F.countDistinct("source_file").alias("n_files"),
                F.sum("n_without_id").alias("n_without_id"),
            )
        )


class RunHealthMonitor:
    """Aggregates run reports over sliding seven-day ``windows``, one starting at each UTC midnight.

    A window sets ``alert`` if fewer than ``min_percent`` of its expected files were processed.
    Reports are deduplicated by run ID. The recommended settings keep that state in RocksDB.
    """

    def __init__(self, spark: SparkSession, folder: str, min_percent: int = 90):
        self.folder = folder
        self.min_percent = min_percent
        self.windows = KeyedTable(spark, f"{folder}/windows", ["window_start"])

    def start(self, reports: DataFrame) -> list[StreamingQuery]:
        sum_cols = ("expected_files", "processed_files", "written_rows")
        alert = 100 * F.col("processed_files") < self.min_percent * F.col(
            "expected_files"
        )
        windows = (
            reports.select("run_id", "started_at", "finished_at", *sum_cols)
            .dropDuplicates(["run_id"])
            .groupBy(
                F.window("started_at", "7 days", "1 day")["start"].alias("window_start")
            )
            .agg(
                F.count("*").alias("n_runs"),
                *(F.sum(name).alias(name) for name in sum_cols),
                F.count_if(F.isnull("finished_at")).alias("n_unfinished"),
            )
            .withColumn("alert", alert)
        )
        return [
            start_foreach_batch(
                windows, self.windows.upsert, f"{self.folder}/checkpoint"
            )
        ]
