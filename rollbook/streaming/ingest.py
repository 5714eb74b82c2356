"""Incrementally ingest archives from a landing directory, each exactly once.

The landing directory is listed in parallel, and new files are appended to an arrivals log that the stream
reads. Spark's built-in file source would list files on a single node and skip empty files.
"""

import math
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rollbook.operators import accounting
from rollbook.plans.load import ReadOptions, stage_archives
from rollbook.sources import folders
from rollbook.sources.downloads import list_landed
from rollbook.sources.keyed_table import KeyedTable
from rollbook.sources.store import ParquetStore
from rollbook.streaming.sinks import await_all, start_foreach_batch
from rollbook.workspace import checkpoint_with_metric

BATCH_BYTES = 64 * 1024**3

_ARRIVAL_SCHEMA = "path string, url string"
# Fixed overhead added to each file's size, so batches of many small files are also bounded.
_FILE_OVERHEAD_BYTES = 1024 * 1024


class IncrementalIngest:
    """Appends landed archives to a store in batches of about ``batch_bytes``. Bad archives do not fail the stream.

    Each batch is published under its own load ID, so a replay after a crash overwrites the first attempt
    without duplicating rows. Load IDs include a random stream ID persisted in the state directory, so
    a stream restarted with fresh state in the same location does not overwrite earlier loads.
    """

    def __init__(
        self,
        store: ParquetStore,
        state_dir: str,
        options: ReadOptions = ReadOptions(),
        extraction_ts: str | None = None,
        batch_bytes: int = BATCH_BYTES,
    ):
        self.spark = store.spark
        self.store = store
        self.state_dir = folders.qualify_path(store.spark, state_dir)
        self.options = options
        self.extraction_ts = extraction_ts
        self.batch_bytes = batch_bytes
        self.outcomes = KeyedTable(
            store.spark, f"{self.state_dir}/outcomes", ["source_file"]
        )
        self._arrivals_dir = f"{self.state_dir}/arrivals"
        folders.create(self.spark, self._arrivals_dir)

    def announce(self, landed_files: DataFrame) -> None:
        """Append new files (``path``, ``n_bytes``, optional ``url``) to the arrivals log, one log file per batch."""
        logged_files = self.spark.read.schema(_ARRIVAL_SCHEMA).parquet(
            self._arrivals_dir
        )
        new_files, n_bytes = checkpoint_with_metric(
            landed_files.join(logged_files, "path", "left_anti"),
            F.sum(F.col("n_bytes") + _FILE_OVERHEAD_BYTES),
        )
        if n_bytes:
            new_files.repartition(math.ceil(n_bytes / self.batch_bytes)).write.parquet(
                self._arrivals_dir, mode="append"
            )

    def start(self) -> list[StreamingQuery]:
        """Start a streaming query that loads the unprocessed files in the arrivals log."""
        stream_id_path = f"{self.state_dir}/stream_id"
        if not folders.exists(self.spark, stream_id_path):
            folders.write_text(self.spark, stream_id_path, folders.unique_name())
        stream_id = folders.read_text(self.spark, stream_id_path)

        def load_batch(batch_df: DataFrame, batch_id: int) -> None:
            if self.outcomes.has_version(batch_id):
                return
            archives = batch_df.repartition(
                self.spark.sparkContext.defaultParallelism, "path"
            )
            staging = stage_archives(
                archives, "path", f"{self.state_dir}/staging/{batch_id}", self.options
            )
            extraction_ts = self.extraction_ts or datetime.now(UTC).isoformat()
            staging.publish(self.store, extraction_ts, f"stream-{stream_id}-{batch_id}")
            accounting.log_problems(
                accounting.failed_files(staging.outcomes()), self.outcomes.folder
            )
            self.outcomes.upsert(staging.outcomes(), batch_id)
            staging.release()

        arrivals = (
            self.spark.readStream.schema(_ARRIVAL_SCHEMA)
            .option("maxFilesPerTrigger", 1)
            .parquet(self._arrivals_dir)
        )
        return [
            start_foreach_batch(arrivals, load_batch, f"{self.state_dir}/checkpoint")
        ]

    def catch_up(self, landing_dir: str) -> None:
        """Load the files that have arrived under ``landing_dir`` since the last call. Each path is loaded only once."""
        self.announce(list_landed(self.spark, landing_dir))
        await_all(self.start())
