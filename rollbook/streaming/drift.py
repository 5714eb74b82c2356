"""Detect schema drift in file headers and alert once per new finding."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rollbook.operators.drift import findings
from rollbook.operators.headers import Aliases
from rollbook.schema import DEFAULT_ALIASES
from rollbook.sources.keyed_table import KeyedTable
from rollbook.streaming.sinks import merge_and_log_new, start_foreach_batch

_FINDING_KEYS = ["kind", "column_name"]


class DriftWatcher:
    """Monitors staged files for header drift, counting each finding and alerting on its first occurrence."""

    def __init__(
        self, spark: SparkSession, folder: str, aliases: Aliases = DEFAULT_ALIASES
    ):
        self.spark = spark
        self.folder = folder
        self.aliases = aliases
        self._tally = KeyedTable(spark, f"{folder}/tally", _FINDING_KEYS)

    def start(self, files: DataFrame) -> list[StreamingQuery]:
        def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
            findings_df = findings(batch_df, self.aliases).selectExpr(
                *_FINDING_KEYS,
                "1L AS n_files",
                "struct(staged_at, file_id) AS first",
                "staged_at AS last",
            )
            agg_exprs = [
                F.sum("n_files").alias("n_files"),
                F.min("first").alias("first"),
                F.max("last").alias("last"),
            ]
            merge_and_log_new(
                self._tally, findings_df, agg_exprs, batch_id, f"{self.folder}/alerts"
            )

        headers = files.select("file_id", "staged_at", "header_cells")
        return [start_foreach_batch(headers, merge_batch, f"{self.folder}/checkpoint")]

    def tally(self) -> DataFrame:
        """Return each finding with its file count, first file ID, and first and last staging times."""
        return self._tally.read().selectExpr(
            *_FINDING_KEYS,
            "n_files",
            "first.file_id AS first_file_id",
            "first.staged_at AS first_staged_at",
            "last AS last_staged_at",
        )

    def alerts(self) -> DataFrame:
        """Return one alert per finding, with its earliest file in the batch where it first appeared."""
        alerts_df = self.spark.read.parquet(
            f"{self.folder}/alerts", recursiveFileLookup=True
        )
        return alerts_df.select(*_FINDING_KEYS, "first.file_id", "first.staged_at")
