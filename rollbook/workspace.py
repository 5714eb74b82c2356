"""Persist intermediate results on shared storage so they survive executor loss."""

import atexit
import shutil
import tempfile
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.expressions import quoted
from rollbook.sources import folders

# Small row groups let the next step split one task's output across many tasks.
_SMALL_ROW_GROUP_OPTIONS = {"parquet.block.size": 4 * 1024 * 1024}

_verified_shared_folders: set[str] = set()


def get_shared_folder(spark: SparkSession) -> str:
    """Return this application's folder under ``spark.checkpoint.dir``.

    A local session without that setting gets a temporary folder that lasts as long as the process.
    A cluster must name one, because its machines do not share their disks.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir() or ""
    if configured_dir and not current_dir.startswith(
        folders.qualify_path(spark, configured_dir).rstrip("/") + "/"
    ):
        sc.setCheckpointDir(configured_dir)
    elif not current_dir:
        if not folders.is_one_machine(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        temp_dir = tempfile.mkdtemp(prefix="rollbook-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        sc.setCheckpointDir(temp_dir)
    folder = sc.getCheckpointDir()
    if folder not in _verified_shared_folders:
        folders.require_shared_storage(spark, folder)
        _verified_shared_folders.add(folder)
    return folder


def new_folder_path(spark: SparkSession, prefix: str) -> str:
    """Return an unused path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{folders.unique_name()}"


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if set, otherwise a new path in the shared folder."""
    return output_dir or new_folder_path(spark, "output")


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def checkpoint_with_metric(
    df: DataFrame, metric: Column | None = None
) -> tuple[DataFrame, int]:
    """Checkpoint ``df`` and evaluate one aggregate, by default the row count, in the same pass."""
    observation = Observation()
    metric = F.count("*") if metric is None else metric
    checkpointed_df = checkpoint(df.observe(observation, metric.alias("value")))
    return checkpointed_df, observation.get.get("value") or 0


def save(
    df: DataFrame,
    path: str,
    partition_by: str | None = None,
    options: Mapping | None = None,
) -> DataFrame:
    """Write ``df`` to a new Parquet folder and read it back with the same schema."""
    df.write.options(**options or {}).parquet(path, partitionBy=partition_by)
    stored_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return stored_df.select(*map(quoted, df.columns)) if partition_by else stored_df


class ResumableStep:
    """A step whose result is computed only if no earlier attempt completed it.

    Each attempt writes to its own folder, so partial output from an interrupted attempt is never read.
    """

    def __init__(
        self, spark: SparkSession, step_dir: str, compute: Callable[[], DataFrame]
    ):
        completed = folders.list_completed(spark, step_dir)
        self._attempt = (
            None if completed else folders.OwnedFolder(spark, f"{step_dir}/attempt")
        )
        if self._attempt:
            self.rows = save(
                compute(),
                self._attempt.path,
                options=folders.SUCCESS_MARKER_OPTIONS | _SMALL_ROW_GROUP_OPTIONS,
            )
        else:
            self.rows = spark.read.parquet(f"{step_dir}/{completed[0]}")

    def release(self) -> None:
        """Delete the result if this attempt wrote it. Output from an earlier attempt is kept."""
        if self._attempt:
            self._attempt.remove()


def load_or_compute(
    spark: SparkSession, step_dir: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Return the saved result of a :class:`ResumableStep` that is never released."""
    return ResumableStep(spark, step_dir, compute).rows
