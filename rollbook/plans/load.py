"""Load archives into the store: decode to staging, publish valid files and report every outcome.

A ZIP member is not splittable, so the task that reads it only decompresses it and writes unparsed
records. Staged Parquet is splittable, which distributes the expensive work on even the largest
archive across the cluster without a shuffle. Staging also validates each file before any of its
rows are published.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions import naming
from rollbook.functions.records import split_cells
from rollbook.operators import accounting
from rollbook.operators.harmonize import harmonize
from rollbook.operators.headers import Aliases
from rollbook.schema import DATASET, DEFAULT_ALIASES, NULL_TOKENS, UNKNOWN
from rollbook.sources import folders
from rollbook.sources.archives import BLOCK_BYTES, DEFAULT_ENCODING, read_records
from rollbook.sources.downloads import list_landed
from rollbook.sources.store import ParquetStore
from rollbook.workspace import ResumableStep, checkpoint, new_folder_path


@dataclass(frozen=True)
class ReadOptions:
    """Options for reading a portal's archives. ``block_bytes`` affects memory use, never results."""

    dataset: str = DATASET
    aliases: Aliases = field(default_factory=DEFAULT_ALIASES.copy)
    null_tokens: Sequence[str] = NULL_TOKENS
    encoding: str = DEFAULT_ENCODING
    block_bytes: int = BLOCK_BYTES


@dataclass(frozen=True)
class Staging:
    """Decoded archives: ``files`` has one row per archive, and ``rows`` holds their records as ``cells``.

    ``rows`` includes records read from an invalid file before its error was detected. Call ``release``
    to free the staged data once neither DataFrame is needed.
    """

    files: DataFrame
    rows: DataFrame
    options: ReadOptions
    release: Callable[[], None]

    def sound_files(self) -> DataFrame:
        return self.files.filter("fault IS NULL")

    def harmonized(self, extraction_ts: str) -> DataFrame:
        """Return the records of the valid archives in the canonical schema."""
        aliases = self.options.aliases
        null_tokens = self.options.null_tokens
        return harmonize(
            self.sound_files(), self.rows, extraction_ts, aliases, null_tokens
        )

    def publish(self, store: ParquetStore, extraction_ts: str, load_id: str) -> None:
        """Append the valid archives to the store and record their source URLs."""
        store.add_origins(self.sound_files(), load_id)
        store.append(self.harmonized(extraction_ts), load_id)

    def outcomes(self, *extra_columns: str) -> DataFrame:
        return accounting.decoded_outcomes(
            self.files, self.options.aliases, *extra_columns
        )


def stage_archives(
    archives: DataFrame,
    source_col: str,
    staging_dir: str,
    options: ReadOptions = ReadOptions(),
) -> Staging:
    """Decode each archive's data member into ``staging_dir``, or reuse the completed output there.

    ``archives`` has a ``url`` and a column named by ``source_col`` that holds the archive's path or bytes.
    ``source_file`` is the path if there is one, otherwise the URL. A null URL falls back to the path, in
    which case period and federation are parsed from the file name only, ignoring parent directories.
    An optional ``listed_period`` column overrides the archive's own period where it is not null.
    """
    is_path = dict(archives.dtypes)[source_col] == "string"
    with_source_file = archives.withColumn(
        "source_file", F.col(source_col if is_path else "url")
    )
    step = ResumableStep(
        archives.sparkSession,
        staging_dir,
        lambda: read_records(
            with_source_file,
            source_col,
            options.dataset,
            options.encoding,
            options.block_bytes,
        ),
    )
    files = step.rows.filter("row_no = 0").select("file_id", "file.*")
    name = F.coalesce("url", F.substring_index("source_file", "/", -1))
    periods = [F.col(column) for column in files.columns if column == "listed_period"]
    periods += [
        naming.period_from_name(name),
        naming.period_from_metadata("first_line"),
        F.lit(UNKNOWN),
    ]
    derived_columns = {
        "snapshot_period": F.coalesce(*periods),
        "federation": F.coalesce(
            naming.url_federation(name, options.dataset), F.lit(UNKNOWN)
        ),
        "url": F.coalesce("url", "source_file"),
        "header_cells": split_cells("header"),
    }
    rows = step.rows.filter("row_no > 0").select(
        "file_id", "row_no", split_cells("record").alias("cells")
    )
    return Staging(
        files.withColumns(derived_columns).drop("header", "first_line"),
        rows,
        options,
        step.release,
    )


def load_landed(
    landing_dir: str,
    store: ParquetStore,
    quarantine_dir: str,
    extraction_ts: str,
    options: ReadOptions = ReadOptions(),
    origins: DataFrame | None = None,
) -> DataFrame:
    """Append every valid archive under ``landing_dir`` to the store and return each file's outcome.

    Invalid files and their error messages are recorded in the table at ``quarantine_dir``. ``origins``
    optionally maps a ``path`` to its source ``url``; otherwise the path is used as the URL.
    """
    landed_files = list_landed(store.spark, landing_dir)
    if origins is None:
        archives = landed_files.withColumn("url", F.lit(None).cast("string"))
    else:
        archives = landed_files.join(origins.select("path", "url"), "path", "left")
    staging = stage_archives(
        archives, "path", new_folder_path(store.spark, "staging"), options
    )
    staging.publish(store, extraction_ts, folders.unique_name())
    outcomes = checkpoint(staging.outcomes())
    staging.release()
    invalid_files = outcomes.filter("error IS NOT NULL").select(
        "url", "source_file", "error", "message"
    )
    invalid_files.write.parquet(quarantine_dir, mode="append")
    accounting.log_problems(accounting.failed_files(outcomes), quarantine_dir)
    return outcomes
