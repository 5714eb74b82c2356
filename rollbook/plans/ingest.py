"""End-to-end ingestion, from catalog pages or a list of links to snapshot tables and a run report.

A run checkpoints the result of every step in its own directory::

    links/                   all anchors that point to an archive
    badges/                  pages whose count badge failed validation
    manifest/                the selected links, numbered in page order
    run/                     the run's id, start time and link counts
    waves/<first>-<last>/    a batch of consecutive links (a wave), processed in these steps:
        downloads/           each link's landing path or download error
        staging/             decoded records and each archive's validation result, until published
        outcomes/            written last, marking the wave as complete

Restarting a run with the same directory skips completed steps. Publishing is the only step that
can run twice. It is idempotent, writing the same staged rows under the same load id, so every link
is stored exactly once.
"""

import logging
import secrets
from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollbook.operators import accounting, manifest
from rollbook.plans.load import ReadOptions, Staging, stage_archives
from rollbook.sources import folders, reports
from rollbook.sources.downloads import FetchPolicy, fetch_archives
from rollbook.sources.store import open_store
from rollbook.workspace import new_folder_path, load_or_compute

log = logging.getLogger(__name__)

_BYTES_PER_TASK = 32 * 1024 * 1024

# Placeholder wave for a run with no links, so that the empty outcomes still have a schema.
_NO_LINKS = (0, 0)


@dataclass(frozen=True)
class IngestOptions:
    """Output locations and link selection options for an ingest run.

    ``sink`` is ``table``, for catalog tables in ``database`` backed by ``store_dir``, or ``parquet``.
    ``strict_names`` accepts only archives with an eight-digit date. Set ``run_dir`` to make the run
    resumable. ``extraction_ts`` is added to every row and defaults to the run's start time.
    ``links_per_wave`` limits the work lost on interruption and keeps a wave's layouts broadcastable.
    """

    landing_dir: str
    store_dir: str
    report_dir: str
    sink: str = "table"
    database: str | None = None
    federations: manifest.Federations = None
    max_files: int | None = None
    strict_names: bool = False
    run_dir: str | None = None
    extraction_ts: str | None = None
    links_per_wave: int = 50_000
    fetch: FetchPolicy = FetchPolicy()
    read: ReadOptions = ReadOptions()


def _balance_by_size(downloads: DataFrame) -> DataFrame:
    """Repartition a wave's downloaded archives to balance bytes per task, largest archives first.

    The window only processes one small row per link in the wave.
    """
    total_bytes = downloads.agg(F.sum("n_bytes")).first()[0] or 0
    n_tasks = max(
        downloads.sparkSession.sparkContext.defaultParallelism,
        total_bytes // _BYTES_PER_TASK,
    )
    size_window = Window.partitionBy(F.isnull("path")).orderBy(
        F.desc("n_bytes"), "link_no"
    )
    preceding_bytes = F.sum("n_bytes").over(size_window) - F.col("n_bytes")
    return (
        downloads.filter("path IS NOT NULL")
        .withColumn(
            "task", F.floor(preceding_bytes / (total_bytes + 1) * n_tasks).cast("int")
        )
        .repartitionById(n_tasks, "task")
        .selectExpr("link_no", "href AS url", "path", "listed_period", "request_errors")
    )


class IngestRun:
    """A resumable ingest of a ``listing``, which holds either rendered pages or a list of links.

    Pages have ``page_id``, ``url`` and ``html``. See ``manifest.normalize_link_list`` for the list format.
    Creating the run builds the manifest, or loads the existing one from ``options.run_dir``. ``portal``
    optionally provides recorded responses to replay instead of making network requests.
    """

    def __init__(
        self,
        listing: DataFrame,
        options: IngestOptions,
        portal: DataFrame | None = None,
    ):
        self.spark = listing.sparkSession
        self.options = options
        self.store = open_store(
            self.spark,
            options.sink,
            options.store_dir,
            options.database,
            options.read.dataset,
        )
        self._portal = portal
        self._folder = options.run_dir or new_folder_path(self.spark, "run")
        self._plan(listing, started_at=datetime.now(UTC))

    def _step(self, name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        return load_or_compute(self.spark, f"{self._folder}/{name}", compute)

    def _discover(self, pages: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the pages' deduplicated archive links and any count badge problems."""
        dataset = self.options.read.dataset
        strict = self.options.strict_names

        def find_links() -> DataFrame:
            return manifest.filter_archive_anchors(
                manifest.extract_anchors(pages), dataset, strict
            )

        def find_badge_problems() -> DataFrame:
            return accounting.badge_count_problems(
                manifest.validate_link_counts(pages, anchors, dataset)
            )

        anchors = self._step("links", find_links)
        problems = self._step("badges", find_badge_problems)
        return (
            manifest.dedupe_links(anchors, dataset).withColumn(
                "listed_period", F.lit(None).cast("string")
            ),
            problems,
        )

    def _plan(self, listing: DataFrame, started_at: datetime) -> None:
        options = self.options
        if "html" in listing.columns:
            links, self._badges = self._discover(listing)
            mismatches = self._badges.agg(
                F.count_if(F.col("cause") == "mismatch")
            ).scalar()
        else:
            links, self._badges, mismatches = (
                manifest.normalize_link_list(listing, options.read.dataset),
                None,
                F.lit(0),
            )

        def build_run_metadata() -> DataFrame:
            return self.manifest.agg(
                F.lit(secrets.randbits(53)).cast("bigint").alias("run_id"),
                F.lit(started_at.isoformat()).alias("started_at"),
                links.agg(F.count("*")).scalar().alias("discovered_links"),
                F.count("*").alias("selected_links"),
                mismatches.alias("badge_mismatches"),
            )

        self.manifest = self._step(
            "manifest",
            lambda: manifest.select_links(
                links, options.federations, options.max_files
            ),
        )
        self._facts = self._step("run", build_run_metadata).first().asDict()

    @property
    def run_id(self) -> int:
        return self._facts["run_id"]

    @property
    def selected_links(self) -> int:
        return self._facts["selected_links"]

    def load_wave(self, max_links: int | None = None) -> bool:
        """Resume the interrupted wave if there is one, otherwise load the next wave.

        Returns False if there was nothing left to do.
        """
        first, last = self._next_wave(max_links or self.options.links_per_wave)
        if first > self.selected_links:
            return False
        self._wave_outcomes(first, last)
        log.info("Finished links %d to %d of %d", first, last, self.selected_links)
        return True

    def finish(self) -> "IngestRun":
        """Load all remaining links and write the report. Failed files do not abort the run."""
        while self.load_wave():
            pass
        report_dir = self.options.report_dir
        run_id = self.run_id
        if not reports.is_published(self.spark, report_dir, run_id):
            outcomes = self.outcomes()
            problems = reports.write_problems(
                report_dir, run_id, self._problems(outcomes)
            )
            accounting.log_problems(problems, f"{report_dir}/problems")
            reports.publish_run(
                report_dir,
                self._facts | {"finished_at": datetime.now(UTC).isoformat()},
                outcomes,
            )
            log.info("Wrote the report of run %d to %s", run_id, report_dir)
        return self

    def outcomes(self) -> DataFrame:
        """Return the outcome of each link in a started wave, with its ``link_no`` and ``request_errors``."""
        waves = self._waves() or [_NO_LINKS]
        return reduce(
            DataFrame.unionByName, (self._wave_outcomes(*wave) for wave in waves)
        )

    def _problems(self, outcomes: DataFrame) -> DataFrame:
        problems = accounting.failed_request_problems(outcomes).union(
            accounting.failed_files(outcomes)
        )
        return problems if self._badges is None else problems.union(self._badges)

    def _waves(self) -> list[tuple[int, ...]]:
        names = folders.children(self.spark, f"{self._folder}/waves")
        return sorted(tuple(map(int, name.split("-"))) for name in names)

    def _wave_folder(self, first: int, last: int) -> str:
        return f"{self._folder}/waves/{first}-{last}"

    def _next_wave(self, max_links: int) -> tuple[int, int]:
        if max_links < 1:
            raise ValueError("A wave needs at least one link")
        first, last = max(self._waves(), default=_NO_LINKS)
        if last and not folders.list_completed(
            self.spark, f"{self._wave_folder(first, last)}/outcomes"
        ):
            return first, last
        return last + 1, min(last + max_links, self.selected_links)

    def _wave_outcomes(self, first: int, last: int) -> DataFrame:
        options = self.options
        wave_dir = self._wave_folder(first, last)

        def download() -> DataFrame:
            links = self.manifest.filter(F.col("link_no").between(first, last))
            links = links.select("link_no", "href", "federation", "listed_period")
            prior_attempts = folders.children(self.spark, f"{wave_dir}/downloads")
            reuse_since = (
                datetime.fromisoformat(self._facts["started_at"])
                if prior_attempts
                else None
            )
            return fetch_archives(
                links, options.landing_dir, options.fetch, self._portal, reuse_since
            )

        def load() -> DataFrame:
            downloads = load_or_compute(self.spark, f"{wave_dir}/downloads", download)
            staging = stage_archives(
                _balance_by_size(downloads), "path", f"{wave_dir}/staging", options.read
            )
            pending_cleanup.append(staging)
            extraction_ts = options.extraction_ts or self._facts["started_at"]
            staging.publish(self.store, extraction_ts, f"run-{self.run_id}-{first}")
            failures = accounting.failed_download_outcomes(
                downloads, "link_no", "request_errors"
            )
            return staging.outcomes("link_no", "request_errors").unionByName(failures)

        pending_cleanup: list[Staging] = []
        outcomes = load_or_compute(self.spark, f"{wave_dir}/outcomes", load)
        for published_staging in pending_cleanup:
            published_staging.release()
        return outcomes


def ingest(
    listing: DataFrame, options: IngestOptions, portal: DataFrame | None = None
) -> IngestRun:
    """Run an ingest of pages or links to completion, or resume the one in ``options.run_dir``."""
    return IngestRun(listing, options, portal).finish()
