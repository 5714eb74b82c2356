"""Download archives to a landing directory from the executors, and list its contents."""

import hashlib
import logging
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import datetime
from http.client import HTTPException
from urllib.parse import quote
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.naming import file_name
from rollbook.functions.urls import strip_query_and_fragment
from rollbook.sources import folders
from rollbook.sources.task_files import (
    list_folder,
    open_seekable,
    write_atomic,
    is_modified_since,
)

log = logging.getLogger(__name__)

_BLOCK_BYTES = 1024 * 1024
_URL_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="
_OUTCOME_SCHEMA = """struct<
    attempts: int, n_bytes: bigint, sha256: string, download_error: string, request_errors: array<string>
>"""


class RequestFailedError(Exception):
    """A download request failed and may succeed on retry."""


@dataclass(frozen=True)
class FetchPolicy:
    """Retry, timeout and concurrency limits for requests to a portal.

    Retries use exponential backoff, doubling the wait after each failed attempt. ``connections`` is
    the maximum number of concurrent requests and defaults to one per core.
    """

    attempts: int = 3
    timeout_seconds: float = 120.0
    first_wait_seconds: float = 2.0
    connections: int | None = None

    def __post_init__(self):
        if self.attempts < 1:
            raise ValueError("A download needs at least one attempt")


def request_url(url: str, timeout_seconds: float) -> Iterator[bytes]:
    """Stream the response body from an HTTP, HTTPS or ``file:`` URL."""
    try:
        with urlopen(
            quote(url, safe=_URL_SAFE_CHARS), timeout=timeout_seconds
        ) as response:
            yield from iter(lambda: response.read(_BLOCK_BYTES), b"")
            if getattr(response, "length", 0):
                raise RequestFailedError(
                    "The connection closed before the end of the body"
                )
    except (OSError, HTTPException, ValueError) as error:
        raise RequestFailedError(str(error)) from error


def _replay_recorded_response(response: Row, attempt: int) -> Iterator[bytes]:
    if response["body"] is None:
        raise RequestFailedError("The portal does not serve this URL")
    if attempt <= response["failing_requests"]:
        raise RequestFailedError(f"Request {attempt} failed")
    yield response["body"]


def download(
    request: Callable[[int], Iterator[bytes]], path: str, policy: FetchPolicy
) -> dict:
    """Write the body streamed by ``request(attempt)`` to ``path``, with retries, and return the outcome."""
    outcome = {"request_errors": []}

    def track_size_and_checksum(blocks: Iterator[bytes]) -> Iterator[bytes]:
        digest, n_bytes = hashlib.sha256(), 0
        for block in blocks:
            digest.update(block)
            n_bytes += len(block)
            yield block
        outcome.update(n_bytes=n_bytes, sha256=digest.hexdigest(), download_error=None)

    for attempt in range(1, policy.attempts + 1):
        outcome["attempts"] = attempt
        try:
            write_atomic(path, track_size_and_checksum(request(attempt)))
            break
        except RequestFailedError as error:
            log.warning(
                "Attempt %d of %d for %s failed: %s",
                attempt,
                policy.attempts,
                path,
                error,
            )
            outcome["request_errors"].append(str(error))
            outcome["download_error"] = str(error)
            if attempt < policy.attempts:
                time.sleep(policy.first_wait_seconds * 2 ** (attempt - 1))
    return outcome


def _describe_existing_download(path: str) -> dict:
    with open_seekable(path) as file:
        sha256 = hashlib.file_digest(file, "sha256").hexdigest()
        return {
            "attempts": 0,
            "n_bytes": file.tell(),
            "sha256": sha256,
            "request_errors": [],
        }


def _landing_path(spark: SparkSession, landing_dir: str, url: str) -> Column:
    """Build a landing path with one directory per URL, so that identical file names never collide.

    The directories are spread across 256 shards to keep listings small. The URL's file name is preserved
    within file system limits: no control characters and at most 255 bytes.
    """
    folders.create(spark, landing_dir)
    folders.require_shared_storage(spark, landing_dir)
    # A leading "." or "_" would hide the file, and ".." would allow path traversal.
    name = F.regexp_replace(
        F.regexp_replace(file_name(url), r"\p{Cntrl}", "-"), "^[._]", "file$0"
    )
    truncated_name = F.concat(
        F.left(name, F.lit(40)), F.lit("~"), F.right(name, F.lit(20))
    )
    name = F.when(F.octet_length(name) <= 255, name).otherwise(truncated_name)
    root = F.lit(folders.qualify_path(spark, landing_dir))
    digest = F.sha2(url, 256)
    return F.concat_ws(
        "/", root, F.substring(digest, 1, 2), F.substring(digest, 3, 30), name
    )


def fetch_archives(
    links: DataFrame,
    landing_dir: str,
    policy: FetchPolicy = FetchPolicy(),
    portal: DataFrame | None = None,
    reuse_since: datetime | None = None,
) -> DataFrame:
    """Download each link's ``href`` to the landing directory, with retries.

    Adds ``path``, ``attempts``, ``n_bytes``, ``sha256``, ``download_error`` and all ``request_errors``.
    A failed link gets a null path and does not fail the job. Downloads run when the result is evaluated,
    so materialize it before reusing it. Task retries are safe because they rewrite the same files. Files
    downloaded since ``reuse_since`` are not requested again.

    ``portal`` holds recorded responses ``(url, failing_requests, body)`` to replay instead of making
    network requests.
    """

    def fetch(link: Row) -> dict:
        def request(attempt: int) -> Iterator[bytes]:
            if "body" in link:
                return _replay_recorded_response(link, attempt)
            return request_url(link["href"], policy.timeout_seconds)

        if reuse_since and is_modified_since(link["path"], reuse_since):
            return _describe_existing_download(link["path"])
        return download(request, link["path"], policy)

    spark = links.sparkSession
    link_columns = links.columns
    udf_columns = ["href", "path"]
    if portal is not None:
        responses = portal.select(
            F.col("url").alias("served"), "failing_requests", "body"
        )
        links = links.join(
            responses, strip_query_and_fragment("href") == F.col("served"), "left"
        )
        udf_columns += ["failing_requests", "body"]
    fetch_udf = F.udf(fetch, _OUTCOME_SCHEMA, useArrow=True).asNondeterministic()
    return (
        links.repartition(
            policy.connections or spark.sparkContext.defaultParallelism, "href"
        )
        .withColumn("path", _landing_path(spark, landing_dir, "href"))
        .withColumn("outcome", fetch_udf(F.struct(*udf_columns)))
        .withColumn(
            "path", F.when(F.col("outcome.download_error").isNull(), F.col("path"))
        )
        .select(*link_columns, "path", "outcome.*")
    )


def export_archives_to_landing(archives: DataFrame, landing_dir: str) -> DataFrame:
    """Export a table of ``(url, body)`` to the landing directory and return ``(url, path, n_bytes)``.

    As with :func:`fetch_archives`, the files are written when the result is evaluated.
    """

    def write_archive(path: str, body: bytes) -> str:
        write_atomic(path, [body])
        return path

    write_udf = F.udf(write_archive, "string", useArrow=True).asNondeterministic()
    path = _landing_path(archives.sparkSession, landing_dir, "url")
    return archives.select(
        "url",
        write_udf(path, "body").alias("path"),
        F.expr("bigint(length(body)) AS n_bytes"),
    )


def list_landed(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return ``path`` and ``n_bytes`` for every file under ``landing_dir``, listing subdirectories in parallel.

    Spark's ``binaryFile`` source would skip zero-byte files, which must be reported as corrupt.
    """
    schema = "path string, n_bytes bigint"

    def expand_directories(entries: DataFrame, recursive: bool) -> DataFrame:
        def list_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.drop_null()
                for entry in batch.to_pylist():
                    if entry["n_bytes"] is None and (
                        children := list_folder(entry["path"], recursive)
                    ):
                        yield pa.record_batch(list(zip(*children)), schema=batch.schema)

        listing = entries.mapInArrow(list_batches, schema)
        return listing.repartition(spark.sparkContext.defaultParallelism, "path")

    root = F.lit(folders.qualify_path(spark, landing_dir))
    root_entry = spark.range(0, 1, 1, 1).select(
        root.alias("path"), F.lit(None).cast("bigint").alias("n_bytes")
    )
    return expand_directories(
        expand_directories(root_entry, recursive=False), recursive=True
    ).dropna()
