"""File and directory utilities built on the session's configured Hadoop file systems."""

import hashlib
import re
from collections.abc import Iterator
from contextlib import closing, contextmanager
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# Writer options that force the _SUCCESS marker. Completion checks need it, and a cluster may disable it.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def unique_name() -> str:
    """Return a random name that is unique across runs and attempts."""
    return uuid4().hex[:16]


def fingerprint(path: str) -> str:
    """Return a short, deterministic hash of ``path``."""
    return hashlib.sha256(path.encode()).hexdigest()[:16]


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, so it resolves the same way on every node."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def create(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)


def children(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names directly under ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def total_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def is_completed(spark: SparkSession, folder: str) -> bool:
    """Return whether a Spark write to ``folder`` has committed."""
    return exists(spark, f"{folder}/_SUCCESS")


def list_completed(spark: SparkSession, folder: str) -> list[str]:
    """Return the subdirectories of ``folder`` that contain a committed Spark write."""
    return [
        name
        for name in children(spark, folder)
        if is_completed(spark, f"{folder}/{name}")
    ]


def move(spark: SparkSession, source: str, target: str) -> None:
    fs, source_path = _resolve_hadoop_path(spark, source)
    target_path = _resolve_hadoop_path(spark, target)[1]
    fs.mkdirs(target_path.getParent())
    if not fs.rename(source_path, target_path):
        raise OSError(f"Could not move {source} to {target}")


class OwnedFolder:
    """A directory with a unique random suffix. Only its creator knows the path, so only it can delete it."""

    def __init__(self, spark: SparkSession, prefix: str):
        self._spark = spark
        self.path = f"{prefix}-{unique_name()}"

    def remove(self) -> None:
        fs, hadoop_path = _resolve_hadoop_path(self._spark, self.path)
        fs.delete(hadoop_path, True)


@contextmanager
def _open_atomic_writer(spark: SparkSession, path: str) -> Iterator:
    """Yield an output stream to a hidden temp file, then atomically rename the file to ``path`` on success."""
    hadoop, (fs, hadoop_path) = spark._jvm.org.apache.hadoop.fs, _resolve_hadoop_path(
        spark, qualify_path(spark, path)
    )
    temp_path = hadoop.Path(hadoop_path.getParent(), f".{unique_name()}.part")
    with closing(fs.create(temp_path)) as stream:
        yield stream
    rename_options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    rename_options[0] = hadoop.Options.Rename.OVERWRITE
    hadoop.FileContext.getFileContext(hadoop_path.toUri(), fs.getConf()).rename(
        temp_path, hadoop_path, rename_options
    )


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file atomically."""
    with _open_atomic_writer(spark, path) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def merge_part_files(spark: SparkSession, folder: str, path: str) -> None:
    """Stream the part files of a Spark write into a single file, in partition order."""
    part_names = (name for name in children(spark, folder) if name.startswith("part-"))
    with _open_atomic_writer(spark, path) as stream:
        for name in sorted(part_names, key=lambda name: int(name.split("-")[1])):
            fs, part_path = _resolve_hadoop_path(spark, f"{folder}/{name}")
            with closing(fs.open(part_path)) as part:
                part.transferTo(stream)


def is_one_machine(spark: SparkSession) -> bool:
    return bool(re.match(r"local(\[|$)", spark.sparkContext.master))


def require_shared_storage(spark: SparkSession, folder: str) -> None:
    """On a cluster, raise if executors cannot read what the driver writes to a ``file:`` directory."""
    if is_one_machine(spark) or not qualify_path(spark, folder).startswith("file:"):
        return
    probe = OwnedFolder(spark, f"{folder}/_probe")
    write_text(spark, f"{probe.path}/marker", "shared")
    try:
        spark.read.option("ignoreMissingFiles", False).text(
            f"{probe.path}/marker"
        ).collect()
    except Py4JJavaError as error:
        raise RuntimeError(
            f"The executors cannot read {folder}; name a folder that all machines share"
        ) from error
    finally:
        probe.remove()
