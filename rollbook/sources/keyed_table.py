"""A merge-on-read Parquet table whose upsert cost is proportional to the size of the change."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.operators.joins import broadcast_if_small, join_lookup, materialize_lookup
from rollbook.sources import folders
from rollbook.workspace import checkpoint

_FULL, _CHANGES = "full", "changes"


class KeyedTable:
    """A versioned table of keyed rows, stored as a full version followed by delta versions.

    Each version is a single Spark write that becomes visible atomically on commit. Writing an
    existing version is a no-op, so batch replays are idempotent. After ``max_changes`` deltas,
    the next upsert compacts the table into a new full version, and earlier versions are no
    longer read. Assumes non-null keys and a single writer at a time.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str],
        max_changes: int = 16,
    ):
        self.spark = spark
        self.folder = folder
        self.keys = list(keys)
        self.max_changes = max_changes

    def replace(self, df: DataFrame, version: int | None = None) -> None:
        """Overwrite the table with ``df``."""
        self._write(df.withColumn("_cleared", F.lit(False)), _FULL, version)

    def upsert(
        self, df: DataFrame, version: int | None = None, clear: DataFrame | None = None
    ) -> None:
        """Upsert ``df``, replacing all existing rows with matching keys.

        Existing rows for the keys in ``clear`` are also deleted, whether or not ``df`` replaces them.
        """
        changes = df.withColumn("_cleared", F.lit(False))
        if clear is not None:
            tombstones = clear.select(*self.keys, F.lit(True).alias("_cleared"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        versions = self._live_versions()
        if len(versions) > self.max_changes:
            changes = checkpoint(changes)
            unchanged = join_lookup(
                self.read(),
                changes.select(self.keys).distinct(),
                self.keys,
                "left_anti",
            )
            self.replace(
                changes.filter("NOT _cleared").drop("_cleared").unionByName(unchanged),
                version,
            )
        else:
            self._write(changes, _CHANGES if versions else _FULL, version)

    def merge(self, df: DataFrame, agg_exprs: Sequence[Column], version: int) -> None:
        """Aggregate ``df`` into a table with one row per key, writing only the affected keys.

        ``agg_exprs`` has one aggregate per non-key column, and each must be able to re-aggregate its
        own output. A stream that merges its micro-batches this way can be stateless.
        """
        if self.has_version(version):
            return
        merged = df.groupBy(self.keys).agg(*agg_exprs)
        versions = self._live_versions()
        if versions:
            updates, is_small = materialize_lookup(merged)
            matched = self._scan(versions).join(
                F.broadcast(updates) if is_small else updates, self.keys, "left_semi"
            )
            latest = matched.groupBy(self.keys).agg(
                F.max_by(F.struct(*updates.columns), "_version").alias("row")
            )
            merged = (
                updates.union(latest.select("row.*")).groupBy(self.keys).agg(*agg_exprs)
            )
        self.upsert(merged, version)

    def known_keys(self, df: DataFrame) -> DataFrame:
        """Return the keys of ``df`` found in a merged table. Scans the table, with no shuffle if ``df`` is small."""
        stored_keys = self._scan(self._live_versions()).select(self.keys)
        return stored_keys.join(
            broadcast_if_small(df.select(self.keys)), self.keys, "left_semi"
        )

    def has_version(self, version: int = 0) -> bool:
        """Return whether ``version`` or a later version has been committed."""
        return version < self._next_version()

    def read(self) -> DataFrame:
        """Return each key's rows from the latest version that contains the key, excluding tombstones."""
        versions = self._live_versions()
        if not versions:
            raise FileNotFoundError(f"Nothing has been written to {self.folder}")
        df = self._scan(versions)
        columns = df.drop("_version", "_cleared").columns
        if len(versions) > 1:
            latest = (
                self._scan(versions[1:])
                .groupBy(self.keys)
                .agg(F.max("_version").alias("_newest"))
            )
            df = join_lookup(df, latest, self.keys, "left", stored=True).filter(
                "(_version < _newest) IS NOT TRUE"
            )
        return df.filter("NOT _cleared").select(columns)

    def _scan(self, versions: list[str]) -> DataFrame:
        paths = [f"{self.folder}/{name}" for name in versions]
        return self.spark.read.option("basePath", self.folder).parquet(*paths)

    def _live_versions(self) -> list[str]:
        """Return the directory names of the latest full version and its subsequent deltas, oldest first."""
        versions = []
        for name in reversed(folders.children(self.spark, self.folder)):
            if folders.is_completed(self.spark, f"{self.folder}/{name}"):
                versions.insert(0, name)
                if name.endswith(_FULL):
                    break
        return versions

    def _next_version(self) -> int:
        versions = self._live_versions()
        return (
            int(versions[-1].removeprefix("_version=").split("-")[0]) + 1
            if versions
            else 0
        )

    def _write(self, df: DataFrame, kind: str, version: int | None) -> None:
        next_version = self._next_version()
        version = next_version if version is None else version
        if version < next_version:
            # Force evaluation with a no-op write: a stream only commits state for evaluated batches.
            df.write.format("noop").mode("append").save()
        else:
            path = (
                f"{self.folder}/_version={version:012d}-{folders.unique_name()}-{kind}"
            )
            df.write.options(**folders.SUCCESS_MARKER_OPTIONS).parquet(path)
