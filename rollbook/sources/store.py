"""The snapshot store: a partitioned Parquet directory, optionally exposed as catalog tables.

Data is partitioned as ``<folder>/table_name=<period's table>/load_id=<load>/``. One Spark job writes
all periods of a load, and each partition is committed with a single rename. An archive belongs to one
period, so it becomes visible atomically. Readers ignore the store's other directories::

    _origins/     the origin URL of each source file
    _pending/     file replacements that are staged but not yet committed
    _superseded/  loads rewritten by replacements, retained until the store's owner deletes them
"""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from rollbook.functions.expressions import quoted
from rollbook.functions.naming import table_name
from rollbook.operators.joins import join_selective, anti_join_selective
from rollbook.schema import CANONICAL_SCHEMA, DATASET
from rollbook.sources import folders
from rollbook.workspace import checkpoint

# File systems limit directory name length. Longer table names are shortened only in the partition path.
_MAX_FOLDER_CHARS = 200
_MAX_ROWS_PER_FILE = 5_000_000
_PARTITION_FIELDS = [
    StructField("table_name", StringType()),
    StructField("load_id", StringType()),
]

# Maximum open files per task. Each buffers a row group, so keep row groups, pages and dictionaries small.
_MAX_OPEN_FILES = 32
_SMALL_BUFFER_OPTIONS = {
    "parquet.block.size": 8 * 1024 * 1024,
    "parquet.page.size": 128 * 1024,
    "parquet.dictionary.page.size": 512 * 1024,
}


@contextmanager
def _enable_concurrent_writers(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable concurrent output writers to avoid the default sort before a partitioned write.

    A task that exceeds the open file limit sorts its remaining rows. An existing session setting is respected.
    """
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    if spark.conf.get(conf_key, None) is not None:
        yield
        return
    spark.conf.set(conf_key, _MAX_OPEN_FILES)
    try:
        yield
    finally:
        spark.conf.unset(conf_key)


def _folder_name(table: Column) -> Column:
    hashed_name = F.concat(F.substring(table, 1, _MAX_FOLDER_CHARS), F.md5(table))
    return F.when(F.length(table) <= _MAX_FOLDER_CHARS, table).otherwise(hashed_name)


class ParquetStore:
    """A Parquet store of snapshot rows, partitioned by period."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType = CANONICAL_SCHEMA,
        dataset: str = DATASET,
    ):
        self.spark = spark
        self.folder = folders.qualify_path(spark, folder)
        self.schema = schema
        self.dataset = dataset

    def _write(self, df: DataFrame, folder: str, load_id: str) -> int:
        observation = Observation()
        partition_cols = {
            "table_name": _folder_name(table_name("snapshot_period", self.dataset)),
            "load_id": F.lit(load_id),
        }
        with _enable_concurrent_writers(df.sparkSession):
            (
                df.selectExpr(*map(quoted, self.schema.names))
                .withColumns(partition_cols)
                .observe(observation, F.count("*").alias("n_rows"))
                .write.partitionBy(*partition_cols)
                .options(
                    partitionOverwriteMode="dynamic",
                    maxRecordsPerFile=_MAX_ROWS_PER_FILE,
                    **_SMALL_BUFFER_OPTIONS,
                )
                .parquet(folder, mode="overwrite")
            )
        return observation.get.get("n_rows", 0)

    def append(self, df: DataFrame, load_id: str | None = None) -> int:
        """Append ``df`` to the per-period tables, matching columns by name, and return the row count.

        Repeating a ``load_id`` with the same rows overwrites the earlier attempt, so retries are
        idempotent. Other loads are never modified.
        """
        return self._write(df, self.folder, load_id or folders.unique_name())

    def add_origins(self, files: DataFrame, load_id: str) -> None:
        """Record the origin ``url`` of each ``source_file`` in a load."""
        files.select("source_file", "url").write.parquet(
            f"{self.folder}/_origins/loads/{load_id}", mode="append"
        )

    def origins(self) -> DataFrame:
        """Return the distinct ``(source_file, url)`` pairs of files loaded from archives."""
        folder = f"{self.folder}/_origins/loads"
        folders.create(self.spark, folder)
        df = self.spark.read.schema("source_file string, url string").parquet(
            folder, recursiveFileLookup=True
        )
        return df.distinct()

    def replace_files(self, files: DataFrame, df: DataFrame) -> None:
        """Replace all stored rows whose ``source_file`` is in ``files`` with ``df``.

        Only the affected load partitions are rewritten. The replacement is fully staged, then committed
        by renames. If the renames are interrupted, the next replacement completes them first.
        """
        self._complete_replacements()
        files = checkpoint(files.select("source_file").distinct())
        stored = self._scan(self.folder)
        matched = join_selective(
            stored.select("source_file", "table_name", "load_id"),
            files,
            ["source_file"],
        )
        partitions = [
            f"table_name={table}/load_id={load_id}"
            for table, load_id in matched.select("table_name", "load_id")
            .distinct()
            .collect()
        ]
        df = df.selectExpr(*map(quoted, self.schema.names))
        if partitions:
            affected = self._scan(
                *(f"{self.folder}/{path}" for path in partitions)
            ).drop("table_name", "load_id")
            df = df.unionByName(anti_join_selective(affected, files, ["source_file"]))
        replacement_id = f"reissue-{folders.unique_name()}"
        self._write(df, f"{self.folder}/_pending/{replacement_id}/new", replacement_id)
        folders.write_text(
            self.spark,
            f"{self.folder}/_pending/{replacement_id}/loads.json",
            json.dumps(partitions),
        )
        self._complete_replacements()

    def _complete_replacements(self) -> None:
        for replacement_id in folders.children(self.spark, f"{self.folder}/_pending"):
            pending_dir = f"{self.folder}/_pending/{replacement_id}"
            if not folders.exists(self.spark, f"{pending_dir}/loads.json"):
                continue
            old_paths = json.loads(
                folders.read_text(self.spark, f"{pending_dir}/loads.json")
            )
            new_paths = [
                f"table_name={table}/load_id={replacement_id}"
                for table in self._table_folders(f"{pending_dir}/new")
            ]
            moves = [
                (f"{self.folder}/{path}", f"{pending_dir}/old/{path}")
                for path in old_paths
            ]
            moves += [
                (f"{pending_dir}/new/{path}", f"{self.folder}/{path}")
                for path in new_paths
            ]
            for source, target in [
                *moves,
                (pending_dir, f"{self.folder}/_superseded/{replacement_id}"),
            ]:
                if folders.exists(self.spark, source):
                    folders.move(self.spark, source, target)

    def _table_folders(self, folder: str) -> list[str]:
        names = folders.children(self.spark, folder)
        return [
            name.removeprefix("table_name=")
            for name in names
            if name.startswith("table_name=")
        ]

    def _scan(self, *paths: str) -> DataFrame:
        folders.create(self.spark, self.folder)
        reader = self.spark.read.schema(
            StructType(self.schema.fields + _PARTITION_FIELDS)
        )
        return reader.option("basePath", self.folder).parquet(*paths)

    def _tables(self) -> dict[str, str]:
        """Map partition directory names to table names, recovering each shortened name from one of its rows."""
        tables = {}
        for folder in self._table_folders(self.folder):
            if len(folder) <= _MAX_FOLDER_CHARS:
                tables[folder] = folder
            else:
                df = self._scan(f"{self.folder}/table_name={folder}")
                tables |= {
                    folder: name
                    for name, in df.select(
                        table_name("snapshot_period", self.dataset)
                    ).take(1)
                }
        return tables

    def table_names(self) -> list[str]:
        return list(self._tables().values())

    def read(self) -> DataFrame:
        """Read all rows, with ``table_name`` as the first column. Filtering on it prunes partitions."""
        table_name_col = F.col("table_name")
        for folder, table in self._tables().items():
            if folder != table:
                table_name_col = F.when(F.col("table_name") == folder, table).otherwise(
                    table_name_col
                )
        df = self._scan(self.folder).withColumn("table_name", table_name_col)
        return df.selectExpr("table_name", *map(quoted, self.schema.names))

    def read_stream(self) -> DataFrame:
        """Return a streaming DataFrame of existing rows and subsequent loads.

        A load rewritten after a crash produces new files, so a stream may read it twice.
        """
        reader = self.spark.readStream.schema(self.schema)
        return reader.parquet(self.folder, recursiveFileLookup=True)


class CatalogStore(ParquetStore):
    """A Parquet store that also registers each period as a catalog table, queryable by name.

    If ``database`` is omitted, its name is derived from the store's path.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        database: str | None = None,
        schema: StructType = CANONICAL_SCHEMA,
        dataset: str = DATASET,
    ):
        super().__init__(spark, folder, schema, dataset)
        self.database = database or f"rollbook_{folders.fingerprint(self.folder)}"
        self._description = f"A snapshot of the store at {self.folder}"

    def _table(self, name: str) -> str:
        return f"{quoted(self.database)}.{quoted(name)}"

    def append(self, df: DataFrame, load_id: str | None = None) -> int:
        """Append as :class:`ParquetStore` does, creating the database and tables if they do not exist."""
        self._refuse_foreign_tables()
        n_rows = super().append(df, load_id)
        self._refresh()
        return n_rows

    def replace_files(self, files: DataFrame, df: DataFrame) -> None:
        self._refuse_foreign_tables()
        super().replace_files(files, df)
        self._refresh()

    def _refresh(self) -> None:
        for name in self.register_tables():
            self.spark.catalog.refreshTable(self._table(name))

    def sql(self, query: str) -> DataFrame:
        """Run a SQL query using unqualified table names, including tables written by other processes."""
        self._refuse_foreign_tables()
        self._refresh()
        catalog = self.spark.catalog
        previous_database = self.spark.catalog.currentDatabase()
        catalog.setCurrentDatabase(quoted(self.database))
        try:
            return self.spark.sql(query)
        finally:
            catalog.setCurrentDatabase(previous_database)

    def register_tables(self) -> list[str]:
        """Register any stored tables missing from the catalog and return all of the store's table names."""
        tables = self._tables()
        catalog = self.spark.catalog
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quoted(self.database)} LOCATION :location",
            {"location": f"{self.folder}/_database"},
        )
        for folder, name in tables.items():
            if not catalog.tableExists(self._table(name)):
                catalog.createTable(
                    self._table(name),
                    path=f"{self.folder}/table_name={folder}",
                    source="parquet",
                    schema=self.schema,
                    description=self._description,
                    recursiveFileLookup="true",
                )
        return list(tables.values())

    def read(self) -> DataFrame:
        """Read all rows through the catalog, with ``table_name`` as the first column."""
        tables = [
            self.spark.table(self._table(name)).select(
                F.lit(name).alias("table_name"), "*"
            )
            for name in self.register_tables()
        ]
        return reduce(DataFrame.union, tables) if tables else super().read()

    def _refuse_foreign_tables(self) -> None:
        """Raise if another store owns one of the dataset's tables, since a name collision would hide new rows."""
        catalog = self.spark.catalog
        database = quoted(self.database)
        if catalog.databaseExists(database):
            for table in catalog.listTables(database, f"{self.dataset}_*"):
                if not table.isTemporary and table.description != self._description:
                    raise ValueError(
                        f"The table {self._table(table.name)} belongs to another store"
                    )


def open_store(
    spark: SparkSession,
    sink: str,
    folder: str,
    database: str | None = None,
    dataset: str = DATASET,
) -> ParquetStore:
    """Open the store for ``sink``: ``table`` or ``parquet``, ignoring case and surrounding whitespace."""
    match sink.strip().lower():
        case "table":
            return CatalogStore(spark, folder, database, dataset=dataset)
        case "parquet":
            return ParquetStore(spark, folder, dataset=dataset)
    raise ValueError(f"Unknown sink {sink!r}: use 'table' or 'parquet'")


def write_store(df: DataFrame, folder: str) -> DataFrame:
    """Write all columns of ``df`` to a new store and return a DataFrame that reads them back."""
    store = ParquetStore(df.sparkSession, folder, df.schema)
    if store.table_names():
        raise FileExistsError(f"{folder} already holds a store")
    store.append(df)
    return store.read().drop("table_name")
