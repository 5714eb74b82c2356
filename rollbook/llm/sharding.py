"""Uniform random shuffle into evenly sized shards using a single exchange (Gustedt, 2003).

Under a uniform permutation, the row counts sent from each source partition to each target follow a
multivariate hypergeometric distribution. This count matrix is sampled first. Each partition then randomly
assigns its rows to targets, the rows are exchanged, and each target permutes the rows it received.

Source partitions are runs of consecutive rows, and targets are cells (subpartitions of a shard). There
are about ``sqrt(n_rows)`` of each, so no task has to hold an entire shard. The matrix is never
materialized: each task derives the matrix rows it needs from the seed, so retries are deterministic.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.llm.corpus import unique_column_name
from rollbook.workspace import new_folder_path, save


def draw_without_replacement(
    rng: np.random.Generator, counts: np.ndarray, sample_size: int
) -> np.ndarray:
    """Sample a multivariate hypergeometric distribution, allowing populations above NumPy's one billion limit.

    Items are sampled independently at the target rate, and any surplus or shortfall is corrected the same
    way until the total is exact. Every step is unbiased, so all subsets are equally likely.
    """
    sampled = np.zeros_like(counts)
    while shortfall := sample_size - sampled.sum():
        pool = counts - sampled if shortfall > 0 else sampled
        sampled += np.sign(shortfall) * rng.binomial(pool, abs(shortfall) / pool.sum())
    return sampled


@dataclass(frozen=True)
class Exchange:
    """Deterministic shuffle plan for ``n_rows`` sequentially numbered rows."""

    n_rows: int
    n_shards: int
    seed: int

    @property
    def run_rows(self) -> int:
        return math.isqrt(self.n_rows) + 1

    @property
    def n_runs(self) -> int:
        return -(-self.n_rows // self.run_rows)

    @property
    def cells_per_shard(self) -> int:
        return -(-self.run_rows // self.n_shards)

    def cell_sizes(self) -> np.ndarray:
        shard_sizes = (self.n_rows + np.arange(self.n_shards)[::-1]) // self.n_shards
        return (
            (shard_sizes[:, None] + np.arange(self.cells_per_shard)[::-1])
            // self.cells_per_shard
        ).ravel()

    def matrix_row(self, run: int) -> np.ndarray:
        """Return the row count ``run`` sends to each cell, by bisecting the runs and splitting cell capacity."""
        capacity = self.cell_sizes()
        low = 0
        high = self.n_runs
        while high - low > 1:
            mid = (low + high) // 2
            rng = np.random.default_rng([self.seed, low, high])
            left_counts = draw_without_replacement(
                rng, capacity, (mid - low) * self.run_rows
            )
            capacity, low, high = (
                (left_counts, low, mid)
                if run < mid
                else (capacity - left_counts, mid, high)
            )
        return capacity

    def routes(self, run: int) -> np.ndarray:
        """Return the target shard, the cell's first slot and a random in-cell sort key for each row of ``run``."""
        rng = np.random.default_rng([self.seed, run, run + 1])
        sizes = self.cell_sizes().reshape(self.n_shards, -1)
        first_slots = (sizes.cumsum(axis=1) - sizes).ravel()
        cells = rng.permutation(np.repeat(np.arange(sizes.size), self.matrix_row(run)))
        return np.stack(
            [
                cells // self.cells_per_shard,
                first_slots[cells],
                rng.integers(2**63, size=len(cells)),
            ]
        )


def _row_location(df: DataFrame) -> tuple[Column, Column]:
    """Return columns for each row's source file path and its index within that file."""
    metadata = df.metadataColumn("_metadata")
    return metadata["file_path"].alias("path"), metadata["row_index"].alias("index")


def _get_complete_file_counts(df: DataFrame) -> pa.Table | None:
    """Return ``(path_hash, n_rows)`` for each source file, sorted by path.

    Return None unless ``df`` is read from Parquet and contains every row of its source files exactly once.
    """
    try:
        locations = df.select(*_row_location(df))
    except AnalysisException:
        return None
    n_distinct = F.expr(
        "bit_count(bit_or(shiftleft(1L, int(index % 64)))) AS n_distinct"
    )
    is_complete = F.expr(
        "sum(n) <=> sum(n_distinct) AND sum(n) <=> max(last) + 1 AS whole"
    )
    files = (
        locations.groupBy("path", F.expr("index DIV 64"))
        .agg(F.count("*").alias("n"), n_distinct, F.max("index").alias("last"))
        .groupBy("path")
        .agg(F.sum("n").alias("n_rows"), is_complete)
        .withColumn("path_hash", F.xxhash64("path"))
        .toArrow()
    )
    return (
        files.sort_by("path") if pc.all(files["whole"], min_count=0).as_py() else None
    )


def _assign_shard(df: DataFrame, files: pa.Table, n_shards: int, seed: int) -> Column:
    """Compute ``(shard, first_slot, draw)`` per row. Only the path hash and row index are sent to the UDF."""
    sizes, hashes = files["n_rows"].to_numpy(), files["path_hash"].to_numpy()
    exchange = Exchange(int(sizes.sum()), n_shards, seed)
    hash_order = np.argsort(hashes)
    hashes, file_offsets = hashes[hash_order], (np.cumsum(sizes) - sizes)[hash_order]

    @F.arrow_udf("shard long, first_slot long, draw long")
    def route_udf(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        cached_run = cached_routes = None
        for path_hashes, indexes in batches:
            row_numbers = (
                file_offsets[np.searchsorted(hashes, path_hashes.to_numpy())]
                + indexes.to_numpy()
            )
            runs, positions = np.divmod(row_numbers, exchange.run_rows)
            batch_routes = np.empty((3, len(runs)), np.int64)
            for run in np.unique(runs).tolist():
                if run != cached_run:
                    cached_run = run
                    cached_routes = exchange.routes(run)
                batch_routes[:, runs == run] = cached_routes[:, positions[runs == run]]
            yield pa.StructArray.from_arrays(
                list(batch_routes), ["shard", "first_slot", "draw"]
            )

    path, index = _row_location(df)
    return route_udf(F.xxhash64(path), index)


def shuffle_into_shards(df: DataFrame, n_shards: int, seed: int = 0) -> DataFrame:
    """Randomly assign each row a ``shard`` and a ``slot``, a contiguous zero-based index within the shard.

    All permutations are equally likely. Shard sizes differ by at most one, with larger shards first.
    Rows are identified by file position rather than value, so nulls and duplicates need no special handling.
    A full Parquet scan is shuffled directly, and the same files and seed produce the same shards on any
    cluster. Other inputs have no stable row positions, so they are first staged in the shared folder.
    Long texts are not truncated, existing ``shard`` and ``slot`` columns are overwritten, and empty input
    produces empty output.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard")
    files = _get_complete_file_counts(df)
    if files is None:
        df = save(df, new_folder_path(df.sparkSession, "unsharded"))
        files = _get_complete_file_counts(df)
    route_col = unique_column_name(df, "route")
    shard, first_slot, sort_key = (
        F.col(route_col)[field] for field in ("shard", "first_slot", "draw")
    )
    rank_in_cell = F.row_number().over(
        Window.partitionBy(shard, first_slot).orderBy(sort_key)
    )
    output_cols = {"shard": shard.cast("int"), "slot": first_slot + rank_in_cell - 1}
    return (
        df.withColumn(route_col, _assign_shard(df, files, n_shards, seed))
        .withColumns(output_cols)
        .drop(route_col)
    )


def write_shards(sharded_df: DataFrame, path: str) -> DataFrame:
    """Write each shard to a new ``shard=<n>`` partition, with each file sorted by slot, and return the saved data."""
    return save(
        sharded_df.sortWithinPartitions("shard", "slot"), path, partition_by="shard"
    )
