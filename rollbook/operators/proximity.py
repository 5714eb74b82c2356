"""Exact radius searches that stay bounded under spatial skew.

A *site* is a distinct point with a string label ``site`` and a ``weight``, the number of rows at that
point, so co-located businesses cost no more than a single one. Each site belongs to one grid cell,
and a *probe* (query point) searches the few cells that overlap its radius.

Searching a cell returns an aggregate per probe rather than pairs. A regular cell's sites are collected
into an array and scanned. A dense cell is split into bounded tiles, searched in parallel with NumPy.

In a self-join, sites are shuffled once by area, and each area's regular cells are searched locally.
A join is only needed for lookups that cross an area boundary or involve a dense cell.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from rollbook.functions.expressions import with_pushdown_barrier
from rollbook.functions.geo import (
    chord_to_arc_m,
    cell_index,
    cell_span,
    arc_to_chord_m,
    to_cartesian,
)
from rollbook.operators.joins import join_lookup, join_selective
from rollbook.workspace import checkpoint_with_metric

CELL_KEYS = ["cell_y", "cell_x"]

# An area is a cell of a coarser grid. All of its rows are shuffled to the same partition.
AREA_KEYS = ["area_y", "area_x"]
ROWS_PER_TASK = 50_000

# A cell with more sites than this is treated as dense.
CROWD = 64
TILE_SITES = 32_768

# Side length of an area, in cells. Dense cells are excluded, which bounds the number of sites per area.
AREA_CELLS = 32

# Distances are compared at micrometre precision, so that floating-point error does not break ties.
_STEPS_PER_METRE = 1_000_000
_PROBES_PER_LEAF = 64


def aggregate_sites(businesses: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group rows into sites by ``keys`` and ``point``, labelled by smallest ``id`` and weighted by row count."""
    return businesses.groupBy(*keys, "point").agg(
        F.min("id").alias("site"), F.count("*").alias("weight")
    )


def with_grid_cell(df: DataFrame, cell_m: float) -> DataFrame:
    """Add the grid cell of each row's ``point``."""
    indexes = (cell_index(F.col(f"point.{axis}"), cell_m) for axis in ("lat", "lon"))
    return df.withColumns(dict(zip(CELL_KEYS, indexes)))


def explode_nearby_cells(df: DataFrame, radius_m: float, cell_m: float) -> DataFrame:
    """Replicate each row to every grid cell within the radius of its ``point``."""
    for name, axis in zip(CELL_KEYS, ("lat", "lon")):
        df = df.withColumn(name, F.explode(cell_span("point", axis, radius_m, cell_m)))
    return df


def is_in_cell(cell_keys: Sequence[str], cell_m: float) -> Column:
    """Check whether the row's ``point`` is in the grid cell given by the two ``cell_keys`` columns."""
    y, x = (cell_index(F.col(f"point.{axis}"), cell_m) for axis in ("lat", "lon"))
    return (F.col(cell_keys[0]) == y) & (F.col(cell_keys[1]) == x)


def repartition_by_area(df: DataFrame, keys: Sequence[str], n_rows: int) -> DataFrame:
    """Repartition by ``keys`` and area, so that per-cell operations within an area need no further shuffle.

    ``n_rows`` is the approximate row count. Rows with a null key never match, as in a join, and are dropped.
    """
    for name in (*keys, *AREA_KEYS):
        df = df.filter(F.isnotnull(name))
    # Rows are exploded after the shuffle, so AQE must not coalesce the partitions based on their size.
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(
        max(shuffle_partitions, math.ceil(n_rows / ROWS_PER_TASK)), *keys, *AREA_KEYS
    )


def nearest_site() -> Column:
    """Return an aggregate of the nearest ``site`` and its ``distance_m``, breaking ties by smallest label."""
    rounded_distance = F.rint(F.col("distance_m") * _STEPS_PER_METRE)
    return F.min(
        F.when(F.isnotnull("site"), F.struct(rounded_distance, "site", "distance_m"))
    )


def _as_probes(probe_cells: DataFrame, keys: list[str]) -> DataFrame:
    return probe_cells.select(
        *keys, F.col("site").alias("probe"), *to_cartesian("point")
    )


def _as_sites(indexed_sites: DataFrame, keys: list[str]) -> DataFrame:
    return indexed_sites.select(*keys, "site", "weight", *to_cartesian("point"))


def _scan_cell_sites(
    probe_cells: DataFrame, keys: list[str], max_chord_m: float
) -> DataFrame:
    chord_sql = "sqrt(pow(s.x - x, 2) + pow(s.y - y, 2) + pow(s.z - z, 2))"
    nearby_sites = F.expr(
        f"filter(residents, s -> {chord_sql} <= {max_chord_m!r}D) AS near"
    )
    sort_key_sql = f"struct(rint({chord_sql} * {_STEPS_PER_METRE}), s.site AS site, {chord_sql} AS chord)"
    return (
        probe_cells.select(
            *keys, "probe", "x", "y", "z", with_pushdown_barrier(nearby_sites)
        )
        .filter("size(near) > 0")
        .selectExpr(
            *keys,
            "probe",
            "aggregate(near, 0L, (total, s) -> total + s.weight) AS weight",
            f"array_min(transform(near, s -> if(s.site = probe, NULL, {sort_key_sql}))) AS nearest",
        )
        .select(*keys, "probe", "weight", "nearest.site", "nearest.chord")
    )


def _search_cells(
    probe_cells: DataFrame,
    indexed_sites: DataFrame,
    keys: list[str],
    max_chord_m: float,
) -> DataFrame:
    site_list = F.collect_list(F.struct("site", "weight", "x", "y", "z")).alias(
        "residents"
    )
    cells = _as_sites(indexed_sites, keys).groupBy(keys).agg(site_list)
    return _scan_cell_sites(
        join_selective(_as_probes(probe_cells, keys), cells, keys), keys, max_chord_m
    )


def _area_index(cell: Column) -> Column:
    return F.floor(cell / AREA_CELLS)


def _with_area(indexed_sites: DataFrame) -> DataFrame:
    return indexed_sites.withColumns(
        {area: _area_index(F.col(cell)) for area, cell in zip(AREA_KEYS, CELL_KEYS)}
    )


def _is_same_area() -> Column:
    y, x = (
        _area_index(F.col(cell)) == F.col(area)
        for area, cell in zip(AREA_KEYS, CELL_KEYS)
    )
    return y & x


def _search_areas(
    regular_sites: DataFrame,
    keys: Sequence[str],
    n_sites: int,
    radius_m: float,
    cell_m: float,
) -> DataFrame:
    """Run the radius search between sites in regular (non-dense) cells of the same area."""
    cell_keys = [*keys, *CELL_KEYS]
    # Derive columns from the point after repartitioning to reduce the shuffle size.
    partitioned = repartition_by_area(
        _with_area(regular_sites).drop(*CELL_KEYS), keys, n_sites
    )
    site_in_cell = F.when(
        is_in_cell(CELL_KEYS, cell_m), F.struct("site", "weight", "x", "y", "z")
    )
    probe_cells = (
        explode_nearby_cells(
            partitioned.select("*", *to_cartesian("point")), radius_m, cell_m
        )
        .filter(_is_same_area())
        .withColumn(
            "residents",
            F.collect_list(site_in_cell).over(
                Window.partitionBy(*keys, *AREA_KEYS, *CELL_KEYS)
            ),
        )
        .filter("size(residents) > 0")
    )
    return _scan_cell_sites(
        probe_cells.withColumnRenamed("site", "probe"),
        cell_keys,
        arc_to_chord_m(radius_m),
    )


def _get_cross_area_candidates(
    regular_sites: DataFrame, radius_m: float, cell_m: float
) -> tuple[DataFrame, DataFrame]:
    """Return the probe-cell rows that cross an area boundary, and the sites they come from.

    Distance is symmetric, so these are the only sites that a cross-area probe can match.
    """
    probe_cells = (
        explode_nearby_cells(_with_area(regular_sites), radius_m, cell_m)
        .filter(~_is_same_area())
        .drop(*AREA_KEYS)
    )
    spans = (cell_span("point", axis, radius_m, cell_m) for axis in ("lat", "lon"))
    crosses_y, crosses_x = (
        _area_index(F.array_min(span)) != _area_index(F.array_max(span))
        for span in spans
    )
    return probe_cells, regular_sites.filter(crosses_y | crosses_x)


def _squared_chords(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return sum(np.subtract.outer(a[axis], b[axis]) ** 2 for axis in range(3))


def _partition_probes(
    probes: np.ndarray, sites: np.ndarray, weights: np.ndarray, max_chord_m: float
) -> Iterator[tuple[np.ndarray, int, np.ndarray, np.ndarray]]:
    """Split the probes into small leaves, as in a k-d tree, pruning candidate sites at each level.

    For each leaf, yields its probe indices, the total weight of the sites in range of all its probes,
    the sites that still need a per-probe distance check, and the nearest-neighbour candidates.
    """
    all_site_idx = np.arange(sites.shape[1])
    stack = (
        [(np.arange(probes.shape[1]), 0, all_site_idx, all_site_idx)]
        if probes.size
        else []
    )
    while stack:
        probe_idx, common_weight, boundary_idx, candidate_idx = stack.pop()
        low = probes[:, probe_idx].min(axis=1)
        high = probes[:, probe_idx].max(axis=1)
        centre = (low + high) / 2
        bounding_radius = math.dist(low, high) / 2 + 1 / _STEPS_PER_METRE
        dist = np.sqrt(_squared_chords(centre, sites[:, boundary_idx]))
        common_weight += weights[
            boundary_idx[dist < max_chord_m - bounding_radius]
        ].sum()
        boundary_idx = boundary_idx[
            (dist >= max_chord_m - bounding_radius)
            & (dist <= max_chord_m + bounding_radius)
        ]
        if len(candidate_idx) > 2:
            # The site closest to the centre may be the probe itself, so use the second closest as the bound.
            dist = np.sqrt(_squared_chords(centre, sites[:, candidate_idx]))
            candidate_idx = candidate_idx[
                dist
                <= min(np.partition(dist, 1)[1] + bounding_radius, max_chord_m)
                + bounding_radius
            ]
        if len(probe_idx) <= _PROBES_PER_LEAF or not len(candidate_idx):
            yield probe_idx, common_weight, boundary_idx, candidate_idx
        else:
            sorted_idx = probe_idx[np.argsort(probes[np.argmax(high - low), probe_idx])]
            stack += [
                (half, common_weight, boundary_idx, candidate_idx)
                for half in np.array_split(sorted_idx, 2)
            ]


def _search_tile(probes: pa.Table, sites: pa.Table, max_chord_m: float) -> pa.Table:
    """Return each matched probe with the total ``weight`` in range, its nearest other ``site`` and the ``chord`` to it."""
    sites = sites.sort_by("site")
    probe_points, site_points = (
        np.stack([table[axis] for axis in "xyz"]) for table in (probes, sites)
    )
    weights = sites["weight"].to_numpy()
    self_idx = pc.index_in(probes["probe"], sites["site"]).fill_null(-1).to_numpy()
    total_weight, nearest_idx = np.zeros((2, len(probes)), dtype=np.int64)
    nearest_chord = np.full(len(probes), np.inf)
    for probe_idx, common_weight, boundary_idx, candidate_idx in _partition_probes(
        probe_points, site_points, weights, max_chord_m
    ):
        points = probe_points[:, probe_idx]
        in_radius = (
            _squared_chords(points, site_points[:, boundary_idx]) <= max_chord_m**2
        )
        total_weight[probe_idx] = common_weight + in_radius @ weights[boundary_idx]
        if len(candidate_idx):
            chords = np.sqrt(_squared_chords(points, site_points[:, candidate_idx]))
            chords[self_idx[probe_idx, None] == candidate_idx] = np.inf
            nearest_idx[probe_idx] = candidate_idx[
                np.rint(chords * _STEPS_PER_METRE).argmin(axis=1)
            ]
            nearest_chord[probe_idx] = chords.min(axis=1)
    return (
        probes.append_column("weight", pa.array(total_weight))
        .append_column(
            "site",
            sites["site"].take(pa.array(nearest_idx, mask=nearest_chord > max_chord_m)),
        )
        .append_column(
            "chord", pa.array(nearest_chord, mask=nearest_chord > max_chord_m)
        )
        .filter(pa.array(total_weight > 0))
    )


def _search_dense_cells(
    probes: DataFrame,
    sites: DataFrame,
    dense_cells: DataFrame,
    keys: list[str],
    max_chord_m: float,
    tile_size: int,
) -> DataFrame:
    tile_counts, n_tasks = checkpoint_with_metric(
        join_lookup(probes, dense_cells, keys)
        .groupBy(*keys, F.ceil(F.col("count") / tile_size).alias("site_tiles"))
        .agg(F.ceil(F.count("*") / tile_size).alias("probe_tiles")),
        F.expr("sum(site_tiles * probe_tiles)"),
    )
    # Tiles are small but compute-intensive, so AQE must not coalesce the partitions.
    n_partitions = max(
        1, min(n_tasks, 4 * probes.sparkSession.sparkContext.defaultParallelism)
    )
    tile_keys = [*keys, "probe_tile", "site_tile"]

    def group_by_tile(df: DataFrame, side: str, other_side: str) -> GroupedData:
        df = (
            join_lookup(df, tile_counts, keys)
            .withColumn(f"{side}_tile", F.pmod(F.xxhash64("x", "y"), f"{side}_tiles"))
            .withColumn(
                f"{other_side}_tile",
                F.expr(f"explode(sequence(0L, {other_side}_tiles - 1))"),
            )
        )
        # Re-alias the columns to avoid ambiguous references when both sides derive from the same DataFrame.
        return (
            df.toDF(*df.columns)
            .repartition(n_partitions, *tile_keys)
            .groupBy(tile_keys)
        )

    schema = probes.select(*keys, "probe").schema.toNullable()
    schema = schema.add("weight", "long").add("site", "string").add("chord", "double")

    def search_tile_pair(probe_tile: pa.Table, site_tile: pa.Table) -> pa.Table:
        return _search_tile(probe_tile, site_tile, max_chord_m).select(schema.names)

    tile_pairs = group_by_tile(probes, "probe", "site").cogroup(
        group_by_tile(sites, "site", "probe")
    )
    return tile_pairs.applyInArrow(search_tile_pair, schema)


def find_sites_within_radius(
    probes: DataFrame,
    sites: DataFrame,
    keys: Sequence[str],
    radius_m: float,
    cell_m: float,
    dense_threshold: int = CROWD,
    tile_size: int = TILE_SITES,
) -> DataFrame:
    """For each site in ``probes``, find the ``sites`` within the radius that have the same ``keys``.

    Returns ``(keys, cell_y, cell_x, probe, weight, site, distance_m)`` for each cell or tile in which
    a probe has a match: the total weight within the radius, including the probe's own, and the
    nearest other site, if any. Passing the same DataFrame as both sides avoids most of the shuffling.
    """
    cell_keys = [*keys, *CELL_KEYS]
    max_chord_m = arc_to_chord_m(radius_m)
    probe_cells = explode_nearby_cells(probes, radius_m, cell_m)
    indexed_sites = with_grid_cell(sites, cell_m)
    dense_cells, n_dense_cells = checkpoint_with_metric(
        indexed_sites.groupBy(cell_keys)
        .count()
        .filter(F.col("count") > dense_threshold)
    )
    regular_sites = (
        join_lookup(indexed_sites, dense_cells, cell_keys, "left_anti")
        if n_dense_cells
        else indexed_sites
    )
    if probes is sites:
        boundary_probes, boundary_sites = _get_cross_area_candidates(
            regular_sites, radius_m, cell_m
        )
        if n_dense_cells:
            # Dense cells are excluded from areas, so their edges also count as area boundaries.
            dense_sites = join_lookup(
                indexed_sites, dense_cells, cell_keys, "left_semi"
            )
            boundary_probes = boundary_probes.unionByName(
                explode_nearby_cells(dense_sites, radius_m, cell_m)
            )
            adjacent_sites = join_lookup(
                explode_nearby_cells(regular_sites, radius_m, cell_m),
                dense_cells,
                cell_keys,
                "left_semi",
            )
            boundary_sites = boundary_sites.unionByName(
                with_grid_cell(adjacent_sites, cell_m)
            ).distinct()
        matches = _search_areas(regular_sites, keys, sites.count(), radius_m, cell_m)
        matches = matches.unionByName(
            _search_cells(boundary_probes, boundary_sites, cell_keys, max_chord_m)
        )
    else:
        matches = _search_cells(probe_cells, regular_sites, cell_keys, max_chord_m)
    if n_dense_cells:
        dense_matches = _search_dense_cells(
            _as_probes(probe_cells, cell_keys),
            _as_sites(indexed_sites, cell_keys),
            dense_cells,
            cell_keys,
            max_chord_m,
            tile_size,
        )
        matches = matches.unionByName(dense_matches)
    return matches.withColumn("distance_m", chord_to_arc_m(F.col("chord"))).drop(
        "chord"
    )
