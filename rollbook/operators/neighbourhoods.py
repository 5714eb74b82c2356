"""Spatial analysis of businesses: competitor search and commercial district clustering."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.geo import (
    cell_index,
    cell_span,
    arc_to_chord_m,
    metres_to_degrees,
    to_cartesian,
)
from rollbook.operators.components import (
    connected_components,
    update_component_roots,
    with_component,
)
from rollbook.operators.joins import join_lookup, apply_bloom_filter
from rollbook.operators.proximity import (
    CELL_KEYS,
    aggregate_sites,
    explode_nearby_cells,
    with_grid_cell,
    nearest_site,
    find_sites_within_radius,
)
from rollbook.operators.snapshots import get_latest_per_year
from rollbook.workspace import checkpoint, checkpoint_with_metric

# A cell of the district grid with more sites than this is treated as dense (``is_packed``).
_DENSE_CELL_SITES = 24
_BORDER = "border"

# An area is a square of AREA_CELLS cells per side. It is dense if a cell in or near it exceeds CROWDED_CELL businesses.
AREA_CELLS = 32
CROWDED_CELL = 256
BUSINESSES_PER_TASK = 100_000
_AREA_KEYS = ["year", "area_y", "area_x"]
_PROBE_BATCH_SIZE = 1024


def find_competitors(establishments: DataFrame, radius_m: float = 1000) -> DataFrame:
    """For each business and year, count same-activity competitors within the radius and find the nearest."""
    market_keys = ["year", "activity"]
    required_fields = ["point", "activity"]
    businesses = checkpoint(
        get_latest_per_year(establishments, *required_fields, required=required_fields)
    )
    sites = checkpoint(aggregate_sites(businesses, market_keys))
    # A site is labelled by its smallest business id, so only the other co-located businesses need a join.
    site_keys = [*market_keys, "point"]
    shared_sites = sites.filter("weight > 1")
    colocated = checkpoint(
        join_lookup(
            apply_bloom_filter(
                businesses,
                F.xxhash64(*site_keys),
                shared_sites.select(F.xxhash64(*site_keys)),
            ),
            shared_sites,
            site_keys,
        )
        .filter("id != site")
        .selectExpr("year", "site AS probe", "id AS sharer")
    )
    site_stats = checkpoint(
        find_sites_within_radius(
            sites, sites, market_keys, radius_m, cell_m=2 * radius_m
        )
        .unionByName(colocated, allowMissingColumns=True)
        .groupBy("year", "probe")
        .agg(
            F.sum("weight").alias("in_reach"),
            nearest_site().alias("nearest"),
            F.min("sharer").alias("second"),
        )
        .select(
            "year", "probe", "in_reach", "second", "nearest.site", "nearest.distance_m"
        )
    )
    # At a shared site, the nearest competitor is the smallest id. That business itself gets the second smallest.
    representative_stats = site_stats.selectExpr(
        "year",
        "probe AS id",
        "in_reach - 1 AS n_competitors",
        "coalesce(second, site) AS nearest_id",
        "if(second IS NULL, distance_m, 0D) AS nearest_m",
    )
    shared_site_stats = site_stats.filter("second IS NOT NULL").select(
        "year", "probe", "in_reach"
    )
    colocated_stats = join_lookup(
        colocated, shared_site_stats, ["year", "probe"], stored=True
    )
    return representative_stats.union(
        colocated_stats.selectExpr("year", "sharer", "in_reach - 1", "probe", "0D")
    )


def _cell_label() -> Column:
    return F.concat_ws(
        "/", *(F.col(name).cast("string") for name in ("year", *CELL_KEYS))
    )


def _mark_core_sites(
    sites: DataFrame, radius_m: float, min_neighbours: int
) -> DataFrame:
    """Add ``is_core`` to each site, along with its cell's ``first_site`` and ``is_packed`` flag."""
    cell_stats = sites.groupBy("cell").agg(
        F.sum("weight").alias("in_cell"),
        (F.count("*") > max(_DENSE_CELL_SITES, min_neighbours)).alias("is_packed"),
        F.min("site").alias("first_site"),
    )
    sites = join_lookup(sites, cell_stats, "cell")
    sparse_sites = sites.filter(F.col("in_cell") < min_neighbours)
    neighbour_counts = (
        find_sites_within_radius(
            sparse_sites, sites, ["year"], radius_m, cell_m=2 * radius_m
        )
        .groupBy("year", F.col("probe").alias("site"))
        .agg(F.sum("weight").alias("in_reach"))
    )
    is_core = F.coalesce("in_reach", "in_cell") >= min_neighbours
    return sites.join(neighbour_counts, ["year", "site"], "left").withColumn(
        "is_core", is_core
    )


def _find_merge_candidate_sites(
    dense_sites: DataFrame, components: DataFrame, radius_m: float, cell_m: float
) -> DataFrame:
    """Return the sites in dense cells that may be within the radius of a dense cell in another component."""
    first_sites = with_component(
        dense_sites.filter("site = first_site"), "node", components, "component"
    )
    # A site is within the radius of its cell's first site, so its neighbours are within twice that distance.
    candidate_cells = (
        explode_nearby_cells(first_sites, 2 * radius_m, cell_m)
        .groupBy(_cell_label().alias("cell"))
        .agg((F.min("component") != F.max("component")).alias("is_contested"))
        .filter("is_contested")
    )
    return join_lookup(dense_sites, candidate_cells, "cell", "left_semi")


def _link_cells(
    sites: DataFrame, radius_m: float, cell_m: float
) -> tuple[DataFrame, DataFrame]:
    """Return edges ``(a, b)`` where node ``a`` neighbours a core point in cell ``b``, and the connected components.

    Any single site is nearly always enough to connect a dense cell to its neighbours, so only its first
    site is used as a probe. The rest are used only if a nearby dense cell is still in another component.
    """
    core_sites = sites.filter("is_core")

    def find_edges(probes: DataFrame) -> DataFrame:
        matches = find_sites_within_radius(
            probes.withColumn("site", F.col("node")),
            core_sites,
            ["year"],
            radius_m,
            cell_m,
        )
        return checkpoint(
            matches.select(
                F.col("probe").alias("a"), _cell_label().alias("b")
            ).distinct()
        )

    def find_core_components(edges: DataFrame) -> DataFrame:
        return connected_components(edges.filter(~F.col("a").startswith(_BORDER)))

    edges = find_edges(sites.filter("NOT is_packed OR site = first_site"))
    components = find_core_components(edges)
    dense_sites = sites.filter("is_packed")
    if not dense_sites.isEmpty():
        merge_candidates = _find_merge_candidate_sites(
            dense_sites, components, radius_m, cell_m
        )
        if not merge_candidates.isEmpty():
            edges = edges.union(find_edges(merge_candidates))
            components = find_core_components(edges)
    return edges, components


def _cluster_dense_areas(
    businesses: DataFrame, radius_m: float, cell_m: float, min_neighbours: int
) -> tuple[DataFrame, DataFrame]:
    """Return each business's reachable core cells as ``node``, and the edges connecting each district's cells.

    The search runs per cell, so no task holds an entire dense area. A cell with at least ``min_neighbours``
    businesses contains only core points.
    """
    sites = checkpoint(aggregate_sites(businesses, ["year"]))
    sites = with_grid_cell(sites, cell_m).withColumn("cell", _cell_label())
    border_label = F.concat_ws("/", F.lit(_BORDER), "cell", "site")
    sites = checkpoint(
        _mark_core_sites(sites, radius_m, min_neighbours).withColumn(
            "node", F.when(F.col("is_core"), F.col("cell")).otherwise(border_label)
        )
    )
    edges, components = _link_cells(sites, radius_m, cell_m)
    border_edges = edges.filter(F.col("a").startswith(_BORDER)).toDF("node", "reached")
    site_nodes = join_lookup(
        sites.select("year", "point", "is_core", "node"),
        border_edges,
        "node",
        "left",
        stored=True,
    )
    site_nodes = site_nodes.selectExpr(
        "year", "point", "is_core", "if(is_core, node, reached) AS node"
    )
    return join_lookup(
        businesses, site_nodes, ["year", "point"], stored=True
    ), components.toDF("a", "b")


def _explode_nearby_areas(df: DataFrame, margin_m: float, area_m: float) -> DataFrame:
    """Replicate each row to every area within the margin.

    ``is_own`` marks the area that contains the point, and ``is_shared`` marks rows sent to multiple areas.
    """
    spans = {
        axis: cell_span("point", axis, margin_m, area_m) for axis in ("lat", "lon")
    }
    own_area = {axis: cell_index(F.col("point")[axis], area_m) for axis in spans}
    return (
        df.withColumn("is_shared", F.size(spans["lat"]) * F.size(spans["lon"]) > 1)
        .withColumn("area_y", F.explode(spans["lat"]))
        .withColumn("area_x", F.explode(spans["lon"]))
        .withColumn(
            "is_own",
            (F.col("area_y") == own_area["lat"]) & (F.col("area_x") == own_area["lon"]),
        )
    )


def _iter_neighbour_pairs(
    points: pa.Table, max_chord_m: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of all same-area point pairs within ``max_chord_m``, in bounded batches."""
    area_ids = np.unique(
        np.stack([points[name] for name in _AREA_KEYS]), axis=1, return_inverse=True
    )[1].ravel()
    cell_y, cell_x, west, east = (
        points[name].to_numpy() for name in (*CELL_KEYS, "west", "east")
    )
    coords = [points[axis].to_numpy() for axis in "xyz"]
    height = np.ptp(cell_y) + 3
    width = east.max() - west.min() + 1
    row_offsets = (area_ids * height + cell_y) * width
    order = np.argsort(row_offsets + cell_x)
    sorted_cells = (row_offsets + cell_x)[order]
    for probes in np.array_split(order, math.ceil(len(order) / _PROBE_BATCH_SIZE)):
        # The radius is shorter than two cells, so two grid rows on either side are enough.
        for dy in range(-2, 3):
            start = np.searchsorted(
                sorted_cells, row_offsets[probes] + dy * width + west[probes]
            )
            count = (
                np.searchsorted(
                    sorted_cells,
                    row_offsets[probes] + dy * width + east[probes],
                    "right",
                )
                - start
            )
            a = np.repeat(probes, count)
            b = order[
                np.arange(len(a)) + np.repeat(start + count - count.cumsum(), count)
            ]
            in_radius = (
                sum((axis[a] - axis[b]) ** 2 for axis in coords) <= max_chord_m**2
            )
            yield a[in_radius], b[in_radius]


def _cluster_local_points(
    points: pa.Table, max_chord_m: float, min_neighbours: int
) -> pa.Table:
    """Run DBSCAN in memory and return one row per point and reachable cluster.

    ``node`` is a representative cell of the cluster, or null for noise points.
    """
    n = len(points)
    neighbour_counts = np.zeros(n, dtype=np.int64)
    roots = np.arange(n)
    border_edges = []
    for a, _ in _iter_neighbour_pairs(points, max_chord_m):
        np.add.at(neighbour_counts, a, 1)
    is_core = neighbour_counts >= min_neighbours
    for a, b in _iter_neighbour_pairs(points, max_chord_m):
        is_core_edge = is_core[a] & is_core[b] & (a < b)
        is_border_edge = ~is_core[a] & is_core[b]
        roots = update_component_roots(roots, a[is_core_edge], b[is_core_edge])
        border_edges.append(np.stack([a[is_border_edge], b[is_border_edge]]))
    a, b = np.hstack(border_edges)
    border_idx, border_roots = np.divmod(np.unique(a * n + roots[b]), n)
    non_border_idx = np.setdiff1d(np.arange(n), border_idx)
    output_idx = np.concatenate([border_idx, non_border_idx])
    is_noise = np.concatenate(
        [np.zeros(len(border_idx), dtype=bool), ~is_core[non_border_idx]]
    )
    nodes = points["cell"].take(
        pa.array(np.concatenate([border_roots, roots[non_border_idx]]), mask=is_noise)
    )
    return (
        points.take(output_idx)
        .append_column("is_core", pa.array(is_core[output_idx]))
        .append_column("node", nodes)
    )


def _cluster_regular_areas(
    area_points: DataFrame,
    n_partitions: int,
    radius_m: float,
    cell_m: float,
    min_neighbours: int,
) -> tuple[DataFrame, DataFrame]:
    """Cluster the areas that fit in one task, returning nodes and edges like :func:`_cluster_dense_areas`.

    Only core points shared between areas produce edges.
    """
    max_chord_m = arc_to_chord_m(radius_m)
    lon_span = cell_span("point", "lon", radius_m, cell_m)
    # Derive columns from the point after repartitioning to reduce the shuffle size.
    area_points = with_grid_cell(
        area_points.repartition(n_partitions, *_AREA_KEYS), cell_m
    ).select(
        *(*_AREA_KEYS, *CELL_KEYS, "id", "is_own", "is_shared", *to_cartesian("point")),
        *(
            _cell_label().alias("cell"),
            F.array_min(lon_span).alias("west"),
            F.array_max(lon_span).alias("east"),
        ),
    )
    schema = area_points.select(
        "year", "id", "is_own", "is_shared", "cell"
    ).schema.toNullable()
    schema = schema.add("is_core", "boolean").add("node", "string")

    def cluster_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if non_empty_batches := [batch for batch in batches if len(batch)]:
            result = _cluster_local_points(
                pa.Table.from_batches(non_empty_batches), max_chord_m, min_neighbours
            )
            yield from result.select(schema.names).to_batches()

    clustered = checkpoint(
        area_points.mapInArrow(cluster_partition, schema)
        .filter("is_own OR is_core")
        .selectExpr(
            "year",
            "id",
            "is_own",
            "is_core",
            "node",
            "if(is_core AND is_shared, cell, NULL) AS cell",
        )
    )
    return (
        clustered,
        clustered.filter("node != cell")
        .selectExpr("node AS a", "cell AS b")
        .distinct(),
    )


def cluster_districts(
    establishments: DataFrame, radius_m: float = 150, min_neighbours: int = 5
) -> DataFrame:
    """Cluster each year's businesses into districts using exact grid-based DBSCAN (Gan and Tao, 2015).

    A business is a core point if at least ``min_neighbours`` businesses, including itself, are within
    the radius. Neighbouring core points share a district, identified by its smallest core id. A non-core
    business gets the smallest district id among the core points within its radius.

    A cell's diagonal is shorter than the radius, so its core points always share a district and form
    one graph ``node``. Businesses are shuffled to their own area and to all areas within twice the radius,
    which is enough to identify the core points among an area's businesses and their neighbours. Each area
    is clustered within its partition unless it is dense, and clusters are merged through shared core points.
    """
    cell_m = 0.999 * radius_m / math.sqrt(2)
    area_m = AREA_CELLS * cell_m
    member_cols = ["year", "id", "is_core", "node"]
    businesses, n_businesses = checkpoint_with_metric(
        get_latest_per_year(establishments, "point", required=["point"])
    )
    area_points = _explode_nearby_areas(businesses, 2 * radius_m, area_m)
    dense_cells = (
        with_grid_cell(businesses, cell_m)
        .groupBy("year", *CELL_KEYS)
        .count()
        .filter(F.col("count") > CROWDED_CELL)
    )
    corner = F.struct(
        *(
            (F.col(name) * metres_to_degrees(cell_m)).alias(axis)
            for name, axis in zip(CELL_KEYS, ("lat", "lon"))
        )
    )
    dense_areas, n_dense_areas = checkpoint_with_metric(
        _explode_nearby_areas(
            dense_cells.withColumn("point", corner), 3 * radius_m, area_m
        )
        .select(_AREA_KEYS)
        .distinct()
    )

    regular_points = (
        join_lookup(area_points, dense_areas, _AREA_KEYS, "left_anti", stored=True)
        if n_dense_areas
        else area_points
    )
    parallelism = establishments.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(parallelism, math.ceil(n_businesses / BUSINESSES_PER_TASK))
    members, edges = _cluster_regular_areas(
        regular_points, n_partitions, radius_m, cell_m, min_neighbours
    )
    members = members.filter("is_own").select(member_cols)
    if n_dense_areas:
        dense_points = join_lookup(
            area_points, dense_areas, _AREA_KEYS, "left_semi", stored=True
        )
        dense_points = checkpoint(
            dense_points.groupBy("year", "id", "point").agg(
                F.max("is_own").alias("is_own")
            )
        )
        dense_members, dense_edges = _cluster_dense_areas(
            dense_points, radius_m, cell_m, min_neighbours
        )
        members = members.union(dense_members.filter("is_own").select(member_cols))
        edges = edges.union(dense_edges)

    clustered = members.filter("node IS NOT NULL")
    nodes = checkpoint(
        clustered.groupBy("node").agg(
            F.expr("min(if(is_core, id, NULL)) AS first_core")
        )
    )
    nodes = with_component(
        nodes, "node", connected_components(edges), "component", stored=True
    )
    district_ids = nodes.groupBy("component").agg(
        F.min("first_core").alias("district_id")
    )
    node_districts = join_lookup(nodes, district_ids, "component").select(
        "node", "district_id"
    )
    return (
        join_lookup(clustered, node_districts, "node", stored=True)
        .unionByName(members.filter("node IS NULL"), allowMissingColumns=True)
        .groupBy("year", "id", "is_core")
        .agg(F.min("district_id").alias("district_id"))
    )
