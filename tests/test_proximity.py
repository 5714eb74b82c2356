"""Tests that spatial searches in dense areas match brute-force pairwise comparison."""

import math
import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from rollbook.cli import discover_jobs
from rollbook.functions.geo import metres_to_degrees
from rollbook.jobs.sql import build_job_queries
from rollbook.operators import joins, neighbourhoods, proximity
from rollbook.operators.neighbourhoods import find_competitors, cluster_districts
from rollbook.operators.proximity import nearest_site, find_sites_within_radius
from rollbook.operators.similarity import near_duplicates, find_similar_neighbours
from tests.support import odd_tables
from tests.support.builders import LINEAGE, stored_rows
from tests.support.compare import assert_same_rows, run_sql

POINT_SCHEMA = "point struct<lat: double, lon: double>"


def haversine_metres(a, b):
    (lat_a, lon_a), (lat_b, lon_b) = (map(math.radians, point) for point in (a, b))
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return (
        2
        * 6_371_000
        * math.asin(math.sqrt(math.sin((lat_b - lat_a) / 2) ** 2 + lon_term))
    )


def generate_clustered_points(rng, size):
    """Generate distinct points clustered around a centre, snapped to a grid to produce distance ties."""
    points = set()
    while len(points) < size:
        stddev = rng.choice([0.0002, 0.001, 0.01])
        points.add(
            tuple(round(rng.gauss(centre, stddev), 5) for centre in (32.5, -117.0))
        )
    return sorted(points)


def generate_shop_name(rng):
    return " ".join(
        rng.choices(["TACOS", "EL", "SOL", "LUNA", "LUNAS", "II", "DON PEPE"], k=3)
    )


@pytest.mark.parametrize(("crowd", "tile"), [(10_000, 10_000), (20, 10_000), (0, 150)])
def test_total_weight_within_radius_and_nearest_site_are_exact(spark, crowd, tile):
    rng = random.Random(4)
    rows = [
        (0, f"s{n}", point, rng.randint(1, 3))
        for n, point in enumerate(generate_clustered_points(rng, 900))
    ]
    rows.append((1, "apart", rows[0][2], 1))
    expected = []
    for group, site_id, point, _ in rows:
        candidates = [
            (haversine_metres(point, p), s, w) for g, s, p, w in rows if g == group
        ]
        candidates = [(round(d, 6), s, d, w) for d, s, w in candidates if d <= 120]
        nearest = min(
            (candidate for candidate in candidates if candidate[1] != site_id),
            default=[None] * 3,
        )
        expected.append(
            (site_id, sum(candidate[3] for candidate in candidates), *nearest[1:3])
        )

    sites_df = spark.createDataFrame(
        rows, f"g int, site string, {POINT_SCHEMA}, weight long"
    )
    result_df = (
        find_sites_within_radius(sites_df, sites_df, ["g"], 120, 240, crowd, tile)
        .groupBy("probe")
        .agg(F.sum("weight").alias("weight"), nearest_site().alias("nearest"))
    )
    assert_same_rows(
        result_df.select("probe", "weight", "nearest.site", "nearest.distance_m"),
        expected,
    )


@pytest.mark.parametrize("crowd", [10_000, 20, 0])
def test_similar_pairs_match_brute_force(spark, crowd):
    rng = random.Random(5)
    entries = sorted(
        {
            (point, generate_shop_name(rng))
            for point in generate_clustered_points(rng, 250) * 2
        }
    )
    expected = []
    for a, b in combinations(entries, 2):
        trigrams_a, trigrams_b = (
            {name[i : i + 3] for i in range(len(name) - 2)} for _, name in (a, b)
        )
        similarity = len(trigrams_a & trigrams_b) / len(trigrams_a | trigrams_b)
        if similarity >= 0.6 and haversine_metres(a[0], b[0]) <= 50:
            expected.append(
                (*a[0], a[1], *b[0], b[1], similarity, haversine_metres(a[0], b[0]))
            )

    pairs_df = find_similar_neighbours(
        spark.createDataFrame(entries, f"{POINT_SCHEMA}, name string"),
        [],
        50,
        0.6,
        crowd,
    )
    flat_df = pairs_df.select(
        "a.point.*", "a.name", "b.point.*", "b.name", "similarity", "distance_m"
    )
    assert sorted(map(tuple, flat_df.collect())) == [
        pytest.approx(row) for row in sorted(expected)
    ]


@pytest.mark.parametrize(
    "name",
    ["nearest_competitor", "commercial_districts", "near_duplicate_establishments"],
)
def test_jobs_match_sql_definitions_in_dense_area(spark, tmp_path, small_dir, name):
    rng = random.Random(6)
    points = generate_clustered_points(rng, 800)
    points += rng.choices(points, k=60) + [points[400]] * 40
    rng.shuffle(points)
    rows = [
        LINEAGE
        | {"id": str(n), "nom_estab": generate_shop_name(rng), "codigo_act": "461110"}
        | {"latitud": f"{lat:.5f}", "longitud": f"{lon:.5f}"}
        for n, (lat, lon) in enumerate(points)
    ]
    input_dir = odd_tables.write(tmp_path, {"establishments": rows}, like=small_dir)
    assert_same_rows(
        discover_jobs()[name](spark, input_dir),
        run_sql(build_job_queries()[name], input_dir),
    )


def test_dense_cells_merge_when_any_site_pair_is_within_radius(spark):
    """Cluster three dense strips, where the first two are within the radius only at their last sites."""

    def build_strip(id_prefix, start_m, step_m):
        latitudes = (
            metres_to_degrees(
                20_000 * 0.999 * 150 / math.sqrt(2) + start_m + n * step_m
            )
            for n in range(40)
        )
        return [
            {"id": f"{id_prefix}{n:02}", "latitud": f"{lat:.7f}", "longitud": "-99"}
            for n, lat in enumerate(latitudes)
        ]

    rows = (
        build_strip("a", 5, 2.4)
        + build_strip("b", 315, -2.4)
        + build_strip("c", 470, 1)
    )
    result_df = cluster_districts(stored_rows(spark, rows)).select("id", "district_id")
    assert_same_rows(
        result_df, [(row["id"], "c00" if row["id"] > "c" else "a00") for row in rows]
    )


def generate_random_shops(size, side_deg):
    """Generate synthetic businesses uniformly distributed over a square ``side_deg`` degrees wide."""
    rng = random.Random(7)
    points = (
        (32.5 + rng.uniform(0, side_deg), -117 + rng.uniform(0, side_deg))
        for _ in range(size)
    )
    return [
        {"id": str(n), "latitud": f"{lat:.6f}", "longitud": f"{lon:.6f}"}
        for n, (lat, lon) in enumerate(points)
    ]


def test_district_clustering_shuffle_volume_is_bounded(spark, event_log, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    shops_df = stored_rows(spark, generate_random_shops(3000, 0.05))
    assert (
        event_log.rows_shuffled(lambda: cluster_districts(shops_df).collect())
        < 10 * 3000
    )


def test_districts_span_regular_and_dense_areas(
    spark, tmp_path, small_dir, monkeypatch
):
    monkeypatch.setattr(neighbourhoods, "AREA_CELLS", 4)
    monkeypatch.setattr(neighbourhoods, "CROWDED_CELL", 4)
    rows = [LINEAGE | shop for shop in generate_random_shops(1500, 0.045)]
    rows += [row | {"id": f"{n}-{row['id']}"} for row in rows[:4] for n in range(4)]
    input_dir = odd_tables.write(tmp_path, {"establishments": rows}, like=small_dir)
    name = "commercial_districts"
    assert_same_rows(
        discover_jobs()[name](spark, input_dir),
        run_sql(build_job_queries()[name], input_dir),
    )


def test_near_duplicates_shuffle_volume_is_bounded(spark, event_log, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    rng = random.Random(8)
    shops_df = stored_rows(
        spark,
        [
            shop | {"nom_estab": generate_shop_name(rng)}
            for shop in generate_random_shops(3000, 0.2)
        ],
    )
    assert (
        event_log.rows_shuffled(lambda: near_duplicates(shops_df).collect()) < 5 * 3000
    )


@pytest.mark.parametrize("crowd", [10_000, 20, 0])
def test_pairs_and_exact_duplicates_are_emitted_once_across_areas_and_dense_cells(
    spark, monkeypatch, crowd
):
    monkeypatch.setattr("rollbook.operators.similarity.AREA_CELLS", 2)
    points = generate_clustered_points(random.Random(9), 200)
    duplicates = points[::7]
    entries_df = spark.createDataFrame(
        [(point, "EL SOL") for point in points + duplicates * 2],
        f"{POINT_SCHEMA}, name string",
    )
    pairs_df = find_similar_neighbours(
        entries_df, [], 50, 0.6, crowd, with_repeats=True
    )
    expected = [
        (a, b) for a, b in combinations(points, 2) if haversine_metres(a, b) <= 50
    ] + list(zip(duplicates, duplicates))
    result = pairs_df.select("a.point.*", "b.point.*").collect()
    assert sorted(map(tuple, result)) == sorted((*a, *b) for a, b in expected)


def build_edge_case_shops():
    """Build three co-located businesses and one 0.0005 degrees north, plus null, empty, stale and duplicate cases."""
    shop = {
        "nom_estab": "EL SOL",
        "codigo_act": "461110",
        "latitud": "19",
        "longitud": "-99",
    }
    rows = [shop | {"id": key} for key in ("", "1", "1", "2", None, None)]
    return rows + [
        shop | {"id": "3", "latitud": "19.0005"},
        shop
        | {"id": "3", "latitud": "25", "extraction_ts": "2020-01-01T00:00:00+00:00"},
        shop | {"id": "4", "nom_estab": None, "codigo_act": None},
        shop | {"id": "5", "nom_estab": "", "codigo_act": ""},
        shop | {"id": "6", "latitud": None},
        shop | {"id": "7", "snapshot_period": None},
        shop | {"id": "1", "snapshot_period": "2021"},
        shop | {"id": "1", "snapshot_period": "2021"},
    ]


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, -1])
def test_near_duplicates_handles_null_empty_and_duplicate_rows(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    distance_m = haversine_metres((19, -99), (19.0005, -99))
    expected = [
        (2020, a, b, 1.0, distance_m if b == "3" else 0.0)
        for a, b in combinations(["", "1", "2", "3"], 2)
    ]
    assert_same_rows(
        near_duplicates(stored_rows(spark, build_edge_case_shops())), expected
    )
    assert near_duplicates(stored_rows(spark, [])).isEmpty()


def test_entries_with_a_null_key_are_not_paired(spark):
    rows = [
        (key, (19.0, -99.0), name)
        for key in (1, None)
        for name in ("EL SOL", "EL SOL I", None)
    ]
    pairs_df = find_similar_neighbours(
        spark.createDataFrame(rows, f"g int, {POINT_SCHEMA}, name string"),
        ["g"],
        50,
        0.6,
    )
    assert_same_rows(pairs_df.select("g"), [(1,)])


def test_competitor_search_shuffle_volume_is_bounded(spark, event_log, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    shops_df = stored_rows(
        spark,
        [shop | {"codigo_act": "461110"} for shop in generate_random_shops(3000, 0.5)],
    )
    assert (
        event_log.rows_shuffled(lambda: find_competitors(shops_df, 200).collect())
        < 6 * 3000
    )


@pytest.mark.parametrize("area_cells", [1, 3])
def test_competitor_search_spans_areas_and_dense_cells(
    spark, tmp_path, small_dir, monkeypatch, area_cells
):
    monkeypatch.setattr(proximity, "AREA_CELLS", area_cells)
    shops = generate_random_shops(900, 0.15) + generate_random_shops(150, 0.02)
    shops += shops[::40] * 2
    rows = [
        LINEAGE | shop | {"id": str(n), "codigo_act": "461110"}
        for n, shop in enumerate(shops)
    ]
    input_dir = odd_tables.write(tmp_path, {"establishments": rows}, like=small_dir)
    name = "nearest_competitor"
    assert_same_rows(
        discover_jobs()[name](spark, input_dir),
        run_sql(build_job_queries()[name], input_dir),
    )


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, -1])
def test_competitor_search_handles_null_empty_and_duplicate_rows(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    expected = [
        (2020, "", 3, "1", 0.0),
        (2020, "1", 3, "", 0.0),
        (2020, "2", 3, "", 0.0),
        (2020, "3", 3, "", haversine_metres((19, -99), (19.0005, -99))),
        (2021, "1", 0, None, None),
    ]
    assert_same_rows(
        find_competitors(stored_rows(spark, build_edge_case_shops())), expected
    )
    assert find_competitors(stored_rows(spark, [])).isEmpty()


def test_radius_search_excludes_sites_with_null_key_or_point(spark):
    rows = [
        (1, "a", (19.0, -99.0), 1),
        (1, "b", None, 1),
        (None, "c", (19.0, -99.0), 1),
    ]
    sites_df = spark.createDataFrame(
        rows, f"g int, site string, {POINT_SCHEMA}, weight long"
    )
    assert_same_rows(
        find_sites_within_radius(sites_df, sites_df, ["g"], 120, 240).select(
            "probe", "weight", "site"
        ),
        [("a", 1, None)],
    )
