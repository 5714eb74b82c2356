import math
import random
from itertools import combinations

from pyspark.sql import functions as F

from rollbook.functions.geo import metres_to_degrees
from rollbook.jobs import matching
from rollbook.operators import identity, mastering
from rollbook.operators.components import connected_components
from rollbook.sources.tables import read_table
from tests.support.builders import stored_rows
from tests.support.compare import assert_same_rows
from tests.test_components import compute_expected_components

# Synthetic business record shared by the tests.
SHOP = {
    "nom_estab": "PANADERÍA LA LUNA",
    "codigo_act": "311812",
    "cve_ent": "09",
    "cve_mun": "015",
    "nom_vial": "ROBLE",
    "numero_ext": "12",
    "telefono": "5555550101",
    "latitud": "19.4",
    "longitud": "-99.1",
}


def test_match_keys_are_minimal_combinations_that_meet_threshold():
    weights = {"a": 5, "b": 3, "c": 2, "d": 1}
    assert mastering.get_minimal_match_combinations(weights, 5) == [("a",), ("b", "c")]


def test_entity_resolution_keeps_neighbours_and_branches_separate(spark):
    relocation = {
        "latitud": "19.5",
        "nom_vial": "PINO",
        "telefono": None,
        "snapshot_period": "2022",
    }
    same_entity_rows = [
        SHOP
        | {"id": "1", "snapshot_period": "2016", "numero_ext": "12.0", "cve_ent": "9"},
        SHOP | {"id": "2", "clee": "K1", "latitud": None},
        SHOP | relocation | {"id": "3", "clee": " k1"},
        SHOP | {"id": "4", "nom_estab": "panaderia la luna II", "latitud": "19.40008"},
        SHOP,
    ]
    other_entity_rows = [
        SHOP
        | {
            "id": "5",
            "nom_estab": "PAN DEL SOL",
            "telefono": None,
            "latitud": "19.40001",
        },
        SHOP | {"id": "6", "nom_vial": "CEDRO", "latitud": "19.41"},
        {"id": "7", "clee": "K1", "nom_estab": "TALLER"},
        {"id": "8"},
        {"id": "9"},
    ]
    masters_df, _ = mastering.resolve_entities(
        stored_rows(spark, same_entity_rows + other_entity_rows)
    )
    shop, *other_masters = sorted(masters_df.collect())
    assert [master.master_id for master in other_masters] == ["5", "6", "7", "8", "9"]
    assert shop[:5] == ("1", 4, 5, 2016, 2022)
    assert (shop.address, shop.latitude, shop.phone) == ("PINO 12", 19.5, "5555550101")


def stall(record_id, name, north_m, east_m, activity="311812"):
    lat = 19.4 + metres_to_degrees(north_m)
    lon = -99.1 + metres_to_degrees(east_m) / math.cos(math.radians(19.4))
    return SHOP | {
        "id": f"{record_id:05}",
        "nom_estab": name,
        "codigo_act": activity,
        "telefono": None,
        "latitud": f"{lat:.10f}",
        "longitud": f"{lon:.10f}",
    }


def test_edges_per_record_are_bounded_in_dense_same_name_cluster(spark):
    rng = random.Random(0)
    cluster_rows = [
        stall(n, "TACOS DEL SOL", rng.uniform(0, 21), rng.uniform(0, 21))
        for n in range(20_000)
    ]
    df = stored_rows(spark, [*cluster_rows, stall(20_000, "TACOS DEL SOL", 55, 10)])
    edges_df = mastering.build_match_edges(
        mastering.aggregate_observations(df)
    ).checkpoint()
    assert edges_df.count() < 6 * len(cluster_rows)
    assert connected_components(edges_df).groupBy("component").count().collect() == [
        ("00000", len(cluster_rows))
    ]


def test_fuzzy_match_components_equal_brute_force_components(spark):
    rng = random.Random(1)
    name_groups = {"TACOS DEL SOL": 0, "TACOS DEL SOL 2": 0, "FERRETERIA": 1}
    stalls = [
        (
            n,
            rng.choice(list(name_groups)),
            rng.uniform(0, 400),
            rng.uniform(0, 400),
            rng.choice(["311812", "461110"]),
        )
        for n in range(500)
    ]
    pairs = [
        (f"{a[0]:05}", f"{b[0]:05}")
        for a, b in combinations(stalls, 2)
        if (name_groups[a[1]], a[4]) == (name_groups[b[1]], b[4])
        and math.dist(a[2:4], b[2:4]) <= 30
    ]
    edges_df = mastering.build_match_edges(
        mastering.aggregate_observations(
            stored_rows(spark, [stall(*args) for args in stalls])
        )
    )
    assert_same_rows(connected_components(edges_df), compute_expected_components(pairs))


def test_every_stored_row_belongs_to_exactly_one_master(spark, data_dir, tmp_path):
    stored_df = read_table(spark, data_dir, "establishments")
    masters_df = matching.build_master_establishments(spark, data_dir, str(tmp_path))
    assignments_df = spark.read.parquet(str(tmp_path / "assignments"))
    joined_df = stored_df.join(
        assignments_df, mastering.record_key() == F.col("record"), "left"
    )
    row_counts = dict(joined_df.groupBy("master_id").count().collect())
    assert row_counts == dict(masters_df.select("master_id", "n_rows").collect())
    assert sum(row_counts.values()) == stored_df.count()


def test_resolves_reissued_ids_without_secondary_key(spark, sample_dir):
    stored_df = read_table(spark, sample_dir, "establishments")
    stable_ids = dict(
        identity.assign_stable_ids(stored_df).select("id", "identity_id").collect()
    )
    _, assignments_df = mastering.resolve_entities(
        stored_df.withColumn("clee", F.lit(None).cast("string"))
    )
    master_ids = dict(assignments_df.collect())
    hits = [
        master_ids[key] == master_ids[stable_id]
        for key, stable_id in stable_ids.items()
        if key != stable_id
    ]
    assert len(hits) >= 50 and sum(hits) >= 0.85 * len(hits)
    assert len({master_ids[key] for key in stable_ids}) >= 0.9 * len(
        set(stable_ids.values())
    )


def build_distinct_shops(size):
    """Build distinct synthetic businesses with every matching attribute populated."""
    return [
        SHOP
        | {
            "id": str(n),
            "clee": f"K{n}",
            "nom_estab": f"TIENDA {n}",
            "numero_ext": str(n),
            "fecha_alta": "2015-01",
        }
        | {"telefono": f"555555{n:04}", "latitud": f"{15 + n / 100:.2f}"}
        for n in range(size)
    ]


def test_match_keys_are_not_shuffled_for_unrelated_records(spark, event_log):
    observations_df = mastering.aggregate_observations(
        stored_rows(spark, build_distinct_shops(1000))
    )
    assert (
        event_log.rows_shuffled(
            lambda: mastering.build_match_edges(observations_df).collect()
        )
        < 16 * 1000
    )
