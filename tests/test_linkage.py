import random

from rollbook.jobs import matching
from rollbook.operators import linkage
from rollbook.operators.linkage import match_to_registry
from tests.support import plain_ingest
from tests.support.builders import stored_rows
from tests.support.compare import assert_same_rows
from tests.test_mastering import SHOP, build_distinct_shops


def test_matches_records_without_ids_by_attributes(spark):
    branch = SHOP | {"id": "3", "nom_vial": "CEDRO", "latitud": "19.41"}
    registry_df = stored_rows(
        spark,
        [
            SHOP | {"id": "2", "snapshot_period": "2016"},
            SHOP | {"id": "1"},
            branch,
            SHOP,
        ],
    )
    input_rows = [
        SHOP | {"www": "same", "nom_estab": " panaderia la luna", "cve_ent": "9.0"},
        branch | {"www": "renamed", "nom_estab": "PAN DEL SOL"},
        SHOP | {"www": "new branch", "nom_vial": "PINO", "latitud": "19.5"},
        {"www": "sparse", "latitud": "19.41", "longitud": "-99.1"},
        {
            "www": "any branch",
            "nom_estab": SHOP["nom_estab"],
            "codigo_act": SHOP["codigo_act"],
        },
        {"www": "blank"},
    ]
    matches_df = match_to_registry(
        stored_rows(spark, input_rows).select("www", *SHOP), ["www"], registry_df
    )
    assert_same_rows(
        matches_df,
        [("same", "1", 1.0), ("renamed", "3", 11 / 14), ("sparse", "3", 1.0)],
    )


def test_finds_match_that_ranks_first_in_neither_point_nor_name_block(spark):
    # Synthetic test data.
    shop = {
        "latitud": "19.4",
        "longitud": "-99.1",
        "nom_estab": "ABARROTES",
        "codigo_act": "461110",
    }
    same_point = shop | {"id": "2", "nom_estab": "FLORES", "codigo_act": "466312"}
    same_name = shop | {"id": "3", "latitud": "20.5"}
    registry_df = stored_rows(spark, [shop | {"id": "1"}, same_point, same_name])
    input_df = stored_rows(spark, [shop | {"www": "stall"}]).select("www", *shop)
    assert_same_rows(
        match_to_registry(input_df, ["www"], registry_df), [("stall", "1", 1.0)]
    )


def test_prefers_best_match_over_later_candidates_above_threshold(spark, salted_joins):
    changes = [{"latitud": "19.5"}, {"nom_estab": "PAN DEL SOL"}, {"nom_vial": "CEDRO"}]
    partial_matches = [
        SHOP | change | {"id": str(n)} for n, change in enumerate(changes, 2)
    ]
    registry_df = stored_rows(spark, [SHOP | {"id": "1"}, *partial_matches])
    input_df = stored_rows(spark, [SHOP | {"www": "same"}]).select("www", *SHOP)
    assert_same_rows(
        match_to_registry(input_df, ["www"], registry_df), [("same", "1", 1.0)]
    )


def test_sparse_record_matches_former_name_when_point_has_one_business(spark):
    # Synthetic test data.
    sole_shop = {"latitud": "19.4", "longitud": "-99.1", "nom_estab": "ABARROTES"}
    colocated_shop = sole_shop | {"latitud": "20.5"}
    registry_rows = [
        sole_shop | {"id": "1", "snapshot_period": "2016"},
        sole_shop | {"id": "1", "snapshot_period": "2020", "nom_estab": "FLORES"},
        colocated_shop | {"id": "2", "nom_estab": "FLORES"},
        colocated_shop | {"id": "3"},
    ]
    input_df = stored_rows(
        spark, [sole_shop | {"www": "alone"}, colocated_shop | {"www": "shared"}]
    ).select("www", *sole_shop)
    assert_same_rows(
        match_to_registry(input_df, ["www"], stored_rows(spark, registry_rows)),
        [("alone", "1", 1.0)],
    )


def test_staged_record_matching_meets_recall_and_precision_thresholds(
    spark, sample_dir
):
    matches = matching.match_records_to_registry(spark, sample_dir).collect()
    assert len(matches) == len(plain_ingest.table(sample_dir, "raw_rows"))
    n_correct = sum(row.is_known and row.matched_id == row.own_id for row in matches)
    assert n_correct >= 0.85 * sum(row.is_known for row in matches)
    assert n_correct >= 0.92 * sum(
        None not in (row.own_id, row.matched_id) for row in matches
    )
    assert all(
        0 < row.confidence <= 1 if row.matched_id else row.confidence is None
        for row in matches
    )


def test_matching_shuffle_volume_is_bounded(spark, event_log):
    registry_df = stored_rows(spark, build_distinct_shops(1000))
    input_df = registry_df.withColumnRenamed("id", "line")
    assert (
        event_log.rows_shuffled(
            lambda: match_to_registry(input_df, ["line"], registry_df).collect()
        )
        < 16 * 1000
    )


def test_regular_and_skewed_blocks_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(linkage, "CROWD", 6)
    rng = random.Random(2)
    # Use synthetic, low-cardinality values to produce a wide range of block sizes.
    features = {
        "point": ("latitud", [f"19.{n}1" for n in range(40)]),
        "name": ("nom_estab", list("ABCDEF")),
        "address": ("nom_vial", list("GHIJKL")),
        "activity": ("codigo_act", ["311812", "461110", "466312"]),
        "contact": ("telefono", [f"555555010{n}" for n in range(3)]),
        "registered": ("fecha_alta", [f"2015-0{n}" for n in (1, 2, 3)]),
    }

    def generate_shop():
        return SHOP | {
            name: rng.choice(values) if rng.random() < 0.85 else None
            for name, values in features.values()
        }

    def score_pair(a, b):
        return sum(
            linkage.WEIGHTS[feature]
            for feature, (name, _) in features.items()
            if a[name] and a[name] == b[name]
        )

    registry_rows = [generate_shop() | {"id": str(n)} for n in range(300)]
    input_rows = [
        row | {"www": str(n)}
        for n in range(200)
        if score_pair(row := generate_shop(), row) >= linkage.MATCH_WEIGHT
    ]
    expected = []
    for row in input_rows:
        weight, best_id = max(
            (score_pair(row, candidate), candidate["id"]) for candidate in registry_rows
        )
        if weight >= linkage.MATCH_WEIGHT:
            expected.append((row["www"], best_id, weight / score_pair(row, row)))
    assert_same_rows(
        match_to_registry(
            stored_rows(spark, input_rows), ["www"], stored_rows(spark, registry_rows)
        ),
        expected,
    )
