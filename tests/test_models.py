"""Tests that evaluate models on held-out rows and guard against label leakage."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from rollbook.jobs import models
from rollbook.operators import learning, typology
from rollbook.operators.snapshots import select_dated_rows, select_fields
from rollbook.schema import NULL_TOKENS
from rollbook.sources.tables import read_table
from tests.support.builders import stored_rows
from tests.support.compare import assert_same_rows, to_sorted_rows
from tests.support.plain_ingest import table


def read_saved_score(spark, output_dir):
    return tuple(spark.read.parquet(str(output_dir / "score")).first())


def area_under_roc(rows):
    closed_risks, open_risks = (
        np.array([r.risk for r in rows if r.closed is label]) for label in (True, False)
    )
    return (np.sign(np.subtract.outer(closed_risks, open_risks)).mean() + 1) / 2


def test_sector_classifier_meets_accuracy_threshold(spark, sample_dir, tmp_path):
    rows = models.classify_sector_from_name(spark, sample_dir, str(tmp_path)).collect()
    hits = [
        row.sector == row.predicted_sector for row in rows if row.is_test and row.sector
    ]
    assert len(hits) >= 100 and np.mean(hits) >= 0.65
    assert read_saved_score(spark, tmp_path) == pytest.approx(
        (len(hits), np.mean(hits))
    )
    assert {row.predicted_sector for row in rows} <= {
        r.sector for r in rows if not r.is_test
    } - {None}


def test_held_out_sector_labels_do_not_leak_into_training(spark):
    def build_row(record_id, year, name, activity_code):
        return {
            "id": record_id,
            "snapshot_period": year,
            "nom_estab": name,
            "codigo_act": activity_code,
        }

    train_rows = [
        build_row("1", "2020", "tacos", "722511"),
        build_row("1", "2023", "LUNA", "461110"),
    ]
    test_rows = [
        build_row("2", "2022", " Tacos", "461110"),
        build_row("3", "2023", "?", None),
    ]
    assert to_sorted_rows(
        learning.predict_sectors_from_names(stored_rows(spark, train_rows + test_rows))
    ) == [
        ("1", "72", False, "72"),
        ("2", "46", True, "72"),
        ("3", None, True, "72"),
    ]
    untrained_df = learning.predict_sectors_from_names(stored_rows(spark, test_rows))
    assert to_sorted_rows(untrained_df) == [
        ("2", "46", True, None),
        ("3", None, True, None),
    ]


def test_content_based_column_matching_meets_accuracy_threshold(
    spark, sample_dir, tmp_path
):
    rows = models.match_columns_by_content(spark, sample_dir, str(tmp_path)).collect()
    hits = [
        row.known_name == row.predicted_name
        for row in rows
        if row.is_test and row.known_name
    ]
    assert len(hits) >= 200 and np.mean(hits) >= 0.7
    assert read_saved_score(spark, tmp_path) == pytest.approx(
        (len(hits), np.mean(hits))
    )


def test_every_non_empty_column_gets_a_prediction(spark, odd_dir):
    column_counts = {
        file["file_id"]: len(file["header_cells"])
        for file in table(odd_dir, "raw_files")
    }
    non_empty_columns = {
        (row["file_id"], col_pos, True)
        for row in table(odd_dir, "raw_rows")
        for col_pos, cell in enumerate(
            row["cells"][: column_counts.get(row["file_id"], 0)]
        )
        if cell not in (None, *NULL_TOKENS)
    }
    is_predicted = "predicted_name IS NOT NULL AND confidence BETWEEN 0 AND 1"
    predictions_df = models.match_columns_by_content(spark, odd_dir)
    assert_same_rows(
        predictions_df.selectExpr("file_id", "col_pos", is_predicted), non_empty_columns
    )


def test_closure_model_meets_auc_threshold_on_held_out_years(
    spark, sample_dir, tmp_path
):
    rows = models.predict_closures(spark, sample_dir, str(tmp_path)).collect()
    test_rows = [row for row in rows if row.is_test and row.closed is not None]
    assert len(test_rows) >= 1000 and area_under_roc(test_rows) >= 0.58
    assert read_saved_score(spark, tmp_path) == pytest.approx(
        (len(test_rows), area_under_roc(test_rows)), abs=1e-3
    )


def test_closure_model_converges_with_many_duplicate_feature_rows(spark, sample_dir):
    stored_df = read_table(spark, sample_dir, "establishments")
    replicated_df = stored_df.withColumn(
        "id", F.expr("explode(transform(sequence(1, 20), n -> n || '-' || id))")
    )
    risks_df = learning.predict_closure_risk(replicated_df).filter(
        "is_test AND id LIKE '1-%'"
    )
    assert area_under_roc(risks_df.collect()) >= 0.58


def test_every_listing_gets_a_label_and_risk_score(spark, odd_dir):
    listings = set(
        select_dated_rows(read_table(spark, odd_dir, "establishments")).collect()
    )
    last_year_by_id = dict(sorted(listings))
    expected = [
        (
            key,
            year,
            (
                None
                if year == max(last_year_by_id.values())
                else year == last_year_by_id[key]
            ),
            year >= 2021,
            True,
        )
        for key, year in listings
    ]
    risks_df = models.predict_closures(spark, odd_dir)
    assert_same_rows(risks_df.withColumn("risk", F.col("risk").between(0, 1)), expected)


@pytest.mark.parametrize("later_id", ["1", "2"])
def test_single_class_training_data_yields_valid_probabilities(spark, later_id):
    df = stored_rows(spark, [{"id": "1"}, {"id": later_id, "snapshot_period": "2022"}])
    assert learning.predict_closure_risk(df).filter("risk BETWEEN 0 AND 1").count() == 2


def compute_min_clustering_cost(profiles, k, n_init=200):
    rng, costs = np.random.default_rng(0), []
    for _ in range(n_init):
        centroids = rng.choice(profiles, k, replace=False)
        for _ in range(20):
            distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
            labels = distances.argmin(axis=1)
            centroids = np.array(
                [profiles[labels == n].mean(axis=0) for n in set(labels)]
            )
        costs.append(distances.min(axis=1).sum())
    return min(costs)


def test_municipalities_form_five_near_optimal_clusters(spark, data_dir):
    stored_df = read_table(spark, data_dir, "establishments")
    entries = set(
        select_fields(stored_df, "id", "state", "municipality", "sector")
        .dropna()
        .collect()
    )
    sector_counts = defaultdict(Counter)
    for _, state, municipality, sector in entries:
        sector_counts[state, municipality][int(sector)] += 1

    rows = models.cluster_municipalities(spark, data_dir).collect()
    assert {row[:2]: row.n_entries for row in rows} == {
        key: counts.total() for key, counts in sector_counts.items()
    }
    profiles = np.array(
        [
            [sector_counts[row[:2]][s] / row.n_entries for s in range(100)]
            for row in rows
        ]
    )
    labels = np.array([row.cluster_no for row in rows])
    assert set(labels) == set(range(5))
    centroids = np.array([profiles[labels == n].mean(axis=0) for n in range(5)])
    distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(rows)), labels]
    assert [row.squared_distance for row in rows] == pytest.approx(
        assigned_distances, abs=1e-12
    )
    assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-12) >= 0.95
    assert len(
        rows
    ) < 50 or assigned_distances.sum() <= 1.2 * compute_min_clustering_cost(profiles, 5)


@pytest.mark.parametrize("sectors", ["1", "112", "12341234"])
def test_fewer_than_k_distinct_profiles_get_one_cluster_each(spark, sectors):
    rows = (
        {"id": str(n), "cve_ent": "1", "cve_mun": str(n), "codigo_act": digit * 6}
        for n, digit in enumerate(sectors)
    )
    clusters_df = typology.municipality_types(stored_rows(spark, rows))
    result_df = clusters_df.select("cluster_no", "squared_distance").distinct()
    assert to_sorted_rows(result_df) == [(n, 0.0) for n in range(len(set(sectors)))]
