"""Tests that sketch estimates match exact results within their documented error bounds."""

import re
from collections import Counter, defaultdict
from itertools import combinations, product

import pytest

from rollbook.jobs import analytics
from rollbook.operators import sketches
from tests.support.plain_ingest import table


def collect_id_sets(data_dir):
    id_sets = defaultdict(set)
    for row in table(data_dir, "establishments"):
        if row["id"] is not None:
            for key in product(
                (row["snapshot_period"], None), (row["federation"], None)
            ):
                id_sets[key].add(row["id"])
    return id_sets


def test_estimates_distinct_ids_for_period_and_federation_cube(spark, data_dir):
    result = analytics.approx_distinct_establishments(spark, data_dir).collect()
    expected = {key: len(ids) for key, ids in collect_id_sets(data_dir).items()}
    assert {row[:2]: row[2] for row in result} == pytest.approx(
        expected, rel=0.05, abs=2
    )


def test_estimates_overlap_for_every_period_pair(spark, data_dir):
    id_sets = {
        p: ids
        for (p, f), ids in collect_id_sets(data_dir).items()
        if p is not None and f is None
    }
    result = sorted(analytics.approx_snapshot_overlap(spark, data_dir).collect())
    assert [row[:2] for row in result] == list(combinations(sorted(id_sets), 2))
    for a, b, estimated_overlap, jaccard in result:
        intersection_size = len(id_sets[a] & id_sets[b])
        union_size = len(id_sets[a] | id_sets[b])
        assert estimated_overlap == pytest.approx(
            intersection_size, abs=max(0.05 * union_size, 2)
        )
        assert jaccard == pytest.approx(intersection_size / union_size, abs=0.05)


def test_error_bounds_hold_when_cardinality_exceeds_sketch_capacity(spark):
    df = spark.range(900_000).selectExpr(
        "string(id % 600000) AS id",
        "if(id < 450000, 'a', 'b') AS snapshot_period",
        "'09' AS federation",
        "CASE WHEN id % 1000 = 1 THEN 'chain' WHEN id % 2500 = 2 THEN 'rare' ELSE string(id) END"
        " AS nom_estab",
    )
    totals_df = sketches.estimate_distinct_ids(sketches.build_id_sketches(df)).filter(
        "federation IS NULL"
    )
    expected = {"a": 450_000, "b": 450_000, None: 600_000}
    assert {row[0]: row[2] for row in totals_df.collect()} == pytest.approx(
        expected, rel=0.05
    )
    (overlap,) = sketches.estimate_snapshot_overlaps(df).collect()
    assert overlap[2:] == pytest.approx((300_000, 0.5), rel=0.1)
    assert dict(sketches.find_frequent_names(df).collect()) == pytest.approx(
        {"CHAIN": 900}, abs=450
    )


def test_age_percentile_rank_error_is_within_one_percent(spark, data_dir):
    groups = defaultdict(set)
    for row in table(data_dir, "establishments"):
        text = f"{row['snapshot_period']} {row['codigo_act']} {row['fecha_alta']}"
        match = re.fullmatch(r"(\d{4}) (\d\d)\d{4} (\d{4})-(0[1-9]|1[0-2])", text)
        if match and row["id"] is not None:
            age = (int(match[1]) - int(match[3]) + 1) * 12 - int(match[4])
            if age >= 0:
                groups[int(match[1]), match[2]].add((row["id"], age))
    result = analytics.approx_age_quantiles(spark, data_dir).collect()
    assert {row[:2]: row.n_ages for row in result} == {
        key: len(ages) for key, ages in groups.items()
    }
    for row, percentile in product(result, (25, 50, 75, 95)):
        ages, estimate = [age for _, age in groups[row[:2]]], row[f"p{percentile}"]
        assert estimate in ages
        assert 100 * sum(age < estimate for age in ages) <= (percentile + 1) * len(ages)
        assert 100 * sum(age <= estimate for age in ages) >= (percentile - 1) * len(
            ages
        )


def test_reports_all_frequent_names_and_excludes_rare_names(spark, data_dir):
    names = (row["nom_estab"] or "" for row in table(data_dir, "establishments"))
    counts = Counter(filter(None, (" ".join(name.upper().split()) for name in names)))
    error_bound = counts.total() / 2000
    estimates = dict(analytics.frequent_business_names(spark, data_dir).collect())
    assert {name for name, count in counts.items() if count >= 2 * error_bound} <= set(
        estimates
    )
    assert all(
        counts[name] >= error_bound >= abs(counts[name] - n)
        for name, n in estimates.items()
    )
