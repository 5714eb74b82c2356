import pytest
from pyspark.sql import functions as F

from rollbook.cli import discover_jobs
from rollbook.jobs.sql import build_job_queries
from rollbook.operators import joins
from rollbook.operators.joins import join_lookup
from tests.support.compare import assert_same_rows, run_sql


@pytest.fixture
def rows(spark):
    key_expr = "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 11 != 0 THEN id END AS key"
    return spark.range(0, 3200, 1, 32).selectExpr("id", key_expr)


@pytest.fixture
def lookup(spark):
    return spark.range(2000).selectExpr("id DIV 2 AS key", "id AS value")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(rows, lookup, salted_joins, how):
    assert_same_rows(
        join_lookup(rows, lookup, "key", how), rows.join(lookup, "key", how)
    )


def max_hot_key_share(joined_df) -> float:
    hot_key_df = joined_df.withColumn("task", F.spark_partition_id()).filter("key = 0")
    rows_per_partition = dict(hot_key_df.groupBy("task").count().collect())
    return max(rows_per_partition.values()) / sum(rows_per_partition.values())


def test_hot_key_from_single_partition_is_redistributed(rows, lookup, salted_joins):
    assert max_hot_key_share(join_lookup(rows.coalesce(1), lookup, "key")) < 1 / 3


def test_key_with_few_rows_but_high_fanout_is_redistributed(
    spark, salted_joins, monkeypatch
):
    monkeypatch.setattr(joins, "ROWS_PER_SLICE", 1000)
    left_df, right_df = (
        spark.range(0, n, 1, 1).selectExpr("id DIV 5000 AS key", f"id AS n{n}")
        for n in (500, 900)
    )
    assert max_hot_key_share(join_lookup(left_df, right_df, "key")) < 1 / 3


def test_derived_rows_are_computed_once(spark, rows, lookup, salted_joins):
    rows_computed = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_computed.add(len(batch))
            yield batch

    join_lookup(
        rows.coalesce(4).mapInArrow(count_rows, rows.schema), lookup, "key"
    ).count()
    assert rows_computed.value == 3200


def test_nested_values_count_towards_the_broadcast_limit(
    spark, many_partitions, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 10_000)
    for length, should_broadcast in ((10, True), (10_000, False)):
        nested_df = spark.range(2).selectExpr(
            "id", f"array(struct(map(id, repeat('x', {length})))) AS value"
        )
        plan = (
            spark.range(9)
            .join(joins.broadcast_if_small(nested_df), "id")
            ._jdf.queryExecution()
            .toString()
        )
        assert ("BroadcastHashJoin" in plan) == should_broadcast


@pytest.mark.parametrize(
    "name",
    [
        "commercial_districts",
        "contact_networks",
        "harmonize_raw_rows",
        "impute_missing_points",
        "nearest_competitor",
        "replace_reissued_files",
    ],
)
def test_jobs_match_reference_sql_without_broadcast(spark, odd_dir, salted_joins, name):
    assert_same_rows(
        discover_jobs()[name](spark, odd_dir),
        run_sql(build_job_queries()[name], odd_dir),
    )


@pytest.mark.parametrize(("words", "most"), [(joins.FILTER_WORDS, 1010), (1, 10_000)])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, words, most
):
    monkeypatch.setattr(joins, "FILTER_WORDS", words)
    hashes_df = spark.range(0, 10_000, 10).select(F.xxhash64("id"))
    ids = [
        row.id
        for row in joins.apply_bloom_filter(
            spark.range(10_000), F.xxhash64("id"), hashes_df
        ).collect()
    ]
    assert set(ids) >= set(range(0, 10_000, 10)) and len(ids) <= most


@pytest.mark.parametrize("kind", ["long", "int"])
def test_selective_join_matches_regular_join(rows, lookup, salted_joins, kind):
    lookup = lookup.withColumn("key", F.col("key").cast(kind))
    assert_same_rows(
        joins.join_selective(rows, lookup, ["key"]), rows.join(lookup, "key")
    )


@pytest.mark.parametrize(
    ("kind", "words"),
    [("long", joins.FILTER_WORDS), ("long", 1), ("int", joins.FILTER_WORDS)],
)
def test_selective_anti_join_matches_regular_anti_join(
    rows, lookup, salted_joins, monkeypatch, kind, words
):
    monkeypatch.setattr(joins, "FILTER_WORDS", words)
    rows = rows.union(rows).coalesce(4)
    lookup = lookup.withColumn("key", F.nullif("key", F.lit(1)).cast(kind))
    assert_same_rows(
        joins.anti_join_selective(rows, lookup, ["key"]),
        rows.join(lookup, "key", "left_anti"),
    )
