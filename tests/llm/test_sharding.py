import math
import zlib
from collections import Counter

import numpy as np
import pytest

from rollbook.llm import jobs, sharding
from rollbook.llm.sharding import (
    Exchange,
    draw_without_replacement,
    shuffle_into_shards,
    write_shards,
)
from tests.llm.samples import EDGE_CASE_DOCUMENTS, stored_rows
from tests.support.compare import assert_same_rows, to_sorted_rows


def expected_shard_positions(n_rows, n_shards):
    return [(n % n_shards, n // n_shards) for n in range(n_rows)]


def test_draws_follow_hypergeometric_distribution():
    rng = np.random.default_rng(0)
    counts = np.array([3, 0, 5, 2])
    observed = Counter(
        tuple(draw_without_replacement(rng, counts, 4)) for _ in range(20_000)
    )
    for sample, freq in observed.items():
        assert freq / 20_000 == pytest.approx(
            math.prod(map(math.comb, counts, sample)) / math.comb(10, 4), abs=0.01
        )


@pytest.mark.parametrize(
    ("n_rows", "n_shards"), [(1, 40), (39, 40), (1000, 7), (10_007, 1)]
)
def test_matrix_has_exact_row_and_column_sums(n_rows, n_shards):
    exchange = Exchange(n_rows, n_shards, seed=1)
    matrix = np.array([exchange.matrix_row(run) for run in range(exchange.n_runs)])
    assert matrix.sum(axis=0).tolist() == exchange.cell_sizes().tolist()
    assert (
        matrix.sum(axis=1).tolist()
        == np.bincount(np.arange(n_rows) // exchange.run_rows).tolist()
    )


def test_task_routing_scales_to_tens_of_billions_of_rows():
    exchange = Exchange(30_000_000_000, 40, seed=0)
    shard_counts = np.bincount(exchange.routes(100_000)[0])
    assert (
        shard_counts.sum() == exchange.run_rows
        and shard_counts.max() < 1.2 * shard_counts.min()
    )


def test_permutations_are_uniformly_distributed():
    def sample_permutation(seed):
        exchange = Exchange(4, 2, seed)
        return tuple(
            np.lexsort(
                np.hstack([exchange.routes(run) for run in range(exchange.n_runs)])[
                    ::-1
                ]
            )
        )

    observed = Counter(map(sample_permutation, range(4800)))
    # 49.7 is the chi-squared critical value for 23 degrees of freedom at p = 0.001.
    assert (
        len(observed) == 24
        and sum((freq - 200) ** 2 / 200 for freq in observed.values()) < 49.7
    )


def test_sharding_file_input_skips_materialization_and_is_independent_of_splits(
    spark, tmp_path, monkeypatch
):
    spark.range(0, 20_011, 1, 3).write.option("parquet.block.size", 4096).parquet(
        f"{tmp_path}/rows"
    )
    monkeypatch.delattr(sharding, "save")

    def assign_shards(seed):
        return to_sorted_rows(
            shuffle_into_shards(
                spark.read.parquet(f"{tmp_path}/rows").select("id"), 40, seed
            )
        )

    baseline = assign_shards(0)
    assert [row[0] for row in baseline] == list(range(20_011))
    assert_same_rows(
        [row[1:] for row in baseline], expected_shard_positions(20_011, 40)
    )
    assert abs(np.corrcoef(np.array(baseline).T)[0, 1:]).max() < 0.03
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        assert baseline == assign_shards(0) != assign_shards(1)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.mark.parametrize(
    "repeats",
    [
        "array(1, 2)",
        "if(id = 3, array(), array(1))",
        "if(id % 2 = 0, array(), array(1, 2))",
    ],
)
def test_shards_stay_balanced_when_rows_are_filtered_or_duplicated_after_scan(
    spark, tmp_path, repeats
):
    spark.range(0, 100, 1, 1).write.parquet(f"{tmp_path}/rows")
    input_df = spark.read.parquet(f"{tmp_path}/rows").selectExpr(
        "id", f"explode({repeats}) AS n"
    )
    sharded_rows = shuffle_into_shards(input_df, 7).collect()
    assert_same_rows([row[:2] for row in sharded_rows], input_df)
    assert_same_rows(
        [row[2:] for row in sharded_rows],
        expected_shard_positions(len(sharded_rows), 7),
    )


def test_edge_case_documents_round_trip_through_shard_files(
    odd_docs, no_docs, tmp_path
):
    written_df = write_shards(shuffle_into_shards(odd_docs, 5), f"{tmp_path}/shards")
    assert len(list((tmp_path / "shards").glob("shard=*"))) == 5
    assert_same_rows(written_df.drop("shard", "slot"), odd_docs.drop("shard", "slot"))
    assert_same_rows(
        written_df.select("shard", "slot"),
        expected_shard_positions(len(EDGE_CASE_DOCUMENTS), 5),
    )
    assert shuffle_into_shards(no_docs, 5).isEmpty()
    with pytest.raises(ValueError):
        shuffle_into_shards(no_docs, 0)


def test_manifest_lists_every_document(spark, small_dir):
    manifest_df = jobs.shard_manifest(spark, small_dir)
    rows = stored_rows(small_dir)
    expected = [
        (doc_id, len(text.encode()) + 16, zlib.crc32(text.encode()), "rows", None)
        for doc_id, text, *_ in rows
    ]
    assert_same_rows(manifest_df.drop("shard", "slot"), expected)
    assert_same_rows(
        manifest_df.select("shard", "slot"), expected_shard_positions(len(rows), 40)
    )
