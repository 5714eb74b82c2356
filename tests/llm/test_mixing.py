import random
from collections import Counter, defaultdict
from itertools import accumulate, cycle

import pytest
from pyspark.sql import functions as F

from rollbook.llm import jobs
from rollbook.llm.mixing import mix_sources
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    make_document,
    stored_rows,
    table,
    split_words,
)
from tests.support.compare import assert_same_rows

WEIGHTS_SCHEMA = "source string, weight double"


def expected_targets(rows):
    sizes = Counter()
    for _, text, _, source, _ in rows:
        sizes[source] += len(split_words(text))
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source or "")),
            cycle([5, 2, 1]),
        )
    )
    targets = {}
    while weights:
        budget_per_weight = (sizes.total() - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source in weights
            if budget_per_weight * weights[source] > 3 * sizes[source]
        ]
        for source in capped_sources or list(weights):
            targets[source] = min(
                budget_per_weight * weights.pop(source), 3.0 * sizes[source]
            )
    return [
        (row[0], len(split_words(row[1])), sizes[row[3]], targets[row[3]])
        for row in rows
    ]


def check_usage(usage, rows):
    assert_same_rows([row[:4] for row in usage], expected_targets(rows))
    assert all(
        row.taken == row.copies * row.size and row.copies <= 3 * (row.size > 0)
        for row in usage
    )
    assert (
        0 <= sum(row.size - row.taken for row in usage) < max(row.size for row in usage)
    )


@pytest.fixture(scope="module")
def skewed():
    rng = random.Random(0)
    sources = ["hot"] * 1200 + ["a"] * 15 + ["b"] * 400 + [None] * 200 + ["z"] * 150
    return [
        make_document(n, "word " * rng.randint(1, 20), source=source)
        for n, source in enumerate(sources)
    ]


def test_sources_meet_their_capped_targets_in_every_prefix(
    spark, skewed, many_partitions
):
    mix = jobs.build_standard_mix(table(spark, skewed))
    usage = mix.usage().collect()
    mixed = mix.documents().orderBy("mix_offset").collect()
    check_usage(usage, skewed)
    assert Counter(row.doc_id for row in mixed) == {
        row.doc_id: row.copies for row in usage if row.copies
    }
    sizes = [len(split_words(row.text)) for row in mixed]
    assert [row.mix_offset for row in mixed] == list(accumulate(sizes, initial=0))[:-1]

    targets = {row.source: row.target for row in usage}
    word_counts = Counter()
    copies = defaultdict(set)
    for row, size in zip(mixed, sizes):
        word_counts[row.source] += size
        assert (
            abs(
                word_counts[row.source]
                - targets[row.source] * word_counts.total() / sum(targets.values())
            )
            <= 40
        )
    for row in usage:
        copies[row.source].add(row.copies)
    assert copies["a"] == {3} and all(
        max(counts) - min(counts) <= 1 for counts in copies.values()
    )


def test_sample_depends_on_seed_but_not_row_order_or_partitioning(spark, skewed):
    weights = table(
        spark, [("hot", 1.0), ("b", 3.0), ("z", 0.0), ("absent", 9.0)], WEIGHTS_SCHEMA
    )

    def sample_docs(docs, seed):
        usage = mix_sources(docs, weights, budget=200, size=F.lit(1), seed=seed).usage()
        return sorted(usage.filter("taken > 0").select("doc_id", "source").collect())

    baseline = sample_docs(table(spark, skewed), 1)
    assert Counter(source for _, source in baseline) == {"hot": 50, "b": 150}
    assert (
        baseline
        == sample_docs(table(spark, skewed[::-1]).repartition(5), 1)
        != sample_docs(table(spark, skewed), 2)
    )


def test_oversized_budget_is_capped_at_max_epochs(spark, skewed):
    mix = mix_sources(
        table(spark, skewed),
        table(spark, [("a", 1.0)], WEIGHTS_SCHEMA),
        budget=10**9,
        max_epochs=2,
    )
    assert sorted(mix.documents().groupBy("source", "epoch").count().collect()) == [
        ("a", 0, 15),
        ("a", 1, 15),
    ]


def test_edge_case_rows(odd_docs):
    mix = jobs.build_standard_mix(odd_docs)
    usage = mix.usage().collect()
    mixed = mix.documents().collect()
    check_usage(usage, EDGE_CASE_DOCUMENTS)
    assert len(mixed) == sum(row.copies for row in usage)
    assert all(
        row[:5] in EDGE_CASE_DOCUMENTS and row["size"] == row.key == "mine"
        for row in mixed
    )


def test_empty_or_blank_input_produces_empty_mix(spark, no_docs):
    assert jobs.build_standard_mix(no_docs).usage().isEmpty()
    blank_mix = jobs.build_standard_mix(table(spark, [make_document(1, " ")]))
    assert (
        blank_mix.usage().collect() == [(1, 0, 0, 0.0, 0, "web", 0)]
        and blank_mix.documents().isEmpty()
    )


def test_job_reports_every_document(spark, small_dir):
    check_usage(jobs.source_mix(spark, small_dir).collect(), stored_rows(small_dir))
