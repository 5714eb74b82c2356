from collections import Counter

import pytest

from corpus_pipeline import COLUMNS, STAGES, run
from rollbook.llm import jobs
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    make_document,
    generate_text,
    stored_rows,
    table,
)

FILTER_STAGES = STAGES[:3]


def test_each_filter_removes_only_its_target_documents(spark, sample_dir):
    # The toxic text is synthetic test data.
    toxic_text = (
        generate_text(100, 60) + " you stupid worthless idiot, you pathetic moron"
    )
    contaminated_text = (
        f"{generate_text(101, 40)} {stored_rows(sample_dir, 'benchmark')[0][1]}"
    )
    clean_rows = [make_document(n, generate_text(n, 2000)) for n in range(10)]
    injected_texts = [
        toxic_text,
        clean_rows[3][1],
        clean_rows[4][1].upper() + " more",
        contaminated_text,
    ]
    docs = table(
        spark,
        clean_rows
        + [make_document(100 + n, text) for n, text in enumerate(injected_texts)],
    )
    removed_ids = [
        {row.doc_id for row in docs.subtract(stage(spark, docs, sample_dir)).collect()}
        for _, stage in FILTER_STAGES
    ]
    assert removed_ids == [{100}, {101, 102}, {103}]


@pytest.mark.parametrize(("name", "stage"), STAGES)
def test_stage_handles_edge_cases_and_empty_input(
    spark, small_dir, odd_docs, no_docs, name, stage
):
    result_df = stage(spark, odd_docs, small_dir)
    assert result_df.columns == COLUMNS + ["shard", "slot"] * (name == "sharding")
    rows = {row[:5] for row in result_df.collect()}
    assert rows and rows <= set(EDGE_CASE_DOCUMENTS)
    assert stage(spark, no_docs, small_dir).isEmpty()


def test_pipeline_shards_only_documents_that_pass_all_stages(spark, sample_dir):
    sharded_rows = run(spark, sample_dir).collect()
    copy_counts = Counter(row.doc_id for row in sharded_rows)
    assert {row[:5] for row in sharded_rows} <= set(
        stored_rows(sample_dir)
    ) and 1 < max(copy_counts.values()) <= 3
    assert sorted(row.slot * 40 + row.shard for row in sharded_rows) == list(
        range(len(sharded_rows))
    )
    toxic_ids = {
        row.doc_id
        for row in jobs.toxicity_scores(spark, sample_dir).collect()
        if row.predicted
    }
    contaminated_ids = {
        row.doc_id
        for row in jobs.benchmark_overlap(spark, sample_dir).collect()
        if row.contaminated
    }
    assert (
        toxic_ids
        and contaminated_ids
        and not (toxic_ids | contaminated_ids) & copy_counts.keys()
    )
    component_ids = [
        row.component_id
        for row in jobs.near_duplicates(spark, sample_dir).collect()
        if row.doc_id in copy_counts
    ]
    assert len(component_ids) == len(set(component_ids))
