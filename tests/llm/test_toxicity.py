import zlib

import numpy as np
import pyarrow as pa
import pytest

from rollbook.llm import jobs, toxicity
from rollbook.llm.logistic import SparseRows, fit_logistic, sigmoid
from rollbook.llm.toxicity import THRESHOLD, drop_toxic, score_toxicity, train_toxicity
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    stored_rows,
    table,
)

# Nonsense words that stand in for insults.
INSULTS = ["grobnik", "zyxxer", "blarfug"]


def build_document_text(doc_id: int) -> str:
    toxic_fragment = (
        f" {INSULTS[doc_id % 3]} {INSULTS[doc_id % 2]} " if doc_id % 5 == 0 else " "
    )
    return (
        generate_text(doc_id, 30)
        + toxic_fragment
        + generate_text(-doc_id - 1000, 20 + doc_id % 90)
    )


@pytest.fixture(scope="module")
def training(spark):
    labels = table(
        spark, [(doc_id, None, int(doc_id % 5 == 0)) for doc_id in range(300)], "labels"
    )
    return (
        documents(spark, [build_document_text(doc_id) for doc_id in range(300)]),
        labels,
    )


@pytest.fixture(scope="module")
def model(training):
    return train_toxicity(*training)


def test_classifies_unseen_texts(model):
    unseen_ids = range(300, 600)
    predictions = (
        model.score(pa.array([build_document_text(doc_id) for doc_id in unseen_ids]))
        >= THRESHOLD
    )
    assert predictions.tolist() == [doc_id % 5 == 0 for doc_id in unseen_ids]


def test_detects_toxicity_at_end_of_long_text(model):
    clean_text = generate_text(1, 100_000)
    clean_score, toxic_score = model.score(
        pa.array([clean_text, f"{clean_text}\nGROBNIK zyxxer blarfug"])
    )
    assert clean_score < THRESHOLD <= toxic_score


def test_model_is_independent_of_partitioning_and_duplicates(
    training, model, many_partitions
):
    docs, labels = training
    retrained = train_toxicity(docs.union(docs).repartition(7), labels.union(labels))
    assert (
        np.array_equal(retrained.weights, model.weights)
        and retrained.intercept == model.intercept
    )


def test_training_sample_is_capped_per_label(training):
    assert sorted(
        toxicity._sample_training_data(*training, 25).groupBy("toxic").count().collect()
    ) == [(0, 25), (1, 25)]


def test_edge_case_scores_depend_only_on_text(odd_docs, no_docs, model):
    scores = score_toxicity(odd_docs, model).select("text", "toxicity").collect()
    assert len(scores) == len(EDGE_CASE_DOCUMENTS)
    assert all(
        score == model.score(pa.array([text], pa.string()))[0] for text, score in scores
    )
    assert dict(scores)[None] == dict(scores)[""] == min(score for _, score in scores)
    filtered_df = drop_toxic(odd_docs, model)
    assert filtered_df.schema == odd_docs.schema and filtered_df.count() == len(
        EDGE_CASE_DOCUMENTS
    )
    assert score_toxicity(no_docs, model).isEmpty()


@pytest.mark.parametrize(
    "labels",
    [[], [(7, 1, 0), (10, 1, 0)], [(None, 1, 1), (1, 1, 1), (4, 1, None), (7, 1, 2)]],
)
def test_scores_default_to_one_half_when_a_class_is_missing(spark, odd_docs, labels):
    untrained = train_toxicity(odd_docs, table(spark, labels, "labels"))
    assert untrained.score(pa.array(["grobnik", "", None])).tolist() == [0.5] * 3


def test_logistic_regression_converges_to_optimum():
    rng = np.random.default_rng(0)
    features = rng.random((200, 6)) * (rng.random((200, 6)) < 0.5)
    labels = (features @ [4, 3, 0, 0, -4, 1] + rng.normal(size=200) > 1.5).astype(int)
    weights, intercept = fit_logistic(
        SparseRows(*features.nonzero(), features[features != 0], features.shape), labels
    )
    residuals = (100 / np.bincount(labels))[labels] * (
        sigmoid(features @ weights + intercept) - labels
    )
    gradient = residuals @ features + weights
    assert abs(residuals.sum()) < 1e-3 and np.allclose(
        gradient[weights > 0], 0, atol=1e-3
    )
    assert weights[4] == 0 and (gradient[weights == 0] > 0).all()


def test_job_is_accurate_on_held_out_documents_without_label_leakage(
    spark, sample_dir, tmp_path
):
    def is_held_out(doc_id):
        return zlib.crc32(str(doc_id).encode()) % 3 == 1

    rows_by_id = {
        row.doc_id: row for row in jobs.toxicity_scores(spark, sample_dir).collect()
    }
    labels = stored_rows(sample_dir, "labels")
    assert all(
        row.held_out == is_held_out(n) and row.predicted == (row.score >= 0.7)
        for n, row in rows_by_id.items()
    )
    assert (
        np.mean(
            [
                rows_by_id[doc_id].predicted == toxic
                for doc_id, _, toxic in labels
                if is_held_out(doc_id)
            ]
        )
        > 0.92
    )

    flipped_labels = [
        (doc_id, quality, toxic ^ is_held_out(doc_id))
        for doc_id, quality, toxic in labels
    ]
    table(spark, flipped_labels, "labels").write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    assert {
        row.doc_id: row for row in jobs.toxicity_scores(spark, str(tmp_path)).collect()
    } == rows_by_id
