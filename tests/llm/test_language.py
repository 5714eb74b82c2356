import zlib

import numpy as np
import pytest

from rollbook.llm import jobs
from rollbook.llm.language import Stretches, identify_languages, train_language_model
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    SYLLABLES,
    make_document,
    generate_text,
    stored_rows,
    table,
)

PENALTY = 2.0


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        make_document(n, generate_text(n, 100, lang), lang)
        for n, lang in enumerate(list(SYLLABLES) * 20)
    ]
    return train_language_model(
        table(
            spark,
            rows
            + [make_document(100, "1 2 3", "digits"), make_document(101, "text", None)],
        )
    )


def test_training_ignores_unlabelled_and_non_alphabetic_texts(model):
    assert model.languages == ["aa", "bb", "cc"]


def test_monolingual_text_is_assigned_one_language(model):
    cases = [(lang, n_words) for lang in SYLLABLES for n_words in (3, 30, 30_000)]
    predictions = model.identify(
        [generate_text(1000 + n_words, n_words, lang) for lang, n_words in cases],
        PENALTY,
    )
    assert [(top_lang, mixture) for top_lang, _, mixture in predictions] == [
        (lang, [(lang, 1.0)]) for lang, _ in cases
    ]
    assert all(0.9 < score <= 1 for _, score, _ in predictions)


@pytest.mark.parametrize(
    "lengths", [{"bb": 3000, "aa": 1000}, {"aa": 100_000, "bb": 30_000, "cc": 200_000}]
)
def test_estimates_language_proportions_of_multilingual_text(model, lengths):
    text = " ".join(
        generate_text(5, n_chars, lang)[:n_chars] for lang, n_chars in lengths.items()
    )
    ((top_lang, score, mixture),) = model.identify([text], PENALTY)
    expected = {
        lang: n_chars / sum(lengths.values()) for lang, n_chars in lengths.items()
    }
    assert dict(mixture) == pytest.approx(expected, abs=0.02)
    assert top_lang == max(lengths, key=lengths.get) and score == pytest.approx(
        expected[top_lang], abs=0.02
    )


def test_penalty_controls_detection_of_short_foreign_quote(model):
    text = f"{generate_text(1, 300)} {generate_text(2, 8, 'bb')}"
    assert [
        len(model.identify([text], penalty)[0][2]) for penalty in (PENALTY, 100)
    ] == [2, 1]


def test_expectation_maximization_converges_to_maximum_likelihood_weights():
    likelihoods = np.exp(
        4 * np.random.default_rng(0).normal([[0.3], [0]], size=(2, 200))
    )
    weights, log_likelihood = Stretches(likelihoods, np.array([200])).fit(
        np.ones((2, 1), bool)
    )
    best_log_likelihood, best_weight = max(
        (np.log([p, 1 - p] @ likelihoods).sum(), p) for p in np.linspace(0, 1, 1001)
    )
    assert (
        weights[0, 0] == pytest.approx(best_weight, abs=0.002)
        and log_likelihood[0] >= best_log_likelihood - 1e-3
    )


def test_training_is_robust_to_mislabelled_duplicates(spark):
    rows = [
        make_document(n, generate_text(n, 100, lang), lang)
        for n, lang in enumerate(["aa", "bb"] * 20)
    ]
    duplicate_text = generate_text(50, 300, "bb")
    noisy_model = train_language_model(
        table(
            spark,
            rows + [make_document(100 + n, duplicate_text, "aa") for n in range(2000)],
        )
    )
    lang_by_text = {
        duplicate_text: "bb",
        generate_text(60, 10, "aa"): "aa",
        generate_text(61, 10, "bb"): "bb",
    }
    mixtures = [
        mixture for *_, mixture in noisy_model.identify(list(lang_by_text), PENALTY)
    ]
    assert mixtures == [[(lang, 1.0)] for lang in lang_by_text.values()]


@pytest.mark.parametrize("n_copies", [2, 5000])
def test_duplicate_texts_do_not_change_model(spark, n_copies):
    rows = [make_document(n, generate_text(n, 5)) for n in range(4000)] + [
        make_document(4000, generate_text(4000, 50, "bb"))
    ]
    baseline, with_duplicates = (
        train_language_model(table(spark, rows + rows[-1:] * n)) for n in (0, n_copies)
    )
    assert np.array_equal(with_duplicates.log_probabilities, baseline.log_probabilities)


def test_edge_case_rows(odd_docs, no_docs, model):
    predictions = (
        identify_languages(odd_docs, model)
        .select("text", "lang_pred", "lang_score", "languages")
        .collect()
    )
    assert len(predictions) == len(EDGE_CASE_DOCUMENTS)
    for text, *result in predictions:
        assert tuple(result) == model.identify([text or ""], PENALTY)[0]
        assert (result == ["und", 0.0, []]) == (not (text or "").strip())
    assert model.identify(["12 + 3 = 😀 ́"], PENALTY) == [("und", 0.0, [])]
    assert train_language_model(odd_docs).languages == ["aa", "bb", "cc"]
    assert train_language_model(no_docs).identify(["text"], PENALTY) == [
        ("und", 0.0, [])
    ]
    assert identify_languages(no_docs, model).isEmpty()


def test_job_is_accurate_on_held_out_documents_without_label_leakage(
    spark, sample_dir, tmp_path
):
    rows = stored_rows(sample_dir)
    true_labels = {
        doc_id: lang
        for doc_id, _, lang, *_ in rows
        if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    masked_rows = [
        make_document(doc_id, text, "hidden" if doc_id in true_labels else lang)
        for doc_id, text, lang, *_ in rows
    ]
    table(spark, masked_rows).write.parquet(f"{tmp_path}/documents.parquet")
    predictions = jobs.document_languages(spark, str(tmp_path)).collect()
    assert len(predictions) == len(rows) and {
        row.doc_id for row in predictions if row.held_out
    } == set(true_labels)
    assert (
        np.mean(
            [
                row.lang_pred == true_labels[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        > 0.98
    )
    assert all(
        0 <= row.score <= 1 and "hidden" not in row.languages for row in predictions
    )
