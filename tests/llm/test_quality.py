import math
import random
from collections import Counter

import pytest

from rollbook.llm import corpus, jobs, quality
from rollbook.llm.quality import (
    RESULT_COLUMNS,
    class_counts,
    fit_references,
    evaluate_quality,
)
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    make_document,
    documents,
    generate_text,
    stored_rows,
    table,
    split_words,
)
from tests.support.compare import assert_maps, assert_same_rows

BASE_COLUMNS = ["doc_id", *RESULT_COLUMNS[:6]]


def expected_base_metrics(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = list(zip(*(words[k:] for k in range(5))))
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + k
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for k in range(5)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def distance(p, q):
    def entropy(probs):
        return -sum(prob * math.log2(prob) for prob in probs if prob)

    return math.sqrt(
        entropy([(a + b) / 2 for a, b in zip(p, q)]) - (entropy(p) + entropy(q)) / 2
    )


CLEAN_DOCUMENTS = [
    make_document(n, generate_text(n, 200, lang), lang)
    for n, lang in enumerate(["aa", "bb", "cc"] * 30)
]


@pytest.fixture(scope="module")
def references(spark):
    return fit_references(table(spark, CLEAN_DOCUMENTS))


def test_character_class_counts(spark):
    assert_maps(
        spark,
        class_counts,
        {"": [0] * 10, "ñb É\n.;#!?٣中(😀+": [2, 2, 2, 1, 1, 2, 1, 1, 1, 2]},
    )


def test_base_metrics_match_python_reference(spark, references):
    rng = random.Random(0)
    fragments = ["a ", "a ", "b ", "a\n", "\n", " \n", "\r\n", "é#\t", "A ", "<😀>\x0b"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(500)]
    result_df = evaluate_quality(documents(spark, texts), references).select(
        BASE_COLUMNS
    )
    assert_same_rows(
        result_df, [expected_base_metrics(*row) for row in enumerate(texts)]
    )


def test_repetition_detection_scales_to_million_word_document(spark, references):
    text = " ".join(map(str, [*range(1_000_000), *range(7)]))
    assert evaluate_quality(documents(spark, [text]), references).select(
        "n_repeat_words"
    ).first() == (14,)


def test_word_distance_is_jensen_shannon(spark, references):
    text = generate_text(1000, 150, "bb")
    reference = references[1]
    freqs = [split_words(text).count(word) / 150 for word in reference.common_words]
    result = evaluate_quality(documents(spark, [text]), references).first()
    assert result.nearest_lang == reference.lang == "bb"
    assert result.word_distance == pytest.approx(
        distance([*freqs, 1 - sum(freqs)], reference.word_shares)
    )


def test_keeps_prose_in_any_language_and_rejects_low_quality_text(spark, references):
    # The low-quality samples are deliberately corrupted prose.
    words = split_words(generate_text(2000, 300))
    corrupted = [
        " ".join(words).upper(),
        "$$$ ".join(words),
        " ".join(word for word in words if len(word) > 5),
    ]
    clean = [
        generate_text(3000 + n, n, lang)
        for n in (10, 40, 5000)
        for lang in ("aa", "bb", "cc")
    ]
    too_short_to_classify = "### ".join(words[:12])
    results = (
        evaluate_quality(
            documents(spark, [*corrupted, *clean, too_short_to_classify]), references
        )
        .orderBy("doc_id")
        .collect()
    )
    assert not any(row.base_failed for row in results)
    assert [row.kept for row in results] == [False] * 3 + [True] * 10


def test_heavily_duplicated_text_does_not_dominate_reference(spark):
    spam_text = " | ".join(f"SKU{n}" for n in range(200))
    fitted_references = fit_references(
        table(
            spark,
            CLEAN_DOCUMENTS + [make_document(n, spam_text) for n in range(100, 400)],
        )
    )
    result_df = evaluate_quality(
        documents(spark, [spam_text, generate_text(1, 200)]), fitted_references
    ).orderBy("doc_id")
    assert [row.kept for row in result_df.collect()] == [False, True]


def test_duplicates_count_once_even_when_rare(spark):
    rows = [make_document(n, generate_text(n, 5)) for n in range(4000)] + [
        make_document(4000, generate_text(4000, 2000, "bb"))
    ]
    assert fit_references(table(spark, rows + rows[-1:] * 2)) == fit_references(
        table(spark, rows)
    )


@pytest.mark.parametrize("n_buckets", [1, 30, 4096])
def test_common_words_are_exact_despite_bucket_collisions(
    spark, monkeypatch, n_buckets
):
    monkeypatch.setattr(quality, "_WORD_BUCKETS", n_buckets)
    # Add two synthetic languages to the prose: one where all word counts tie, and one with a single word.
    tied_doc = make_document(20, " ".join(f"w{n}" for n in range(500)), "tied")
    rows = (
        CLEAN_DOCUMENTS
        + EDGE_CASE_DOCUMENTS
        + [tied_doc, make_document(21, "\t only\r\n", "")]
    )
    counts_by_lang = {}
    for text, lang in {row[1:3] for row in rows if row[2] is not None}:
        counts_by_lang.setdefault(lang, Counter()).update(split_words(text))

    fitted_references = fit_references(table(spark, rows), n_common_words=5)
    assert [reference.lang for reference in fitted_references] == sorted(counts_by_lang)
    for reference in fitted_references:
        counts = counts_by_lang[reference.lang]
        common_words = sorted(
            sorted(counts, key=lambda word: (-counts[word], word))[:5]
        )
        freqs = [counts[word] / counts.total() for word in common_words]
        assert list(reference.common_words) == common_words
        assert reference.word_shares == pytest.approx([*freqs, 1 - sum(freqs)])


def test_rare_words_are_not_shuffled(spark, event_log):
    # Each synthetic text has 30 words shared by all texts and 500 unique to it.
    texts = [
        " ".join([*(f"w{k}" for k in range(30)), *(f"{n}-{k}" for k in range(500))])
        for n in range(200)
    ]
    docs = documents(spark, texts).coalesce(2)
    assert event_log.rows_shuffled(lambda: fit_references(docs)) < 200 * 500 / 4


def test_duplicate_texts_are_shuffled_once(spark, event_log):
    # The synthetic texts are distinct sequences of the words 0 and 1, each included twice.
    docs = documents(spark, [" ".join(f"{n:b}") for n in range(2000)] * 2).coalesce(2)
    dedup_shuffle_rows = event_log.rows_shuffled(lambda: corpus.deduplicate_texts(docs))
    assert (
        event_log.rows_shuffled(lambda: fit_references(docs)) - dedup_shuffle_rows
        < 1.5 * docs.count()
    )


def test_handles_edge_case_documents(odd_docs):
    results = (
        evaluate_quality(odd_docs, fit_references(odd_docs))
        .select(*BASE_COLUMNS, "kept")
        .collect()
    )
    assert_same_rows(
        [row[:-1] for row in results],
        [expected_base_metrics(*row[:2]) for row in EDGE_CASE_DOCUMENTS],
    )
    assert all(row.kept is False or row.kept and not row.base_failed for row in results)


def test_falls_back_to_base_rules_without_references(spark, no_docs):
    assert fit_references(no_docs) == [] and evaluate_quality(no_docs, []).isEmpty()
    result_df = evaluate_quality(
        documents(spark, [generate_text(1, 9), generate_text(1, 10)]), []
    ).orderBy("doc_id")
    assert [(row.kept, row.word_distance) for row in result_df.collect()] == [
        (False, None),
        (True, None),
    ]


def test_raises_on_too_many_languages(spark, monkeypatch):
    monkeypatch.setattr(corpus, "MAX_LANGUAGES", 2)
    with pytest.raises(ValueError, match="language code"):
        fit_references(table(spark, CLEAN_DOCUMENTS))


def test_job_matches_quality_labels(spark, sample_dir):
    rows_by_id = {
        row.doc_id: row for row in jobs.quality_verdicts(spark, sample_dir).collect()
    }
    assert_same_rows(
        [row[:7] for row in rows_by_id.values()],
        [expected_base_metrics(*r[:2]) for r in stored_rows(sample_dir)],
    )
    matches = [
        rows_by_id[n].kept == label
        for n, label, _ in stored_rows(sample_dir, "labels")
        if not rows_by_id[n].base_failed
    ]
    assert sum(matches) / len(matches) > 0.98
