import pytest

from rollbook.llm import corpus
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    make_document,
    generate_text,
    table,
    with_conflicting_columns,
    split_words,
)


@pytest.mark.parametrize("n_slots", [corpus._FILTER_SLOTS, 1])
def test_deduplicates_texts_per_language_regardless_of_filter_size(
    spark, monkeypatch, n_slots
):
    monkeypatch.setattr(corpus, "_FILTER_SLOTS", n_slots)
    rows = EDGE_CASE_DOCUMENTS + [
        make_document(None, generate_text(n % 300, 8), lang)
        for n in range(500)
        for lang in ("aa", "bb", None)
    ]
    actual = corpus.deduplicate_texts(
        with_conflicting_columns(table(spark, rows).repartition(3))
    ).collect()
    expected = {
        (lang, text)
        for _, text, lang, *_ in rows
        if lang is not None and split_words(text)
    }
    assert sorted(map(tuple, actual)) == sorted(expected)
