import hashlib
import random
import re
from collections import defaultdict

import pytest

from rollbook.llm import jobs
from rollbook.llm.decontamination import drop_contaminated, measure_contamination
from rollbook.llm.phrase_index import PhraseIndex
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    documents,
    lower_ascii,
    generate_text,
    stored_rows,
    table,
)
from tests.support.compare import assert_same_rows

METRIC_COLUMNS = ["doc_id", "n_words", "n_hit", "item_ids", "contaminated"]


def terms(text):
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text)))


def expected_metrics(docs, items):
    items_by_ngram = defaultdict(set)
    for item_id, text in items:
        for start in range(max(len(terms(text)) - 12, bool(terms(text)))):
            items_by_ngram[terms(text)[start : start + 13]].add(item_id)
    for doc_id, text, *_ in docs:
        words = terms(text)
        hit_positions = set()
        matched_ids = set()
        for length in set(map(len, items_by_ngram)):
            for start in range(len(words) - length + 1):
                if words[start : start + length] in items_by_ngram:
                    hit_positions.update(range(start, start + length))
                    matched_ids |= items_by_ngram[words[start : start + length]]
        yield doc_id, len(words), len(hit_positions), sorted(
            map(str, matched_ids - {None})
        ), 0 < len(words) <= 20 * len(hit_positions)


def expected_matches(texts, phrases, slop):
    for doc_id, words in enumerate(map(terms, texts)):
        word_by_pos = dict(enumerate(words))
        for phrase_id, phrase in enumerate(phrases):
            for start in range(-len(phrase) - slop, len(words)):
                offsets = [
                    [
                        d
                        for d in range(slop + 1)
                        if word_by_pos.get(start + k + d) == term
                    ]
                    for k, term in enumerate(phrase)
                ]
                if all(offsets) and min(map(min, offsets)) == 0:
                    yield doc_id, phrase_id, start, len(phrase), max(map(min, offsets))


@pytest.mark.parametrize("slop", [0, 2])
def test_phrase_search_matches_brute_force_scan(spark, tmp_path, slop):
    rng = random.Random(slop)
    texts = [
        " ".join(rng.choices("aaaabbbccdeF", k=rng.randrange(200))) for _ in range(20)
    ]
    phrases = [rng.choices("abcdef", k=rng.randint(1, 7)) for _ in range(30)] + [
        ["a", "absent"]
    ]
    PhraseIndex.build(documents(spark, texts), path=f"{tmp_path}/index")
    index = PhraseIndex(spark.read.parquet(f"{tmp_path}/index"))
    matches = index.search(
        table(spark, list(enumerate(phrases)), "phrase_id long, terms array<string>"),
        slop,
    )
    assert_same_rows(matches.drop("text_hash"), expected_matches(texts, phrases, slop))


def test_contamination_metrics_match_hand_computed_values(spark):
    def make_words(first, last, prefix="w"):
        return " ".join(f"{prefix}{n}" for n in range(first, last + 1)) + " "

    benchmark = table(
        spark,
        [(9, make_words(1, 20)), (10, make_words(8, 20)), (11, "Él, yo"), (12, "?!")],
        "benchmark",
    )
    cases = [
        (make_words(1, 12), (12, 0, [], [], False)),
        (
            make_words(1, 13).upper().replace(" ", "--") + make_words(1, 247, "x"),
            (260, 13, ["9"], [], True),
        ),
        (make_words(1, 13) + make_words(1, 248, "x"), (261, 13, ["9"], [], False)),
        (
            make_words(5, 20) + "gap " + make_words(1, 13),
            (30, 29, ["10", "9"], [], True),
        ),
        (make_words(1, 6) + "two more " + make_words(7, 13), (15, 0, [], ["9"], False)),
        ("él yo ÉL YO", (4, 2, ["11"], [], True)),
    ]
    metrics = measure_contamination(
        documents(spark, [text for text, _ in cases]), benchmark
    )
    assert [row[5:] for row in metrics.orderBy("doc_id").collect()] == [
        expected for _, expected in cases
    ]


EDGE_CASE_ITEMS = [
    (1, generate_text(10, 30)),
    (1, generate_text(10, 30)),
    (1, "one"),
    (2, "again " * 15),
    (3, None),
    (4, ""),
    (5, generate_text(7, 60_000)[-200:]),
    (None, generate_text(13, 14)),
]


def test_edge_case_rows(spark, odd_docs):
    benchmark = table(spark, EDGE_CASE_ITEMS, "benchmark")
    expected = list(expected_metrics(EDGE_CASE_DOCUMENTS, EDGE_CASE_ITEMS))
    assert_same_rows(
        measure_contamination(odd_docs, benchmark).select(METRIC_COLUMNS), expected
    )
    clean_docs = drop_contaminated(odd_docs, benchmark)
    assert clean_docs.columns == odd_docs.columns
    assert_same_rows(
        clean_docs.select(clean_docs.columns[:5]),
        [row for row, m in zip(EDGE_CASE_DOCUMENTS, expected) if not m[-1]],
    )


def test_results_are_unchanged_with_salted_joins(spark, salted_joins):
    rows = EDGE_CASE_DOCUMENTS[9:]
    metrics = measure_contamination(
        table(spark, rows), table(spark, EDGE_CASE_ITEMS, "benchmark")
    )
    assert_same_rows(
        metrics.select(METRIC_COLUMNS), expected_metrics(rows, EDGE_CASE_ITEMS)
    )


def test_empty_tables(spark, no_docs):
    assert measure_contamination(
        no_docs, table(spark, EDGE_CASE_ITEMS, "benchmark")
    ).isEmpty()
    metrics = measure_contamination(
        documents(spark, ["a b"]), table(spark, [], "benchmark")
    )
    assert metrics.select(METRIC_COLUMNS).collect() == [(0, 2, 0, [], False)]


def test_job_matches_brute_force_scan(spark, sample_dir):
    metrics = expected_metrics(
        stored_rows(sample_dir), stored_rows(sample_dir, "benchmark")
    )
    expected = [
        (
            *counts,
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            contaminated,
        )
        for *counts, ids, contaminated in metrics
    ]
    assert any(row[-1] for row in expected)
    assert_same_rows(
        jobs.benchmark_overlap(spark, sample_dir).drop("n_near_items"), expected
    )
