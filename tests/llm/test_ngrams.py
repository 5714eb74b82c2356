from collections import Counter

import pytest

from rollbook.llm import ngrams
from tests.llm.samples import generate_text

NGRAM_ORDERS = range(2, 6)


def count_buckets_per_text(texts):
    chunks_by_text = ngrams.ngrams_by_text(texts, str.lower, NGRAM_ORDERS, bits=40)
    return [
        Counter(
            bucket for chunk in chunks for bucket in chunk.tolist() if bucket < 2**40
        )
        for chunks in chunks_by_text
    ]


TEXTS = ["", "a", generate_text(1, 300), "😀é" * 40, "ab", generate_text(2, 5, "cc")]


def test_ngrams_hash_to_distinct_buckets_and_respect_text_boundaries():
    for text, actual in zip(TEXTS, count_buckets_per_text(TEXTS), strict=True):
        padded = f" {text.lower()} "
        expected = Counter(
            padded[start : start + n]
            for n in NGRAM_ORDERS
            for start in range(len(padded) - n + 1)
        )
        assert sorted(actual.values()) == sorted(expected.values())


@pytest.mark.parametrize("block_chars", [1, 7, 64])
def test_chunking_preserves_all_ngrams(monkeypatch, block_chars):
    expected = list(map(set, count_buckets_per_text(TEXTS)))
    monkeypatch.setattr(ngrams, "BLOCK_CHARS", block_chars)
    assert list(map(set, count_buckets_per_text(TEXTS))) == expected
