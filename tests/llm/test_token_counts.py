import os
import random
import struct

import pytest
import sentencepiece
from tokenizers import Tokenizer
from tokenizers.models import Unigram

from rollbook.llm import jobs, token_counts
from rollbook.llm.token_counts import TokenCounter, UnigramVocabulary, count_tokens
from tests.llm.samples import EDGE_CASE_DOCUMENTS, stored_rows
from tests.support.compare import assert_same_rows

BYTE_PIECES = [f"<0x{byte:02X}>" for byte in range(256)]


def make_hugging_face_counter(vocabulary: UnigramVocabulary):
    min_score = min(vocabulary.scores.values())
    fallback_pieces = [
        (piece, min_score)
        for piece in ["<unk>"] + BYTE_PIECES * vocabulary.byte_fallback
    ]
    tokenizer = Tokenizer(
        Unigram(
            fallback_pieces + list(vocabulary.scores.items()),
            0,
            vocabulary.byte_fallback,
        )
    )
    return lambda text: len(tokenizer.encode(vocabulary.normalize(text or "")))


def build_sentencepiece_model(scores: dict[str, float], byte_fallback: bool) -> bytes:
    """Serialize a unigram model with the given pieces in protobuf wire format."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text: str, score: float, piece_type: int) -> bytes:
        return encode_field(
            1,
            encode_field(1, text.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )

    unknown_type, normal_type, byte_type = 2, 1, 6
    pieces = [
        encode_piece("<unk>", 0, unknown_type),
        *(encode_piece(text, score, normal_type) for text, score in scores.items()),
    ]
    pieces += [encode_piece(text, 0, byte_type) for text in BYTE_PIECES * byte_fallback]
    trainer_spec = encode_field(2, b"\x18\x01\x98\x02" + bytes([byte_fallback]))
    return (
        b"".join(pieces)
        + trainer_spec
        + encode_field(3, encode_field(1, b"identity") + b"\x18\x01\x20\x00")
    )


@pytest.fixture(scope="module")
def vocabulary():
    return UnigramVocabulary.from_sentencepiece(
        os.path.join(os.environ["TOKENIZER_DIR"], jobs.VOCABULARY_FILE)
    )


def test_tie_break_prefers_path_with_longest_final_piece():
    tied_scores = {"a": -1.0, "b": -1.0, "c": -1.0, "d": -1.0, "cd": -2.0, "abc": -3.0}
    assert TokenCounter(UnigramVocabulary(tied_scores, normalize=str)).count(
        "abcd"
    ) == len(["a", "b", "cd"])


@pytest.mark.parametrize("byte_fallback", [False, True])
@pytest.mark.parametrize("within_words", [False, True])
def test_counts_match_hugging_face_and_sentencepiece_with_tied_scores(
    tmp_path, monkeypatch, byte_fallback, within_words
):
    monkeypatch.setattr(token_counts, "_SPLIT_CHARS", 9)
    for seed in range(20):
        rng, suffix_chars = random.Random(seed), "abcé" + "▁" * (not within_words)
        pieces = ["▁", "▁▁"]
        pieces += [
            rng.choice("abcé▁") + "".join(rng.choices(suffix_chars, k=rng.randrange(4)))
            for _ in range(30)
        ]
        path = tmp_path / f"{seed}.model"
        path.write_bytes(
            build_sentencepiece_model(
                {piece: -rng.randint(1, 4) for piece in pieces}, byte_fallback
            )
        )
        vocabulary = UnigramVocabulary.from_sentencepiece(str(path))
        counter = TokenCounter(vocabulary)
        hf_counter = make_hugging_face_counter(vocabulary)
        sp_tokenizer = sentencepiece.SentencePieceProcessor(model_file=str(path))
        for _ in range(100):
            text = "".join(rng.choices("aaabbbccéé  z😀", k=rng.randrange(40)))
            assert (
                counter.count(text)
                == hf_counter(text)
                == len(sp_tokenizer.encode(text))
            ), (seed, text)


def test_handles_edge_case_documents(odd_docs, no_docs, vocabulary):
    hf_counter = make_hugging_face_counter(vocabulary)
    counts_df = count_tokens(odd_docs, vocabulary).select("doc_id", "n_tokens")
    assert_same_rows(
        counts_df,
        [(doc_id, hf_counter(text)) for doc_id, text, *_ in EDGE_CASE_DOCUMENTS],
    )
    assert hf_counter(None) == 0 and count_tokens(no_docs, vocabulary).isEmpty()


def test_job_counts_match_hugging_face_tokenizer(spark, small_dir, vocabulary):
    hf_counter = make_hugging_face_counter(vocabulary)
    expected_counts = [
        (doc_id, hf_counter(text)) for doc_id, text, *_ in stored_rows(small_dir)
    ]
    assert_same_rows(jobs.token_counts(spark, small_dir), expected_counts)
