"""Count the tokens a unigram tokenizer would produce, without materializing them.

An Aho-Corasick automaton finds all vocabulary pieces in the text, ordered by end position. The Viterbi
algorithm then tracks only the best score and token count per prefix, with no lattice or backpointers.

The rules match the SentencePiece and Hugging Face unigram encoders:

* score ties are broken in favor of the path whose last piece starts earliest;
* an out-of-vocabulary character may be treated as unknown, scoring 10 below the minimum piece score;
* consecutive unknown characters count as one token or, with byte fallback, one per UTF-8 byte.

Scores are summed in double precision to match the Hugging Face encoder.
"""

import re
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import lru_cache

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.llm.corpus import iter_texts

SPACE_MARKER = "▁"
UNKNOWN_PENALTY = 10.0

_WORD = re.compile(f"{SPACE_MARKER}*+[^{SPACE_MARKER}]++|{SPACE_MARKER}++")
_WORD_END = re.compile(f"[^{SPACE_MARKER}](?={SPACE_MARKER})")
_CACHED_WORDS, _CACHED_WORD_CHARS = 1 << 19, 64
_SPLIT_CHARS = 1 << 16


def mark_spaces(text: str) -> str:
    """Prepend a space to non-empty text and replace every space with ``SPACE_MARKER``."""
    return f" {text}".replace(" ", SPACE_MARKER) if text else ""


@dataclass(frozen=True)
class UnigramVocabulary:
    """Unigram piece scores and the normalizer applied before tokenization."""

    scores: Mapping[str, float]
    byte_fallback: bool = False
    normalize: Callable[[str], str] = mark_spaces

    @classmethod
    def from_sentencepiece(cls, path: str) -> "UnigramVocabulary":
        """Load the pieces, scores and normalizer from a SentencePiece model file.

        Scores are treated as unigram scores regardless of model type. For a BPE model, token counts
        therefore reflect the highest-scoring segmentation rather than the BPE merge rules.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        skip_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        scores = {
            model.id_to_piece(i): model.get_score(i)
            for i in ids
            if not any(check(i) for check in skip_checks)
        }
        return cls(
            scores, any(map(model.is_byte, ids)), lambda text: model.normalize(text)
        )


class TokenCounter:
    """Counts tokens using a fixed unigram vocabulary.

    If no piece spans a word boundary, every segmentation splits at those boundaries. Words are then
    segmented independently and their token counts are stored in a bounded LRU cache.
    """

    def __init__(self, vocabulary: UnigramVocabulary):
        scores = vocabulary.scores
        self._vocabulary = vocabulary
        self._automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._automaton.add_word(piece, (len(piece), score))
        self._automaton.make_automaton()
        self._unknown_score = min(scores.values()) - UNKNOWN_PENALTY
        self._ring = max(map(len, scores)) + 1
        self._characters = frozenset(piece for piece in scores if len(piece) == 1)
        self._by_word = SPACE_MARKER in scores and not any(
            map(_WORD_END.search, scores)
        )
        self._remembered = lru_cache(_CACHED_WORDS)(self._viterbi)

    def _matches(self, text: str) -> Iterator[tuple[int, tuple[int, float]]]:
        """Yield ``(last_index, (length, score))`` for each matching piece, by end position and longest first.

        An unknown character is yielded with length 0, after any pieces that end at the same index.
        """
        matches = self._automaton.iter(text)
        match = next(matches, None)
        for index, char in enumerate(text):
            while match and match[0] == index:
                yield match
                match = next(matches, None)
            if char not in self._characters:
                yield index, (0, self._unknown_score)

    def _viterbi(self, text: str) -> int:
        """Return the token count of the best path, keeping only recent prefix states in a ring buffer."""
        buffer_size, max_end = self._ring, 0
        paths = [(0.0, 0, False)] * buffer_size
        all_known = self._characters.issuperset(text)
        for last_index, (length, score) in (
            self._automaton.iter(text) if all_known else self._matches(text)
        ):
            end = last_index + 1
            path_score, count, prev_is_unknown = paths[
                (end - (length or 1)) % buffer_size
            ]
            path_score += score
            if end > max_end or path_score > paths[end % buffer_size][0]:
                if length:
                    count += 1
                elif self._vocabulary.byte_fallback:
                    count += len(text[last_index].encode())
                elif not prev_is_unknown:
                    count += 1
                paths[end % buffer_size], max_end = (path_score, count, not length), end
        return paths[max_end % buffer_size][1]

    def count(self, text: str) -> int:
        text = self._vocabulary.normalize(text)
        if not self._by_word:
            return self._viterbi(text)
        total = start = 0
        while start < len(text):
            boundary = _WORD_END.search(text, start + _SPLIT_CHARS)
            end = boundary.end() if boundary else len(text)
            words = _WORD.findall(text, start, end)
            count_fn = (
                self._remembered
                if max(map(len, words)) <= _CACHED_WORD_CHARS
                else self._count_word
            )
            total = total + sum(map(count_fn, words))
            start = end
        return total

    def _count_word(self, word: str) -> int:
        return (
            self._remembered(word)
            if len(word) <= _CACHED_WORD_CHARS
            else self._viterbi(word)
        )


def count_tokens(docs: DataFrame, vocabulary: UnigramVocabulary) -> DataFrame:
    """Add an ``n_tokens`` column, excluding BOS and EOS tokens. Null and empty texts have 0 tokens.

    No shuffle is required. The vocabulary is serialized with the UDF, so executors do not need the model
    file. Long texts are not truncated, duplicate rows are preserved, an existing ``n_tokens`` column is
    overwritten, and empty input produces empty output.
    """

    @F.arrow_udf("long")
    def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = TokenCounter(vocabulary)
        for texts in batches:
            yield pa.array(
                map(counter.count, iter_texts(texts)), pa.int64(), size=len(texts)
            )

    return docs.withColumn("n_tokens", count_tokens_udf("text"))
