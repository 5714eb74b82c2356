"""Detect the languages in a document and their proportions with a mixture model.

Each language is a distribution over character n-grams. A text is split into short segments, each
assumed to be monolingual, and expectation-maximization (EM) estimates the language proportions.
Languages are then selected greedily in order of proportion, refitting at each step, for as long as
each improves the log-likelihood by more than a penalty (after Lui, Lau and Baldwin, 2014).
"""

import unicodedata
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from rollbook.llm.corpus import deduplicate_texts, iter_texts, expand_struct_fields
from rollbook.llm.ngrams import TextBlock, ngram_buckets, text_blocks

UNDETERMINED = "und"
ORDERS = range(1, 5)
HASH_BITS = 17
SEGMENT_CHARS = 20

_UNSEEN_MASS = 0.01
_ITERATIONS = 12
_TEXT_BATCH_SIZE = 128
# Lower bounds, so that no segment rules out a language and no allowed language's share reaches zero.
_LOWEST_LOG_ODDS, _LOWEST_SHARE = -60.0, 1e-12

_LANGUAGE_SHARE_TYPE = pa.struct({"lang": pa.string(), "share": pa.float64()})
_RESULT_TYPE = pa.struct(
    {
        "lang_pred": pa.string(),
        "lang_score": pa.float64(),
        "languages": pa.list_(_LANGUAGE_SHARE_TYPE),
    }
)


def _normalize_char(char: str) -> str:
    return char.lower()[0] if unicodedata.category(char)[0] in "LM" else " "


def _start_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.cumsum(lengths) - lengths


def _iter_normalized_blocks(texts: Iterable[str]) -> Iterator[TextBlock]:
    """Yield blocks of lowercased text, with each run of non-letters collapsed to one space."""
    for rows, lengths, code_points in text_blocks(texts, _normalize_char):
        keep_mask = code_points != ord(" ")
        keep_mask |= np.roll(keep_mask, 1)
        keep_mask[_start_offsets(lengths)] = True
        yield TextBlock(
            rows,
            np.add.reduceat(keep_mask, _start_offsets(lengths)),
            code_points[keep_mask],
        )


@dataclass(frozen=True)
class Stretches:
    """The odds of each language (rows) for each text segment (columns), and the segment count per text."""

    odds: np.ndarray
    counts: np.ndarray

    def of(self, text_mask: np.ndarray) -> "Stretches":
        return Stretches(
            self.odds[:, np.repeat(text_mask, self.counts)], self.counts[text_mask]
        )

    def per_text(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, _start_offsets(self.counts), axis=-1)

    def joint(self, shares: np.ndarray) -> np.ndarray:
        return self.odds * np.repeat(shares, self.counts, axis=1)

    def fit(
        self, allowed_mask: np.ndarray, iterations: int = _ITERATIONS
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run EM over each text's allowed languages and return its language shares and log-likelihood."""
        shares = allowed_mask / allowed_mask.sum(axis=0)
        for _ in range(iterations):
            posteriors = self.joint(shares)
            posteriors /= posteriors.sum(axis=0)
            shares = np.maximum(
                self.per_text(posteriors) / self.counts, _LOWEST_SHARE * allowed_mask
            )
        return shares, self.per_text(np.log(self.joint(shares).sum(axis=0)))

    def select(self, penalty: float) -> np.ndarray:
        """Select each text's languages by penalized likelihood and return the shares, zero if unselected."""
        n_languages = len(self.odds)
        n_texts = len(self.counts)
        unrestricted_shares, max_loglik = self.fit(
            np.ones((n_languages, n_texts), bool)
        )
        rank = np.argsort(
            np.argsort(-unrestricted_shares, axis=0, kind="stable"), axis=0
        )
        shares, loglik = self.fit(rank == 0, iterations=0)
        min_gain = penalty * np.log(self.counts * SEGMENT_CHARS)
        active = np.ones(n_texts, bool)
        for n_selected in range(2, n_languages + 1):
            active &= max_loglik - loglik > min_gain
            if not active.any():
                break
            trial_shares, trial_loglik = self.of(active).fit(
                rank[:, active] < n_selected
            )
            accepted = trial_loglik - loglik[active] > min_gain[active]
            active[active] = accepted
            shares[:, active], loglik[active] = (
                trial_shares[:, accepted],
                trial_loglik[accepted],
            )
        return shares

    def certainty(self, shares: np.ndarray) -> np.ndarray:
        """Return the posterior probability of each text's main language, given the segments assigned to it."""
        is_main = np.arange(len(shares))[:, None] == shares.argmax(axis=0)
        responsibilities = self.joint(shares * is_main).sum(axis=0) / self.joint(
            shares
        ).sum(axis=0)
        loglik = self.per_text(np.log(self.odds) * responsibilities)
        odds = np.exp(loglik - loglik.max(axis=0))
        return (odds * is_main).sum(axis=0) / odds.sum(axis=0)


@dataclass(frozen=True)
class LanguageModel:
    """Language labels and the log-probability of each hash bucket (rows) in each language (columns)."""

    languages: Sequence[str]
    log_probabilities: np.ndarray

    def _stretches(self, texts: Sequence[str]) -> Stretches:
        logliks = []
        counts = np.zeros(len(texts), np.int64)
        for block in _iter_normalized_blocks(texts):
            n_segments = np.maximum(block.lengths // SEGMENT_CHARS, 1)
            offsets = np.repeat(
                _start_offsets(block.lengths)
                - _start_offsets(n_segments) * SEGMENT_CHARS,
                n_segments,
            )
            log_probs = (
                self.log_probabilities.take(b, axis=0)
                for b in ngram_buckets(block, ORDERS, HASH_BITS)
            )
            logliks.append(
                np.add.reduceat(
                    sum(log_probs), offsets + np.arange(len(offsets)) * SEGMENT_CHARS
                )
            )
            np.add.at(counts, block.rows, n_segments)
        # All n-gram orders cover the same characters, so average their log-likelihoods instead of summing.
        tempered = np.ascontiguousarray(np.concatenate(logliks).T, float) / len(ORDERS)
        return Stretches(
            np.exp(np.maximum(tempered - tempered.max(axis=0), _LOWEST_LOG_ODDS)),
            counts,
        )

    def identify(self, texts: Sequence[str], penalty: float) -> list[tuple]:
        """Return ``(main language, score, [(language, share), ...])`` for each text."""
        results = [(UNDETERMINED, 0.0, [])] * len(texts)
        rows = [row for row, text in enumerate(texts) if any(map(str.isalpha, text))]
        if rows and self.languages:
            segments = self._stretches([texts[row] for row in rows])
            shares = segments.select(penalty)
            scores = np.minimum(shares.max(axis=0) * segments.certainty(shares), 1.0)
            for row, row_shares, score in zip(rows, shares.T.tolist(), scores.tolist()):
                mixture = sorted(
                    (pair for pair in zip(self.languages, row_shares) if pair[1]),
                    key=lambda p: -p[1],
                )
                results[row] = (mixture[0][0], score, mixture)
        return results


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts_by_lang = defaultdict(lambda: np.zeros(2**HASH_BITS + 1, np.int64))
    for batch in batches:
        for lang in batch["lang"].unique().to_pylist():
            lang_batch = batch.filter(pc.equal(batch["lang"], lang))
            for block in _iter_normalized_blocks(iter_texts(lang_batch["text"])):
                for buckets in ngram_buckets(block, ORDERS, HASH_BITS):
                    np.add.at(counts_by_lang[lang], buckets, 1)
    for lang, counts in counts_by_lang.items():
        seen = np.flatnonzero(counts[:-1])
        yield pa.record_batch(
            {"lang": pa.repeat(lang, len(seen)), "bucket": seen, "n": counts[seen]}
        )


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Train on the n-gram counts of all documents that have a ``lang`` and at least one letter.

    Texts are deduplicated per language so that heavily repeated ones do not skew its distribution.
    Each task aggregates its n-gram counts before they are shuffled.
    """
    counts = (
        deduplicate_texts(docs)
        .where(F.col("text").rlike(r"\p{L}"))
        .mapInArrow(_count_ngrams, "lang string, bucket long, n long")
        .groupBy("lang", "bucket")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    languages = pc.unique(counts["lang"]).sort()
    matrix = np.zeros((2**HASH_BITS + 1, len(languages)))
    matrix[
        counts["bucket"].to_numpy(), pc.index_in(counts["lang"], languages).to_numpy()
    ] = counts["n"].to_numpy()
    probabilities = (1 - _UNSEEN_MASS) * matrix / matrix.sum(
        axis=0
    ) + _UNSEEN_MASS / 2**HASH_BITS
    return LanguageModel(
        languages.to_pylist(), np.log(probabilities).astype(np.float32)
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, penalty: float = 2.0
) -> DataFrame:
    """Add ``lang_pred``, ``lang_score`` and ``languages``, based only on ``text`` and without a shuffle.

    ``languages`` lists ``(lang, share)`` by descending share, then name. Each additional language must
    improve the log-likelihood by more than ``penalty`` times the log of the text length. The score is
    the main language's share times its posterior probability.

    Null texts, texts without letters and all texts under an empty model get ``und``, score 0 and no
    languages. Long texts are not truncated, duplicate rows are preserved, existing output columns are
    overwritten, and empty input gives empty output.
    """

    @F.arrow_udf(from_arrow_type(_RESULT_TYPE))
    def predict_languages(texts: pa.Array) -> pa.Array:
        batches = batched(iter_texts(texts), _TEXT_BATCH_SIZE)
        return pa.array(
            [result for batch in batches for result in model.identify(batch, penalty)],
            _RESULT_TYPE,
        )

    return expand_struct_fields(docs, predict_languages("text"), _RESULT_TYPE.names)
