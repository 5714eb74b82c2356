"""Toxicity scoring using character n-grams scaled by naive Bayes log-count ratios.

The ratios measure how much more likely an n-gram is in toxic than in clean text, and a logistic
regression learns a weight for each scaled feature (Wang and Manning, ACL 2012). Each n-gram yields two
features: its presence anywhere in the text, and its rate in the most toxic passage. Weights are
non-negative, so surrounding an abusive passage with harmless text cannot dilute or cancel it.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.llm.corpus import iter_texts, unique_column_name
from rollbook.llm.logistic import SparseRows, fit_logistic, sigmoid
from rollbook.llm.ngrams import ngrams_by_text
from rollbook.workspace import checkpoint, checkpoint_with_metric

ORDERS = range(3, 7)
HASH_BITS = 22
PASSAGE_CHARS = 2000
THRESHOLD = 0.7

_SMOOTHING = 4.0
# Feature selection thresholds: the minimum log-count ratio, and the G statistic for significance at 0.1%.
_MIN_RATIO = float(np.log(2))
_MIN_EVIDENCE = 10.83
# Rates are per _RATE_CHARS characters. Passage length is padded to avoid overweighting one match in a short text.
_RATE_CHARS, _PADDING_CHARS = 5000, 1000


def _normalize_char(char: str) -> str:
    return " " if char.isspace() else char.lower()[0]


@dataclass(frozen=True)
class ScaledNgrams:
    """Hash buckets associated with toxicity, in ascending order, and their log-count ratios."""

    buckets: np.ndarray
    ratios: np.ndarray

    def _worst_passage(self, positions: np.ndarray, matches: np.ndarray) -> np.ndarray:
        """Return the matched n-grams in the passage with the largest ratio sum. ``positions`` must be ascending."""
        ends = np.searchsorted(positions, positions + PASSAGE_CHARS)
        sums = np.append(0, self.ratios[matches].cumsum())
        start = (sums[ends] - sums[:-1]).argmax()
        return matches[start : ends[start]]

    def features(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield a sparse ``(columns, values)`` vector per text, with presence features before rate features."""
        bucket_mask = np.zeros(2**HASH_BITS + 1, bool)
        bucket_mask[self.buckets] = True
        for chunks in ngrams_by_text(
            iter_texts(texts), _normalize_char, ORDERS, HASH_BITS, PASSAGE_CHARS
        ):
            present = top_passage = np.empty(0, np.intp)
            n_chars = 0
            for buckets in chunks:
                n_chars += len(buckets) // len(ORDERS)
                if len(indices := np.flatnonzero(bucket_mask[buckets])):
                    matches = np.searchsorted(self.buckets, buckets[indices])
                    present = np.union1d(present, matches)
                    passage = self._worst_passage(indices // len(ORDERS), matches)
                    top_passage = max(
                        top_passage,
                        passage,
                        key=lambda ngrams: self.ratios[ngrams].sum(),
                    )
            top_ngrams, counts = np.unique(top_passage, return_counts=True)
            rates = counts * (
                _RATE_CHARS / (min(n_chars, PASSAGE_CHARS) + _PADDING_CHARS)
            )
            columns = np.append(present, len(self.buckets) + top_ngrams)
            yield columns, np.append(
                self.ratios[present], self.ratios[top_ngrams] * rates
            )


@dataclass(frozen=True)
class ToxicityModel:
    ngrams: ScaledNgrams
    weights: np.ndarray
    intercept: float

    def score(self, texts: pa.Array) -> np.ndarray:
        margins = [
            (self.weights[columns] * values).sum()
            for columns, values in self.ngrams.features(texts)
        ]
        return sigmoid(np.array(margins) + self.intercept)


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, max_per_label: int
) -> DataFrame:
    """Sample up to ``max_per_label`` ids per label by hash and return ``(text, toxic)``, deduplicated by text."""
    doc_labels = labels.filter("doc_id IS NOT NULL AND toxic IN (0, 1)").groupBy(
        "doc_id"
    )
    doc_labels = doc_labels.agg(F.max("toxic").cast("int").alias("toxic"))
    clean, toxic = (
        doc_labels.filter(F.col("toxic") == label)
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_per_label)
        for label in (0, 1)
    )
    return (
        docs.select("doc_id", "text")
        .filter("text IS NOT NULL")
        .join(F.broadcast(clean.union(toxic)), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.min("text").alias("text"))
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
    )


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    doc_freqs = np.zeros((2, 2**HASH_BITS + 1), np.int32)
    last_seen_doc = np.zeros(2**HASH_BITS + 1, np.int32)
    doc_number = 0
    for batch in batches:
        text_ngrams = ngrams_by_text(
            iter_texts(batch["text"]), _normalize_char, ORDERS, HASH_BITS
        )
        for toxic, chunks in zip(batch["toxic"].to_pylist(), text_ngrams):
            doc_number += 1
            for buckets in chunks:
                # With NumPy fancy indexing, += increments each index once, even if it is repeated.
                new_buckets = buckets[last_seen_doc[buckets] != doc_number]
                doc_freqs[toxic][new_buckets] += 1
                last_seen_doc[new_buckets] = doc_number
    seen = np.flatnonzero(last_seen_doc[:-1] > 0)
    yield pa.record_batch(
        {"bucket": seen, "n_clean": doc_freqs[0, seen], "n_toxic": doc_freqs[1, seen]}
    )


def _log_count_ratios(sample: DataFrame) -> ScaledNgrams:
    """Compute a smoothed log-count ratio for each bucket that is significantly more frequent in toxic texts."""
    counts, toxic_share = checkpoint_with_metric(
        sample.mapInArrow(
            _count_document_frequencies, "bucket long, n_clean int, n_toxic int"
        )
        .groupBy("bucket")
        .agg(F.sum("n_clean").alias("n_clean"), F.sum("n_toxic").alias("n_toxic")),
        F.sum("n_toxic") / F.sum(F.col("n_clean") + F.col("n_toxic")),
    )
    if not 0 < toxic_share < 1:
        return ScaledNgrams(np.empty(0, np.int64), np.empty(0))
    class_stats = ((F.col("n_toxic"), toxic_share), (F.col("n_clean"), 1 - toxic_share))
    toxic_freq, clean_freq = (n / share + _SMOOTHING for n, share in class_stats)
    total = F.col("n_toxic") + F.col("n_clean")
    g_statistic = 2 * sum(
        n * F.log(F.greatest(n, F.lit(1)) / (total * share)) for n, share in class_stats
    )
    selected = counts.withColumn("ratio", F.log(toxic_freq / clean_freq))
    selected = selected.filter(
        (F.col("ratio") >= _MIN_RATIO) & (g_statistic >= _MIN_EVIDENCE)
    )
    ratio_table = selected.select("bucket", "ratio").toArrow().sort_by("bucket")
    return ScaledNgrams(
        ratio_table["bucket"].to_numpy(), ratio_table["ratio"].to_numpy()
    )


def _collect_features(
    sample: DataFrame, ngrams: ScaledNgrams
) -> tuple[SparseRows, np.ndarray]:
    """Collect the sample's features and labels to the driver, in an order independent of partitioning."""

    def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns, values = zip(*ngrams.features(batch["text"]))
            yield (
                batch.drop_columns("text")
                .append_column("columns", pa.array(columns).cast(pa.list_(pa.int32())))
                .append_column("values", pa.array(values).cast(pa.list_(pa.float32())))
            )

    vectors = (
        sample.select(F.xxhash64("text").alias("text_hash"), "toxic", "text")
        .mapInArrow(
            vectorize,
            "text_hash long, toxic int, columns array<int>, values array<float>",
        )
        .toArrow()
        .sort_by("text_hash")
    )
    columns, values = (vectors[name].combine_chunks() for name in ("columns", "values"))
    coo_arrays = (
        array.to_numpy()
        for array in (
            columns.value_parent_indices(),
            columns.flatten(),
            values.flatten(),
        )
    )
    return (
        SparseRows(*coo_arrays, (len(vectors), 2 * len(ngrams.ratios))),
        vectors["toxic"].to_numpy(),
    )


def train_toxicity(
    docs: DataFrame, labels: DataFrame, max_per_label: int = 6000
) -> ToxicityModel:
    """Train a model on the full text of the ``docs`` labeled 0 or 1 in ``labels(doc_id, toxic)``.

    At most ``max_per_label`` documents are sampled per label, and only their sparse features are
    collected to the driver. Null ids, texts and labels are skipped. Duplicates count once, and
    conflicting labels resolve to toxic. If no n-gram is associated with toxicity, every text scores 0.5.
    """
    sample = checkpoint(_sample_training_data(docs, labels, max_per_label))
    ngrams = _log_count_ratios(sample)
    if not len(ngrams.buckets):
        return ToxicityModel(ngrams, np.empty(0), 0.0)
    return ToxicityModel(ngrams, *fit_logistic(*_collect_features(sample, ngrams)))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, output_column: str = "toxicity"
) -> DataFrame:
    """Add ``output_column``, a toxicity score from 0 to 1 based only on the text, without a shuffle.

    Null or empty text gets the model's minimum score. Long texts are not truncated, duplicate rows
    are preserved, an existing column of the same name is replaced, and empty input gives empty output.
    """

    @F.arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(texts))

    return docs.withColumn(output_column, toxicity("text"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows of ``docs`` that score below ``threshold``, unchanged."""
    score_column = unique_column_name(docs, "toxicity")
    return (
        score_toxicity(docs, model, score_column)
        .filter(F.col(score_column) < threshold)
        .drop(score_column)
    )
