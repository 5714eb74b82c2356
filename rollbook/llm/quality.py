"""Text quality filters based on histogram distance to per-language reference distributions.

Tables, symbol noise, all-caps text and keyword lists differ from prose in their character class or
common word frequencies. Both histograms are compared with per-language references using the
Jensen-Shannon distance. Short texts have noisy histograms, so each check has a minimum length and its
threshold is relaxed to account for sampling error. Two base rules also reject texts that are too
short or too repetitive. All checks use built-in Spark expressions.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.functions.expressions import bind_once, string_array
from rollbook.llm.corpus import (
    WORD_PATTERN,
    deduplicate_texts,
    text_or_empty,
    expand_struct_fields,
)
from rollbook.workspace import checkpoint

# Each character is assigned to the first matching class, or to a trailing "other" class if none matches.
CHARACTER_CLASSES = {
    "lower": r"\p{Ll}",
    "space": r"\s",
    "stop": ".,;:",
    "upper": r"\p{Lu}",
    "symbol": "#*$%&|<>",
    "emphasis": "!?",
    "digit": r"\p{N}",
    "uncased": r"\p{L}\p{M}",
    "punctuation": r"\p{P}",
}
REPEAT_WINDOW = 5

# Hash buckets per language, and candidate buckets searched per common word. Both only affect performance.
_WORD_BUCKETS = 4096
_SEARCHED_PER_WORD = 4

RESULT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
    "kept",
    "nearest_lang",
    "class_distance",
    "word_distance",
]


@dataclass(frozen=True)
class LanguageReference:
    """Reference distributions for one language. The last entry of ``word_shares`` covers all other words."""

    lang: str
    class_shares: Sequence[float]
    common_words: Sequence[str]
    word_shares: Sequence[float]


@dataclass(frozen=True)
class DistanceThreshold:
    """Limits the distance to ``sqrt(distance**2 + noise / n)`` for histograms of ``n >= min_length`` items."""

    distance: float
    noise: float
    min_length: int

    def allows(self, distance: Column, length: Column) -> Column:
        squared_limit = self.distance**2 + self.noise / F.greatest(length, F.lit(1))
        return (length < self.min_length) | (distance * distance <= squared_limit)


@dataclass(frozen=True)
class QualityRules:
    min_words: int = 10
    max_repeat_percent: int = 20
    classes: DistanceThreshold = DistanceThreshold(
        distance=0.18, noise=20.0, min_length=250
    )
    words: DistanceThreshold = DistanceThreshold(
        distance=0.30, noise=8.0, min_length=30
    )


def _array_sum(values: Column, kind: str = "long") -> Column:
    return F.aggregate(values, F.lit(0).cast(kind), lambda acc, x: acc + x)


def _split_words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def class_counts(
    text: Column, classes: Sequence[str] = tuple(CHARACTER_CLASSES.values())
) -> Column:
    """Count characters per class. Classes are removed as they are counted, so only the first scans the full text."""
    if not classes:
        return F.array(F.length(text))
    return bind_once(
        F.regexp_replace(text, f"[{classes[0]}]+", ""),
        lambda rest: F.concat(
            F.array(F.length(text) - F.length(rest)), class_counts(rest, classes[1:])
        ),
    )


def count_duplicate_lines(text: Column) -> Column:
    """Count lines that duplicate an earlier line, ignoring lines with no words."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return bind_once(lines, lambda arr: F.size(arr) - F.size(F.array_distinct(arr)))


def count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate n-grams of length ``REPEAT_WINDOW``.

    Duplicates are found by sorting. The sort is skipped when all n-gram hashes are distinct.
    """

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            prev_ngram, next_ngram = (
                F.get(sorted_ngrams, i + offset)["window"] for offset in (-1, 1)
            )
            return (ngram["window"] == prev_ngram) | (ngram["window"] == next_ngram)

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        return _array_sum(
            F.transform(
                starts,
                lambda s, i: F.least(F.get(starts, i + 1) - s, F.lit(REPEAT_WINDOW)),
            )
        )

    def get_ngram(start: Column) -> list[Column]:
        # Avoid ``slice``: inside a lambda it would scan from the start of the array for every n-gram.
        return [words[start + offset] for offset in range(REPEAT_WINDOW)]

    starts = F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW)
    n_hashes = F.size(
        F.array_distinct(
            F.transform(starts, lambda start: F.xxhash64(*get_ngram(start)))
        )
    )
    ngrams = F.transform(
        starts,
        lambda i: F.struct(
            F.concat_ws(" ", *get_ngram(i)).alias("window"), i.alias("start")
        ),
    )
    return (
        F.when(F.size(words) <= REPEAT_WINDOW, 0)
        .when(n_hashes > F.size(words) - REPEAT_WINDOW, 0)
        .otherwise(
            bind_once(
                bind_once(F.sort_array(ngrams), find_duplicate_starts),
                count_covered_words,
            )
        )
    )


def jensen_shannon_distance(counts: Column, total: Column, shares: Column) -> Column:
    """Return the Jensen-Shannon distance (0 to 1) between ``counts / total`` and the distribution ``shares``."""

    def overlap_term(count: Column, q: Column) -> Column:
        p = count / total
        return F.when(
            (count > 0) & (q > 0), p * F.log2(1 + q / p) + q * F.log2(1 + p / q)
        ).otherwise(0.0)

    return F.sqrt(
        F.greatest(
            1 - _array_sum(F.zip_with(counts, shares, overlap_term), "double") / 2,
            F.lit(0.0),
        )
    )


def _median_class_shares(texts: DataFrame) -> dict[str, list[float]]:
    """Return the median per-mille share of each character class, by language.

    The median is robust to outliers. Rounding limits the distinct values the exact percentile must buffer.
    """
    per_mille = bind_once(
        F.length("text"),
        lambda n: F.transform(
            class_counts(F.col("text")), lambda c: F.rint(c / n * 1000)
        ),
    )
    medians = (
        F.percentile(F.col("shares")[k], 0.5) for k in range(len(CHARACTER_CLASSES) + 1)
    )
    return dict(
        texts.withColumn("shares", per_mille)
        .groupBy("lang")
        .agg(F.array(*medians))
        .collect()
    )


def _ranked_counts(words: DataFrame, column: str) -> DataFrame:
    """Return the count ``n`` and frequency ``rank`` of each value of ``column`` within its language."""
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), column))
    return checkpoint(
        words.groupBy("lang", column).agg(F.count("*").alias("n"))
    ).withColumn("rank", rank)


def _top_words_by_language(
    words: DataFrame, top_k: int
) -> dict[str, list[tuple[str, int]]]:
    """Return the ``top_k`` words and counts per language. Each task applies the rank limit before the shuffle."""
    top_words = {}
    for lang, word, n, _ in sorted(
        _ranked_counts(words, "word").filter(F.col("rank") <= top_k).collect()
    ):
        top_words.setdefault(lang, []).append((word, n))
    return top_words


def _common_word_counts(
    texts: DataFrame, top_k: int
) -> dict[str, tuple[int, list[tuple[str, int]]]]:
    """Return each language's total word count and exact ``top_k`` words without shuffling the long tail.

    Words are first counted by hash bucket, then individually within the largest buckets. A bucket's count
    is an upper bound for every word in it, so the result is exact if each top word's count exceeds that of
    every skipped bucket. Languages that fail this check fall back to a full word count.
    """
    words = texts.select("lang", F.explode(_split_words(F.col("text"))).alias("word"))
    words = words.withColumn("bucket", F.pmod(F.hash("word"), F.lit(_WORD_BUCKETS)))
    buckets = _ranked_counts(words, "bucket")
    is_candidate = F.col("rank") <= _SEARCHED_PER_WORD * top_k
    # A single numeric join key keeps the broadcast table small. Hash collisions only add candidate words.
    join_key = F.xxhash64("lang", "bucket")
    candidates = F.broadcast(
        buckets.filter(is_candidate).select(join_key.alias("searched"))
    )
    top_words = _top_words_by_language(
        words.join(candidates, join_key == F.col("searched"), "left_semi"), top_k
    )

    stats = (
        buckets.groupBy("lang")
        .agg(F.sum("n"), F.max(F.when(is_candidate, 0).otherwise(F.col("n"))))
        .collect()
    )
    fallback_langs = [
        lang
        for lang, _, max_skipped in stats
        if any(n <= max_skipped for _, n in top_words[lang])
    ]
    if fallback_langs:
        top_words |= _top_words_by_language(
            words.filter(F.col("lang").isin(fallback_langs)), top_k
        )
    return {lang: (total, top_words[lang]) for lang, total, _ in stats}


def _normalized(values: Sequence[float]) -> list[float]:
    return [value / (sum(values) or 1) for value in values]


def fit_references(
    docs: DataFrame, n_common_words: int = 24
) -> list[LanguageReference]:
    """Fit a reference for each non-null ``lang`` using all its distinct texts with at least one word."""
    texts = deduplicate_texts(docs, reused=True)
    class_shares = _median_class_shares(texts)
    references = []
    for lang, (total, top_words) in sorted(
        _common_word_counts(texts, n_common_words).items()
    ):
        words, counts = zip(*top_words)
        word_shares = _normalized([*counts, total - sum(counts)])
        references.append(
            LanguageReference(lang, _normalized(class_shares[lang]), words, word_shares)
        )
    return references


def _reference_to_struct(reference: LanguageReference) -> Column:
    def double_array(values: Sequence[float]) -> Column:
        return F.expr(
            "array(" + ", ".join(f"{float(value)!r}D" for value in values) + ")"
        )

    return F.struct(
        F.lit(reference.lang).alias("lang"),
        double_array(reference.class_shares).alias("class_shares"),
        string_array(reference.common_words).alias("common_words"),
        double_array(reference.word_shares).alias("word_shares"),
    )


def _word_frequency_map(words: Column) -> Column:
    def to_entry(word: Column) -> Column:
        return F.struct(word, F.size(words) - F.size(F.array_remove(words, word)))

    return F.map_from_entries(F.transform(F.array_distinct(words), to_entry))


def _nearest_reference(
    words: Column,
    classes: Column,
    references: Sequence[LanguageReference],
    rules: QualityRules,
) -> Column:
    """Return ``(too_far, lang, class_distance, word_distance)`` for the nearest reference.

    References within both distance thresholds take priority.
    """
    if not references:
        fields = (
            "too_far boolean, lang string, class_distance double, word_distance double"
        )
        return F.lit(None).cast(f"struct<{fields}>")
    n_words = F.size(words)
    n_chars = _array_sum(classes)

    def get_distances(freqs: Column, reference: Column) -> Column:
        def get_word_distance(counts: Column) -> Column:
            histogram = F.array_append(counts, n_words - _array_sum(counts, "int"))
            return jensen_shannon_distance(histogram, n_words, reference["word_shares"])

        counts = F.transform(
            reference["common_words"],
            lambda w: F.coalesce(F.try_element_at(freqs, w), F.lit(0)),
        )
        return F.struct(
            reference["lang"].alias("lang"),
            jensen_shannon_distance(classes, n_chars, reference["class_shares"]).alias(
                "class_distance"
            ),
            bind_once(counts, get_word_distance).alias("word_distance"),
        )

    def sort_key(candidate: Column) -> Column:
        class_distance = candidate["class_distance"]
        word_distance = candidate["word_distance"]
        within_limits = rules.classes.allows(
            class_distance, n_chars
        ) & rules.words.allows(word_distance, n_words)
        fields = (
            candidate[name].alias(name)
            for name in ("lang", "class_distance", "word_distance")
        )
        return F.struct(
            (~within_limits).alias("too_far"),
            (class_distance + word_distance).alias("both"),
            *fields,
        )

    vocabulary = sorted(
        {word for reference in references for word in reference.common_words}
    )
    reference_array = F.array(*map(_reference_to_struct, references))
    return bind_once(
        bind_once(
            F.filter(words, lambda word: word.isin(vocabulary)), _word_frequency_map
        ),
        lambda freqs: F.array_min(
            F.transform(
                F.transform(reference_array, lambda r: get_distances(freqs, r)),
                sort_key,
            )
        ),
    )


def evaluate_quality(
    docs: DataFrame,
    references: Sequence[LanguageReference],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Add the quality metrics and ``kept`` flag listed in ``RESULT_COLUMNS``, without a shuffle.

    A text is kept if it passes the base rules and is within the thresholds of any language reference,
    so its own ``lang`` may be wrong or null. Null and empty texts have no words and fail the base rules.
    Without references, the distances are null and only the base rules apply. Long texts are not
    truncated, duplicate rows are preserved, existing result columns are overwritten, and empty input
    produces empty output.
    """
    text = text_or_empty()

    def get_metrics(words: Column, classes: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            classes[list(CHARACTER_CLASSES).index("symbol")]
            .cast("long")
            .alias("n_symbols"),
            count_duplicate_lines(text).cast("long").alias("n_dup_lines"),
            count_repeated_words(words).alias("n_repeat_words"),
            _nearest_reference(words, classes, references, rules).alias("nearest"),
        )

    def apply_rules(metrics: Column) -> Column:
        n_words = metrics["n_words"]
        nearest = metrics["nearest"]
        failed = (n_words < rules.min_words) | (
            100 * metrics["n_repeat_words"] > rules.max_repeat_percent * n_words
        )
        return (
            metrics.withField("base_failed", failed)
            .withField("kept", ~failed & ~nearest["too_far"].eqNullSafe(True))
            .withField("nearest_lang", nearest["lang"])
            .withField("class_distance", nearest["class_distance"])
            .withField("word_distance", nearest["word_distance"])
        )

    metrics_col = bind_once(
        _split_words(text),
        lambda words: bind_once(
            class_counts(text), lambda classes: get_metrics(words, classes)
        ),
    )
    return expand_struct_fields(
        docs, bind_once(metrics_col, apply_rules), RESULT_COLUMNS
    )
