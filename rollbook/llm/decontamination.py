"""Detect benchmark contamination by searching a document index for the benchmark's word n-grams."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.llm.corpus import document_key, unique_column_name
from rollbook.llm.phrase_index import PhraseIndex, as_term, tokenize
from rollbook.operators.joins import broadcast_if_small, join_lookup
from rollbook.workspace import checkpoint


@dataclass(frozen=True)
class ContaminationRule:
    """A document is contaminated if exact n-gram matches cover at least ``min_percent`` of its words.

    At least one word must match. Near matches, within ``slop`` positions, are reported but do not
    count towards contamination.
    """

    window: int = 13
    min_percent: int = 5
    slop: int = 2

    def is_met(self, n_hit: Column, n_words: Column) -> Column:
        """Check whether a document is contaminated. ``n_words`` is evaluated only for rows with a match."""
        return F.when(n_hit > 0, 100 * n_hit >= self.min_percent * n_words).otherwise(
            False
        )


def benchmark_windows(benchmark: DataFrame, window_size: int) -> DataFrame:
    """Return ``(item_id, terms)`` for each n-gram of ``window_size`` words.

    A shorter item produces one row with all its words, and an empty item produces none.
    """
    words = F.transform(tokenize("text"), as_term).alias("words")
    items = benchmark.select(F.col("item_id").cast("string"), words).filter(
        "size(words) > 0"
    )
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - window_size, F.lit(0)))
    ngrams = F.transform(
        starts,
        lambda start: F.array_compact(
            F.array(*(F.get("words", start + k) for k in range(window_size)))
        ),
    )
    return items.select("item_id", F.explode(ngrams).alias("terms"))


def _count_covered_words(matches: DataFrame) -> DataFrame:
    """Return ``(key, n_hit)``: the number of words in the union of each document's exact match spans."""
    spans = (
        matches.filter("spread = 0")
        .groupBy("key", "start")
        .agg(F.expr("start + max(length) AS end"))
    )
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    n_new_words = F.greatest(
        F.col("end") - F.greatest("start", F.max("end").over(preceding_window)),
        F.lit(0),
    )
    return (
        spans.withColumn("fresh", n_new_words)
        .groupBy("key")
        .agg(F.sum("fresh").alias("n_hit"))
    )


def _collect_matched_items(matches: DataFrame, items: DataFrame) -> DataFrame:
    """Return ``(key, item_ids, near_item_ids)``: items with an exact match, and items with only near matches."""
    matches_by_item = join_lookup(matches, items, "phrase_id", stored=True).groupBy(
        "key", "item_id"
    )
    is_exact = F.col("spread") == 0
    return (
        matches_by_item.agg(F.min("spread").alias("spread"))
        .groupBy("key")
        .agg(
            F.sort_array(F.collect_list(F.when(is_exact, F.col("item_id")))).alias(
                "item_ids"
            ),
            F.sort_array(F.collect_list(F.when(~is_exact, F.col("item_id")))).alias(
                "near_item_ids"
            ),
        )
    )


def _count_words() -> Column:
    return F.size(tokenize("text")).cast("long")


def _with_overlap(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule, output_column: str
) -> DataFrame:
    """Add ``output_column``, a struct of ``(n_hit, item_ids, near_item_ids)`` that is null if nothing matches."""
    ngrams = benchmark_windows(benchmark, rule.window)
    phrases = checkpoint(
        ngrams.select("terms")
        .distinct()
        .withColumn("phrase_id", F.monotonically_increasing_id())
    )
    index = PhraseIndex.build(
        docs, phrases.select(F.explode("terms").alias("term")).distinct()
    )
    matches = checkpoint(index.search(phrases, rule.slop)).withColumn(
        "key", F.struct("doc_id", "text_hash")
    )
    items = ngrams.join(phrases, "terms").select("phrase_id", "item_id").distinct()
    overlaps = (
        _collect_matched_items(matches, items)
        .join(_count_covered_words(matches), "key", "left")
        .select("key", F.struct("n_hit", "item_ids", "near_item_ids"))
    )
    join_key = unique_column_name(docs, "key")
    keyed_docs = docs.withColumn(join_key, document_key())
    return keyed_docs.join(
        broadcast_if_small(overlaps.toDF(join_key, output_column)), join_key, "left"
    ).drop(join_key)


def measure_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``item_ids``, ``near_item_ids`` and ``contaminated``.

    ``benchmark`` has ``(item_id, text)``. ``n_hit`` counts the words covered by any exact n-gram match,
    and ids are sorted as strings. Items that share an id are treated as one item; an item with a null id
    counts towards ``n_hit`` but is not listed. Null text has no words, and an empty benchmark matches nothing.
    Long texts are indexed in full. Each row is scored on its own text, including duplicate rows and rows with
    a null or duplicate id. Existing columns with the output names are overwritten, and empty input produces
    empty output.
    """
    temp_column = unique_column_name(docs, "overlap")
    empty_ids = F.array().cast("array<string>")
    overlap = F.col(temp_column)
    result_columns = {
        "n_hit": F.coalesce(overlap["n_hit"], F.lit(0)),
        "item_ids": F.coalesce(overlap["item_ids"], empty_ids),
        "near_item_ids": F.coalesce(overlap["near_item_ids"], empty_ids),
        "contaminated": rule.is_met(overlap["n_hit"], F.col("n_words")),
    }
    with_word_counts = docs.withColumn("n_words", _count_words())
    return (
        _with_overlap(with_word_counts, benchmark, rule, temp_column)
        .withColumns(result_columns)
        .drop(temp_column)
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(slop=0),
) -> DataFrame:
    """Filter out contaminated documents, leaving the remaining rows unchanged."""
    temp_column = unique_column_name(docs, "overlap")
    is_contaminated = rule.is_met(F.col(temp_column)["n_hit"], _count_words())
    return (
        _with_overlap(docs, benchmark, rule, temp_column)
        .filter(~is_contaminated)
        .drop(temp_column)
    )
