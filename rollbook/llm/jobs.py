"""Predefined jobs over a directory of corpus tables. Each takes ``(spark, data_dir)`` and processes every row."""

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm.corpus import in_fold, read_documents, read_table, text_or_empty
from rollbook.llm.decontamination import measure_contamination
from rollbook.llm.language import identify_languages, train_language_model
from rollbook.llm.mixing import MixPlan, assign_weights_round_robin, mix_sources
from rollbook.llm.pii import detect_pii
from rollbook.llm.quality import RESULT_COLUMNS, fit_references, evaluate_quality
from rollbook.llm.sharding import shuffle_into_shards
from rollbook.llm.simhash import find_near_duplicate_groups
from rollbook.llm.token_counts import UnigramVocabulary, count_tokens
from rollbook.llm.toxicity import (
    THRESHOLD,
    ToxicityModel,
    score_toxicity,
    train_toxicity,
)

SOURCE_WEIGHTS = (5, 2, 1)
N_SHARDS = 40
VOCABULARY_FILE = "piece_bpe_32k.model"

# Folds held out from training for model evaluation: (number of folds, fold index).
TOXICITY_HOLDOUT = (3, 1)
LANGUAGE_HOLDOUT = (4, 2)

# PII kinds that can be detected by pattern alone. Reports include their counts and a hash of their spans.
BASE_KINDS = ("email", "ip", "card", "phone")

# Bytes stored per document in a shard, in addition to its text.
RECORD_OVERHEAD_BYTES = 16


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on the labelled documents, excluding the holdout fold."""
    labels = read_table(spark, data_dir, "labels").filter(~in_fold(*TOXICITY_HOLDOUT))
    return train_toxicity(read_table(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and holdout flag."""
    scored = score_toxicity(
        read_documents(spark, data_dir), train_toxicity_model(spark, data_dir), "score"
    )
    return scored.select(
        "doc_id",
        in_fold(*TOXICITY_HOLDOUT).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )


def token_counts(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's unigram token count, using the vocabulary in ``TOKENIZER_DIR`` by default."""
    model_path = model_path or os.path.join(
        os.environ["TOKENIZER_DIR"], VOCABULARY_FILE
    )
    vocabulary = UnigramVocabulary.from_sentencepiece(model_path)
    return count_tokens(read_documents(spark, data_dir), vocabulary).select(
        "doc_id", "n_tokens"
    )


def _filter_spans_by_kind(kinds: Sequence[str]) -> Column:
    return F.filter("spans", lambda span: span["kind"].isin(*kinds))


def _format_spans(spans: Column) -> Column:
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])),
        ",",
    )


def pii_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII counts and span hash for ``BASE_KINDS``, and all spans as ``kind:start:end``."""
    return detect_pii(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(_filter_spans_by_kind([kind])).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        F.sha2(_format_spans(_filter_spans_by_kind(BASE_KINDS)), 256).alias(
            "base_sha256"
        ),
        _format_spans(F.col("spans")).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and verdict, using references fitted on the same corpus."""
    docs = read_documents(spark, data_dir)
    return evaluate_quality(docs, fit_references(docs)).select(
        "doc_id", *RESULT_COLUMNS
    )


def build_standard_mix(docs: DataFrame) -> MixPlan:
    """Build a mix the same size as the corpus, assigning ``SOURCE_WEIGHTS`` to sources round-robin."""
    return mix_sources(docs, assign_weights_round_robin(docs, SOURCE_WEIGHTS))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the standard mix, and its source's target."""
    return build_standard_mix(read_documents(spark, data_dir)).usage()


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap, a summary of the matched items, and its contamination flag."""
    contamination = measure_contamination(
        read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        F.size("near_item_ids").cast("long").alias("n_near_items"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's primary language, language distribution and holdout flag."""
    docs = read_documents(spark, data_dir)
    is_held_out = in_fold(*LANGUAGE_HOLDOUT)
    shares = F.transform(
        "languages",
        lambda entry: F.format_string("%s:%.3f", entry["lang"], entry["share"]),
    )
    return identify_languages(
        docs, train_language_model(docs.filter(~is_held_out))
    ).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "lang_pred",
        F.col("lang_score").alias("score"),
        F.array_join(shares, ",").alias("languages"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash, and the minimum id and size of its near-duplicate group."""
    groups = find_near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, with its record size and text checksum computed after the shuffle.

    Shards are balanced by row count (``rows``). Adding a shard reshuffles all of them, so ``grown_shard`` is null.
    """
    text_bytes = text_or_empty().cast("binary")
    return shuffle_into_shards(
        read_table(spark, data_dir, "documents"), N_SHARDS
    ).select(
        "doc_id",
        (F.octet_length(text_bytes).cast("long") + RECORD_OVERHEAD_BYTES).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
