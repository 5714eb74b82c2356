"""Corpus table schemas and readers, and document helpers shared by several operators."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.expressions import ColumnOrName, with_pushdown_barrier
from rollbook.sources import folders
from rollbook.workspace import checkpoint

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Models store a fixed amount of data per language and are sent to every task, so this bounds their size.
MAX_LANGUAGES = 1000

# 64-bit slots in the Bloom filter of duplicate texts. False positives add shuffle but do not change the result.
_FILTER_SLOTS = 2**19

# A table with fewer bytes per core than this has too few input splits to use every core.
_BYTES_PER_CORE = 4 * 1024 * 1024


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning it across all cores only if it is small."""
    docs = read_table(spark, data_dir, "documents")
    n_cores = spark.sparkContext.defaultParallelism
    is_small = (
        folders.total_bytes(spark, table_path(data_dir, "documents"))
        < n_cores * _BYTES_PER_CORE
    )
    return docs.repartition(n_cores) if is_small else docs


def text_or_empty(text: ColumnOrName = "text") -> Column:
    return F.coalesce(text, F.lit(""))


def in_fold(n_folds: int, fold: int) -> Column:
    """Check whether a row is in ``fold``, using the CRC-32 of ``doc_id`` as a string. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def count_languages(docs: DataFrame) -> dict[str, int]:
    """Count rows per non-null ``lang``. Raises instead of truncating if there are over ``MAX_LANGUAGES`` values."""
    counts = dict(
        docs.select("lang")
        .dropna()
        .groupBy("lang")
        .count()
        .orderBy("lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(
            f"lang has more than {MAX_LANGUAGES} values, so it cannot be a language code"
        )
    return counts


def deduplicate_texts(docs: DataFrame, reused: bool = False) -> DataFrame:
    """Return the distinct ``(lang, text)`` pairs that have a language and at least one word.

    This stops duplicates from biasing what counts as typical text. Duplicate hashes set bits in a broadcast
    Bloom filter, and only matching texts are shuffled and compared in full. Map-side deduplication keeps
    heavily duplicated texts from causing skew. If the result is ``reused``, the deduplicated candidates
    are checkpointed so that they are shuffled only once.
    """
    count_languages(
        docs
    )  # Raises if lang has too many distinct values to be a language code.
    texts = docs.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(WORD_PATTERN)
    ).select("lang", "text")
    hashed = texts.withColumn("text_hash", F.xxhash64("lang", "text"))
    slot = F.pmod("text_hash", F.lit(_FILTER_SLOTS))
    bit = F.expr("shiftleft(1L, int(text_hash >>> 58))")
    duplicate_hashes = hashed.groupBy("text_hash").count().filter(F.col("count") > 1)
    bloom_filter = F.broadcast(
        checkpoint(
            duplicate_hashes.groupBy(slot.alias("slot")).agg(
                F.bit_or(bit).alias("bits")
            )
        )
    )
    in_filter = (slot == F.col("slot")) & (bit.bitwiseAND(F.col("bits")) != 0)
    unique_texts, candidates = (
        hashed.join(bloom_filter, in_filter, how).drop("text_hash")
        for how in ("left_anti", "left_semi")
    )
    deduplicated = candidates.distinct()
    return unique_texts.unionByName(
        checkpoint(deduplicated) if reused else deduplicated
    )


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    name = f"_{base_name}"
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def expand_struct_fields(
    df: DataFrame, record: Column, field_names: list[str]
) -> DataFrame:
    """Add fields of an expensive struct as columns, blocking filter pushdown so it is not recomputed."""
    temp_column = unique_column_name(df, "record")
    with_struct = df.withColumn(temp_column, record).drop(*field_names)
    return with_struct.select(
        "*",
        with_pushdown_barrier(
            *(F.col(temp_column)[name].alias(name) for name in field_names)
        ),
    ).drop(temp_column)


def document_key(*more: str) -> Column:
    """Build a composite key that identifies documents without their full text, even with null or duplicate ids."""
    return F.struct("doc_id", *more, F.xxhash64("text").alias("text_hash"))


def select_documents_by_key(
    docs: DataFrame, key: Column, selection: DataFrame
) -> DataFrame:
    """For each row of ``selection``, return one row of ``docs`` whose ``key`` matches its ``key`` column.

    The other columns of ``selection`` are added to the result. Texts are shuffled once.
    """
    extra_columns = [name for name in selection.columns if name != "key"]
    join_key = unique_column_name(docs, "key")
    unique_docs = (
        docs.drop(*extra_columns).withColumn(join_key, key).dropDuplicates([join_key])
    )
    return unique_docs.join(
        selection.withColumnRenamed("key", join_key), join_key
    ).drop(join_key)


def iter_texts(texts: pa.Array) -> Iterator[str]:
    """Lazily decode the texts in a batch, treating null as an empty string."""
    return (text.as_py() or "" for text in texts)
