"""Synthetic documents for testing the corpus operators."""

import random
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from rollbook.llm.corpus import SCHEMAS

SYLLABLES = {
    "aa": ["ka", "lo", "mi", "ne", "pu", "ta", "ri", "so", "ha", "wi"],
    "bb": ["sch", "ung", "ver", "eit", "ö", "ber", "st", "ach", "en", "zu"],
    "cc": ["да", "но", "ви", "ст", "ко", "ле", "ры", "жу", "ма", "пе"],
}


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def generate_text(seed: int, n_words: int, lang: str = "aa") -> str:
    """Generate sentences in a synthetic language where short words are the most frequent."""
    rng, words = random.Random(seed), []
    for _ in range(n_words):
        word = "".join(rng.choices(SYLLABLES[lang], k=rng.choice([1, 1, 2, 3, 4, 5])))
        is_sentence_start = not words or words[-1].endswith(".")
        words.append(
            (word.capitalize() if is_sentence_start else word)
            + rng.choice([""] * 12 + [",", "."])
        )
    return " ".join(words)


def make_document(
    doc_id: int | None,
    text: str | None,
    lang: str | None = "aa",
    source: str | None = "web",
) -> tuple:
    return doc_id, text, lang, source, None if text is None else len(text)


def table(
    spark: SparkSession, rows: list[tuple], name_or_schema: str = "documents"
) -> DataFrame:
    schema = SCHEMAS.get(name_or_schema, name_or_schema)
    arrow_schema = spark.createDataFrame([], schema).limit(0).toArrow().schema
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return table(
        spark, [make_document(doc_id, text) for doc_id, text in enumerate(texts)]
    )


def stored_rows(data_dir: str, table_name: str = "documents") -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()
    ]


# Nulls in every column, empty and very long texts, and duplicate texts, rows and IDs.
EDGE_CASE_DOCUMENTS = [
    make_document(1, None),
    make_document(2, ""),
    make_document(3, " \t\r\n\x0b\x0c"),
    make_document(4, "One"),
    make_document(5, "two WORDS", lang=None),
    make_document(6, "É x \u0085 İ ẞ 😀 \x00 \x1c ▁ 12 ${a} 'b' \\", source=None),
    make_document(7, generate_text(7, 60_000)),
    make_document(8, "x" * 300_000, source=""),
    make_document(9, "again " * 30_000, source="loop"),
    make_document(10, generate_text(10, 80)),
    make_document(10, generate_text(10, 80)),
    make_document(10, generate_text(11, 90, "bb"), "bb", "books"),
    make_document(11, generate_text(10, 80), source="books"),
    make_document(-(2**63), generate_text(12, 70, "cc"), "cc", "Ω"),
    make_document(None, generate_text(13, 50)),
    make_document(None, generate_text(14, 50), source=None),
    (None, None, None, None, None),
]

# Names that operators use for their output or intermediate columns.
CONFLICTING_COLUMN_NAMES = """
    score toxicity toxic spans n_tokens n_words kept weight count words size key queue target epoch mix_offset term
    position row_no text_hash n_hit contaminated languages lang_pred fingerprint component first shard slot path index
    _key _KEY_ _record _route _overlap _n_words _contaminated _toxicity _metadata a.b
""".split()


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    )
