"""Pipeline that turns raw documents into shuffled training shards.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. ``sf_dir``
is the directory of the corpus tables, including the toxicity labels and the benchmark. Stages return
the columns of the documents table, and the last adds ``shard`` and ``slot``. Other columns are
dropped, text is never truncated, nulls and duplicates are allowed in any column, and an empty input
produces an empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from rollbook.llm.corpus import read_documents, read_table
from rollbook.llm.decontamination import drop_contaminated
from rollbook.llm.jobs import N_SHARDS, build_standard_mix, train_toxicity_model
from rollbook.llm.sharding import shuffle_into_shards, write_shards
from rollbook.llm.simhash import drop_near_duplicates
from rollbook.llm.toxicity import drop_toxic
from rollbook.session import build_session
from rollbook.workspace import new_folder_path, save

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Null and empty texts are kept; duplicates get the same result."""
    return drop_toxic(docs.select(COLUMNS), train_toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping one row with the lowest id per group. Texts without words form one group."""
    return drop_near_duplicates(docs.select(COLUMNS))


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap. Texts without words are kept."""
    return drop_contaminated(
        docs.select(COLUMNS), read_table(spark, sf_dir, "benchmark")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times according to the data mix. Texts without words are dropped."""
    return build_standard_mix(docs.select(COLUMNS)).documents().select(COLUMNS)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Shuffle rows into equal-sized shards, assigning a unique slot to every row, including duplicates."""
    return shuffle_into_shards(docs.select(COLUMNS), N_SHARDS)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order, materializing each result to shared storage."""
    docs = read_documents(spark, sf_dir)
    work_dir = new_folder_path(spark, "corpus")
    for name, stage in STAGES:
        docs = save(stage(spark, docs, sf_dir), f"{work_dir}/{name}")
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, mix and shard a corpus."
    )
    parser.add_argument(
        "data_dir", help="folder of the documents, labels and benchmark tables"
    )
    parser.add_argument("shard_dir", help="new folder for the shards")
    args = parser.parse_args()
    write_shards(run(build_session(), args.data_dir), args.shard_dir)


if __name__ == "__main__":
    main()
