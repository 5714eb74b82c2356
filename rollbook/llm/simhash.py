"""Near-duplicate detection using SimHash (Charikar, STOC 2002).

Fingerprints are computed without shuffling the texts and are deduplicated before the similarity search,
so any number of exact duplicates costs one probe. Groups are the connected components of the similarity graph.
"""

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.llm.corpus import document_key, select_documents_by_key
from rollbook.llm.hamming import BITS, find_hamming_edges, unpack_bits
from rollbook.operators.components import connected_components, with_component
from rollbook.operators.joins import join_lookup
from rollbook.workspace import checkpoint

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42

_SPACE = re.compile(rb"[\x20\x09-\x0D]")
_SPLIT_BYTES = 1 << 18


def _shingle_blocks(text: bytes, n_words: int) -> Iterator[Iterator[bytes]]:
    """Yield word shingles in bounded blocks. A text with 1 to ``n_words - 1`` words yields a single shingle."""
    start, words, has_full_shingle = 0, [], False
    while start < len(text):
        boundary = _SPACE.search(text, start + _SPLIT_BYTES)
        end = boundary.end() if boundary else len(text)
        words = (
            words[max(len(words) - n_words + 1, 0) :] + text[start:end].lower().split()
        )
        start = end
        has_full_shingle = has_full_shingle or len(words) >= n_words
        yield map(b" ".join, zip(*(words[offset:] for offset in range(n_words))))
    if words and not has_full_shingle:
        yield iter([b" ".join(words)])


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the SimHash fingerprint of a UTF-8 text as a signed integer.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Words are split on ASCII
    whitespace, only A-Z are lowercased, and every occurrence of a shingle is counted.
    """
    bit_counts = np.zeros(BITS, np.int64)
    n_shingles = 0
    for shingles in _shingle_blocks(text, shingle_words):
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
        )
        bit_counts += unpack_bits(hashes).sum(axis=0, dtype=np.int32)
        n_shingles += len(hashes)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles, bitorder="little"),
        "little",
        signed=True,
    )


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    @F.arrow_udf("long")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [simhash(text.as_py() or b"", shingle_words) for text in texts], pa.int64()
        )

    return docs.select(
        document_key().alias("key"),
        simhash_udf(F.col("text").cast("binary")).alias("fingerprint"),
    )


def _cluster_fingerprints(
    fingerprints: DataFrame, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return the ``(fingerprint, component)`` mapping and each component's ``first`` key and ``group_size``."""
    sort_key = F.struct(F.isnull("key.doc_id").alias("unnamed"), "key")
    distinct = checkpoint(
        fingerprints.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), F.count("*").alias("n")
        )
    )
    components = connected_components(find_hamming_edges(distinct, max_distance))
    members = with_component(
        distinct, "fingerprint", components, "component", stored=True
    )
    groups = members.groupBy("component").agg(
        F.min("first")["key"].alias("first"), F.sum("n").alias("group_size")
    )
    return members.select("fingerprint", "component"), groups


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id`` and ``group_size`` for each input row.

    Fingerprints within Hamming distance ``max_distance`` are connected. ``component_id`` is the smallest
    ID in the connected component, and is null only if all its IDs are null. Null texts and texts with no
    words have fingerprint 0 and are grouped together. Long texts are not truncated. Rows are matched by
    text, never by ID, and duplicate rows each count toward ``group_size``. Other columns are ignored,
    and empty input produces empty output.
    """
    fingerprints = checkpoint(_compute_fingerprints(docs, shingle_words))
    members, groups = _cluster_fingerprints(fingerprints, max_distance)
    duplicate_groups = join_lookup(
        members, groups.filter("group_size > 1"), "component"
    ).drop("component")
    return join_lookup(
        fingerprints, duplicate_groups, "fingerprint", "left", stored=True
    ).selectExpr(
        "key.doc_id",
        "fingerprint",
        "coalesce(first.doc_id, key.doc_id) AS component_id",
        "coalesce(group_size, 1) AS group_size",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one unmodified row per near-duplicate group, choosing the smallest ID (nulls last)."""
    _, groups = _cluster_fingerprints(
        _compute_fingerprints(docs, shingle_words), max_distance
    )
    return select_documents_by_key(
        docs, document_key(), groups.selectExpr("first AS key")
    )
