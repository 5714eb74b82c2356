"""A positional inverted index with exact and proximity search for a table of phrases.

A phrase can only match where its rarest term occurs at the right offset, so that term's postings
generate the candidates. The second rarest term filters out nearly all false positives. Only then are
the long posting lists of common terms read, and only for the remaining documents. Postings are joined
on document, term and position bucket, so frequent terms and duplicated passages do not create hot keys.
Only built-in Spark operations are used.
"""

import string
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.llm.corpus import text_or_empty
from rollbook.operators.joins import broadcast_if_small, join_lookup
from rollbook.workspace import checkpoint, new_folder_path, save

# ASCII letters and digits, plus all non-ASCII characters.
_TOKEN_PATTERN = r"[a-zA-Z0-9\x80-\x{10FFFF}]+"

# A candidate's matched terms are tracked in a 64-bit mask.
MAX_PHRASE_TERMS = 64

_POSITION_BUCKET_BITS = 6


def tokenize(text_col: str) -> Column:
    """Split a text column into tokens, preserving case. Null gives an empty array."""
    return F.regexp_extract_all(text_or_empty(text_col), F.lit(_TOKEN_PATTERN), 0)


def as_term(token: Column) -> Column:
    """Lowercase ASCII letters only. ``translate`` is slow, so it is applied only to tokens that need it."""
    translated = F.translate(token, string.ascii_uppercase, string.ascii_lowercase)
    is_ascii = F.octet_length(token) == F.length(token)
    return (
        F.when(is_ascii, F.lower(token))
        .when(token.rlike("[A-Z]"), translated)
        .otherwise(token)
    )


def _join_postings(
    probes: DataFrame, postings: DataFrame, slop: int, how: str
) -> DataFrame:
    """Join each probe to the postings of its term within ``slop`` of ``start + offset``."""
    expected_pos = F.col("start") + F.col("offset")
    min_bucket, max_bucket = (
        F.shiftright(expected_pos + shift, _POSITION_BUCKET_BITS)
        for shift in (-slop, slop)
    )
    aliased = postings.selectExpr(
        "row_no AS listed_row", "term AS listed_term", "position"
    )
    join_conditions = [
        F.col("row_no") == F.col("listed_row"),
        F.col("term") == F.col("listed_term"),
        F.col("stretch") == F.shiftright("position", _POSITION_BUCKET_BITS),
        F.abs(F.col("position") - expected_pos) <= slop,
    ]
    return probes.withColumn(
        "stretch", F.explode(F.sequence(min_bucket, max_bucket))
    ).join(aliased, join_conditions, how)


def _alignments(slop: int) -> Column:
    """Return ``(shift, spread)`` for each possible start of a match containing the candidate.

    ``found`` holds a bitmask of matched term offsets for each shift from ``-slop`` to ``slop``. The
    spread is null unless some term matches at the shift and all terms match at most ``slop`` beyond it.
    """

    def min_spread(index: int) -> Column:
        masks = [F.col("found")[index + step] for step in range(slop + 1)]
        unions = (
            reduce(lambda acc, mask: acc.bitwiseOR(mask), masks[: step + 1])
            for step in range(slop + 1)
        )
        spreads = (
            F.when(F.bit_count(mask) == F.col("length"), step)
            for step, mask in enumerate(unions)
        )
        return F.when(masks[0] != 0, F.coalesce(*spreads))

    return F.array(
        *(
            F.struct(F.lit(k - slop).alias("shift"), min_spread(k).alias("spread"))
            for k in range(slop + 1)
        )
    )


@dataclass(frozen=True)
class PhraseIndex:
    """Stored postings ``(term, row_no, position, doc_id, text_hash)``, where ``row_no`` identifies an input row."""

    postings: DataFrame

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        vocabulary: DataFrame | None = None,
        path: str | None = None,
    ) -> "PhraseIndex":
        """Index every document and write the postings to ``path`` (default: the shared folder).

        If the phrases are known, pass their distinct terms as ``vocabulary(term)`` to skip posting lists
        that no search would read. Reload an index with ``PhraseIndex(spark.read.parquet(path))``.
        """
        rows = docs.select(
            F.monotonically_increasing_id().alias("row_no"),
            "doc_id",
            F.xxhash64("text").alias("text_hash"),
            "text",
        )
        tokens = rows.select(
            "*", F.posexplode(tokenize("text")).alias("position", "token")
        )
        postings = tokens.withColumn("term", as_term(F.col("token"))).drop(
            "text", "token"
        )
        if vocabulary is not None:
            postings = join_lookup(postings, vocabulary, "term", "left_semi")
        return cls(
            save(postings, path or new_folder_path(docs.sparkSession, "postings"))
        )

    def _by_rarity(self, phrases: DataFrame) -> DataFrame:
        """Return ``parts (count, offset, term)``, rarest first, for each phrase whose terms are all indexed."""
        phrase_terms = phrases.select(
            "phrase_id", F.posexplode("terms").alias("offset", "term")
        )
        term_struct = F.struct(
            F.coalesce("count", F.lit(0)).alias("count"), "offset", "term"
        )
        length_check = F.assert_true(
            F.size("parts") <= MAX_PHRASE_TERMS,
            f"A phrase has over {MAX_PHRASE_TERMS} terms",
        )
        return (
            join_lookup(
                phrase_terms, self.postings.groupBy("term").count(), "term", "left"
            )
            .groupBy("phrase_id")
            .agg(F.sort_array(F.collect_list(term_struct)).alias("parts"))
            .filter(length_check.isNull() & F.expr("parts[0].count > 0"))
        )

    def _candidates(self, plans: DataFrame, slop: int) -> DataFrame:
        """Return the candidate start positions where a phrase's two rarest terms both match."""
        anchors = plans.selectExpr(
            "phrase_id",
            "parts[0].term",
            "parts[0].offset",
            "coalesce(get(parts, 1), parts[0]) AS second",
        ).toDF("phrase_id", "term", "offset", "second")
        key_cols = ["row_no", "doc_id", "text_hash", "phrase_id"]
        probes = join_lookup(self.postings, anchors, "term", stored=True).selectExpr(
            *key_cols, "position - offset AS start", "second.term", "second.offset"
        )
        second_terms = anchors.select("second.term").distinct()
        second_postings = join_lookup(
            self.postings, second_terms, "term", "left_semi", stored=True
        )
        return _join_postings(probes, second_postings, slop, "left_semi").select(
            *key_cols, "start"
        )

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Find all matches of ``phrases(phrase_id, terms)``. Phrase IDs must be unique.

        Returns distinct ``(doc_id, text_hash, phrase_id, start, length, spread)`` rows. In a match,
        term k of the phrase occurs between ``start + k`` and ``start + k + spread``. A spread of 0
        is an exact match, and spreads up to ``slop`` allow for inserted or swapped words.
        """
        plans = checkpoint(self._by_rarity(phrases))
        candidates = checkpoint(self._candidates(plans, slop))
        postings = self.postings.join(
            broadcast_if_small(candidates.select("row_no").distinct()),
            "row_no",
            "left_semi",
        )
        phrase_terms = plans.select(
            "phrase_id", F.size("parts").alias("length"), F.inline("parts")
        ).drop("count")
        probes = join_lookup(candidates, phrase_terms, "phrase_id", stored=True)
        match_masks = (
            F.expr(
                f"bit_or(if(position - start - offset = {shift}, shiftleft(1L, offset), 0L))"
            )
            for shift in range(-slop, slop + 1)
        )
        return (
            _join_postings(probes, postings, slop, "inner")
            .groupBy("doc_id", "text_hash", "phrase_id", "start", "length")
            .agg(F.array(*match_masks).alias("found"))
            .select("*", F.inline(_alignments(slop)))
            .filter("spread IS NOT NULL")
            .selectExpr(
                "doc_id",
                "text_hash",
                "phrase_id",
                "start + shift AS start",
                "length",
                "spread",
            )
            .distinct()
        )
