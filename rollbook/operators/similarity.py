"""Exact similarity join of nearby entries with similar names.

Three filters prune the candidate pairs without introducing false negatives:

* An entry is compared only with entries in the grid cells that its radius overlaps. It is shuffled
  once per area rather than once per cell.
* In a dense cell, such as a market hall, two entries must also share one of their rarest
  trigrams (the prefix and position filters of Xiao, Wang, Lin and Yu, 2008). A pair is emitted only
  for its rarest shared trigram, and trigrams that are frequent within a cell are salted.
* Each name has a 64-bit signature of its trigrams. Every bit in which two signatures differ implies
  a trigram that only one name has (the bitmap filter of Sandes, Teodoro and Melo, 2017).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.functions.expressions import with_pushdown_barrier
from rollbook.functions.geo import cell_index, distance_m
from rollbook.functions.text import trigrams, strip_accents
from rollbook.operators.joins import join_lookup, join_salted, apply_bloom_filter
from rollbook.operators.proximity import (
    AREA_KEYS,
    CELL_KEYS,
    repartition_by_area,
    explode_nearby_cells,
    with_grid_cell,
    is_in_cell,
)
from rollbook.operators.snapshots import select_dated_rows, dedupe_by_id_and_year
from rollbook.workspace import checkpoint, checkpoint_with_metric

# Cells with more entries than this are treated as dense.
CROWD = 512

# Side length of a square area, in cells. Dense cells are excluded, which bounds the entries per area.
AREA_CELLS = 16

# Emit each pair in one order only, and self-pairs only for duplicated entries.
_PAIR_ORDER_CONDITION = "a < b OR (a = b AND a_repeats)"

# Floating-point tolerance, so a product such as 0.6 * 5 cannot exceed its exact value.
_EPSILON = 1e-9


def _with_trigram_signature(entries: DataFrame) -> DataFrame:
    """Add the ``size`` and bitmap ``signature`` of each name's trigram set."""
    return entries.withColumn("trigrams", trigrams("name")).selectExpr(
        *entries.columns,
        "size(trigrams) AS size",
        "aggregate(trigrams, 0L, (bits, one) -> bits | shiftleft(1L, hash(one) & 63)) AS signature",
    )


def _get_rarest_trigrams(entries: DataFrame, min_similarity: float) -> DataFrame:
    """Return the ``rarest`` trigrams per ``name``: a prefix long enough that any similar name must share one."""
    name_trigrams = (
        entries.select("name")
        .distinct()
        .withColumn("trigram", F.explode(trigrams("name")))
    )
    trigrams_by_frequency = F.sort_array(F.collect_list(F.struct("count", "trigram")))[
        "trigram"
    ]
    prefix_length = F.count("*") - F.ceil(F.count("*") * min_similarity - _EPSILON) + 1
    return (
        join_lookup(name_trigrams, name_trigrams.groupBy("trigram").count(), "trigram")
        .groupBy("name")
        .agg(
            F.slice(trigrams_by_frequency, 1, prefix_length.cast("int")).alias("rarest")
        )
    )


def _select_join_side(
    entries: DataFrame, side: str, passthrough_columns: list[str], *extra_columns: str
) -> DataFrame:
    prefixed_columns = (
        f"{name} AS {side}_{name}" for name in ("size", "signature", *extra_columns)
    )
    return entries.selectExpr(
        *passthrough_columns, f"struct(point, name) AS {side}", *prefixed_columns
    )


def _may_match(max_overlap_expr: str, radius_m: float, min_similarity: float) -> Column:
    """Build the join condition for entries ``a`` and ``b`` that share at most ``max_overlap_expr`` trigrams."""
    total_size = F.col("a_size") + F.col("b_size")
    min_overlap = total_size * (min_similarity / (1 + min_similarity)) - _EPSILON
    return (
        (total_size - F.expr("bit_count(a_signature ^ b_signature)") >= 2 * min_overlap)
        & (F.expr(max_overlap_expr) >= min_overlap)
        & (distance_m("a.point", "b.point") <= radius_m)
    )


def _find_regular_cell_pairs(
    entries: DataFrame,
    keys: Sequence[str],
    n_entries: int,
    radius_m: float,
    cell_m: float,
    min_similarity: float,
) -> DataFrame:
    """Find candidate pairs in non-dense cells. Each pair is generated in the area and cell containing ``b``."""
    area_m = AREA_CELLS * cell_m
    area_entries = explode_nearby_cells(entries, radius_m, area_m).withColumnsRenamed(
        dict(zip(CELL_KEYS, AREA_KEYS))
    )
    # Add columns derived from the name and point after the shuffle to keep the shuffled rows small.
    probes = explode_nearby_cells(
        _with_trigram_signature(repartition_by_area(area_entries, keys, n_entries)),
        radius_m,
        cell_m,
    )
    # Entries are ordered by latitude first, so ``b`` is never south of ``a``.
    probes = probes.filter(F.col("cell_y") >= cell_index(F.col("point.lat"), cell_m))
    cell_entry = F.when(
        is_in_cell(AREA_KEYS, area_m) & is_in_cell(CELL_KEYS, cell_m),
        F.expr(
            "struct(struct(point, name) AS b, size AS b_size, signature AS b_signature)"
        ),
    )
    probe_results = probes.withColumn(
        "residents",
        F.collect_list(cell_entry).over(
            Window.partitionBy(*keys, *AREA_KEYS, *CELL_KEYS)
        ),
    )
    return (
        _select_join_side(probe_results, "a", [*keys, "residents"], "repeats")
        .select("*", F.inline("residents"))
        .filter(_may_match("least(a_size, b_size)", radius_m, min_similarity))
        .filter(_PAIR_ORDER_CONDITION)
        .select(*keys, "a", "b")
    )


def _find_dense_cell_pairs(
    probes: DataFrame,
    cell_entries: DataFrame,
    cell_keys: list[str],
    radius_m: float,
    min_similarity: float,
) -> DataFrame:
    """Find candidate pairs with at least one entry in a dense cell.

    Probes flagged ``is_ordinary`` are joined in one direction only, so they skip the pair order check.
    """
    rarest_trigrams = checkpoint(_get_rarest_trigrams(probes, min_similarity))
    join_keys = [*cell_keys, "trigram"]

    def explode_prefix(entries: DataFrame, side: str, *extra_columns: str) -> DataFrame:
        ranked = join_lookup(
            _with_trigram_signature(entries), rarest_trigrams, "name"
        ).selectExpr("*", "posexplode(rarest) AS (rank, trigram)")
        ranked = ranked.withColumn("rarer", F.slice("rarest", 1, "rank"))
        return checkpoint(
            _select_join_side(ranked, side, join_keys, "rank", "rarer", *extra_columns)
        )

    return (
        join_salted(
            explode_prefix(probes, "a", "repeats", "is_ordinary"),
            explode_prefix(cell_entries, "b"),
            join_keys,
        )
        .filter("NOT arrays_overlap(a_rarer, b_rarer)")
        .filter(
            _may_match(
                "least(a_size - a_rank, b_size - b_rank)", radius_m, min_similarity
            )
        )
        .filter(f"{_PAIR_ORDER_CONDITION} OR a_is_ordinary")
        .select(
            *cell_keys, F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        )
    )


def find_similar_neighbours(
    entries: DataFrame,
    keys: Sequence[str],
    radius_m: float,
    min_similarity: float,
    dense_cell_threshold: int = CROWD,
    with_repeats: bool = False,
) -> DataFrame:
    """Find nearby, similarly named pairs ``a < b`` of distinct ``struct<point, name>`` with the same ``keys``.

    ``similarity`` is the Jaccard index of the names' trigrams, and ``distance_m`` is the distance between the points.
    ``with_repeats`` adds a self-pair ``a = b`` for each entry that occurs more than once.
    """
    cell_m = 2 * radius_m
    cell_keys = [*keys, *CELL_KEYS]
    pair_columns = [*keys, "a", "b"]
    valid_entries = entries.filter("point IS NOT NULL AND length(name) >= 3")
    has_duplicates = F.count("*") > 1 if with_repeats else F.lit(False)
    entries, n_entries = checkpoint_with_metric(
        valid_entries.groupBy(*keys, "point", "name").agg(
            has_duplicates.alias("repeats")
        )
    )
    cell_entries = with_grid_cell(entries, cell_m)
    dense_cells, n_dense_cells = checkpoint_with_metric(
        cell_entries.groupBy(cell_keys)
        .count()
        .filter(F.col("count") > dense_cell_threshold)
    )

    regular_entries = (
        join_lookup(cell_entries, dense_cells, cell_keys, "left_anti")
        if n_dense_cells
        else cell_entries
    )
    candidates = _find_regular_cell_pairs(
        regular_entries.drop(*CELL_KEYS),
        keys,
        n_entries,
        radius_m,
        cell_m,
        min_similarity,
    )
    if n_dense_cells:
        flagged_entries = join_lookup(
            cell_entries, dense_cells, cell_keys, "left", stored=True
        ).withColumn("is_ordinary", F.isnull("count"))
        probes = explode_nearby_cells(
            flagged_entries.drop(*CELL_KEYS, "count"), radius_m, cell_m
        )
        dense_inputs = (
            join_lookup(df, dense_cells, cell_keys, "left_semi", stored=True)
            for df in (probes, cell_entries)
        )
        candidates = candidates.union(
            _find_dense_cell_pairs(
                *dense_inputs, cell_keys, radius_m, min_similarity
            ).select(pair_columns)
        )

    trigram_sets = trigrams("a.name"), trigrams("b.name")
    similarity = F.size(F.array_intersect(*trigram_sets)) / F.size(
        F.array_union(*trigram_sets)
    )
    return (
        candidates.withColumn("distance_m", distance_m("a.point", "b.point"))
        .withColumn("similarity", similarity)
        .select(*pair_columns, with_pushdown_barrier("similarity"), "distance_m")
        .filter(F.col("similarity") >= min_similarity)
    )


def near_duplicates(
    establishments: DataFrame, radius_m: float = 100, min_similarity: float = 0.6
) -> DataFrame:
    """Find all pairs of businesses in the same year that are within ``radius_m`` and have similar names.

    Businesses with the same point and name are compared as one entry, then expanded back to their ids.
    """
    dated_rows = select_dated_rows(
        establishments, "extraction_ts", "point", "name", required=["point"]
    )
    normalized = dated_rows.filter("length(name) >= 3").withColumn(
        "name", strip_accents("name")
    )
    businesses = checkpoint(dedupe_by_id_and_year(normalized))
    similar_pairs = checkpoint(
        find_similar_neighbours(
            businesses, ["year"], radius_m, min_similarity, with_repeats=True
        )
    )
    # Most businesses have no match, so filter them out to avoid shuffling them in the id joins.
    matched_hashes = similar_pairs.select(
        F.explode(F.array(F.xxhash64("year", "a"), F.xxhash64("year", "b")))
    )
    entry_ids = businesses.select(
        "year", F.struct("point", "name").alias("entry"), "id"
    )
    entry_ids = checkpoint(
        apply_bloom_filter(entry_ids, F.xxhash64("year", "entry"), matched_hashes)
    )
    # Salt the last join by its fan-out to spread the pairs of a large group across tasks.
    pairs_with_left_id = join_lookup(
        entry_ids.toDF("year", "a", "one"), similar_pairs, ["year", "a"], stored=True
    )
    return (
        join_salted(
            entry_ids.toDF("year", "b", "other"),
            checkpoint(pairs_with_left_id),
            ["year", "b"],
        )
        .filter("a != b OR one < other")
        .withColumns(
            {"id_a": F.least("one", "other"), "id_b": F.greatest("one", "other")}
        )
        .select("year", "id_a", "id_b", "similarity", "distance_m")
    )
