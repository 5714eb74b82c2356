"""Mix sources to target weights using weighted fair queueing.

Each source is a queue of its documents in random order, repeated for each epoch. A document's
virtual finish time is the cumulative queue size up to and including it, divided by the source's target.
Sorting by finish time interleaves the sources so that every prefix of the mix has the target
proportions, to within one document per source. The mix is then truncated at the budget.

Both running totals use range-partitioned sorts of narrow rows, so even a heavily skewed source is
spread over all tasks. Texts are joined once, at the end, and sources are never collected to the driver.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.llm.corpus import (
    WORD_PATTERN,
    document_key,
    select_documents_by_key,
    text_or_empty,
)
from rollbook.operators.joins import join_lookup
from rollbook.operators.ordering import with_row_number, with_running_total
from rollbook.workspace import checkpoint, checkpoint_with_metric


def _source_join_key(source: Column) -> Column:
    """Wrap the source in a struct to make a null-safe join key."""
    return F.struct(source.alias("source")).alias("queue")


@dataclass(frozen=True)
class MixPlan:
    """A planned mix: each document's queue position and the schedule of selected documents."""

    docs: DataFrame
    queued: DataFrame
    schedule: DataFrame

    def usage(self) -> DataFrame:
        """Return ``(doc_id, size, source_size, target, taken, source, copies)`` for each input row."""
        # Consecutive empty documents share a queue position, so also join on the document key to avoid skew.
        join_keys = ["key", "queue_end", "size"]
        return self.queued.join(
            self.schedule.groupBy(join_keys).count(), join_keys, "left"
        ).selectExpr(
            "key.doc_id",
            "size",
            "source_size",
            "target",
            "size * coalesce(count, 0) AS taken",
            "key.source",
            "coalesce(count, 0) AS copies",
        )

    def documents(self) -> DataFrame:
        """Return the selected rows, once per use, with ``epoch`` and ``mix_offset`` (total size of prior rows)."""
        selected = self.schedule.selectExpr(
            "key", "epoch", "mix_end - size AS mix_offset"
        )
        return select_documents_by_key(self.docs, document_key("source"), selected)


def assign_weights_round_robin(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Return ``(source, weight)``, assigning weights round-robin to sources in code-point order, null last."""
    sources = checkpoint(
        docs.select(F.isnull("source").alias("unnamed"), "source").distinct()
    )
    weight_index = (F.col("number") - 1) % len(weights)
    return with_row_number(sources, sources.columns, "number").select(
        "source",
        F.get(F.lit(list(map(float, weights))), weight_index.cast("int")).alias(
            "weight"
        ),
    )


def _solve_size_per_weight(sources: DataFrame, budget: int) -> float:
    """Return the scale at which ``min(most, scale * weight)`` sums to the budget, or infinity if none exists.

    Uses water-filling: each iteration caps the sources at their limit and redistributes the excess.
    """
    scale = 0.0
    while True:
        is_capped = F.col("most") <= scale * F.col("weight")
        capped_size, uncapped_weight = sources.agg(
            F.sum(F.when(is_capped, F.col("most")).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if not uncapped_weight:
            return math.inf
        next_scale = (budget - capped_size) / float(uncapped_weight)
        if next_scale <= scale:
            return scale
        scale = next_scale


def _compute_source_targets(
    queued: DataFrame, weights: DataFrame, budget: int, max_epochs: int
) -> DataFrame:
    # Decimal sums do not depend on row order, so reruns give bit-identical results.
    source_weights = weights.filter("weight > 0").groupBy(
        _source_join_key(F.col("source"))
    )
    source_weights = source_weights.agg(
        F.max("weight").cast("decimal(28, 14)").alias("weight")
    )
    sources = checkpoint(
        queued.groupBy("queue")
        .agg(
            F.sum("size").alias("source_size"),
            F.min(F.expr("queue_end - size")).alias("queue_start"),
        )
        .join(source_weights, "queue", "left")
        .withColumn("most", F.col("source_size") * max_epochs)
    )
    allocation = F.when(
        F.col("weight") > 0, _solve_size_per_weight(sources, budget) * F.col("weight")
    ).otherwise(0.0)
    return sources.select(
        "queue",
        "queue_start",
        "source_size",
        F.least(allocation, "most").alias("target"),
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget: int | None = None,
    max_epochs: int = 3,
    size: Column | None = None,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of whole documents with a total size of at most ``budget`` (default: the corpus size).

    ``weights`` has columns ``(source, weight)``. Null is a valid source, and sources without a positive
    weight are excluded. Each source's target is capped at ``max_epochs`` times its size. ``size`` defaults
    to the word count; documents of null or zero size are never selected. Duplicate rows are queued
    separately. The result is deterministic for given rows and seed, regardless of order or partitioning;
    ties in finish time are broken by source. Other columns are ignored, and empty input gives an empty mix.
    """
    size = (
        F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)) if size is None else size
    )
    doc_sizes = docs.select(
        document_key("source").alias("key"),
        F.greatest(size, F.lit(0)).cast("long").alias("size"),
    )
    doc_sizes, corpus_size = checkpoint_with_metric(doc_sizes, F.sum("size"))
    budget = corpus_size if budget is None else budget

    hashed = doc_sizes.select(
        "*",
        _source_join_key(F.col("key.source")),
        F.xxhash64(F.lit(seed), "key").alias("draw"),
    )
    queued = with_running_total(
        hashed, ["queue", "draw", "key"], "size", "queue_end"
    ).drop("draw")
    queued = join_lookup(
        queued,
        _compute_source_targets(queued, weights, budget, max_epochs),
        "queue",
        stored=True,
    )

    finish_time = F.expr("(epoch * source_size + queue_end - queue_start) / target")
    candidates = (
        queued.filter("size > 0 AND target > 0")
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1))))
        .select("key", "size", "queue_end", "epoch", finish_time.alias("finish"))
    )
    schedule = with_running_total(
        candidates, ["finish", "queue_end", "epoch"], "size", "mix_end"
    )
    return MixPlan(docs, queued, schedule.filter(F.col("mix_end") <= budget))
