"""Track archive links across the history of catalog visits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions import naming
from rollbook.functions.urls import strip_query_and_fragment
from rollbook.operators.joins import join_lookup
from rollbook.operators.manifest import filter_archive_anchors
from rollbook.operators.ordering import with_row_number
from rollbook.schema import DATASET, MIRROR_ROOT

_VISIT_KEYS = ["page_url", "seen_at", "visit_id"]


def detect_link_changes(anchors: DataFrame, dataset: str = DATASET) -> DataFrame:
    """Return the archive links ``added`` or ``removed`` between consecutive visits to each page.

    Visits are numbered with one global sort instead of a window per page. Each link is then emitted for
    its own visit and for the next, and a visit that has only one of the two rows marks a change.
    """
    visits = with_row_number(
        anchors.select(_VISIT_KEYS).distinct(), _VISIT_KEYS, "visit_no"
    )
    links = join_lookup(filter_archive_anchors(anchors, dataset), visits, _VISIT_KEYS)
    observations = links.select(
        "page_url",
        "url",
        F.expr("stack(2, visit_no, true, visit_no + 1, false) AS (visit_no, now)"),
    )
    changes = (
        observations.groupBy("page_url", "visit_no", "url")
        .agg(
            F.bool_or("now").alias("is_listed"),
            F.bool_or(~F.col("now")).alias("was_listed"),
        )
        .filter("is_listed != was_listed")
    )
    previous_visits = visits.selectExpr(
        "page_url", "visit_no + 1 AS visit_no", "seen_at AS previous_seen_at"
    )
    timeline = visits.join(previous_visits, ["page_url", "visit_no"], "left")
    return (
        join_lookup(changes, timeline, ["page_url", "visit_no"])
        .withColumn("change", F.when(F.col("is_listed"), "added").otherwise("removed"))
        .select(*_VISIT_KEYS, "url", "change", "previous_seen_at")
    )


def find_missing_archives(
    anchors: DataFrame,
    establishments: DataFrame,
    served_urls: DataFrame,
    origins: DataFrame | None = None,
    mirror_root: str = MIRROR_ROOT,
    dataset: str = DATASET,
) -> DataFrame:
    """Return the catalog archives that have no ingested rows, flagging those still in ``served_urls``.

    An ingested file is matched by its path under ``mirror_root``, or by the store's ``origins(source_file, url)``.
    """
    listed_archives = (
        filter_archive_anchors(anchors, dataset)
        .groupBy(strip_query_and_fragment("url").alias("url"))
        .agg(
            F.min("seen_at").alias("first_seen"),
            F.max("seen_at").alias("last_seen"),
            F.countDistinct("visit_id").alias("n_visits"),
        )
    )
    ingested_files = establishments.select("source_file").distinct()
    if origins is not None:
        ingested_urls = origins.join(ingested_files, "source_file", "left_semi").select(
            strip_query_and_fragment("url").alias("url")
        )
        listed_archives = listed_archives.join(ingested_urls, "url", "left_anti")
    matches_mirror_path = naming.mirrored_path("url", mirror_root) == F.col(
        "source_file"
    )
    return (
        listed_archives.join(ingested_files, matches_mirror_path, "left_anti")
        .join(
            served_urls.select("url", F.lit(True).alias("still_served")), "url", "left"
        )
        .fillna(False, "still_served")
        .withColumn("federation", naming.url_federation("url", dataset))
        .select(
            "url", "federation", "first_seen", "last_seen", "n_visits", "still_served"
        )
    )
