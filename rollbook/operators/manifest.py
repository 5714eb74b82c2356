"""Build the ordered manifest of archives to download from stored catalog pages."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollbook.functions import html, naming
from rollbook.functions.expressions import with_pushdown_barrier
from rollbook.functions.text import first_match, null_if_empty, trim_whitespace
from rollbook.functions.urls import resolve_url
from rollbook.operators.ordering import with_row_number
from rollbook.schema import DATASET, UNKNOWN

# Number of non-archive downloads included in a page's badge count.
BADGE_OFFSET = 2

Federations = str | Iterable[str] | None


def extract_anchors(pages: DataFrame) -> DataFrame:
    """Extract one ``(page_id, page_url, pos, href, link_text)`` row per anchor from ``(page_id, url, html)`` pages."""
    elements = pages.select(
        "page_id",
        F.col("url").alias("page_url"),
        F.posexplode(html.anchors("html")).alias("pos", "element"),
    )
    return elements.withColumns(
        {"href": html.anchor_href("element"), "link_text": html.element_text("element")}
    ).drop("element")


def resolve_anchors(anchors: DataFrame) -> DataFrame:
    """Add each anchor's absolute ``url``, dropping those without an href."""
    url = resolve_url("page_url", "href").alias("url")
    return anchors.select("*", with_pushdown_barrier(url)).filter("url IS NOT NULL")


def filter_archive_anchors(
    anchors: DataFrame, dataset: str = DATASET, strict: bool = False
) -> DataFrame:
    """Keep the anchors that link to a CSV archive and add their absolute ``url``."""
    return resolve_anchors(anchors).filter(
        naming.is_archive_link("url", dataset, strict)
    )


def tag_federation(links: DataFrame, dataset: str = DATASET) -> DataFrame:
    """Add ``federation`` from ``url``, falling back to ``link_text``, and record its source in ``taken_from``."""
    from_url = naming.url_federation("url", dataset)
    from_text = null_if_empty(trim_whitespace("link_text"))
    federation_source = F.when(from_url.isNotNull(), "url").when(
        from_text.isNotNull(), "text"
    )
    return links.withColumns(
        {
            "federation": F.coalesce(from_url, from_text, F.lit(UNKNOWN)),
            "taken_from": federation_source.otherwise("none"),
        }
    )


def dedupe_links(links: DataFrame, dataset: str = DATASET) -> DataFrame:
    """Deduplicate links by exact URL (returned as ``href``), keeping the first position and the last link text."""
    position = F.struct("page_id", "pos")
    return (
        links.groupBy(F.col("url").alias("href"))
        .agg(
            F.min(position).alias("first"),
            F.max_by("link_text", position).alias("link_text"),
            F.count("*").alias("n_anchors"),
        )
        .select(
            "href",
            "first.*",
            "link_text",
            naming.url_federation("href", dataset).alias("federation"),
            naming.file_name("href", dataset).alias("file_name"),
            "n_anchors",
        )
    )


def filter_federations(links: DataFrame, federations: Federations) -> DataFrame:
    """Filter links to ``federations``, given as a list or a comma-separated string.

    Values are matched as exact strings, so ``31-33`` is not a range and ``9`` does not match ``09``.
    An empty selection keeps all links.
    """
    items = (
        federations.split(",") if isinstance(federations, str) else federations or ()
    )
    selected = sorted({item.strip() for item in items} - {""})
    return links.filter(F.col("federation").isin(selected)) if selected else links


def select_links(
    links: DataFrame, federations: Federations = None, max_files: int | None = None
) -> DataFrame:
    """Filter distinct links by federation, keep the first ``max_files`` in page order, and add ``link_no``."""
    if max_files is not None and max_files < 0:
        raise ValueError(f"max_files must not be negative, got {max_files}")
    filtered_links = filter_federations(links, federations)
    sort_keys = ["page_id", "pos", "href"]
    if max_files is None:
        return with_row_number(filtered_links, sort_keys, "link_no")
    # The limit runs as a top-N per partition, so only those rows are shuffled for the unpartitioned window.
    link_no = F.row_number().over(Window.orderBy(sort_keys)).cast("bigint")
    return (
        filtered_links.orderBy(sort_keys)
        .limit(max_files)
        .withColumn("link_no", link_no)
    )


def normalize_link_list(links: DataFrame, dataset: str = DATASET) -> DataFrame:
    """Deduplicate a supplied link list and convert it to the schema that :func:`select_links` expects.

    ``links`` must have ``href`` or ``url``. An optional ``link_no`` overrides the default ordering by URL.
    An optional ``snapshot_period`` becomes ``listed_period``, taking the maximum for each link.
    """
    href = F.col("href" if "href" in links.columns else "url").alias("href")
    position, period = (
        name if name in links.columns else F.lit(None)
        for name in ("link_no", "snapshot_period")
    )
    return (
        links.filter(href.isNotNull())
        .groupBy(href)
        .agg(
            F.min(position).cast("bigint").alias("pos"),
            F.max(period).cast("string").alias("listed_period"),
        )
        .withColumn("page_id", F.lit(0))
        .withColumn(
            "federation",
            F.coalesce(naming.url_federation("href", dataset), F.lit(UNKNOWN)),
        )
    )


def discover_links(
    pages: DataFrame, dataset: str = DATASET, strict: bool = False
) -> DataFrame:
    """Return the distinct archive links across all pages."""
    return dedupe_links(
        filter_archive_anchors(extract_anchors(pages), dataset, strict), dataset
    )


def validate_link_counts(
    pages: DataFrame,
    links: DataFrame,
    dataset: str = DATASET,
    offset: int = BADGE_OFFSET,
) -> DataFrame:
    """Compare the number of distinct ``links`` on each page with the count shown in the page's badge.

    A shortfall usually means that the page was stored before it had finished rendering. A page
    without an integer badge passes the check.
    """
    badge = first_match(
        html.span_text("html", f"badge_{dataset}"), r"^([+-]?[0-9]{1,9})\z"
    )
    link_counts = links.groupBy("page_id").agg(F.countDistinct("url").alias("n_links"))
    expected_count = F.when(F.col("badge") < offset, 0).otherwise(
        F.col("badge") - offset
    )
    return (
        pages.select("page_id", badge.cast("bigint").alias("badge"))
        .join(link_counts, "page_id", "left")
        .fillna(0, "n_links")
        .select("page_id", "n_links", "badge", expected_count.alias("expected_links"))
        .withColumn("is_ok", F.expr("badge IS NULL OR n_links = expected_links"))
    )
