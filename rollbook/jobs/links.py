"""Jobs that process the portal's catalog: stored pages and anchors scraped on earlier visits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions import naming
from rollbook.operators import link_history, manifest
from rollbook.sources.tables import read_table

_ANCHOR_KEY_COLUMNS = ["visit_id", "pos"]


def _discover_catalog_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return manifest.discover_links(read_table(spark, data_dir, "catalog_pages"))


def _read_harvested_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scraped anchors that have a URL, deduplicated in case a visit was delivered twice."""
    return manifest.resolve_anchors(
        read_table(spark, data_dir, "page_anchors").distinct()
    )


def extract_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every anchor and its text from the stored pages, in document order."""
    return manifest.extract_anchors(read_table(spark, data_dir, "catalog_pages")).drop(
        "page_url"
    )


def resolve_link_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each scraped href to an absolute URL and derive its download file name."""
    urls = _read_harvested_urls(spark, data_dir)
    return urls.select(
        *_ANCHOR_KEY_COLUMNS, "url", naming.file_name("url").alias("file_name")
    )


def filter_archive_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the scraped URLs to CSV archives and flag those with a full eight-digit date."""
    return (
        manifest.filter_archive_anchors(read_table(spark, data_dir, "page_anchors"))
        .groupBy("url")
        .agg(
            naming.is_archive_link("url", strict=True).alias("is_strict"),
            F.countDistinct(*_ANCHOR_KEY_COLUMNS).alias("n_anchors"),
        )
    )


def tag_federation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each scraped link with a federation from its URL, falling back to the link text."""
    tagged = manifest.tag_federation(_read_harvested_urls(spark, data_dir))
    return tagged.select(*_ANCHOR_KEY_COLUMNS, "federation", "taken_from")


def derive_file_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count archive links per file name to find names that would collide in one folder."""
    links = _discover_catalog_links(spark, data_dir)
    return links.groupBy("file_name").agg(
        F.count("*").alias("n_links"),
        F.min_by("href", F.struct("page_id", "pos")).alias("first_href"),
    )


def dedupe_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate links to the same archive, keeping the first position and the last link text."""
    return _discover_catalog_links(spark, data_dir).drop("federation", "file_name")


def build_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a numbered download manifest of distinct archives from the stored pages."""
    return manifest.select_links(_discover_catalog_links(spark, data_dir)).select(
        "href", "link_no", "page_id", "pos", "link_text", "federation", "file_name"
    )


def filter_federations(
    spark: SparkSession,
    data_dir: str,
    federations: manifest.Federations = "09, 15,31-33",
) -> DataFrame:
    """Build the manifest for the selected federations."""
    selected = manifest.select_links(
        _discover_catalog_links(spark, data_dir), federations
    )
    return selected.select("link_no", "href", "federation")


def limit_links(
    spark: SparkSession,
    data_dir: str,
    max_files: int | None = 40,
    federations: manifest.Federations = None,
) -> DataFrame:
    """Return the first ``max_files`` manifest links, after any federation filter, for a trial run."""
    selected = manifest.select_links(
        _discover_catalog_links(spark, data_dir), federations, max_files
    )
    return selected.select("link_no", "href", "federation")


def reconcile_link_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the number of archive links on each page against the page's count badge."""
    pages = read_table(spark, data_dir, "catalog_pages")
    return manifest.validate_link_counts(
        pages, manifest.filter_archive_anchors(manifest.extract_anchors(pages))
    )


def catalog_link_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the archive links added to or removed from each page between consecutive visits."""
    return link_history.detect_link_changes(read_table(spark, data_dir, "page_anchors"))


def backfill_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find archives that were once listed but never stored, and flag those still available."""
    return link_history.find_missing_archives(
        read_table(spark, data_dir, "page_anchors"),
        read_table(spark, data_dir, "establishments"),
        read_table(spark, data_dir, "portal_archives"),
    )
