"""Queue newly discovered archive links for download."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rollbook.functions.naming import url_federation
from rollbook.functions.text import trim_whitespace
from rollbook.operators.manifest import filter_archive_anchors
from rollbook.schema import DATASET
from rollbook.sources.keyed_table import KeyedTable
from rollbook.streaming.sinks import merge_and_log_new, start_foreach_batch


class LinkWatcher:
    """Monitors scraped anchors, enqueuing each archive link once and tracking it in a keyed table.

    No watermark is used because visits can arrive months late. The table is the only state.
    """

    def __init__(self, spark: SparkSession, folder: str, dataset: str = DATASET):
        self.spark = spark
        self.folder = folder
        self.dataset = dataset
        self._known = KeyedTable(spark, f"{folder}/known", ["url"])

    def start(self, anchors: DataFrame) -> list[StreamingQuery]:
        link_text = trim_whitespace(F.coalesce("link_text", F.lit(""))).alias(
            "link_text"
        )
        link_events = filter_archive_anchors(anchors, self.dataset).select(
            "url",
            F.col("seen_at").alias("first_seen"),
            F.struct("seen_at", "visit_id", "pos", link_text).alias("last"),
        )

        def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
            agg_exprs = [
                F.min("first_seen").alias("first_seen"),
                F.max("last").alias("last"),
            ]
            merge_and_log_new(
                self._known, batch_df, agg_exprs, batch_id, f"{self.folder}/queue"
            )

        return [
            start_foreach_batch(link_events, merge_batch, f"{self.folder}/checkpoint")
        ]

    def known(self) -> DataFrame:
        """Return every tracked link with its first-seen and last-seen timestamps and latest link text."""
        federation = url_federation("url", self.dataset).alias("federation")
        last_seen = F.col("last.seen_at").alias("last_seen")
        return self._known.read().select(
            "url", federation, "first_seen", last_seen, "last.link_text"
        )

    def queue(self) -> DataFrame:
        """Return ``(href, federation)`` for every queued link, as input for ``ingest`` or ``fetch_archives``."""
        queued = self.spark.read.schema("url string").parquet(
            f"{self.folder}/queue", recursiveFileLookup=True
        )
        return queued.select(
            F.col("url").alias("href"),
            url_federation("url", self.dataset).alias("federation"),
        )
