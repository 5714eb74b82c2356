"""Maintain the latest record for each business as rows are appended to the store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rollbook.operators import versions
from rollbook.sources.keyed_table import KeyedTable
from rollbook.streaming.sinks import start_foreach_batch


class CurrentRegistry:
    """Merges each micro-batch into ``table``, updating only the businesses in that batch.

    The latest record is a max aggregate, so out-of-order and duplicate rows do not affect it, and a
    late-arriving older snapshot never overwrites a newer one. The table is the only state.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self.table = KeyedTable(spark, f"{folder}/table", ["id"])

    def start(self, establishments: DataFrame) -> list[StreamingQuery]:
        def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.table.merge(batch_df, versions.latest_record_aggregates(), batch_id)

        return [
            start_foreach_batch(
                versions.build_registry_candidates(establishments),
                merge_batch,
                f"{self.folder}/checkpoint",
            )
        ]

    def read(self) -> DataFrame:
        """Return the latest record and ``first_year`` for each business."""
        return versions.flatten_registry_records(self.table.read())
