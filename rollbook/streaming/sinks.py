"""Sinks for the streaming jobs. Each run processes all available input, then stops."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import StreamingQuery

from rollbook.sources.keyed_table import KeyedTable
from rollbook.workspace import checkpoint


def start_foreach_batch(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
) -> StreamingQuery:
    """Call ``write_batch`` with each batch's new or updated rows and its ID, which is reused on retry."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint_dir).trigger(
        availableNow=True
    )
    return writer.outputMode("update").foreachBatch(write_batch).start()


def merge_and_log_new(
    table: KeyedTable,
    batch_df: DataFrame,
    agg_exprs: Sequence[Column],
    batch_id: int,
    log_dir: str,
) -> None:
    """Merge a batch into the table and log each newly inserted key exactly once.

    The log is written first, to a per-batch folder that a retry overwrites with the same rows.
    """
    if table.has_version(batch_id):
        return
    new_df = aggregated_df = checkpoint(batch_df.groupBy(table.keys).agg(*agg_exprs))
    if table.has_version():
        new_df = aggregated_df.join(
            table.known_keys(aggregated_df), table.keys, "left_anti"
        )
    new_df.write.parquet(f"{log_dir}/batch-{batch_id}", mode="overwrite")
    table.merge(aggregated_df, agg_exprs, batch_id)


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for the queries to terminate. If one fails, stop the others too."""
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
