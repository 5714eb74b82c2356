"""Replay a stored table through a streaming job to backfill its state or test it."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rollbook.sources import folders
from rollbook.streaming.sinks import await_all

BATCH_BYTES = 16 * 1024**3

StartQueries = Callable[[DataFrame], Sequence[StreamingQuery]]


def replay(
    df: DataFrame, work_dir: str, start_queries: StartQueries, n_deliveries: int = 3
) -> None:
    """Pass every row of ``df`` to a streaming job once, randomly split into unordered deliveries.

    After each delivery the job starts, processes the new files and stops, like a scheduled run.
    Every run after the first therefore resumes from the job's checkpoint. Calling this again with
    the same ``work_dir`` sends only the pending deliveries.
    """
    spark = df.sparkSession
    staging_dir = f"{work_dir}/outbox"
    input_dir = f"{work_dir}/inbox"
    if not folders.list_completed(spark, staging_dir):
        deliveries_df = df.withColumn(
            "delivery", F.floor(F.rand(seed=0) * n_deliveries)
        )
        writer = deliveries_df.write.options(
            **folders.SUCCESS_MARKER_OPTIONS
        ).partitionBy("delivery")
        writer.parquet(f"{staging_dir}/{folders.unique_name()}")
    deliveries_dir = f"{staging_dir}/{folders.list_completed(spark, staging_dir)[0]}"
    pending = [
        name
        for name in folders.children(spark, deliveries_dir)
        if name.startswith("delivery=")
    ]

    folders.create(spark, input_dir)
    reader = spark.readStream.schema(df.schema).option(
        "maxBytesPerTrigger", BATCH_BYTES
    )
    stream = reader.parquet(input_dir, recursiveFileLookup=True)
    for name in pending:
        folders.move(
            spark,
            f"{deliveries_dir}/{name}",
            f"{input_dir}/{name.removeprefix('delivery=')}",
        )
        await_all(start_queries(stream))
    if not pending:
        # An empty batch lets the job finish an interrupted batch or create its empty outputs.
        df.filter(F.lit(False)).write.parquet(f"{input_dir}/{folders.unique_name()}")
        await_all(start_queries(stream))
