"""Order statistics that stay parallel on skewed data.

A window or ``median`` processes each group in a single task. These operators use range partitioning
instead, which splits a large group across as many partitions as needed.
"""

from collections.abc import Iterator, Sequence
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from rollbook.workspace import checkpoint

# monotonically_increasing_id stores the row's position in this many low bits, and the partition id above them.
_POSITION_BITS = 33


def _partition_offset(df: DataFrame, partition_id: Column, value: Column) -> Column:
    """Return the sum of ``value`` over all preceding partitions. Collects one sum per partition to the driver."""
    partition_sums = dict(df.groupBy(partition_id).agg(F.sum(value)).collect())
    offsets = accumulate(
        (
            partition_sums.get(index, 0)
            for index in range(max(partition_sums, default=0))
        ),
        initial=0,
    )
    return F.get(
        F.expr("array(" + ", ".join(f"{n}L" for n in offsets) + ")"), partition_id
    )


def with_row_number(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add ``output_col`` with consecutive row numbers, starting at 1, in the given order.

    Rows that tie on ``order_by`` go to the same partition, so it should be unique or nearly so.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed_df = checkpoint(
        sorted_df.withColumn(output_col, F.monotonically_increasing_id())
    )
    offset = (
        _partition_offset(
            indexed_df, F.shiftright(output_col, _POSITION_BITS).cast("int"), F.lit(1)
        )
        + 1
    )
    return indexed_df.withColumn(
        output_col, offset + F.col(output_col).bitwiseAND(2**_POSITION_BITS - 1)
    )


def with_running_total(
    df: DataFrame, order_by: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col`` with the inclusive cumulative sum of ``value_col``, a non-null integer column.

    Rows that tie on ``order_by`` go to the same partition and are accumulated one at a time.
    """

    def add_cumulative_sum(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        running_total = 0
        for batch in batches:
            values = batch[value_col].cast(pa.int64())
            yield batch.append_column(
                output_col, pc.cumulative_sum(values, start=running_total)
            )
            running_total += pc.sum(values, min_count=0).as_py()

    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    local_totals = sorted_df.mapInArrow(
        add_cumulative_sum,
        StructType([*df.schema, StructField(output_col, LongType())]),
    )
    indexed_df = checkpoint(
        local_totals.withColumn("_partition", F.spark_partition_id())
    )
    offset = _partition_offset(indexed_df, F.col("_partition"), F.col(value_col))
    return indexed_df.withColumn(output_col, offset + F.col(output_col)).drop(
        "_partition"
    )


def compute_exact_medians(
    df: DataFrame, keys: Sequence[str], value_cols: Sequence[str], tie: str
) -> DataFrame:
    """Compute the exact median of each of ``value_cols`` per group, ignoring nulls.

    The two middle values are averaged when the count is even. Keys must not be null. ``tie`` is a
    tiebreaker column that spreads equal values across partitions.
    """
    unpivoted = df.select(
        *keys, tie, F.posexplode(F.array(*value_cols)).alias("axis", "value")
    )
    series_keys = [*keys, "axis"]
    ranked = with_row_number(
        unpivoted.filter("value IS NOT NULL"), [*series_keys, "value", tie], "rank"
    )
    rank_bounds_sum = F.min("rank") + F.max("rank")
    median_ranks = (
        ranked.groupBy(series_keys)
        .agg(
            F.array(
                F.shiftright(rank_bounds_sum, 1), F.shiftright(rank_bounds_sum + 1, 1)
            ).alias("ranks")
        )
        .select(F.explode("ranks").alias("rank"))
    )
    return (
        ranked.join(median_ranks, "rank", "left_semi")
        .groupBy(*keys)
        .agg(
            *(
                F.avg(F.when(F.col("axis") == index, F.col("value"))).alias(name)
                for index, name in enumerate(value_cols)
            )
        )
    )
