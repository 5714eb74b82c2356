import random
import statistics
from itertools import accumulate

import pytest

from rollbook.operators.ordering import (
    compute_exact_medians,
    with_row_number,
    with_running_total,
)
from tests.support.compare import assert_same_rows, to_sorted_rows

pytestmark = pytest.mark.usefixtures("many_partitions")


def test_rows_are_numbered_without_gaps_across_partitions(spark):
    values = random.Random(1).sample(range(-(10**9), 10**9), 2000)
    numbered_df = with_row_number(spark.createDataFrame(values, "long"), ["value"], "n")
    assert numbered_df.rdd.getNumPartitions() > 1
    assert to_sorted_rows(numbered_df.select("n", "value")) == list(
        enumerate(sorted(values), 1)
    )


def test_running_totals_continue_across_partitions(spark):
    df = spark.range(30_000).selectExpr("-id AS key", "id % 7 AS value")
    totals = to_sorted_rows(with_running_total(df, ["key"], "value", "total"))
    assert [total for _, _, total in totals] == list(
        accumulate(value for _, value, _ in totals)
    )
    assert with_running_total(df.limit(0), ["key"], "value", "total").isEmpty()


def test_medians_are_exact_for_a_group_that_spans_partitions(spark):
    rng = random.Random(2)
    groups = {
        f"g{size}": [rng.uniform(-5, 5) for _ in range(size)]
        for size in (1, 2, 3, 4, 1500)
    }
    groups["ties"] = [1.0] * 500 + [2.0] * 500
    rows = [
        (key, n, value, -value)
        for key, values in groups.items()
        for n, value in enumerate(values)
    ]
    rows += [("g2", -1, None, None), ("none", 0, None, None)]
    df = spark.createDataFrame(rows, "key string, n int, a double, b double")
    expected = [
        (key, median := statistics.median(values), -median)
        for key, values in groups.items()
    ]
    assert_same_rows(compute_exact_medians(df, ["key"], ["a", "b"], tie="n"), expected)
