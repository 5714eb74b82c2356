"""Compare results as multisets of rows, ignoring row order."""

import math
from collections.abc import Callable, Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def to_sorted_rows(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Return the rows as sorted tuples, rounding floats in the sort key to tolerate floating-point error."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))

    def sort_key(row: tuple) -> list:
        return [
            (v is not None, round(v, 4) if isinstance(v, float) else v) for v in row
        ]

    return sorted(map(tuple, result), key=sort_key)


def _values_match(a, b) -> bool:
    if isinstance(a, float) and b is not None:
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def assert_same_rows(actual, expected) -> None:
    actual = to_sorted_rows(actual)
    expected = to_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), (actual_row, expected_row)
    assert len(actual) == len(expected), (len(actual), len(expected))


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with each Parquet file in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for file in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {file.stem} AS SELECT * FROM '{file}'")
        return connection.sql(query).to_arrow_table()


def evaluate(
    spark: SparkSession,
    column_fn: Callable[[Column], Column],
    values: Iterable,
    data_type: str = "string",
) -> list:
    """Apply a column function to each value and return the results."""
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return (
        df.select(column_fn(F.col("value")).alias("result"))
        .toArrow()["result"]
        .to_pylist()
    )


def assert_maps(
    spark: SparkSession, column_fn: Callable[[Column], Column], cases: dict
) -> None:
    """Assert that a column function maps each input string to its expected result."""
    actual = dict(zip(cases, evaluate(spark, column_fn, cases)))
    mismatches = {
        text: (result, cases[text])
        for text, result in actual.items()
        if result != cases[text]
    }
    assert not mismatches, mismatches
