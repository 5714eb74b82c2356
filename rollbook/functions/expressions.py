"""Shared helpers for building column expressions."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Escape the brace because Spark applies variable substitution to ${...}, even inside a literal.
_SQL_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "{": "\\{"})


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def quoted(identifier: str) -> str:
    """Quote a column or table name as a single identifier, even if it contains dots or backticks."""
    return "`" + identifier.replace("`", "``") + "`"


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` only once per row.

    Spark's subexpression elimination does not apply inside lambdas or conditional branches.
    """
    return F.transform(F.array(value), func)[0]


def with_pushdown_barrier(*columns: ColumnOrName) -> Column:
    """Project named columns so that downstream filters reuse them instead of recomputing them.

    Predicate pushdown inlines a projection's expressions into the filter, regardless of their
    cost. The optimizer cannot push a filter below the generator that produces its input columns.
    """
    return F.inline(F.array(F.struct(*columns)))


def to_sql_literals(values: Iterable[str]) -> str:
    """Format strings as comma-separated SQL literals.

    Wide projections are written as SQL because each ``Column`` call is a round trip to the JVM.
    """
    return ", ".join(f"'{value.translate(_SQL_ESCAPES)}'" for value in values)


def string_array(values: Iterable[str]) -> Column:
    """Build an ``array<string>`` literal."""
    return F.expr(f"CAST(array({to_sql_literals(values)}) AS array<string>)")


def column_array(names: Iterable[str]) -> Column:
    """Combine the named columns into an array."""
    return F.expr("array(" + ", ".join(map(quoted, names)) + ")")


def sort_and_join(values: ColumnOrName) -> Column:
    """Sort an array of strings and join it with commas."""
    return F.array_join(F.sort_array(values), ",")


def most_frequent(value: ColumnOrName, count: ColumnOrName) -> Column:
    """Aggregate to the non-null value with the highest count, breaking ties by smallest value."""
    value = as_column(value)
    sort_key = F.struct((-as_column(count)).alias("rank"), value.alias("value"))
    return F.min(F.when(value.isNotNull(), sort_key))["value"]
