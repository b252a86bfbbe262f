"""Helpers for building column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    get,
    lit,
    nanvl,
    regexp_extract_all,
    transform,
    when,
)

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``; return a ``Column`` unchanged."""
    return col(column) if isinstance(column, str) else column


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once however often ``func`` references it.

    Spark does not apply subexpression elimination across ``when`` branches or
    inside a lambda, which is costly for expressions that scan a whole page.
    """
    return get(transform(F.array(value), lambda x: func(x)), 0)


def find_first(array: ColumnOrName, predicate: Callable[[Column], Column]) -> Column:
    """Return the first element that satisfies ``predicate``, or null."""
    return get(F.filter(array, predicate), 0)


def regexp_extract_or_null(text: ColumnOrName, pattern: str) -> Column:
    """Extract group 1 of the first match of ``pattern``. Unlike ``regexp_extract``, return null if there is no match."""
    return get(regexp_extract_all(text, lit(pattern), 1), 0)


def empty_as_null(text: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    text = as_column(text)
    return when(text != "", text)


def nan_as_null(number: ColumnOrName) -> Column:
    """Replace NaN with null."""
    return nanvl(number, lit(None))
