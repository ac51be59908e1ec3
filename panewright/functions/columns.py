"""Small helpers for building column expressions."""

from __future__ import annotations

import operator
from collections.abc import Collection, Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, when

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``; return a ``Column`` unchanged."""
    return col(column) if isinstance(column, str) else column


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier, so that dots, spaces and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with AND; true if there are none."""
    return reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with OR; false if there are none."""
    return reduce(operator.or_, conditions, lit(False))


def all_not_null(*names: str) -> Column:
    """Return true if all the named columns are non-null."""
    return all_of(isnotnull(name) for name in names)


def null_safe_isin(name: str, values: Collection[object]) -> Column:
    """Like ``isin``, except that ``None`` in ``values`` matches null."""
    matches_non_null = col(name).isin([value for value in values if value is not None])
    return matches_non_null | isnull(name) if None in values else matches_non_null


def is_finite(number: ColumnOrName) -> Column:
    """Return false for NaN (which Spark sorts above infinity) and positive or negative infinity. Nulls propagate."""
    return F.abs(number) < float("inf")


def first_match(**conditions: Column) -> Column:
    """Return the name of the first true condition, or null if there is none."""
    return coalesce(*(when(condition, name) for name, condition in conditions.items()))
