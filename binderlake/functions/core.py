"""Shared helpers for building column expressions."""

from __future__ import annotations

import json
import operator
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, from_json, lit, transform

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return col(column) if isinstance(column, str) else column


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate an expensive ``value`` once per row, however often ``func`` references it."""
    return transform(array(value), lambda x: func(x))[0]


def nested_literal(value: list | dict, data_type: str) -> Column:
    """Build a nested literal from a single JSON string, avoiding one call to Spark per element."""
    return from_json(lit(json.dumps(value)), data_type)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical OR."""
    return reduce(operator.or_, conditions)


def sum_columns(columns: Iterable[Column]) -> Column:
    """Sum columns from left to right. The order matters for floating-point values."""
    return reduce(operator.add, columns)


def varies(value: ColumnOrName) -> Column:
    """Aggregate: check whether a group has multiple distinct values. Rounding can give a constant nonzero variance."""
    return F.min(value) < F.max(value)
