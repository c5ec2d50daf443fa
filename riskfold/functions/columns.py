"""Column expressions used by the feature blocks.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation. Divisions always happen in double precision and give NULL for
a NULL side or a zero divisor instead of raising under ANSI mode.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

DAYS_PER_YEAR = 365.25

# Upper-case English day names, Monday first; their position is the weekday index.
WEEKDAY_NAMES = ("MONDAY", "TUESDAY", "WEDNESDAY", "THURSDAY", "FRIDAY", "SATURDAY", "SUNDAY")
WEEKEND_NAMES = ("SATURDAY", "SUNDAY")


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _dbl(c: ColumnOrName) -> Column:
    return _col(c).cast("double")


def binary_flag(c: ColumnOrName, value: Any) -> Column:
    """1 when the column equals ``value`` exactly, otherwise 0; NULL gives 0."""
    return F.when(_col(c) == F.lit(value), F.lit(1)).otherwise(F.lit(0)).cast("int")


def value_map(c: ColumnOrName, mapping: Mapping[Any, Any], default: Any) -> Column:
    """Listed values map to codes; every other value, NULL included, to ``default``."""
    items = list(mapping.items())
    if not items:
        return F.lit(default)
    expr = F.when(_col(c) == F.lit(items[0][0]), F.lit(items[0][1]))
    for k, v in items[1:]:
        expr = expr.when(_col(c) == F.lit(k), F.lit(v))
    return expr.otherwise(F.lit(default))


def code_or_null(c: ColumnOrName, values: Sequence[Any]) -> Column:
    """Zero-based position of the value in ``values``; anything else is NULL."""
    expr = None
    for i, v in enumerate(values):
        expr = F.when(_col(c) == F.lit(v), F.lit(i)) if expr is None else expr.when(_col(c) == F.lit(v), F.lit(i))
    return expr.cast("int")


def sentinel_to_null(c: ColumnOrName, sentinel: Any) -> Column:
    """Treat a marker value as missing."""
    return F.when(_col(c) == F.lit(sentinel), F.lit(None)).otherwise(_col(c))


def safe_ratio(a: ColumnOrName, b: ColumnOrName) -> Column:
    """a / b in doubles; NULL when either side is NULL or b is 0."""
    return F.try_divide(_dbl(a), _dbl(b))


def epsilon_ratio(a: ColumnOrName, b: ColumnOrName, eps: float = 0.00001) -> Column:
    """a / (b + eps): deliberately huge when b is 0."""
    return F.try_divide(_dbl(a), _dbl(b) + F.lit(eps))


def days_to_years(c: ColumnOrName) -> Column:
    """Negated day offset in years: -days / 365.25."""
    return -_dbl(c) / F.lit(DAYS_PER_YEAR)


def weekday_index(c: ColumnOrName) -> Column:
    """'MONDAY'..'SUNDAY' to 0..6, matched exactly; other text and NULL give NULL."""
    return code_or_null(c, WEEKDAY_NAMES)


def weekend_flag(c: ColumnOrName) -> Column:
    """1 for exactly 'SATURDAY' or 'SUNDAY', otherwise 0 (NULL included)."""
    return F.when(_col(c).isin(*WEEKEND_NAMES), F.lit(1)).otherwise(F.lit(0)).cast("int")


def cyclic_encode(c: ColumnOrName, period: float) -> tuple[Column, Column]:
    """(cos, sin) of 2*pi*x/period, in radians; NULL stays NULL."""
    angle = F.lit(2.0 * math.pi) * _dbl(c) / F.lit(float(period))
    return F.cos(angle), F.sin(angle)


def share_in(c: ColumnOrName, values: Sequence[Any]) -> Column:
    """1.0 when the value is one of ``values``, else 0.0; averaged, the share of rows."""
    return F.when(_col(c).isin(*values), F.lit(1.0)).otherwise(F.lit(0.0))


def where_equal(c: ColumnOrName, value: Any, x: ColumnOrName) -> Column:
    """x where the column equals ``value``, NULL elsewhere."""
    return F.when(_col(c) == F.lit(value), _col(x))


def where_equal_else_zero(c: ColumnOrName, value: Any, x: ColumnOrName) -> Column:
    """x where the column equals ``value``, 0 elsewhere (so other rows count as 0 in a mean)."""
    return F.when(_col(c) == F.lit(value), _col(x)).otherwise(F.lit(0))


def where_not_equal(c: ColumnOrName, value: Any, x: ColumnOrName) -> Column:
    """x unless the column equals ``value``; a NULL column keeps the row."""
    return F.when(~_col(c).eqNullSafe(F.lit(value)), _col(x))


def count_if_equal(c: ColumnOrName, value: Any) -> Column:
    """Aggregate: rows whose column equals ``value`` exactly."""
    return F.count_if(_col(c) == F.lit(value))
