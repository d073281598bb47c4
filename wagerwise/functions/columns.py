"""Column expressions used across operators.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation and never call back into Python.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from wagerwise.functions.constants import RISK_TIERS


def ts_literal(value: _dt.datetime | str) -> Column:
    """A timestamp_ntz literal (UTC wall time) from a datetime or ISO text."""
    if isinstance(value, _dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(value).cast("timestamp_ntz")


def whole_days(start: Column | str, end: Column) -> Column:
    """Elapsed 24-hour periods from ``start`` to ``end``, truncated toward zero.

    45 days and 12 hours is 45.  Unlike ``datediff`` this does not count
    midnights, so 23:00 to 01:00 the next day is 0.
    """
    return F.timestamp_diff("DAY", F.col(start) if isinstance(start, str) else start, end)


def month_label(ts: Column | str) -> Column:
    """Calendar month of a timestamp as ``yyyy-MM`` text."""
    return F.date_format(F.col(ts) if isinstance(ts, str) else ts, "yyyy-MM")


def risk_tier(p: Column | str) -> Column:
    """Risk tier of an unrounded probability: right-closed ranges, null for 0."""
    p = F.col(p) if isinstance(p, str) else p
    expr = None
    for lower, upper, name in RISK_TIERS:
        cond = (p > F.lit(lower)) & (p <= F.lit(upper))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(None).cast("string"))


def safe_ratio(num: Column, den: Column) -> Column:
    """Real division that gives null for a zero or null denominator."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def ratio_or_zero(num: Column, den: Column) -> Column:
    """Real division that gives 0 when the denominator is 0 (metric convention)."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def mean_of(values: Column) -> Column:
    """Exact mean of a (possibly decimal) column as a double.

    The sum is taken exactly (decimal) and divided once, so the result does not
    depend on partitioning.
    """
    return F.try_divide(F.sum(values).cast("double"), F.count(values).cast("double"))
