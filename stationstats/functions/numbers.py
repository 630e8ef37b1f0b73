"""Means and their text form."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def exact_mean(total: Column, count: Column) -> Column:
    """``total / count`` in double precision; null when the count is 0.

    Totals are exact 64-bit sums, so the mean does not depend on the order in
    which partial sums were merged.
    """
    return F.try_divide(total.cast("double"), count.cast("double"))


def truncated_mean(total: Column, count: Column) -> Column:
    """Integer division truncated toward zero, then widened to double.

    ``-75 div 2`` is ``-37`` and ``-1 div 2`` is ``0``, so the result is never
    ``-0.0``. Null when the count is 0. The division stays in 64-bit integers,
    so large sums are not rounded before truncation.
    """
    return F.call_function("div", total, F.nullif(count, F.lit(0))).cast("double")


def java_double_text(value: Column, missing: str = "NaN") -> Column:
    """Render a double the way ``java.lang.Double.toString`` does.

    Spark's cast to string follows Java: ``19.0``, ``-27.666666666666668``,
    ``1.0E7``, ``1.0E-4``. A null prints as ``missing``.
    """
    return F.coalesce(value.cast("string"), F.lit(missing))
