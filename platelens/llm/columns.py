"""Column expression helpers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often it is used.

    The optimizer may copy a named column into every place that reads it, for
    instance when a filter moves below a projection; this expression stays whole.
    """
    return F.transform(F.array(value), use)[0]
