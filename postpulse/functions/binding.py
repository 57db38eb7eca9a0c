"""Expressions that use a computed value several times."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` standing only once in the expression.

    When Spark moves a filter ahead of the projection that computes its
    column, it copies the column's expression to every reference.  Where one
    step refers to the step before several times, a chain of steps grows
    exponentially; bound in this way it keeps its size.
    """
    return F.transform(F.array(value), use)[0]
