"""Keeping rows by a condition on values computed in the same step."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def rows_where(row: Column, condition: Callable[[Column], Column]) -> Column:
    """Zero or one copy of the struct ``row``, as a generator: the rows whose
    ``condition`` holds, with the struct's fields as columns.

    A filter on a freshly computed value is copied by the optimizer into a
    filter below the projection, so the value is computed twice (and a
    filter may even be pushed below an exchange). A generator keeps the
    computation in one place: each value is computed once, where it is
    projected.
    """
    return F.inline(F.filter(F.array(row), condition))
