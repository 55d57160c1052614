"""Evaluate an expression once and use it many times inside a higher-order function.

Spark does not share common subexpressions inside lambda functions: an outer expression used
in ``filter(array, x -> ...)`` is evaluated again for every element. ``let`` computes the
value once, as the only element of an array, and hands it to ``body`` as a lambda variable.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once per row."""
    return F.element_at(F.transform(F.array(value), body), 1)
