"""Small helpers for building column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass it to ``body``, which may use it many times.

    Expressions under a higher-order function are evaluated without common-subexpression
    elimination, so a value used three times would be computed three times; binding it to a
    lambda variable computes it once.
    """
    return F.transform(F.array(value), body)[0]
