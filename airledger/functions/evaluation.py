"""Helpers that prevent Spark from re-evaluating expensive expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def once(value: Column) -> Column:
    """Evaluate an expensive expression once per row, even if several downstream filters reference it.

    Predicate pushdown inlines an expression into every filter pushed below the projection, but a generator
    acts as a pushdown barrier. Pass the result directly to ``withColumn``; it cannot be nested.
    """
    return F.explode(F.array(value))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to an expensive value, evaluating the value once however often ``func`` references it."""
    return F.transform(F.array(value), func)[0]
