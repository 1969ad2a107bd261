"""Prevent Spark from re-evaluating expensive expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(expr: Column) -> Column:
    """Evaluate an expression once per row, regardless of how often it is referenced downstream.

    Predicate pushdown inlines a projected expression into the filter, which repeats work such as
    parsing for every reference. Spark does not inline the output of a generator such as ``explode``.
    """
    return F.explode(F.array(expr))
