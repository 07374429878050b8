"""Helpers to avoid repeated evaluation of Spark expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def evaluate_once(expr: Column) -> Column:
    """Wrap ``expr`` for ``withColumn`` so it is evaluated once per row regardless of later use.

    Predicate pushdown inlines an ordinary expression into every filter pushed below it. Wrapping it
    in a generator prevents this, as filters on a generator's output cannot be pushed down.
    """
    return explode(array(expr))
