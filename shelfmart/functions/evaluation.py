"""Control where expensive expressions are evaluated in the query plan."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(expr: Column) -> Column:
    """Wrap a ``withColumn`` expression so it is evaluated once per row at this point in the plan.

    Spark inlines a regular column's expression into every filter that references it and pushes
    those filters below aggregations, which multiplies the cost of a regular expression. Generator
    output is not inlined, so ``explode`` acts as an optimization barrier.
    """
    return F.explode(F.array(expr))
