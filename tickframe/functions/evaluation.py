"""Optimizer barrier that prevents repeated evaluation of expensive expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive ``expr`` so that downstream filters and join keys don't re-evaluate it.

    Select the result in place of ``expr``. The optimizer inlines an expression into every predicate that uses it,
    but never through a generator.
    """
    return explode(array(expr))
