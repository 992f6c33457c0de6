"""Helpers for building column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode


def named_columns(**expressions: str | Column) -> list[Column]:
    """Alias each SQL expression or Column to its keyword: `agg(*named_columns(labs="count(DISTINCT entity)"))`."""
    return [
        F.expr(f"{expr} AS {name}") if isinstance(expr, str) else expr.alias(name)
        for name, expr in expressions.items()
    ]


def evaluate_once(expr: Column) -> Column:
    """Stop later filters from recomputing an expensive column. Use at the top level of a `select` or `withColumn`.

    Catalyst inlines an expression into every predicate that references it, but not across a generator.
    """
    return explode(array(expr))
