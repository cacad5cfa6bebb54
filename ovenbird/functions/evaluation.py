"""Helpers that stop Spark from re-evaluating expensive expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, transform


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap a ``withColumn`` expression to block predicate pushdown, so downstream filters do not recompute it.

    Catalyst pushes a filter below a projection by inlining the projected expression, which would parse
    each row's text once per reference. It never inlines the output of a generator.
    """
    return explode(array(value))


def let_bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` and its lambdas reference it."""
    return transform(array(value), lambda bound: body(bound))[0]
