"""Helpers that prevent Spark from re-evaluating an expensive expression each time it is referenced."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, transform


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` in a generator so that downstream filters reuse its result.

    Predicate pushdown inlines a projected expression into the filter, which would parse a payload
    once for the filter and again for the output. Spark never pushes a filter below the generator
    that produces the column.
    """
    return explode(array(value))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, with ``value`` evaluated once even inside conditional branches."""
    return transform(array(value), lambda x: body(x))[0]
