"""Helpers to avoid rebuilding and re-evaluating column expressions."""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache, wraps

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql.functions import array, transform


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, however often ``func`` references it, including in nested lambdas."""
    return transform(array(value), func)[0]


def built_once(build: Callable) -> Callable:
    """Memoize the columns a function returns, keyed by its arguments and the active SparkContext.

    Building a large expression takes thousands of calls into the JVM, too many to repeat for every batch.
    """
    cached_build = lru_cache(lambda sc, *args: build(*args))

    @wraps(build)
    def wrapper(*args):
        return cached_build(SparkContext.getOrCreate(), *args)

    return wrapper
