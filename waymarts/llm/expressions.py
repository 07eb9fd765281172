"""Helpers for array expressions that run in near-linear time in the length of a document."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    from_json,
    get,
    length,
    lit,
    reverse,
    sequence,
    size,
    sort_array,
    transform,
    when,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark otherwise re-evaluates an expression referenced in a lambda for every array element.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def constant(value: list | dict, data_type: str) -> Column:
    """Build an array, map or struct literal that is a single plan node regardless of its size."""
    return from_json(lit(json.dumps(value)), data_type)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an array's inclusive scan with an associative ``combine``, in ``n log n`` steps."""

    def scan_step(acc: Column, stride: Column) -> Column:
        return transform(
            acc,
            lambda x, i: when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    return let(values, lambda arr: aggregate(_powers_of_two(size(arr)), arr, scan_step))


def count_at_most(sorted_values: Column, value: Column) -> Column:
    """Count the elements of an ascending array that are at most ``value``, using binary search."""

    def advance(count: Column, step: Column) -> Column:
        return when(
            get(sorted_values, count + step - 1) <= value, count + step
        ).otherwise(count)

    return aggregate(reverse(_powers_of_two(size(sorted_values))), lit(0), advance)


def sorted_distinct(structs: Column) -> Column:
    """Sort and deduplicate an array. Avoids ``array_distinct``, which is quadratic for structs."""
    return let(
        sort_array(structs),
        lambda ordered: F.filter(
            ordered, lambda x, i: ~x.eqNullSafe(get(ordered, i - 1))
        ),
    )


def _powers_of_two(limit: Column) -> Column:
    exponents = sequence(lit(0), length(F.bin(limit)) - 1)
    return transform(exponents, lambda exponent: F.pow(2.0, exponent).cast("int"))
