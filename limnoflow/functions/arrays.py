"""Helpers for the short sorted arrays that represent a single water column.

Spark interprets higher-order functions instead of generating code for them, so the filters here
first run a lambda-free check for whether any element needs removing.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_max,
    array_min,
    array_position,
    coalesce,
    concat,
    get,
    greatest,
    least,
    lit,
    shiftright,
    sort_array,
    transform,
    try_divide,
    when,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``.

    Spark re-evaluates an expression inside an array lambda for every element, and the optimizer
    may inline named columns there. Binding the value keeps the cost linear in the array size.
    """
    return transform(array(value), body)[0]


def last_per_key(structs: Column, key_field: str) -> Column:
    """Deduplicate a sorted struct array, keeping the last element per leading ``key_field``."""
    deduplicated = let(
        structs,
        lambda arr: F.filter(
            arr, lambda x, i: ~x[key_field].eqNullSafe(get(arr, i + 1)[key_field])
        ),
    )
    has_duplicates = F.size(array_distinct(structs[key_field])) < F.size(structs)
    return when(has_duplicates, deduplicated).otherwise(structs)


def filter_non_null(structs: Column, field: str) -> Column:
    """Remove array elements whose ``field`` is null. Non-null values must be finite numbers."""
    # array_contains returns null instead of false when there is no match and the array has a null.
    has_nulls = array_contains(structs[field], math.inf).isNull()
    return when(has_nulls, F.filter(structs, lambda x: x[field].isNotNull())).otherwise(
        structs
    )


def array_sum(values: Column) -> Column:
    """Return the sum of an array of doubles."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def index_of_max(values: Column) -> Column:
    """Return the zero-based index of the first occurrence of the maximum value.

    Avoids ``array_position``, which inside a lambda exits its search by throwing an exception and
    is many times slower.
    """

    def find_first_index(max_value: Column) -> Column:
        return array_min(transform(values, lambda x, i: when(x == max_value, i)))

    return let(array_max(values), find_first_index)


def array_median(values: Column) -> Column:
    """Return the exact median of an array that contains no nulls."""

    def compute_median(sorted_values: Column) -> Column:
        size = F.size(sorted_values)
        lower_idx = shiftright(size - 1, 1)
        upper_idx = shiftright(size, 1)
        return (get(sorted_values, lower_idx) + get(sorted_values, upper_idx)) / 2

    return let(sort_array(values), compute_median)


def count_less_than(values: Column, bound: Column) -> Column:
    """Count the ``values`` less than ``bound``. Uses no lambda, so it supports codegen."""
    return (
        array_position(sort_array(concat(values, array(bound))), bound).cast("int") - 1
    )


def interpolate(depths: Column, values: Column, depth: Column) -> Column:
    """Linearly interpolate at ``depth`` over ascending ``depths``, clamping to the end values."""
    n_above = count_less_than(depths, depth)
    top_idx = greatest(n_above - 1, lit(0))
    bottom_idx = least(n_above, F.size(depths) - 1)
    top_depth = get(depths, top_idx)
    top_value = get(values, top_idx)
    fraction = coalesce(
        try_divide(depth - top_depth, get(depths, bottom_idx) - top_depth), lit(0.0)
    )
    # Halving is exact and prevents overflow when subtracting two very large values.
    return 2 * (
        top_value * 0.5 + fraction * (get(values, bottom_idx) * 0.5 - top_value * 0.5)
    )
