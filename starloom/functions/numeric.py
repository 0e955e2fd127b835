"""Numeric expressions and aggregates."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    call_function,
    coalesce,
    col,
    count_if,
    expr,
    length,
    lit,
    sqrt,
    try_divide,
    try_element_at,
    when,
)


def double(value: float | None) -> Column:
    """Return a literal of type double, even if the value is null."""
    return lit(value).cast("double")


def map_values(key: Column, mapping: Mapping[int, float], data_type: str) -> Column:
    """Look up an integer column in a small mapping, returning null for missing keys."""
    entries = ", ".join(
        f"{int(map_key)}L, CAST('{value}' AS {data_type})"
        for map_key, value in mapping.items()
    )
    return try_element_at(
        expr(f"CAST(map({entries}) AS map<long, {data_type}>)"), key.cast("long")
    )


def power_of_two_band(count: Column) -> Column:
    """Round a positive count down to the nearest power of two."""
    return call_function("shiftleft", lit(1).cast("long"), length(F.bin(count)) - 1)


def total(count: Column | str) -> Column:
    """Aggregate function: return the sum, or 0 instead of null for empty input."""
    return coalesce(F.sum(count), lit(0))


def weighted_mean(value: Column, weight: Column) -> Column:
    """Aggregate function: return the weighted mean, summing as doubles to avoid overflow with large weights."""
    weight = when(value.isNotNull(), weight.cast("double"))
    return try_divide(F.sum(value * weight), F.sum(weight))


def squared_error(prediction: Column) -> Column:
    """Return the squared error of a prediction against the ``rating`` column."""
    error = prediction - col("rating")
    return error * error


def rmse(prediction: Column, condition: Column | None = None) -> Column:
    """Aggregate function: return the root mean squared error over all rows, or those matching ``condition``.

    The result is null if any of these rows has no prediction. A plain average would skip such rows and
    understate the error of a model that only predicts the easy cases.
    """
    condition = lit(True) if condition is None else condition
    error = squared_error(prediction)
    return when(
        count_if(condition & error.isNull()) == 0, sqrt(avg(when(condition, error)))
    )
