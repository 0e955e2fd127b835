"""Helpers for reshaping metrics and DataFrames into labelled rows."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, lit, struct


def record(fields: Mapping[str, object]) -> Column:
    """Build a struct from a mapping of field names to columns or literals."""
    return struct(*(lit(value).alias(name) for name, value in fields.items()))


def explode_records(records: Iterable[Mapping[str, object]]) -> Column:
    """Explode records into one row each. All records must have the same schema.

    Reports use this to compute all metrics in a single aggregation and then unpivot them into rows.
    """
    return inline(array(*map(record, records)))


def union_with_label(dfs_by_name: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames with the same columns, tagging each row with its source name in ``label_col``."""
    labelled_dfs = (
        df.select(lit(name).alias(label_col), "*") for name, df in dfs_by_name.items()
    )
    return reduce(DataFrame.unionByName, labelled_dfs)
