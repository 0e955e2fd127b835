"""Column expressions shared by the text operators."""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, lit, translate

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

ColumnBuilder = Callable[[Column], dict[str, Column]]


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase only A-Z, so that results are independent of locale and Unicode version."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def evaluate_once(expr: Column) -> Column:
    """Wrap ``expr`` in a generator so that it is evaluated only once per row.

    The optimizer inlines plain expressions into the filters and array functions that use them, where
    they would be re-evaluated for every element. Expressions inside a generator are never inlined.
    """
    return explode(array(expr))


def unique_column_name(df: DataFrame, name: str = "_found") -> str:
    """Return a column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def extract_fields(*names: str) -> ColumnBuilder:
    """Return a column builder that extracts the given fields from a struct."""
    return lambda struct_col: {name: struct_col[name] for name in names}


def expand_column(df: DataFrame, name: str, build_columns: ColumnBuilder) -> DataFrame:
    """Replace the column ``name`` with the columns that ``build_columns`` derives from it."""
    return df.withColumns(build_columns(col(name))).drop(name)
