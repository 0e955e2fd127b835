"""Expressions for parsing double-colon-delimited lines, release years in titles, and file names."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    get,
    lit,
    regexp_extract,
    replace,
    split,
    trim,
    url_decode,
    when,
)

# Line format: the field separator, integers that fit in 64 bits, and unsigned decimals.
SEPARATOR = "::"
INTEGER_PATTERN = r"\A[0-9]{1,18}\z"
DECIMAL_PATTERN = r"\A[0-9]+(?:\.[0-9]+)?\z"

# Titles contain the release year as four digits in parentheses.
TITLE_YEAR_PATTERN = r"\(([0-9]{4})\)"


def replace_separator(line: Column, replacement: str = "\t") -> Column:
    """Replace the field separator, for tools that only support single-character delimiters."""
    return replace(line, lit(SEPARATOR), lit(replacement))


def split_fixed(line: Column, n_fields: int) -> list[Column]:
    """Split a line into exactly ``n_fields`` fields, padding with empty strings. The last holds any remainder."""
    parts = split(line, SEPARATOR, n_fields)
    return [coalesce(get(parts, index), lit("")) for index in range(n_fields)]


def whole_number(field: Column) -> Column:
    """Parse 1 to 18 ASCII digits as a long, ignoring surrounding spaces. Return null for any other input."""
    trimmed = trim(field)
    return when(trimmed.rlike(INTEGER_PATTERN), trimmed.try_cast("long"))


def decimal_number(field: Column) -> Column:
    """Parse an unsigned decimal such as ``3.5``. Return null for signs, exponents, NaN and other invalid input."""
    trimmed = trim(field)
    return when(trimmed.rlike(DECIMAL_PATTERN), trimmed.try_cast("double"))


def release_year(title: Column) -> Column:
    """Extract the first year in parentheses from anywhere in the title, or return null if there is none."""
    return regexp_extract(title, TITLE_YEAR_PATTERN, 1).try_cast("int")


def decode_path(uri: Column) -> Column:
    """Decode a percent-encoded path or file name, as reported by Spark, to its on-disk form."""
    return url_decode(replace(uri, lit("+"), lit("%2B")))
