"""Utilities for analysing a corpus on narrow rows and joining the results back to the documents.

Rows are keyed by document id and content hash, so rows with null or duplicate ids still get their
own annotations and are neither dropped nor duplicated by the join.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct, xxhash64

from starloom.llm.columns import (
    ColumnBuilder,
    text_or_empty,
    expand_column,
    unique_column_name,
)
from starloom.session import setting
from starloom.sources.scratch import checkpoint, temporary_tables

ROW_KEY = ("doc_id", "row_hash")

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def analysis(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each step in the block, and drop its staged tables on exit."""
    with setting(spark, _SHUFFLE_CLEANUP_SETTING, "true"), temporary_tables(spark):
        yield


def row_key_columns() -> list[Column]:
    """Return the column expressions that compute ``ROW_KEY``."""
    return [
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64("text").alias("row_hash"),
    ]


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id, row_hash, text``, replacing null text with an empty string."""
    return docs.select(*row_key_columns(), text_or_empty().alias("text"))


class RowAnnotations:
    """A table with at most one row per ``ROW_KEY``, eagerly checkpointed to shared storage.

    It grows with the corpus, so it is never broadcast. Joining on the row key keeps duplicate
    texts from skewing the join.
    """

    def __init__(self, rows: DataFrame) -> None:
        self._rows = checkpoint(rows)

    def added_to(self, docs: DataFrame, build_columns: ColumnBuilder) -> DataFrame:
        """Add columns to ``docs``, built from each row's annotation struct (null if it has none)."""
        return expand_column(
            self._join(docs, "left"), unique_column_name(docs), build_columns
        )

    def removed_from(self, docs: DataFrame) -> DataFrame:
        """Return the rows of ``docs`` that have no annotation."""
        return self._join(docs, "left_anti")

    def picked_from(self, docs: DataFrame) -> DataFrame:
        """Return the rows of ``docs`` that have an annotation."""
        return docs.limit(0) if self._rows.isEmpty() else self._join(docs, "left_semi")

    def _join(self, docs: DataFrame, how: str) -> DataFrame:
        # Compute the join key as a separate column so that otherwise unused text is pruned before the shuffle.
        annotation_col = unique_column_name(docs)
        key_col = unique_column_name(docs, "_key")
        keyed_docs = docs.withColumn(key_col, struct(*row_key_columns()))
        annotations = self._rows.select(struct("*").alias(annotation_col))
        join_condition = [
            col(key_col)[field].eqNullSafe(col(annotation_col)[field])
            for field in ROW_KEY
        ]
        return keyed_docs.join(annotations.hint("merge"), join_condition, how).drop(
            key_col
        )
