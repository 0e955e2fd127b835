"""Cross-document line deduplication, for boilerplate such as menus, footers and licence notices.

Counting shuffles only line hashes, not text. Very frequent lines are counted with partial
aggregation and joined on salted keys, so a hot key is never concentrated in a single task.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    length,
    lit,
    posexplode,
    sequence,
    size,
    split,
    transform,
    when,
    xxhash64,
)

from starloom.llm.columns import ascii_lower, evaluate_once, text_or_empty
from starloom.llm.findings import ROW_KEY, RowAnnotations, analysis, select_keyed_texts
from starloom.operators.lookup import Lookup, attach
from starloom.sources.scratch import stage

# A single 64-bit hash would collide across the trillion lines of a large corpus.
_LINE_HASH_COLUMNS = ("hash_0", "hash_1")


def _hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    lines = select_keyed_texts(docs).withColumn(
        "row_hash", evaluate_once(col("row_hash"))
    )
    lines = lines.select(
        *ROW_KEY, posexplode(split("text", "\n")).alias("position", "line")
    )
    stripped = lines.withColumn(
        "line", evaluate_once(btrim("line", lit(string.whitespace)))
    )
    normalized = stripped.filter(length("line") >= min_length).withColumn(
        "line", evaluate_once(ascii_lower(col("line")))
    )
    hashes = (
        xxhash64(lit(seed), "line").alias(name)
        for seed, name in enumerate(_LINE_HASH_COLUMNS)
    )
    return normalized.select(*ROW_KEY, "position", *hashes)


def _find_duplicate_line_positions(
    docs: DataFrame, min_documents: int, min_length: int
) -> RowAnnotations:
    with analysis(docs.sparkSession):
        lines = stage(_hash_lines(docs, min_length))
        line_doc_pairs = lines.select(*_LINE_HASH_COLUMNS, "doc_id").distinct()
        line_stats = line_doc_pairs.groupBy(*_LINE_HASH_COLUMNS).agg(
            count("*").alias("n_documents"), F.max("doc_id").alias("keeper")
        )
        shared_lines = Lookup.computed(
            line_stats.filter(col("n_documents") >= min_documents).drop("n_documents"),
            *_LINE_HASH_COLUMNS
        )
        duplicates = attach(lines, shared_lines, how="inner").filter(
            ~col("doc_id").eqNullSafe(col("keeper"))
        )
        return RowAnnotations(
            duplicates.groupBy(*ROW_KEY).agg(collect_set("position").alias("positions"))
        )


def _remove_lines(drop_positions: Column) -> Column:
    """Remove the lines at ``drop_positions`` from ``text``, in time linear in the text length."""

    def join_kept_lines(lines: Column) -> Column:
        keep_positions = array_except(sequence(lit(0), size(lines) - 1), drop_positions)
        return array_join(
            transform(keep_positions, lambda position: lines[position]), "\n"
        )

    return when(drop_positions.isNull(), col("text")).otherwise(
        transform(array(split("text", "\n")), join_kept_lines)[0]
    )


def dedup_lines(
    docs: DataFrame, min_documents: int = 3, min_length: int = 20
) -> DataFrame:
    """Remove shared lines from ``text``, and add ``n_lines`` (the original count) and ``n_dropped``.

    Lines are split on ``\\n`` and compared ignoring surrounding whitespace and ASCII case. A line of at least
    ``min_length`` characters that occurs in at least ``min_documents`` documents is kept only in the document
    with the largest id, which retains all its occurrences. Rows that share an id count as one document, and a
    null id sorts first. A null or empty text counts as one empty line and is returned unchanged.
    """

    def build_columns(annotation: Column) -> dict[str, Column]:
        return {
            "text": _remove_lines(annotation["positions"]),
            "n_lines": size(split(text_or_empty(), "\n")).cast("long"),
            "n_dropped": coalesce(array_size(annotation["positions"]), lit(0)).cast(
                "long"
            ),
        }

    return _find_duplicate_line_positions(docs, min_documents, min_length).added_to(
        docs, build_columns
    )


def drop_shared_lines(
    docs: DataFrame, min_documents: int = 3, min_length: int = 20
) -> DataFrame:
    """Like :func:`dedup_lines`, but adds no columns. If present, ``n_chars`` is recomputed for modified texts."""

    def build_columns(annotation: Column) -> dict[str, Column]:
        text = _remove_lines(annotation["positions"])
        if "n_chars" not in docs.columns:
            return {"text": text}
        n_chars = length(text).cast(docs.schema["n_chars"].dataType)
        return {
            "text": text,
            "n_chars": when(annotation.isNull(), col("n_chars")).otherwise(n_chars),
        }

    return _find_duplicate_line_positions(docs, min_documents, min_length).added_to(
        docs, build_columns
    )
