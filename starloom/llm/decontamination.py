"""Detect and remove documents that overlap with a benchmark.

Each task builds suffix arrays over small shards of its partition and binary-searches them for the
suffixes of the benchmark items. The benchmark is broadcast in blocks based on its measured byte size.
In the common case of a single block, the corpus needs no shuffle.
"""

import string
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    expr,
    greatest,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from starloom.llm.batches import (
    WordBatch,
    buffers_to_binary_array,
    expand_ranges,
    texts_to_buffers,
    slice_texts,
)
from starloom.llm.columns import (
    evaluate_once,
    text_or_empty,
    expand_column,
    unique_column_name,
)
from starloom.llm.findings import ROW_KEY, RowAnnotations, analysis, row_key_columns
from starloom.llm.suffix_array import SuffixArray, TooManyMatchesError
from starloom.sources.scratch import stage

BLOCK_BYTES = 8 * 1024 * 1024
SHARD_BYTES = 2 * 1024 * 1024

_ITEM_OVERHEAD_BYTES = 16
_MATCHES_AT_ONCE = 1 << 19

# Words consist of ASCII alphanumerics and any non-ASCII characters. All other ASCII characters are separators.
_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_FOLDING = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)


def _split_normalized_words(texts: pa.Array) -> WordBatch:
    data, offsets = texts_to_buffers(texts)
    return WordBatch.of(
        buffers_to_binary_array(data.tobytes().translate(_FOLDING), offsets).view(
            pa.large_string()
        )
    )


class _BenchmarkBlock:
    """A block of benchmark items encoded as word ids. Out-of-vocabulary words in the corpus never match."""

    def __init__(self, items: pa.Table, window: int) -> None:
        self._ids = items["item_id"].combine_chunks()
        words = _split_normalized_words(items["text"].combine_chunks())
        self._vocabulary = pc.unique(words.values)
        self._words, self._offsets = words.numbered(self._vocabulary)
        n_windows = np.maximum(words.counts - window + 1, words.counts > 0)
        item_indices, self._starts = expand_ranges(
            self._offsets[:-1], self._offsets[:-1] + n_windows
        )
        self._widths = np.minimum(words.counts, window)[item_indices]

    def quoted_in(self, shard: pa.Array) -> Iterator[pa.Array]:
        """Yield a boolean array marking the texts that have a match, without enumerating text-item pairs."""
        word_ids, offsets = _split_normalized_words(shard).numbered(self._vocabulary)
        positions = SuffixArray(word_ids).occurrences(
            self._words, self._starts, self._widths
        )
        yield pa.array(np.diff(np.searchsorted(np.sort(positions), offsets)) > 0)

    def matches_in(self, shard: pa.Array) -> Iterator[pa.Array]:
        """Yield ``n_words`` and ``matches`` for each text. Shards with too many matches are halved to limit memory."""
        try:
            results = [
                self._matches(shard, _MATCHES_AT_ONCE if len(shard) > 1 else np.inf)
            ]
        except TooManyMatchesError:
            results = chain(
                self.matches_in(shard[: len(shard) // 2]),
                self.matches_in(shard[len(shard) // 2 :]),
            )
        yield from results

    def _matches(self, shard: pa.Array, most: float) -> pa.Array:
        words = _split_normalized_words(shard)
        word_ids, offsets = words.numbered(self._vocabulary)
        suffix_array = SuffixArray(word_ids)
        positions, item_positions, lengths = suffix_array.longest_matches(
            self._words, self._starts, self._widths, most
        )
        doc_indices = np.searchsorted(offsets, positions, "right") - 1
        item_indices = np.searchsorted(self._offsets, item_positions, "right") - 1
        columns = [
            positions - offsets[doc_indices],
            lengths,
            self._ids.take(item_indices),
            item_positions - self._offsets[item_indices],
        ]
        matches = pa.StructArray.from_arrays(
            columns, ["start", "length", "item_id", "item_start"]
        )
        sort_order = np.argsort(positions)
        match_lists = pa.ListArray.from_arrays(
            np.searchsorted(positions[sort_order], offsets), matches.take(sort_order)
        )
        return pa.StructArray.from_arrays(
            [words.counts, match_lists], ["n_words", "matches"]
        )


def _query_block(
    items: DataFrame,
    window: int,
    query_fn: Callable[..., Iterator[pa.Array]],
    return_type: str,
) -> Column:
    """Broadcast a benchmark block and apply ``query_fn``, a ``_BenchmarkBlock`` method, to the ``text`` column."""
    broadcast_items = items.sparkSession.sparkContext.broadcast(items.toArrow())

    @arrow_udf(return_type)
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        block = _BenchmarkBlock(broadcast_items.value, window)
        for texts in batches:
            for shard in slice_texts(texts, SHARD_BYTES):
                yield from query_fn(block, texts[shard])

    return search(text_or_empty())


def _has_match(items: DataFrame, window: int) -> Column:
    """Check whether the ``text`` column has a match in a benchmark block."""
    return _query_block(items, window, _BenchmarkBlock.quoted_in, "boolean")


def _search(items: DataFrame, window: int) -> Column:
    """Match the ``text`` column against a benchmark block, returning a struct of ``n_words`` and ``matches``."""
    match_schema = f"start long, length long, item_id {items.schema['item_id'].dataType.simpleString()}, item_start long"
    return evaluate_once(
        _query_block(
            items,
            window,
            _BenchmarkBlock.matches_in,
            f"n_words long, matches array<struct<{match_schema}>>",
        )
    )


def _partition_benchmark(benchmark: DataFrame, block_bytes: int) -> list[DataFrame]:
    """Deduplicate the benchmark items and hash-partition them into blocks of about ``block_bytes``."""
    items = benchmark.select("item_id", text_or_empty().alias("text")).distinct()
    n_bytes = (
        items.agg(F.sum(octet_length("text") + _ITEM_OVERHEAD_BYTES)).first()[0] or 0
    )
    n_blocks = n_bytes // block_bytes + 1
    return [
        items.filter(pmod(xxhash64("item_id", "text"), lit(n_blocks)) == block)
        for block in range(n_blocks)
    ]


def _search_benchmark(
    docs: DataFrame,
    result_col: str,
    benchmark: DataFrame,
    window: int,
    block_bytes: int,
) -> DataFrame:
    """Add the search result to ``docs`` as ``result_col``. Each additional block requires another corpus scan."""
    first_block, *extra_blocks = _partition_benchmark(benchmark, block_bytes)
    result_df = docs.withColumn(result_col, _search(first_block, window))
    if not extra_blocks:
        return result_df
    with analysis(docs.sparkSession):
        scans = (
            docs.select(*row_key_columns(), _search(items, window).alias("found"))
            for items in extra_blocks
        )
        match_dfs = (
            stage(scan.select(*ROW_KEY, explode("found.matches").alias("match")))
            for scan in scans
        )
        extra_matches = RowAnnotations(
            reduce(DataFrame.union, match_dfs)
            .groupBy(*ROW_KEY)
            .agg(collect_set("match").alias("matches"))
        )

    def merge_matches(annotation: Column) -> dict[str, Column]:
        matches = concat(
            col(result_col)["matches"], coalesce(annotation["matches"], array())
        )
        return {result_col: col(result_col).withField("matches", matches)}

    return extra_matches.added_to(result_df, merge_matches)


def _count_covered_words(sorted_matches: Column) -> Column:
    def update_coverage(acc: Column, match: Column) -> Column:
        end = greatest(acc["end"], match["start"] + match["length"])
        return struct(
            end.alias("end"),
            (acc["n"] + end - greatest(acc["end"], match["start"])).alias("n"),
        )

    return aggregate(
        sorted_matches, expr("named_struct('end', 0L, 'n', 0L)"), update_coverage
    )["n"]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add ``n_words``, ``matches``, ``n_hit`` (matched word count), ``longest_match`` and ``contaminated``.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Matching ignores ASCII case and punctuation.
    A match is a longest run of words shared with an item, covering at least ``window`` words or the whole
    item if it is shorter. Its fields are ``start``, ``length``, ``item_id`` and ``item_start``. Lengths and
    zero-based offsets are measured in words.

    Null texts and texts with no words never match. Benchmark items are deduplicated, and items with a
    null id are still searched.
    """

    def build_columns(result: Column) -> dict[str, Column]:
        matches = sort_array(result["matches"])
        return {
            "n_words": result["n_words"],
            "matches": matches,
            "n_hit": _count_covered_words(matches),
            "longest_match": coalesce(array_max(matches["length"]), lit(0)),
            "contaminated": size(matches) > 0,
        }

    result_col = unique_column_name(docs)
    return expand_column(
        _search_benchmark(docs, result_col, benchmark, window, block_bytes),
        result_col,
        build_columns,
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop the rows that :func:`find_contamination` would flag, leaving the others unchanged.

    This runs the same search without enumerating matches per item, so an instruction shared by
    thousands of items costs no more than any other match.
    """
    first_block, *extra_blocks = _partition_benchmark(benchmark, block_bytes)
    filtered_df = docs.filter(~_has_match(first_block, window))
    if not extra_blocks:
        return filtered_df
    with analysis(docs.sparkSession):
        match_dfs = (
            stage(docs.filter(_has_match(items, window)).select(*row_key_columns()))
            for items in extra_blocks
        )
        contaminated_keys = RowAnnotations(
            reduce(DataFrame.union, match_dfs).distinct()
        )
    return contaminated_keys.removed_from(filtered_df)
