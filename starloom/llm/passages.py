"""Detection of passages repeated across documents, without shuffling a row for every word.

1. The anchor of a word window is the minimum hash of its n-grams (Schleimer, Wilkerson and Aiken,
   "Winnowing", 2003). Identical windows have the same anchor, and about twenty adjacent windows share one.
   Text whose anchors occur in only one document cannot be a duplicate. The rest forms the candidate excerpts.
2. The windows in the excerpts are counted by hash to confirm which occur in multiple documents.
3. Confirmed windows that always occur together are merged into one passage, so every occurrence of a
   repeated window is contained in an occurrence of its passage.

To avoid skew, frequent anchors and windows are only combined through partial aggregation and salted joins.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    isnotnull,
    min_by,
    monotonically_increasing_id,
    shiftleft,
    sort_array,
    spark_partition_id,
    struct,
)

from starloom.llm.batches import (
    WordBatch,
    build_coverage_mask,
    sizes_to_offsets,
    expand_ranges,
    split_batches,
)
from starloom.llm.findings import ROW_KEY, RowAnnotations
from starloom.operators.lookup import Lookup, attach
from starloom.sources.scratch import stage, temporary_tables

# An excerpt has at most 2 ** _POSITION_BITS windows, so one integer can encode both the excerpt and a window index.
_POSITION_BITS = 10
_PARTITION_SHIFT = 40
_ROW_INDEX_MASK = (1 << 33) - 1

_PHRASES_PER_WINDOW = 4
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def _combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise. The result depends on argument order."""
    mixed = (first * _GOLDEN_RATIO + second) * _GOLDEN_RATIO
    return mixed ^ (mixed >> np.uint64(29))


def _rolling_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by repeatedly doubling the span covered."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = combine(values[:-step], values[step:])
        span = span + step
    return values


def _hash_words(words: WordBatch) -> np.ndarray:
    encoded = words.values.dictionary_encode()
    unique_words = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, unique_words), np.uint64, len(unique_words)
    )[encoded.indices.to_numpy()]


def _find_window_starts(
    words: WordBatch, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's row index and the index of its first word in the batch."""
    return expand_ranges(words.offsets[:-1], words.offsets[1:] - window_size + 1)


def _join_words(words: WordBatch, starts: np.ndarray, n_words: np.ndarray) -> pa.Array:
    """Join each range of words into a space-separated string."""
    selected = words.values.cast(pa.string()).take(
        expand_ranges(starts, starts + n_words)[1]
    )
    return pc.binary_join(
        pa.ListArray.from_arrays(sizes_to_offsets(n_words), selected), " "
    )


def _find_runs(is_run_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run."""
    run_starts = np.flatnonzero(is_run_start)
    return run_starts, np.diff(run_starts, append=len(is_run_start))


def _entries(lists: pa.ListArray) -> list[np.ndarray]:
    """Flatten lists of structs into an array of parent row indices followed by one array per field."""
    row_indices = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
    return [
        row_indices,
        *(field.to_numpy(zero_copy_only=False) for field in lists.flatten().flatten()),
    ]


def _build_anchor_spans(texts: DataFrame, window_size: int) -> DataFrame:
    """Return runs of windows that share an ``anchor``, as ``[start, end)`` ranges of their first-word positions."""

    def compute_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ngram_size = max(window_size // _PHRASES_PER_WINDOW, 1)
        for batch in split_batches(batches):
            words = WordBatch.of(batch["text"])
            row_indices, starts = _find_window_starts(words, window_size)
            ngram_hashes = _rolling_reduce(
                _hash_words(words), ngram_size, _combine_hashes
            )
            anchors = _rolling_reduce(
                ngram_hashes, window_size - ngram_size + 1, np.minimum
            )[starts].view(np.int64)
            starts = starts - words.offsets[row_indices]
            run_starts, run_lengths = _find_runs(
                (starts == 0) | (anchors != np.roll(anchors, 1))
            )
            keys = batch.select(ROW_KEY).take(row_indices[run_starts]).columns
            columns = [
                *keys,
                anchors[run_starts],
                starts[run_starts],
                starts[run_starts] + run_lengths,
            ]
            yield pa.record_batch(columns, [*ROW_KEY, "anchor", "start", "end"])

    return texts.mapInArrow(
        compute_spans, "doc_id long, row_hash long, anchor long, start long, end long"
    )


def _find_candidate_spans(texts: DataFrame, window_size: int) -> RowAnnotations:
    with temporary_tables(texts.sparkSession):
        spans = stage(_build_anchor_spans(texts, window_size))
        anchor_stats = spans.groupBy("anchor").agg(
            (F.min("doc_id") < F.max("doc_id")).alias("shared")
        )
        shared_anchors = Lookup.stored(
            stage(anchor_stats.filter("shared").select("anchor")), "anchor"
        )
        candidates = attach(spans, shared_anchors, how="left_semi")
        return RowAnnotations(
            candidates.groupBy(*ROW_KEY).agg(
                collect_set(struct("start", "end")).alias("stretches")
            )
        )


def extract_excerpts(texts: DataFrame, window_size: int) -> DataFrame:
    """Extract potentially duplicated excerpts from keyed texts and stage them as ``doc_id, row_hash, text, place``.

    An excerpt's windows are numbered consecutively from its ``place``, giving each window a globally unique id.
    """

    def slice_excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = WordBatch.of(batch["text"])
            span_rows, starts, ends = _entries(batch["stretches"])
            is_candidate = build_coverage_mask(
                starts + words.offsets[span_rows],
                ends + words.offsets[span_rows],
                len(words.values),
            )
            window_starts = np.flatnonzero(is_candidate)
            row_indices = np.searchsorted(words.offsets, window_starts, "right") - 1
            _, run_lengths = _find_runs(
                (np.diff(window_starts, prepend=-2) > 1)
                | (window_starts == words.offsets[row_indices])
            )
            run_starts, run_lengths = _find_runs(
                expand_ranges(np.zeros_like(run_lengths), run_lengths)[1]
                % (1 << _POSITION_BITS)
                == 0
            )
            excerpt_texts = _join_words(
                words, window_starts[run_starts], run_lengths + window_size - 1
            )
            yield batch.select(ROW_KEY).take(row_indices[run_starts]).append_column(
                "text", excerpt_texts
            )

    annotated = _find_candidate_spans(texts, window_size).added_to(
        texts, lambda annotation: {"stretches": annotation["stretches"]}
    )
    excerpts = annotated.filter(isnotnull("stretches")).mapInArrow(
        slice_excerpts, "doc_id long, row_hash long, text string"
    )
    row_index = monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)
    first_window_id = shiftleft(
        spark_partition_id().cast("long"), _PARTITION_SHIFT
    ) + shiftleft(row_index, _POSITION_BITS)
    return stage(excerpts.withColumn("place", first_window_id))


def explode_windows(
    excerpts: DataFrame, window_size: int, *passthrough_cols: str
) -> DataFrame:
    """Return one row per window with ``passthrough_cols``, ``hash``, ``index`` and the preceding word's hash (``before``)."""

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = WordBatch.of(batch["text"])
            row_indices, starts = _find_window_starts(words, window_size)
            word_hashes = _hash_words(words)
            window_indices = starts - words.offsets[row_indices]
            hashes = _rolling_reduce(word_hashes, window_size, _combine_hashes)[
                starts
            ].view(np.int64)
            prev_word_hashes = np.where(
                window_indices > 0, word_hashes[starts - 1].view(np.int64), 0
            )
            columns = [
                *batch.select(passthrough_cols).take(row_indices).columns,
                hashes,
                window_indices,
                prev_word_hashes,
            ]
            yield pa.record_batch(
                columns, [*passthrough_cols, "hash", "index", "before"]
            )

    schema = f"{excerpts.select(*passthrough_cols).schema.toDDL()}, hash long, index long, before long"
    return excerpts.select(*passthrough_cols, "text").mapInArrow(explode, schema)


def deduplicate_windows(excerpts: DataFrame, window_size: int) -> DataFrame:
    """Return the distinct window hashes in each shard's excerpts, as ``shard, hash``."""

    def deduplicate_shard(shard: pa.Table) -> pa.Table:
        batch_hashes = []
        for batch in split_batches(shard.to_batches()):
            words = WordBatch.of(batch["text"])
            batch_hashes.append(
                _rolling_reduce(_hash_words(words), window_size, _combine_hashes)[
                    _find_window_starts(words, window_size)[1]
                ]
            )
        hashes = pc.unique(np.concatenate(batch_hashes).view(np.int64))
        return pa.table(
            {"shard": pa.repeat(shard["shard"][0], len(hashes)), "hash": hashes}
        )

    return (
        excerpts.select("shard", "text")
        .groupBy("shard")
        .applyInArrow(deduplicate_shard, "shard int, hash long")
    )


def find_repeated_passages(excerpts: DataFrame, window_size: int) -> DataFrame:
    """Return passages found in multiple documents, with ``text``, ``first_doc_id`` and the first window's ``hash``."""
    window_stats = (
        explode_windows(excerpts, window_size, "doc_id", "place")
        .groupBy("hash")
        .agg(
            min_by(col("place") + col("index"), "doc_id").alias("place"),
            count("*").alias("n_occurrences"),
            (F.min("before") == F.max("before")).alias("one_predecessor"),
            (F.min("doc_id") < F.max("doc_id")).alias("shared"),
        )
    )
    index = col("place") % (1 << _POSITION_BITS)
    sorted_windows = sort_array(
        collect_list(struct(index.alias("index"), "n_occurrences", "one_predecessor"))
    )
    shared_windows = (
        window_stats.filter("shared")
        .groupBy((col("place") - index).alias("place"))
        .agg(sorted_windows.alias("marks"))
    )

    def merge_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Merge a window with its predecessor if it always follows it and their occurrence counts match."""
        for batch in split_batches(batches):
            words = WordBatch.of(batch["text"])
            row_indices, window_indices, counts, has_one_predecessor = _entries(
                batch["marks"]
            )
            starts = words.offsets[row_indices] + window_indices
            can_merge = (
                has_one_predecessor
                & (window_indices > 0)
                & (np.diff(starts, prepend=-2) == 1)
                & (counts == np.roll(counts, 1))
            )
            run_starts, run_lengths = _find_runs(~can_merge)
            texts = _join_words(
                words, starts[run_starts], run_lengths + window_size - 1
            )
            hashes = _rolling_reduce(_hash_words(words), window_size, _combine_hashes)[
                starts[run_starts]
            ].view(np.int64)
            first_doc_ids = batch["doc_id"].take(row_indices[run_starts])
            yield pa.record_batch(
                [texts, first_doc_ids, hashes], ["text", "first_doc_id", "hash"]
            )

    annotated = excerpts.join(shared_windows.hint("merge"), "place").select(
        "doc_id", "text", "marks"
    )
    return annotated.mapInArrow(
        merge_windows, "text string, first_doc_id long, hash long"
    )
