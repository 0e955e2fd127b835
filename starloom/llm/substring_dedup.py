"""Remove long passages that already occur in an earlier document.

Repeated passages are verified first. The documents are then partitioned into small shards. Each shard
builds an Aho-Corasick automaton of the passages that can occur in it and scans all its documents with
it. Automaton size is therefore independent of corpus size, and nothing is removed on a hash match alone.
"""

import re
from collections.abc import Iterator
from itertools import chain, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, octet_length, struct, xxhash64
from pyspark.sql.types import StructType

from starloom.llm.batches import (
    WordBatch,
    build_coverage_mask,
    sizes_to_offsets,
    slice_texts,
)
from starloom.llm.columns import (
    WORD_PATTERN,
    extract_fields,
    expand_column,
    unique_column_name,
)
from starloom.llm.findings import ROW_KEY, analysis, select_keyed_texts, row_key_columns
from starloom.llm.passages import (
    deduplicate_windows,
    extract_excerpts,
    find_repeated_passages,
)
from starloom.llm.shards import SHARD_KEY, ShardingPlan
from starloom.operators.lookup import Lookup, attach
from starloom.sources.scratch import checkpoint, stage

SHARD_BYTES = 1024 * 1024

# Each word is encoded as one character, starting at this code point. That leaves about a million
# code points, more than the number of words that fit in one automaton's passages.
_FIRST_CODE_POINT = 0x10000
_AUTOMATON_BYTES = 1024 * 1024

_ROW_OVERHEAD_BYTES = 64
_RESULT_FIELDS = {
    "n_words": "long",
    "n_removed": "long",
    "removed": "array<struct<start long, end long>>",
    "text": "string",
}
_WORD_SPLIT_PATTERN = re.compile(f"({WORD_PATTERN})".encode())


def _encode_symbols(word_ids: np.ndarray) -> str:
    return (word_ids + _FIRST_CODE_POINT).astype("<u4").tobytes().decode("utf-32-le")


def _find_occurrences(
    words: WordBatch, passages: pa.Table
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield all occurrences in batches of ``start, end, first_doc_id``, with offsets into :meth:`WordBatch.numbered`."""
    texts = passages["text"].combine_chunks()
    first_doc_ids = passages["first_doc_id"].to_numpy()
    for chunk in slice_texts(texts, _AUTOMATON_BYTES):
        passage_words = WordBatch.of(texts[chunk])
        vocabulary = pc.unique(passage_words.values)
        word_ids, offsets = passage_words.numbered(vocabulary)
        encoded = _encode_symbols(word_ids)
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for passage_index, (start, end) in enumerate(pairwise(offsets.tolist())):
            automaton.add_word(encoded[start : end - 1], passage_index)
        automaton.make_automaton()
        matches = automaton.iter(_encode_symbols(words.numbered(vocabulary)[0]))
        last_positions, passage_indexes = (
            np.fromiter(chain.from_iterable(matches), np.int64).reshape(-1, 2).T
        )
        yield last_positions + 1 - passage_words.counts[
            passage_indexes
        ], last_positions + 1, first_doc_ids[chunk][passage_indexes]


def _remove_spans(text: bytes, spans: list[dict[str, int]]) -> bytes:
    """Remove the words in ``spans`` and their trailing whitespace from the text."""
    tokens = _WORD_SPLIT_PATTERN.split(text)
    bounds = [
        0,
        *(2 * span[field] + 1 for span in spans for field in ("start", "end")),
        len(tokens),
    ]
    return b"".join(
        chain.from_iterable(
            tokens[start:end] for start, end in zip(bounds[::2], bounds[1::2])
        )
    )


def _dedup_shard(docs: pa.Table, passages: pa.Table) -> pa.Table:
    texts = docs["text"].combine_chunks()
    doc_ids = docs["doc_id"].fill_null(-(2**63)).to_numpy()
    words = WordBatch.of(texts.fill_null(""))
    offsets = sizes_to_offsets(words.counts + 1)
    removal_mask = np.zeros(offsets[-1], bool)
    for starts, ends, first_doc_ids in _find_occurrences(words, passages):
        is_duplicate = (
            first_doc_ids < doc_ids[np.searchsorted(offsets, starts, "right") - 1]
        )
        removal_mask |= build_coverage_mask(
            starts[is_duplicate], ends[is_duplicate], len(removal_mask)
        )

    starts, ends = np.flatnonzero(np.diff(removal_mask, prepend=False)).reshape(-1, 2).T
    doc_starts = offsets[np.searchsorted(offsets, starts, "right") - 1]
    spans = pa.StructArray.from_arrays(
        [starts - doc_starts, ends - doc_starts], ["start", "end"]
    )
    spans = pa.ListArray.from_arrays(np.searchsorted(starts, offsets), spans)
    raw_texts = texts.cast(pa.binary()).to_pylist()
    deduped_texts = pa.array(
        [
            _remove_spans(text, doc_spans) if doc_spans else text
            for text, doc_spans in zip(raw_texts, spans.to_pylist())
        ],
        "binary",
    )
    result_arrays = [
        words.counts,
        np.diff(sizes_to_offsets(removal_mask)[offsets]),
        spans,
        deduped_texts.view(pa.string()).cast(texts.type),
    ]
    return pa.table(
        {
            "row": docs["row"],
            "cuts": pa.StructArray.from_arrays(result_arrays, list(_RESULT_FIELDS)),
        }
    )


def dedup_substrings(
    docs: DataFrame, window: int = 50, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove repeated passages from ``text``, and add ``n_words`` (before removal), ``n_removed`` and ``removed``.

    A word is removed if it lies within ``window`` consecutive words that also occur in a document with a
    smaller id. Words are split on ASCII whitespace and compared exactly, always against the original input.
    ``removed`` lists the spans as zero-based ``start, end`` word offsets. The remaining text keeps its layout.

    Rows are not deduplicated against themselves or other rows with the same id. Rows with a null id are
    left intact and cause no removals from other rows. Null text stays null.
    """
    doc_id, row_hash = row_key_columns()
    row_without_text = struct("*").withField("text", lit("")).alias("row")
    keyed_docs = docs.select(
        xxhash64(doc_id, row_hash).alias(SHARD_KEY), doc_id, "text", row_without_text
    )
    sharding_plan = ShardingPlan.of(
        keyed_docs,
        coalesce(octet_length("text"), lit(0)) + _ROW_OVERHEAD_BYTES,
        shard_bytes,
    )

    with analysis(docs.sparkSession):
        excerpts = extract_excerpts(
            select_keyed_texts(docs).dropna(subset="doc_id"), window
        )
        passages = Lookup.stored(
            stage(find_repeated_passages(excerpts, window)), "hash"
        )
        sharded_excerpts = sharding_plan.replicate(
            excerpts.select(xxhash64(*ROW_KEY).alias(SHARD_KEY), "text")
        )
        sharded_passages = checkpoint(
            attach(
                stage(deduplicate_windows(sharded_excerpts, window)),
                passages,
                how="inner",
            ).drop("hash")
        )

    sharded_docs = sharding_plan.deal(keyed_docs)
    schema = StructType([sharded_docs.schema["row"]]).add(
        "cuts", StructType.fromDDL(", ".join(map(" ".join, _RESULT_FIELDS.items())))
    )
    deduped_docs = (
        sharded_docs.groupBy("shard")
        .cogroup(sharded_passages.groupBy("shard"))
        .applyInArrow(_dedup_shard, schema)
    )
    temp_column = unique_column_name(docs)
    return expand_column(
        deduped_docs.select("row.*", col("cuts").alias(temp_column)),
        temp_column,
        extract_fields(*_RESULT_FIELDS),
    )
