"""Training sequence packing that never splits a document that fits in one sequence (Ding et al., 2024).

Full-length chunks each form their own sequence and are never shuffled. The remaining chunks are
randomly assigned to fixed-size shards with the same length distribution, and each shard is packed
by bin completion.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from starloom.llm.batches import (
    buffers_to_binary_array,
    sizes_to_offsets,
    expand_ranges,
    split_batches,
)
from starloom.llm.bin_completion import complete_bins
from starloom.llm.columns import text_or_empty
from starloom.llm.encoding import TOKEN_DTYPE, Encoder
from starloom.llm.shards import SHARD_KEY, ShardingPlan
from starloom.sources.scratch import stage

MAX_TOKENIZER_BYTES = 64 * 1024 * 1024

_PIECE_COLUMNS = ("doc_id", "piece", "start", "length", "ids")


@dataclass(frozen=True)
class PackingSettings:
    """Tokens per sequence (``capacity``), chunks per task (``shard_pieces``) and search budget (``patience``)."""

    capacity: int = 1024
    shard_pieces: int = 1 << 15
    patience: int = 5_000


def chunk_documents(
    docs: DataFrame,
    tokenizer_path: str,
    eos_token_id: int,
    capacity: int = PackingSettings.capacity,
) -> DataFrame:
    """Tokenize each text, append ``eos_token_id``, and return its chunks as ``doc_id, piece, start, length, ids``.

    Only documents longer than ``capacity`` tokens are split. The first chunk holds the remainder, and the others
    are full. ``ids`` holds little-endian 32-bit integers. Each row is a separate document regardless of its id, and
    a null or empty text yields only ``eos_token_id``. Other columns are dropped.
    """
    if Path(tokenizer_path).stat().st_size > MAX_TOKENIZER_BYTES:
        raise ValueError(
            f"a tokenizer of over {MAX_TOKENIZER_BYTES} bytes is too large to broadcast"
        )
    tokenizer = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )

    def tokenize_and_chunk(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer.value)
        for batch in split_batches(batches):
            ids, offsets = encoder.encode(batch["text"])
            ids = np.insert(ids, offsets[1:], eos_token_id)
            n_tokens = np.diff(offsets) + 1
            row_indices, chunk_indices = expand_ranges(
                np.zeros_like(n_tokens), -(-n_tokens // capacity)
            )
            ends = (n_tokens[row_indices] - 1) % capacity + 1 + chunk_indices * capacity
            lengths = np.minimum(ends, capacity)
            token_bytes = buffers_to_binary_array(
                ids, sizes_to_offsets(lengths) * TOKEN_DTYPE.itemsize
            ).cast(pa.binary())
            columns = [
                batch["doc_id"].take(row_indices),
                chunk_indices.astype(np.int32),
                ends - lengths,
                lengths,
                token_bytes,
            ]
            yield pa.record_batch(columns, _PIECE_COLUMNS)

    texts = docs.select(
        col("doc_id").cast("long"), make_valid_utf8(text_or_empty()).alias("text")
    )
    return texts.mapInArrow(
        tokenize_and_chunk,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def _assign_bins(
    lengths: np.ndarray, settings: PackingSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return each chunk's bin index and offset within the bin. ``lengths`` must be sorted ascending."""
    bins = complete_bins(lengths.tolist(), settings.capacity, settings.patience)
    packed_lengths = np.fromiter(chain.from_iterable(bins), np.int64)
    bin_boundaries = sizes_to_offsets(list(map(len, bins)))
    bin_indices, _ = expand_ranges(bin_boundaries[:-1], bin_boundaries[1:])
    starts = sizes_to_offsets(packed_lengths)
    length_order = np.argsort(packed_lengths, kind="stable")
    return (
        bin_indices[length_order],
        (starts[:-1] - starts[bin_boundaries[bin_indices]])[length_order],
    )


def pack_pieces(
    chunks: DataFrame, settings: PackingSettings = PackingSettings()
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to chunks with ``doc_id``, ``piece`` and a ``length`` up to the capacity.

    The chunks in a sequence are contiguous from offset 0. Sequence ids are arbitrary, but the grouping of
    chunks is independent of row order and partitioning, as ties in length are broken by id. The only
    exception is a chunk duplicated often enough to overload a shard, whose copies are assigned by row position.
    """
    chunks = stage(chunks.drop("sequence_id", "offset"))
    is_full = col("length") == settings.capacity
    full_chunk_cols = {
        "sequence_id": 2 * monotonically_increasing_id(),
        "offset": lit(0).cast("long"),
    }
    full = chunks.filter(is_full).withColumns(full_chunk_cols)
    partial = chunks.filter(~is_full)
    partial = partial.select(
        xxhash64("doc_id", "piece", "length").alias(SHARD_KEY), struct("*").alias("row")
    )
    sharding_plan = ShardingPlan.of(partial, lit(1), settings.shard_pieces)
    n_shards = sharding_plan.n_shards

    def pack_shard(shard: pa.Table) -> pa.Table:
        rows = pa.Table.from_struct_array(shard["row"])
        order = pc.sort_indices(
            rows, [(name, "ascending") for name in ("length", "doc_id", "piece")]
        ).to_numpy()
        bins, offsets = (
            values[np.argsort(order)]
            for values in _assign_bins(rows["length"].to_numpy()[order], settings)
        )
        sequence_ids = 2 * (bins * n_shards + shard["shard"].to_numpy()) + 1
        return rows.append_column("sequence_id", [sequence_ids]).append_column(
            "offset", [offsets]
        )

    sharded = sharding_plan.deal(partial).repartitionById(n_shards, "shard")
    return full.union(sharded.groupBy("shard").applyInArrow(pack_shard, full.schema))


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    eos_token_id: int,
    settings: PackingSettings = PackingSettings(),
) -> DataFrame:
    """Split documents with :func:`chunk_documents` and assign the chunks to sequences with :func:`pack_pieces`."""
    return pack_pieces(
        chunk_documents(docs, tokenizer_path, eos_token_id, settings.capacity), settings
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with its ``ids`` and the chunk boundaries (``pieces``) for attention masking."""
    sorted_chunks = sort_array(
        collect_list(struct("offset", "length", "doc_id", "piece", "ids"))
    )
    ids = aggregate(
        sorted_chunks["ids"],
        lit(b""),
        lambda acc, token_bytes: concat(acc, token_bytes),
    )
    chunk_metadata = transform(sorted_chunks, lambda chunk: chunk.dropFields("ids"))
    return packed.groupBy("sequence_id").agg(
        ids.alias("ids"), chunk_metadata.alias("pieces")
    )
