"""Detect near-duplicate documents by exact Hamming search over SimHash fingerprints (Charikar, 2002).

Fingerprints are deduplicated first, so a group of copies costs one row. A vantage-point tree partitions
the distinct fingerprints into shards that overlap at their boundaries. Each shard searches a local
tree and emits only a spanning forest of its edges. Connected components then merges the forests.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    lit,
    pmod,
    struct,
    xxhash64,
)

from starloom.llm.batches import (
    WordBatch,
    expand_ranges,
    split_batches,
    texts_to_buffers,
)
from starloom.llm.components import connected_components
from starloom.llm.findings import ROW_KEY, RowAnnotations, analysis, select_keyed_texts
from starloom.llm.vantage_tree import HammingIndex, VantageTree
from starloom.operators.lookup import Lookup, attach
from starloom.sources.scratch import stage

_HASH_SEED = 42

# The partition tree is built from about this many fingerprints per shard, capped at roughly 2 million
# in total and 1/16 of the corpus. The sample affects only shard balance, never which edges are found.
_SAMPLE_PER_SHARD = 32
_MIN_SHARD_SIZE = 16 * _SAMPLE_PER_SHARD
_MAX_DEPTH = 16

_MAX_BUFFERED_EDGES = 1 << 20


@dataclass(frozen=True)
class SimHashSettings:
    """Fingerprinting and matching settings. ``shard_size`` is the approximate limit on fingerprints indexed per task."""

    shingle_words: int = 3
    max_distance: int = 2
    shard_size: int = 1 << 20


def compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Return each text's SimHash as a signed integer: the bits set in more than half of its shingles' XXH64 hashes."""
    words = WordBatch.of(pc.ascii_lower(texts))
    n_shingles = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    text_indexes, starts = expand_ranges(
        words.offsets[:-1], words.offsets[:-1] + n_shingles
    )
    ends = np.minimum(starts + shingle_words, words.offsets[1:][text_indexes])

    word_buffer, byte_offsets = texts_to_buffers(
        pc.binary_join_element_wise(words.values.cast(pa.string()), "", " ")
    )
    data = word_buffer.tobytes()
    shingles = [
        data[start:end]
        for start, end in zip(
            byte_offsets[starts].tolist(), (byte_offsets[ends] - 1).tolist()
        )
    ]
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8", len(shingles)
    )

    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    ).astype(float)
    hash_bytes = hashes.view(np.uint8).reshape(-1, 8).T
    histograms = (
        np.bincount(text_indexes * 256 + byte, minlength=256 * len(texts))
        for byte in hash_bytes
    )
    bit_counts = np.hstack(
        [histogram.reshape(-1, 256) @ byte_to_bits for histogram in histograms]
    )
    return np.packbits(2 * bit_counts > n_shingles[:, None], bitorder="little").view(
        "<i8"
    )


def _fingerprint_documents(docs: DataFrame, shingle_words: int) -> DataFrame:
    def add_fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            fingerprints = pa.array(compute_fingerprints(batch["text"], shingle_words))
            yield batch.select(ROW_KEY).append_column("fingerprint", fingerprints)

    return select_keyed_texts(docs).mapInArrow(
        add_fingerprints, "doc_id long, row_hash long, fingerprint long"
    )


def _spanning_forest(edges: np.ndarray) -> np.ndarray:
    """Reduce the edges to at most one outgoing edge per node, preserving connected components."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    roots = np.arange(len(nodes))
    endpoints = endpoints.reshape(2, -1)
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return np.stack([nodes, nodes[roots]])[:, nodes != nodes[roots]]


def _iter_spanning_forests(edge_batches: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    buffer, n_buffered = [], 0
    for edges in edge_batches:
        if edges.size:
            buffer.append(edges)
            n_buffered += edges.shape[1]
        if n_buffered >= _MAX_BUFFERED_EDGES:
            yield _spanning_forest(np.hstack(buffer))
            buffer, n_buffered = [], 0
    if buffer:
        yield _spanning_forest(np.hstack(buffer))


def _build_partition_tree(fingerprints: DataFrame, shard_size: int) -> VantageTree:
    n_points = fingerprints.count()
    n_cores = fingerprints.sparkSession.sparkContext.defaultParallelism
    target_depth = max(n_points // shard_size, n_cores - 1).bit_length()
    depth = min(
        target_depth, (n_points // (2 * _MIN_SHARD_SIZE)).bit_length(), _MAX_DEPTH
    )
    if not depth:
        return VantageTree(np.zeros(0, np.int64), depth)
    is_sampled = (
        pmod(xxhash64("fingerprint"), lit(n_points // (_SAMPLE_PER_SHARD << depth)))
        == 0
    )
    return VantageTree(
        np.sort(fingerprints.filter(is_sampled).toArrow()["fingerprint"].to_numpy()),
        depth,
    )


def find_fingerprint_edges(
    fingerprints: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Given distinct ``fingerprint`` values, return edges that form the same components as all pairs within ``max_distance``."""
    tree = _build_partition_tree(fingerprints, settings.shard_size)
    max_distance = settings.max_distance

    def assign_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for assignments in tree.visits(
                batch["fingerprint"].to_numpy(), max_distance
            ):
                yield pa.record_batch(
                    list(assignments), ["fingerprint", "shard", "visiting", "free_bits"]
                )

    def search_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Index the shard's own fingerprints, which sort first, then stream the ``visiting`` rows as probes."""
        members = [np.zeros(0, np.int64)]
        first_probes = []
        for batch in batches:
            n_members = batch["visiting"].false_count
            members.append(batch["fingerprint"][:n_members].to_numpy())
            if n_members < len(batch):
                first_probes.append(batch[n_members:])
                break
        index = HammingIndex(np.concatenate(members))
        cross_shard_pairs = (
            index.pairs_with(
                batch["fingerprint"].to_numpy(),
                batch["free_bits"].to_numpy(),
                max_distance,
            )
            for batch in chain(first_probes, batches)
        )
        for edges in _iter_spanning_forests(
            chain(
                index.pairs_within(max_distance), chain.from_iterable(cross_shard_pairs)
            )
        ):
            yield pa.record_batch(list(edges), ["fingerprint", "linked"])

    assigned = fingerprints.mapInArrow(
        assign_shards, "fingerprint long, shard int, visiting boolean, free_bits long"
    )
    shards = assigned.repartitionById(tree.n_leaves, "shard").sortWithinPartitions(
        "visiting", "fingerprint"
    )
    return shards.mapInArrow(search_shard, "fingerprint long, linked long")


def _assign_representatives(docs: DataFrame, settings: SimHashSettings) -> DataFrame:
    """Return each row key with its ``n_copies``, ``fingerprint`` and ``leader``, the key of its group's representative."""
    fingerprints = _fingerprint_documents(docs, settings.shingle_words)
    fingerprints = stage(
        fingerprints.groupBy(*ROW_KEY, "fingerprint").agg(count("*").alias("n_copies"))
    )
    components = connected_components(
        find_fingerprint_edges(
            stage(fingerprints.select("fingerprint").distinct()), settings
        )
    )
    with_components = attach(
        fingerprints.withColumn("node", col("fingerprint")), components
    )
    grouped = stage(
        with_components.withColumn("component", coalesce("component", "node")).drop(
            "node"
        )
    )
    representative = F.min(struct(isnull("doc_id").alias("unnamed"), *ROW_KEY)).alias(
        "leader"
    )
    return attach(
        grouped,
        Lookup.computed(grouped.groupBy("component").agg(representative), "component"),
    )


def group_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Add ``fingerprint`` and ``component_id``, the smallest id in the row's connected component.

    Word comparison ignores ASCII case. A text shorter than a shingle is treated as one shingle. A null
    text or one without words has fingerprint 0 and is matched normally. Rows that share an id are
    grouped by their own texts, and ``component_id`` is null only if no row in the group has an id.
    """

    def build_output_columns(annotation: Column) -> dict[str, Column]:
        return {
            "fingerprint": annotation["fingerprint"],
            "component_id": annotation["leader"]["doc_id"],
        }

    with analysis(docs.sparkSession):
        groups = RowAnnotations(
            _assign_representatives(docs, settings).select(
                *ROW_KEY, "fingerprint", "leader"
            )
        )
    return groups.added_to(docs, build_output_columns)


def drop_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Keep exactly one unchanged row with the smallest id in each group, even if that row is duplicated."""
    is_representative = col("doc_id").eqNullSafe(col("leader.doc_id")) & (
        col("row_hash") == col("leader.row_hash")
    )
    with analysis(docs.sparkSession):
        flagged = _assign_representatives(docs, settings).filter(
            ~is_representative | (col("n_copies") > 1)
        )
        flagged = stage(flagged.select(*ROW_KEY, is_representative.alias("leads")))
        duplicates = RowAnnotations(flagged)
        duplicated_representatives = RowAnnotations(flagged.filter("leads"))
    return duplicates.removed_from(docs).union(
        duplicated_representatives.picked_from(docs).dropDuplicates(["doc_id", "text"])
    )
