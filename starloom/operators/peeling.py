"""The k-core of the bipartite user-movie rating graph, computed by iterative peeling."""

import logging
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit

from starloom.functions.records import union_with_label
from starloom.operators.features import count_by_key
from starloom.operators.lookup import Lookup, attach
from starloom.operators.summaries import LOW_COUNT_THRESHOLD
from starloom.sources.scratch import checkpoint, stage, temporary_tables
from starloom.sources.tables import OTHER_ENTITY, USER_MOVIE_KEY, ENTITY_ID_COLUMNS

_log = logging.getLogger(__name__)

# After this many rounds, assume removals are cascading along chains of nodes just above the threshold.
_SIMPLE_PEEL_ROUNDS = 6

# A node is at risk if losing at most this many edges would remove it.
_AT_RISK_MARGIN = 3


def _build_side_lookups(nodes: DataFrame, condition: Column) -> dict[str, Lookup]:
    """Build a lookup of matching nodes for each side that has any, keyed by that side's id column."""
    matching = nodes.filter(condition)
    return {
        side: Lookup(
            matching.filter(col("side") == side).withColumnRenamed(
                "id", ENTITY_ID_COLUMNS[side]
            ),
            (ENTITY_ID_COLUMNS[side],),
            n_rows,
        )
        for side, n_rows in matching.groupBy("side").count().collect()
    }


def _compute_degree_deltas(edges: DataFrame, removals: dict[str, Lookup]) -> DataFrame:
    """Return each node's degree delta: the negated count of its edges to nodes being removed."""
    deltas = {}
    for side, ids in removals.items():
        other_side = OTHER_ENTITY[side]
        removed_edges = attach(edges, ids.select(), how="left_semi")
        deltas[other_side] = removed_edges.groupBy(
            col(ENTITY_ID_COLUMNS[other_side]).alias("id")
        ).agg((-count("*")).alias("n_core_pairs"))
    return union_with_label(deltas, "side")


def _peel_partition(edges: pa.Table, threshold: int) -> Iterator[pa.RecordBatch]:
    """Peel one partition's edges until convergence and yield the nodes to remove."""
    sides = []
    for side, key in ENTITY_ID_COLUMNS.items():
        ids, first_edge, node_index = np.unique(
            edges[key].to_numpy(), return_index=True, return_inverse=True
        )
        sides.append(
            (side, ids, node_index, edges[f"{side}_pairs"].to_numpy()[first_edge])
        )
    active_mask = np.ones(edges.num_rows, dtype=bool)
    while (
        drop_mask := active_mask
        & np.any(
            [degrees[node_index] <= threshold for _, _, node_index, degrees in sides],
            axis=0,
        )
    ).any():
        active_mask &= ~drop_mask
        for _, _, node_index, degrees in sides:
            np.subtract.at(degrees, node_index[drop_mask], 1)
    for side, ids, _, degrees in sides:
        removed_ids = ids[degrees <= threshold]
        yield pa.record_batch(
            {"side": pa.repeat(side, len(removed_ids)), "id": removed_ids}
        )


def _find_cascading_removals(
    edges: DataFrame, nodes: DataFrame, threshold: int
) -> DataFrame | None:
    """Find nodes that later rounds are guaranteed to remove, by peeling locally within each partition.

    Only edges between two at-risk nodes are considered. A task sees a subset of them, so it may miss
    a removal, which a later round then finds, but it never produces a false positive.
    """
    at_risk = _build_side_lookups(
        nodes, col("n_core_pairs") <= threshold + _AT_RISK_MARGIN
    )
    if len(at_risk) < len(ENTITY_ID_COLUMNS):
        return None
    degree_lookups = (
        ids.select(**{f"{side}_pairs": "n_core_pairs"}) for side, ids in at_risk.items()
    )

    def peel_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if edge_batches := list(batches):
            yield from _peel_partition(pa.Table.from_batches(edge_batches), threshold)

    return (
        attach(edges, *degree_lookups, how="inner")
        .hint("rebalance")
        .mapInArrow(peel_batches, "side string, id long")
    )


def dense_core(ratings: DataFrame, threshold: int = LOW_COUNT_THRESHOLD) -> DataFrame:
    """Return ``side, id, n_pairs, n_core_pairs`` for the largest subgraph in which every degree exceeds ``threshold``.

    Low-degree nodes are removed in rounds until none remain. The edges (distinct user-movie pairs) are staged
    once and only scanned afterwards. Each round rewrites just the table of remaining nodes and their degrees.
    """
    with temporary_tables(ratings.sparkSession):
        return _peel(stage(ratings.select(*USER_MOVIE_KEY).distinct()), threshold)


def _peel(edges: DataFrame, threshold: int) -> DataFrame:
    degrees = union_with_label(
        {
            side: count_by_key(edges, key).toDF("id", "n_pairs")
            for side, key in ENTITY_ID_COLUMNS.items()
        },
        "side",
    )
    nodes = checkpoint(degrees.withColumn("n_core_pairs", col("n_pairs")))
    n_rounds = 0
    while removals := _build_side_lookups(nodes, col("n_core_pairs") <= threshold):
        n_rounds += 1
        _log.info(
            "wave %d removes %d ids",
            n_rounds,
            sum(ids.n_rows for ids in removals.values()),
        )
        deltas = _compute_degree_deltas(edges, removals)
        if (
            n_rounds > _SIMPLE_PEEL_ROUNDS
            and (
                cascading_removals := _find_cascading_removals(edges, nodes, threshold)
            )
            is not None
        ):
            deltas = deltas.unionByName(
                cascading_removals.withColumn("n_core_pairs", lit(-_AT_RISK_MARGIN))
            )
        nodes = checkpoint(
            nodes.filter(col("n_core_pairs") > threshold)
            .unionByName(deltas, allowMissingColumns=True)
            .groupBy("side", "id")
            .agg(
                F.max("n_pairs").alias("n_pairs"),
                F.sum("n_core_pairs").alias("n_core_pairs"),
            )
            .filter(isnotnull("n_pairs"))
        )
    return nodes
