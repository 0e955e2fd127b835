"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

Each node is merged into the node with the lowest hash among itself and its neighbours. Reseeding the
hash at each level shrinks the graph by a constant factor, even along chains, so the number of levels is
logarithmic. To avoid skew, high-degree nodes are only processed in partial aggregations or salted joins.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from starloom.operators.lookup import Lookup, attach
from starloom.sources.scratch import checkpoint


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    valid_edges = edges.toDF("low", "high").filter(col("low") != col("high"))
    return checkpoint(
        valid_edges.select(least("low", "high"), greatest("low", "high"))
        .toDF("low", "high")
        .distinct()
    )


def _compute_merges(edges: DataFrame, level: int) -> Lookup:
    """Map each ``node`` to the ``component`` it merges into at the given contraction level."""
    seed = lit(level)
    candidate = when(
        xxhash64(seed, "low") <= xxhash64(seed, "high"), col("low")
    ).otherwise(col("high"))
    candidates_df = edges.select(
        explode(array("low", "high")).alias("node"), candidate.alias("choice")
    )
    min_hash_node = min_by("choice", xxhash64(seed, "choice")).alias("component")
    return Lookup.computed(candidates_df.groupBy("node").agg(min_hash_node), "node")


def _rename_merge_columns(merges: Lookup, node_col: str, component_col: str) -> Lookup:
    return replace(
        merges, rows=merges.rows.toDF(node_col, component_col), keys=(node_col,)
    )


def connected_components(edges: DataFrame) -> Lookup:
    """Return ``node, component`` for each non-isolated node. Each component is labelled by one of its nodes.

    ``edges`` must have two columns of the same type. Edge direction, duplicates, self-loops and edges
    with a null endpoint are ignored.
    """
    remaining_edges = _deduplicate_edges(edges)
    merges_by_level = []
    while not merges_by_level or not remaining_edges.isEmpty():
        merges = _compute_merges(remaining_edges, len(merges_by_level))
        merges_by_level.append(merges)
        relabelled_edges = attach(
            remaining_edges,
            _rename_merge_columns(merges, "low", "new_low"),
            _rename_merge_columns(merges, "high", "new_high"),
        )
        remaining_edges = _deduplicate_edges(
            relabelled_edges.select("new_low", "new_high")
        )
    labels = merges_by_level.pop()
    for merges in reversed(merges_by_level):
        joined_df = attach(
            merges.rows, _rename_merge_columns(labels, "component", "final")
        )
        labels = Lookup.computed(
            joined_df.select("node", coalesce("final", "component").alias("component")),
            "node",
        )
    return labels
