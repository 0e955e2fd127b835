"""Vantage-point trees over 64-bit fingerprints under Hamming distance (Yianilos, 1993)."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from starloom.llm.batches import sizes_to_offsets, slice_by_size, expand_ranges

_N_DISTANCES = 65
_LEAF_SIZE = 8
_ALL_BITS = -1

# Maximum number of search paths or comparisons per batch, regardless of fingerprint density.
_STEP_SIZE = 1 << 15


def _popcount(bits: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bits.view(np.uint64)).view(np.int8)


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the number of differing bits between signed 64-bit fingerprints."""
    return _popcount(left ^ right)


class NodeVisits(NamedTuple):
    """Query points and their current tree nodes.

    ``visiting`` flags points off the path to their own leaf. Neighbours under a node can differ only in ``free_bits``.
    """

    points: np.ndarray
    nodes: np.ndarray
    visiting: np.ndarray
    free_bits: np.ndarray


class VantageTree:
    """A complete binary tree. Each node partitions points by whether they lie within a radius of its centre."""

    def __init__(self, points: np.ndarray, depth: int) -> None:
        self.depth, self.n_leaves = depth, 1 << depth
        self._centres = np.zeros(self.n_leaves, np.int64)
        self._radii = np.zeros(self.n_leaves, np.int8)
        nodes = np.ones(len(points), np.int64)
        rng = np.random.default_rng(0)
        for width in (1 << level for level in range(depth)):
            shuffled = rng.permutation(len(points))
            self._centres[nodes[shuffled]] = points[shuffled]
            distances = hamming_distance(points, self._centres[nodes])
            histogram = np.bincount(
                (nodes - width) * _N_DISTANCES + distances,
                minlength=width * _N_DISTANCES,
            )
            cumulative_counts = histogram.reshape(width, _N_DISTANCES).cumsum(
                axis=1, dtype=np.int32
            )
            self._radii[width : 2 * width] = np.abs(
                2 * cumulative_counts - cumulative_counts[:, -1:]
            ).argmin(axis=1)
            nodes = 2 * nodes + (distances > self._radii[nodes])

    def home(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the leaf that each point belongs to."""
        nodes = np.ones(len(points), np.int64)
        for _ in range(self.depth):
            nodes = 2 * nodes + (
                hamming_distance(points, self._centres[nodes]) > self._radii[nodes]
            )
        return nodes - self.n_leaves

    def _descend(self, visits: NodeVisits, max_distance: int) -> NodeVisits:
        """Advance each point to its child node, and also to the sibling if that could contain a neighbour.

        By the triangle inequality, crossing requires a point within ``max_distance`` of the boundary. Flipping
        a bit away from the boundary costs two extra bits. If the bound does not allow that, every differing bit
        must move towards the boundary. A crossing thus halves the free bits, so a path is pruned after about
        six crossings, regardless of tree depth.
        """
        points, nodes, visiting, free_bits = visits
        diff_bits = points ^ self._centres[nodes]
        margins = _popcount(diff_bits) - self._radii[nodes]
        outside = margins > 0
        min_flips = np.maximum(margins, 1 - margins)
        children = 2 * nodes + outside

        candidates = np.flatnonzero((min_flips <= max_distance) & (outside | visiting))
        crossing_bits = free_bits[candidates] & np.where(
            outside[candidates], diff_bits[candidates], ~diff_bits[candidates]
        )
        next_free_bits = np.where(
            min_flips[candidates] + 2 > max_distance,
            crossing_bits,
            free_bits[candidates],
        )
        can_cross = _popcount(crossing_bits) >= min_flips[candidates]
        crossing = candidates[can_cross]
        sibling_visits = (
            points[crossing],
            children[crossing] ^ 1,
            np.ones(len(crossing), bool),
            next_free_bits[can_cross],
        )
        return NodeVisits(
            *map(
                np.concatenate,
                zip((points, children, visiting, free_bits), sibling_visits),
            )
        )

    def visits(
        self, points: np.ndarray, max_distance: int, free_bits: np.ndarray | None = None
    ) -> Iterator[NodeVisits]:
        """Yield batches pairing each point with its own leaf and any other leaves to search, indexed from 0.

        Only one of two neighbours needs to cross the boundary between them, so a point branches off its own path
        only into inner subtrees. It is then marked ``visiting`` and can cross in both directions. Each pair is thus
        compared in exactly one leaf. Points with ``free_bits`` from a parent tree start out as ``visiting``.
        """
        visiting = np.full(len(points), free_bits is not None)
        free_bits = np.full(len(points), _ALL_BITS) if free_bits is None else free_bits
        stack = [
            (0, NodeVisits(points, np.ones(len(points), np.int32), visiting, free_bits))
        ]
        while stack:
            level, visits = stack.pop()
            if level == self.depth:
                yield visits._replace(nodes=visits.nodes - self.n_leaves)
                continue
            child_visits = self._descend(visits, max_distance)
            batches = (
                np.array_split(column, len(column) // _STEP_SIZE + 1)
                for column in child_visits
            )
            stack.extend([(level + 1, NodeVisits(*batch)) for batch in zip(*batches)])


class HammingIndex:
    """An index of distinct fingerprints, grouped by leaf in a dedicated vantage-point tree."""

    def __init__(self, fingerprints: np.ndarray) -> None:
        self._tree = VantageTree(
            fingerprints, depth=(len(fingerprints) // _LEAF_SIZE).bit_length()
        )
        leaves = self._tree.home(fingerprints)
        self._members = fingerprints[np.argsort(leaves)]
        self._offsets = sizes_to_offsets(
            np.bincount(leaves, minlength=self._tree.n_leaves)
        )

    def pairs_within(self, max_distance: int) -> Iterator[np.ndarray]:
        """Yield each pair of indexed fingerprints within ``max_distance`` bits once, in batches of shape (2, n)."""
        return self._search(
            self._tree.visits(self._members, max_distance), max_distance
        )

    def pairs_with(
        self, queries: np.ndarray, free_bits: np.ndarray, max_distance: int
    ) -> Iterator[np.ndarray]:
        """Like :meth:`pairs_within`, but match external ``queries``, given their ``free_bits`` from the parent tree."""
        return self._search(
            self._tree.visits(queries, max_distance, free_bits), max_distance
        )

    def _search(
        self, visits: Iterator[NodeVisits], max_distance: int
    ) -> Iterator[np.ndarray]:
        for points, leaves, visiting, _ in visits:
            starts = self._offsets[leaves]
            ends = self._offsets[leaves + 1]
            for chunk in slice_by_size(ends - starts, _STEP_SIZE):
                query_indices, member_indices = expand_ranges(
                    starts[chunk], ends[chunk]
                )
                query = points[chunk][query_indices]
                member = self._members[member_indices]
                matches = np.flatnonzero(
                    hamming_distance(query, member) <= max_distance
                )
                matches = matches[
                    visiting[chunk][query_indices[matches]]
                    | (query[matches] < member[matches])
                ]
                yield np.stack([query[matches], member[matches]])
