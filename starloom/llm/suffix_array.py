"""A suffix array for finding exact matches of test text in one shard of training text.

Texts are sequences of word ids. Id 0 is a sentinel that terminates every text and never matches.
"""

import numpy as np

from starloom.llm.batches import build_coverage_mask, sizes_to_offsets, expand_ranges


class TooManyMatchesError(Exception):
    """Raised when a search exceeds the caller's limit on matches held in memory at once."""


def sort_suffixes(word_ids: np.ndarray) -> np.ndarray:
    """Return the start offsets of the sorted suffixes, using prefix doubling on those that are still tied."""
    size = len(word_ids)
    slots = np.arange(size)
    suffixes = np.arange(size)
    prefix_length = 1
    order = np.empty(size, np.int64)
    ranks = np.empty(size, np.int64)
    keys = np.where(word_ids == 0, slots - size, word_ids)
    while len(slots):
        key_order = np.argsort(keys)
        keys = keys[key_order]
        suffixes = suffixes[key_order]
        is_group_start = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        order[slots] = suffixes
        ranks[suffixes] = np.maximum.accumulate(slots * is_group_start[:-1])
        is_tied = ~(is_group_start[:-1] & is_group_start[1:])
        slots = slots[is_tied]
        suffixes = suffixes[is_tied]
        keys = ranks[suffixes] * size + ranks[suffixes + prefix_length]
        prefix_length = 2 * prefix_length
    return order


class SuffixArray:
    """An index of the sorted suffixes of training text."""

    def __init__(self, word_ids: np.ndarray) -> None:
        self._words = word_ids
        self._order = sort_suffixes(word_ids)

    def _bisect(
        self, low: np.ndarray, high: np.ndarray, depth: int, targets: np.ndarray
    ) -> np.ndarray:
        """Binary search each range for the first suffix whose word at ``depth`` is at least the target."""
        low, high = low.copy(), high.copy()
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) // 2
            is_below = self._words[self._order[middle] + depth] < targets[active]
            low[active[is_below]], high[active[~is_below]] = (
                middle[is_below] + 1,
                middle[~is_below],
            )
        return low

    def _search(
        self, test_words: np.ndarray, starts: np.ndarray, widths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """For each test window, return the range of training suffixes that start with it."""
        low = np.zeros(len(starts), np.int64)
        high = np.full(len(starts), len(self._order))
        active, depth = np.arange(len(starts)), 0
        while len(active):
            targets = test_words[starts[active] + depth]
            low[active] = self._bisect(low[active], high[active], depth, targets)
            high[active] = self._bisect(low[active], high[active], depth, targets + 1)
            depth += 1
            active = active[(low[active] < high[active]) & (depth < widths[active])]
        return low, high

    def occurrences(
        self, test_words: np.ndarray, starts: np.ndarray, widths: np.ndarray
    ) -> np.ndarray:
        """Return each training offset where a test window starts, once even if several test texts share the window."""
        return self._order[
            build_coverage_mask(
                *self._search(test_words, starts, widths), len(self._order)
            )
        ]

    def longest_matches(
        self,
        test_words: np.ndarray,
        starts: np.ndarray,
        widths: np.ndarray,
        most: float = np.inf,
    ) -> tuple[np.ndarray, ...]:
        """Return the ``training offset, test offset, length`` of every maximal match that contains a window.

        The windows begin at ``starts``. Those of one test text must have the same width, with none skipped.
        Only the first and last window of each match are paired with an occurrence, so repetitive text on
        both sides costs the sum of their lengths rather than the product. Matches are counted before they
        are materialized, and :class:`TooManyMatchesError` is raised if the count exceeds ``most``.
        """
        low, high = self._search(test_words, starts, widths)
        has_match = low < high
        starts, widths, low, high = (
            starts[has_match],
            widths[has_match],
            low[has_match],
            high[has_match],
        )
        _, unique_indexes, window_groups = np.unique(
            widths * len(self._order) + low, return_index=True, return_inverse=True
        )
        occurrence_groups, slots = expand_ranges(
            low[unique_indexes], high[unique_indexes]
        )
        positions = self._order[slots]
        group_offsets = sizes_to_offsets((high - low)[unique_indexes])
        n_symbols = int(max(test_words.max(initial=0), self._words.max(initial=0))) + 2

        def find_match_boundaries(
            training_neighbours: np.ndarray, test_neighbours: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            """Return the window-occurrence pairs whose neighbouring words differ, sorted by alignment diagonal and position."""
            training_keys = occurrence_groups * n_symbols + training_neighbours
            key_order = np.argsort(training_keys)
            test_keys = window_groups * n_symbols + np.where(
                test_neighbours == 0, n_symbols - 1, test_neighbours
            )
            equal_starts, equal_ends = (
                np.searchsorted(training_keys[key_order], test_keys, side)
                for side in ("left", "right")
            )
            range_starts = np.append(group_offsets[window_groups], equal_ends)
            range_ends = np.append(equal_starts, group_offsets[window_groups + 1])
            if (range_ends - range_starts).sum() > most:
                raise TooManyMatchesError
            range_indexes, mismatch_indexes = expand_ranges(range_starts, range_ends)
            windows = np.tile(np.arange(len(starts)), 2)[range_indexes]
            boundary_positions = positions[key_order[mismatch_indexes]]
            diagonal_order = np.lexsort(
                (boundary_positions, boundary_positions - starts[windows])
            )
            return windows[diagonal_order], boundary_positions[diagonal_order]

        windows, first_positions = find_match_boundaries(
            self._words[positions - 1], test_words[starts - 1]
        )
        _, last_positions = find_match_boundaries(
            self._words[positions + widths[unique_indexes][occurrence_groups]],
            test_words[starts + widths],
        )
        return (
            first_positions,
            starts[windows],
            last_positions - first_positions + widths[windows],
        )
