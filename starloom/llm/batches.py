"""Vectorized processing of Arrow text batches within a task, without creating a Python object per word."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Intermediate arrays use about 30 times the memory of the input text, so batches are processed in slices.
SLICE_BYTES = 1024 * 1024

_MAX_CACHE_ENTRIES = 500_000
_MAX_CACHE_KEY_LENGTH = 32


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand half-open ranges into parallel arrays of range indices and integer values."""
    sizes = np.maximum(ends - starts, 0)
    range_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        range_indices,
        np.arange(len(range_indices))
        + (starts - sizes_to_offsets(sizes)[:-1])[range_indices],
    )


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into consecutive slices, each totalling less than ``limit`` excluding its last item."""
    starts = np.flatnonzero(np.diff(sizes_to_offsets(sizes)[:-1] // limit, prepend=-1))
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(sizes)])
    )


def slice_texts(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Group non-null texts into slices of about ``limit`` bytes, without splitting any text."""
    return slice_by_size(pc.binary_length(texts).to_numpy(), limit)


def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches into smaller ones based on the byte size of the ``text`` column."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_texts(batch["text"])
    )


def texts_to_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets in that buffer."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def buffers_to_binary_array(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets. This is the inverse of :func:`texts_to_buffers`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


@dataclass(frozen=True)
class WordBatch:
    """Flattened words of a batch of texts. The words of text ``i`` are ``values[offsets[i] : offsets[i + 1]]``."""

    values: pa.Array
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Split non-null texts on ASCII whitespace."""
        word_lists = pc.ascii_split_whitespace(texts)
        values = word_lists.flatten()
        lengths = pc.binary_length(values).to_numpy()
        offsets = word_lists.offsets.to_numpy()
        return cls(
            values.filter(lengths > 0),
            offsets - np.searchsorted(np.flatnonzero(lengths == 0), offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def totals(self, word_values: np.ndarray) -> np.ndarray:
        """Sum per-word integer values for each text."""
        return np.diff(sizes_to_offsets(word_values)[self.offsets])

    def numbered(self, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode all texts as one sequence of word ids and return it with the text offsets.

        Ids are 1-based indices into ``vocabulary``. Id 0 marks out-of-vocabulary words and terminates each text.
        """
        word_ids = pc.index_in(self.values, vocabulary).fill_null(-1).to_numpy() + 1
        return np.insert(word_ids, self.offsets[1:], 0), self.offsets + np.arange(
            len(self.offsets)
        )


def build_coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking the positions covered by any of the half-open ranges."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


class WordCache:
    """Caches the results of a single expensive function for a bounded number of short words."""

    def __init__(self, result_type: pa.DataType) -> None:
        self._result_type = result_type
        self._known: dict = {}

    def apply(self, compute: Callable[[list], list], words: pa.Array) -> pa.Array:
        """Return the result for each word, passing only the distinct cache misses to ``compute``."""
        encoded = words.dictionary_encode()
        distinct_words = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        results = list(map(self._known.get, distinct_words))
        miss_indices = [index for index, result in enumerate(results) if result is None]
        for index, result in zip(
            miss_indices, compute([distinct_words[index] for index in miss_indices])
        ):
            results[index] = result
        for index in miss_indices[: _MAX_CACHE_ENTRIES - len(self._known)]:
            if len(distinct_words[index]) <= _MAX_CACHE_KEY_LENGTH:
                self._known[distinct_words[index]] = results[index]
        return pa.array(results, self._result_type).take(encoded.indices)
