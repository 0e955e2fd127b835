"""Count greedy longest-match WordPiece tokens in linear time, without materializing them.

The vocabulary is compiled into a trie with failure links (Song et al., "Fast WordPiece Tokenization", 2021).
When a character has no transition, matching resumes at the node's failure link, and a precomputed
count gives the number of tokens emitted along the way. Matching never backtracks.
"""

import json
from collections import deque
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from starloom.llm.batches import WordCache, WordBatch, slice_texts
from starloom.llm.columns import (
    extract_fields,
    evaluate_once,
    text_or_empty,
    expand_column,
    unique_column_name,
)

CONTINUATION_PREFIX = "##"
MAX_VOCABULARY_CHARS = 4_000_000

_COUNT_COLUMNS = ("n_words", "n_tokens", "n_unknown")
_WORD_START_MARKER = "▁"
_WORD_ROOT, _CONTINUATION_ROOT = 0, 1


def load_vocabulary(path: str) -> list[str]:
    """Load word pieces from a text file (one per line), a WordPiece ``.json`` or a SentencePiece ``.model``.

    SentencePiece marks word-initial pieces, so unmarked ones become continuations. Single characters serve as both.
    """
    file = Path(path)
    if file.suffix == ".json":
        model = json.loads(file.read_text("utf-8"))["model"]
        if model.get("continuing_subword_prefix") != CONTINUATION_PREFIX:
            raise ValueError(f"{path} holds no word-piece vocabulary")
        return list(model["vocab"])
    if file.suffix != ".model":
        return [line for line in file.read_text("utf-8").split("\n") if line]
    model = sentencepiece.SentencePieceProcessor(model_file=str(file))
    special_checks = (model.is_control, model.is_unknown, model.is_byte)
    pieces = [
        model.id_to_piece(index)
        for index in range(len(model))
        if not any(check(index) for check in special_checks)
    ]
    converted = [
        (
            piece[1:]
            if piece.startswith(_WORD_START_MARKER)
            else CONTINUATION_PREFIX + piece
        )
        for piece in pieces
    ]
    return [piece for piece in converted if piece] + [
        piece for piece in pieces if len(piece) == 1
    ]


class PieceCounter:
    """Token-counting automaton for a vocabulary whose continuation pieces are prefixed with ``##``."""

    def __init__(self, vocabulary: Iterable[str]) -> None:
        self._children: list[dict[str, int]] = [{}, {}]
        terminal_nodes = {self._insert(piece) for piece in vocabulary}
        self._fallback: list[int | None] = [None] * len(self._children)
        self._n_popped = [0] * len(self._children)
        queue = deque([_WORD_ROOT, _CONTINUATION_ROOT])
        while queue:
            parent = queue.popleft()
            for character, node in self._children[parent].items():
                queue.append(node)
                if node in terminal_nodes:
                    self._fallback[node], self._n_popped[node] = _CONTINUATION_ROOT, 1
                else:
                    self._fallback[node], self._n_popped[node] = self._failure(
                        parent, character
                    )

    def _insert(self, piece: str) -> int:
        is_continuation = (
            piece.startswith(CONTINUATION_PREFIX) and piece != CONTINUATION_PREFIX
        )
        node = _CONTINUATION_ROOT if is_continuation else _WORD_ROOT
        for character in (
            piece.removeprefix(CONTINUATION_PREFIX) if is_continuation else piece
        ):
            node = self._children[node].setdefault(character, len(self._children))
            if node == len(self._children):
                self._children.append({})
        return node

    def _failure(self, parent: int, character: str) -> tuple[int | None, int]:
        """Compute the failure link and pop count of a non-terminal child by following its parent's failure links."""
        node = self._fallback[parent]
        n_popped = self._n_popped[parent]
        while node is not None and character not in self._children[node]:
            node, n_popped = self._fallback[node], n_popped + self._n_popped[node]
        return (
            (None, 0) if node is None else (self._children[node][character], n_popped)
        )

    def count(self, word: str) -> int:
        """Return the number of pieces in ``word``, or 0 if greedy matching fails."""
        children = self._children
        fallback = self._fallback
        n_popped = self._n_popped
        node, n_pieces = _WORD_ROOT, 0
        for character in word:
            while (next_node := children[node].get(character)) is None:
                n_pieces += n_popped[node]
                if (node := fallback[node]) is None:
                    return 0
            node = next_node
        while node != _CONTINUATION_ROOT:
            n_pieces += n_popped[node]
            if (node := fallback[node]) is None:
                return 0
        return n_pieces


def count_tokens(docs: DataFrame, vocabulary: list[str]) -> DataFrame:
    """Add ``n_words``, ``n_tokens`` and ``n_unknown`` columns without a shuffle.

    Words are split on ASCII whitespace and have no length limit. A word that cannot be tokenized
    counts as one unknown token. All three counts are 0 for null or empty text.
    """
    if sum(map(len, vocabulary)) > MAX_VOCABULARY_CHARS:
        raise ValueError(
            f"a vocabulary of over {MAX_VOCABULARY_CHARS} characters is too large to broadcast"
        )
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)

    @arrow_udf(", ".join(f"{name} long" for name in _COUNT_COLUMNS))
    def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = PieceCounter(broadcast_vocab.value)
        cache = WordCache(pa.int64())

        def count_slice(texts: pa.Array) -> pa.Array:
            words = WordBatch.of(texts)
            n_pieces = cache.apply(
                lambda uncached: list(map(counter.count, uncached)), words.values
            ).to_numpy()
            totals = [
                words.counts,
                words.totals(np.maximum(n_pieces, 1)),
                words.totals(n_pieces == 0),
            ]
            return pa.StructArray.from_arrays(totals, _COUNT_COLUMNS)

        for texts in batches:
            yield from (count_slice(texts[chunk]) for chunk in slice_texts(texts))

    temp_col = unique_column_name(docs)
    return expand_column(
        docs.withColumn(
            temp_col, evaluate_once(count_tokens_udf(make_valid_utf8(text_or_empty())))
        ),
        temp_col,
        extract_fields(*_COUNT_COLUMNS),
    )
