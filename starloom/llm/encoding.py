"""Encode texts as token ids using a tokenizer file from the ``tokenizers`` library."""

import json
import os
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from starloom.llm.batches import (
    WordCache,
    buffers_to_binary_array,
    sizes_to_offsets,
    texts_to_buffers,
)

TOKEN_DTYPE = np.dtype("<u4")

# Leading bytes of UTF-8 whitespace characters, plus control codes.
_POSSIBLE_WHITESPACE_BYTES = bytes([*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])

_WORDS_PER_CALL = 256


def _splits_before_words(config: dict) -> bool:
    """Check for a plain byte-level BPE tokenizer, which always splits before a word's leading space."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    return (
        (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not (config.get("normalizer") or pre_tokenizer.get("add_prefix_space"))
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and all(token["special"] for token in config["added_tokens"])
    )


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Mark boundaries no plain byte-level BPE token spans: before a word's leading space and after an ASCII word."""
    is_alphanumeric = np.array(
        [chr(code).isalnum() and code < 128 for code in range(256)]
    )[data]
    space_indices = np.flatnonzero(data[:-1] == ord(" "))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[space_indices] = np.isin(
        data[space_indices + 1], list(_POSSIBLE_WHITESPACE_BYTES), invert=True
    )
    is_boundary[1:-1] |= is_alphanumeric[:-1] & ~is_alphanumeric[1:] & (data[1:] < 128)
    return is_boundary


class Encoder:
    """Encodes texts without adding special tokens. Special token strings in the input are treated as plain text.

    If the tokenizer encodes words independently, results are cached to avoid re-encoding repeated words.
    """

    def __init__(self, tokenizer_json: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(tokenizer_json)
        self._memo = (
            WordCache(pa.large_binary()) if _splits_before_words(config) else None
        )
        if self._memo:
            vocabulary = config["model"]["vocab"]
            self._token_bytes = np.bincount(
                list(vocabulary.values()), list(map(len, vocabulary))
            ).astype(np.int64)

    def _encode_texts(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        id_lists = [
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in texts
        ]
        return np.fromiter(
            chain.from_iterable(id_lists), TOKEN_DTYPE
        ), sizes_to_offsets(list(map(len, id_lists)))

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        """Encode words in concatenated batches, then split the ids by word using token byte lengths."""
        batch_starts = [
            index
            for index, word in enumerate(words)
            if index % _WORDS_PER_CALL == 0
            or word[:1] != b" "
            or word[1:2] in _POSSIBLE_WHITESPACE_BYTES
        ]
        ids, _ = self._encode_texts(
            [
                b"".join(words[start:end]).decode()
                for start, end in pairwise([*batch_starts, len(words)])
            ]
        )
        word_offsets = np.searchsorted(
            sizes_to_offsets(self._token_bytes[ids]),
            sizes_to_offsets(list(map(len, words))),
        )
        data = ids.tobytes()
        return [
            data[start:end]
            for start, end in pairwise((word_offsets * TOKEN_DTYPE.itemsize).tolist())
        ]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts, returning the concatenated token ids and the text offsets."""
        if not self._memo:
            return self._encode_texts(texts.to_pylist())
        data, text_offsets = texts_to_buffers(texts)
        is_boundary = _find_word_boundaries(data)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        ids, word_offsets = texts_to_buffers(
            self._memo.apply(
                self._encode_words, buffers_to_binary_array(data, boundaries)
            )
        )
        return (
            ids.view(TOKEN_DTYPE),
            word_offsets[np.searchsorted(boundaries, text_offsets)]
            // TOKEN_DTYPE.itemsize,
        )
