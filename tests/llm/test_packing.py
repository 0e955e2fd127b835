"""Tests that sequence packing preserves all tokens, respects capacity and is optimal on small inputs."""

import random
import zlib
from collections import defaultdict
from itertools import accumulate, chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from starloom.llm import jobs
from starloom.llm.bin_completion import best_fit_decreasing, complete_bins
from starloom.llm.encoding import TOKEN_DTYPE, Encoder
from starloom.llm.packing import PackingSettings, assemble_sequences, pack_documents
from tests.helpers import assert_same_rows
from tests.llm.brute_force import pieces, tokenizer
from tests.llm.corpus import create_documents_df, generate_text, read_rows


def test_pieces_match_brute_force_and_pack_contiguously_within_best_fit_bound(
    spark, corpus
):
    packed_rows = jobs.packed_pieces(spark, corpus).collect()
    expected = [
        (*location, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for *location, ids in pieces(read_rows(corpus))
    ]
    assert_same_rows([row[:5] for row in packed_rows], expected)
    sequences = defaultdict(list)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        sequences[row.sequence_id].append(row)
    for sequence_rows in sequences.values():
        *offsets, end = accumulate((row.length for row in sequence_rows), initial=0)
        assert [row.offset for row in sequence_rows] == offsets and end <= 1024
    assert len(sequences) <= len(
        best_fit_decreasing([row.length for row in packed_rows], 1024)
    )


def test_documents_round_trip_through_sharded_packing(spark):
    rng = random.Random(3)
    rows = [(doc_id, generate_text(rng, rng.randrange(30))) for doc_id in range(300)]
    tokenizer_path = jobs.get_tokenizer_path(jobs.PACKING_TOKENIZER)
    packed_df = pack_documents(
        create_documents_df(spark, rows),
        tokenizer_path,
        2,
        PackingSettings(capacity=64, shard_pieces=50),
    )
    actual = [
        (
            piece.doc_id,
            piece.piece,
            np.frombuffer(row.ids, TOKEN_DTYPE)[piece.offset :][
                : piece.length
            ].tolist(),
        )
        for row in assemble_sequences(packed_df).collect()
        for piece in row.pieces
    ]
    assert sorted(actual) == [
        (doc_id, piece_index, ids) for doc_id, piece_index, _, ids in pieces(rows, 64)
    ]


def _compute_min_bins(
    sizes: list[int], free_space: tuple[int, ...], capacity: int
) -> int:
    if not sizes:
        return len(free_space)
    size, *remaining_sizes = sizes
    candidate_bins = (
        (i, space) for i, space in enumerate((*free_space, capacity)) if space >= size
    )
    next_states = {
        (*free_space[:i], space - size, *free_space[i + 1 :])
        for i, space in candidate_bins
    }
    return min(
        _compute_min_bins(remaining_sizes, state, capacity) for state in next_states
    )


def test_bin_completion_is_optimal_on_small_inputs_and_can_beat_best_fit():
    rng, n_improved = random.Random(1), 0
    for _ in range(1500):
        capacity = rng.choice([1, 7, 20, 100])
        low, high = rng.choice([(1, capacity), (capacity // 5 + 1, capacity // 2 + 1)])
        sizes = [rng.randint(low, high) for _ in range(rng.choice([0, 1, 4, 8, 9, 9]))]
        bins = complete_bins(sizes, capacity, patience=10**6)
        assert sorted(chain(*bins)) == sorted(sizes) and all(
            sum(items) <= capacity for items in bins
        )
        assert len(bins) == _compute_min_bins(sizes, (), capacity)
        n_improved += len(bins) < len(best_fit_decreasing(sizes, capacity))
    assert n_improved >= 10


def test_zero_search_budget_falls_back_to_best_fit():
    sizes = [5, 4, 4, 3, 2, 2]
    assert (
        complete_bins(sizes, 10, patience=0)
        == best_fit_decreasing(sizes, 10)
        == [(5, 4), (4, 3, 2), (2,)]
    )
    assert sorted(map(sorted, complete_bins(sizes, 10, patience=100))) == [
        [2, 3, 5],
        [2, 4, 4],
    ]


@pytest.mark.parametrize("name", [jobs.PACKING_TOKENIZER, "word_bpe_49k.json"])
def test_encoder_matches_tokenizer_on_mixed_whitespace(name):
    rng = random.Random(7)
    fragments = [
        *"    \n\t\r\x00\x1c\x85\xa0\u1680\u2003\u2028\u3000'a7!.é€😀",
        "'s",
        "the",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(3000)]
    ids, offsets = Encoder(
        Path(jobs.get_tokenizer_path(name)).read_text("utf-8")
    ).encode(pa.array(texts))
    actual = [ids[start:end].tolist() for start, end in pairwise(offsets)]
    assert actual == [
        tokenizer(name).encode(text, add_special_tokens=False).ids for text in texts
    ]
