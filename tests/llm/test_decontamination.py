"""Tests that suffix array search finds every benchmark match with its full length and position."""

import random
from itertools import product

import numpy as np
import pytest

from starloom.llm import decontamination, jobs
from starloom.llm.decontamination import drop_contaminated, find_contamination
from starloom.llm.suffix_array import SuffixArray, TooManyMatchesError, sort_suffixes
from starloom.sources.tables import create_small_dataframe
from tests.helpers import assert_same_rows
from tests.llm.brute_force import find_benchmark_matches, tokenize_normalized
from tests.llm.corpus import create_documents_df, read_rows, sha256


def test_benchmark_hits_match_brute_force(spark, corpus):
    rows = read_rows(corpus)
    items = read_rows(corpus, "benchmark", ["item_id", "text"])
    expected = [
        (
            doc_id,
            len(tokenize_normalized(text)),
            len(positions),
            len(item_ids),
            sha256(",".join(sorted(map(str, item_ids)))),
            bool(positions),
        )
        for (doc_id, text), (positions, item_ids) in zip(
            rows, find_benchmark_matches(rows, items)
        )
    ]
    assert_same_rows(jobs.benchmark_hits(spark, corpus).drop("longest_match"), expected)


def test_suffix_comparison_stops_at_text_boundary():
    rng = random.Random(3)
    words = [*rng.choices([0, 1, 2], [1, 20, 5], k=500), *[1] * 100, 0]
    order = sort_suffixes(np.array(words)).tolist()
    assert order == sorted(
        range(len(words)),
        key=lambda start: (words[start : words.index(0, start)], start),
    )


def _find_maximal_matches(
    words: list[str], item_id: str | None, item_words: list[str], window: int
) -> list[tuple]:
    matches = []
    for start, item_start in product(range(len(words)), range(len(item_words))):
        is_equal = [
            word == item_word
            for word, item_word in zip(words[start:], item_words[item_start:])
        ]
        length = [*is_equal, False].index(False)
        if length >= min(window, len(item_words)) and not (
            start and item_start and words[start - 1] == item_words[item_start - 1]
        ):
            matches.append((start, length, item_id, item_start))
    return matches


@pytest.mark.parametrize("block_bytes", [150, 10**6])
def test_finds_all_maximal_matches_in_repetitive_text(spark, block_bytes):
    rng = random.Random(9)

    def random_text(word_limit: int) -> str:
        return " ".join(rng.choices("abc", [6, 3, 1], k=rng.randrange(word_limit)))

    rows = [(i, random_text(40)) for i in range(60)] + [
        (60, "a " * 50),
        (61, "z a a a z"),
    ]
    items = [(f"item {i}", random_text(14)) for i in range(10)] + [(None, "a " * 9)]
    benchmark_df = create_small_dataframe(
        spark, items * 2, "item_id string, text string"
    )
    actual = find_contamination(
        create_documents_df(spark, rows), benchmark_df, 4, block_bytes
    ).collect()
    assert len(actual) == len(rows)
    for row in actual:
        words = row.text.split()
        expected = [
            match
            for item_id, text in items
            for match in _find_maximal_matches(words, item_id, text.split(), 4)
        ]
        assert sorted(map(tuple, row.matches), key=repr) == sorted(expected, key=repr)
        assert row.longest_match == max(
            (length for _, length, _, _ in expected), default=0
        )
        assert row.n_hit == len(
            {
                start + offset
                for start, length, _, _ in expected
                for offset in range(length)
            }
        )
    decontaminated_df = drop_contaminated(
        create_documents_df(spark, rows), benchmark_df, 4, block_bytes
    )
    assert_same_rows(
        decontaminated_df, [(row.doc_id, row.text) for row in actual if not row.matches]
    )


def test_batched_search_finds_all_matches_when_items_share_a_prefix(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "_MATCHES_AT_ONCE", 50)
    items = [(i, f"answer the question q{i}") for i in range(40)]
    rows = [(i, "please answer the question now " * (i % 3)) for i in range(90)] + [
        (None, None)
    ]
    docs_df = create_documents_df(spark, rows).coalesce(1)
    benchmark_df = create_small_dataframe(spark, items, "item_id long, text string")
    actual = find_contamination(docs_df, benchmark_df, window=3).collect()
    expected = [(doc_id, 40 * (text or "").count("answer")) for doc_id, text in rows]
    assert_same_rows([(row.doc_id, len(set(row.matches))) for row in actual], expected)
    assert_same_rows(
        drop_contaminated(docs_df, benchmark_df, window=3),
        [row for row in rows if not row[1]],
    )


def test_occurrences_locates_frequent_ngram_without_enumerating_pairs():
    words = np.tile([1, 2, 0], 100_000)
    starts = np.arange(0, 300_000, 3)
    suffix_array = SuffixArray(words)
    widths = np.full(len(starts), 2)
    assert np.array_equal(
        np.sort(suffix_array.occurrences(words, starts, widths)), starts
    )
    with pytest.raises(TooManyMatchesError):
        suffix_array.longest_matches(words, starts, widths, most=10**6)


def test_empty_benchmark_flags_no_documents(spark):
    result_df = find_contamination(
        create_documents_df(spark, [(1, "a-b")]),
        create_small_dataframe(spark, [], "item_id long, text string"),
    )
    assert result_df.collect() == [(1, "a-b", 2, [], 0, 0, False)]
