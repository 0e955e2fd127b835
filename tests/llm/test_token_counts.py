"""Tests that the automaton's token counts match greedy longest-match tokenization."""

import random

import pytest
from tokenizers import Tokenizer
from tokenizers.models import WordPiece

from starloom.llm import jobs
from starloom.llm.token_counts import PieceCounter, count_tokens, load_vocabulary
from tests.helpers import assert_same_rows
from tests.llm.corpus import create_documents_df, read_rows, split_words


def _count_tokens_greedily(word: str, vocabulary: set[str]) -> int:
    start, n_tokens = 0, 0
    while start < len(word):
        prefix = "##" * (start > 0)
        ends = range(min(start + 20, len(word)), start, -1)
        if not (
            start := next(
                (end for end in ends if prefix + word[start:end] in vocabulary), 0
            )
        ):
            return 0
        n_tokens += 1
    return n_tokens


def _build_wordpiece_model(vocabulary: list[str]) -> WordPiece:
    return WordPiece(
        {token: token_id for token_id, token in enumerate(["?", *vocabulary])},
        unk_token="?",
    )


def test_token_counts_match_brute_force(spark, corpus):
    vocabulary = set(
        load_vocabulary(jobs.get_tokenizer_path(jobs.WORD_PIECE_TOKENIZER))
    )
    expected = []
    for doc_id, text in read_rows(corpus):
        counts = [
            _count_tokens_greedily(word, vocabulary) for word in split_words(text)
        ]
        expected.append(
            (doc_id, len(counts), sum(counts) + counts.count(0), counts.count(0))
        )
    assert_same_rows(jobs.word_piece_counts(spark, corpus), expected)


def test_token_counts_match_tokenizers_library_on_random_vocabularies():
    rng = random.Random(4)

    def random_word(max_length: int) -> str:
        return "".join(rng.choices("abé", k=rng.randint(1, max_length)))

    for _ in range(300):
        vocabulary = sorted(
            {rng.choice(["", "##"]) + random_word(4) for _ in range(rng.randrange(40))}
        )
        counter, model = PieceCounter(vocabulary), _build_wordpiece_model(vocabulary)
        for word in (random_word(12) for _ in range(30)):
            assert counter.count(word) == sum(
                token.value != "?" for token in model.tokenize(word)
            )


def test_greedy_matching_does_not_backtrack(spark):
    docs_df = create_documents_df(
        spark, [(1, "abcd abc ##cd"), (2, "a" + "bcd" * 100_000), (3, None)]
    )
    counts_df = count_tokens(docs_df, ["a", "abc", "##bcd", "##cd", "##dbc"]).drop(
        "text"
    )
    assert sorted(counts_df.collect()) == [(1, 3, 3, 2), (2, 1, 1, 1), (3, 0, 0, 0)]


def test_loads_vocabulary_from_text_and_tokenizer_files(tmp_path):
    (tmp_path / "pieces.txt").write_text("?\nun\n##do\n")
    Tokenizer(_build_wordpiece_model(["un", "##do"])).save(
        str(tmp_path / "pieces.json")
    )
    assert (
        load_vocabulary(tmp_path / "pieces.txt")
        == load_vocabulary(tmp_path / "pieces.json")
        == ["?", "un", "##do"]
    )
    with pytest.raises(ValueError, match="no word-piece vocabulary"):
        load_vocabulary(jobs.get_tokenizer_path(jobs.PACKING_TOKENIZER))
