"""Brute-force Python reference implementations of the corpus operators. Rows are (id, text) pairs."""

import math
import re
from collections import Counter, defaultdict
from functools import cache

import xxhash
from tokenizers import Tokenizer

from starloom.llm.jobs import PACKING_TOKENIZER, get_tokenizer_path
from tests.llm.corpus import lowercase_ascii, split_words


def get_ngrams(words: list, n: int) -> list[tuple]:
    return [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]


def compute_quality_metrics(text: str | None) -> tuple:
    """Count words, word characters, symbols, duplicate lines and repeated words, and flag base rule failures."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    counts = Counter(trigrams := get_ngrams(words, 3))
    repeated = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 50 or 2 * len(repeated) > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
        failed,
    )


def deduplicate_lines(rows: list[tuple]) -> list[list[str]]:
    def normalize(line: str) -> str:
        return lowercase_ascii(line.strip(" \t\n\x0b\x0c\r"))

    doc_lines = [
        (-math.inf if doc_id is None else doc_id, (text or "").split("\n"))
        for doc_id, text in rows
    ]
    doc_ids_by_line = defaultdict(set)
    for doc_id, lines in doc_lines:
        for line in lines:
            doc_ids_by_line[normalize(line)].add(doc_id)
    max_id_by_line = {
        line: max(ids)
        for line, ids in doc_ids_by_line.items()
        if len(line) >= 20 and len(ids) >= 3
    }
    return [
        [
            line
            for line in lines
            if max_id_by_line.get(normalize(line), doc_id) == doc_id
        ]
        for doc_id, lines in doc_lines
    ]


def compute_simhash(text: str | None) -> int:
    words = split_words(lowercase_ascii(text))
    shingles = get_ngrams(words, min(3, len(words))) if words else []
    hashes = [
        format(xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42), "064b")
        for shingle in shingles
    ]
    return int(
        "".join(str(int(2 * bits.count("1") > len(bits))) for bits in zip(*hashes))
        or "0",
        2,
    )


def find_connected_components(nodes: list, edges: list[tuple]) -> dict:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        smaller, larger = sorted((components[left], components[right]), key=len)
        if smaller is not larger:
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    return components


def find_near_duplicate_groups(rows: list[tuple]) -> list[tuple[int, set[int]]]:
    """Return each row's SimHash fingerprint and the row indices of its near-duplicate group."""
    fingerprints = [compute_simhash(text) for _, text in rows]
    edges = [
        (a, b)
        for a in range(len(rows))
        for b in range(a)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    return list(
        zip(fingerprints, find_connected_components(range(len(rows)), edges).values())
    )


def tokenize_normalized(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))


def find_benchmark_matches(
    rows: list[tuple], items: list[tuple]
) -> list[tuple[set[int], set]]:
    """Return each row's matched word positions and the IDs of the matching benchmark items."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        if words := tokenize_normalized(text):
            for ngram in get_ngrams(words, min(10, len(words))):
                item_ids_by_ngram[ngram].add(item_id)
    results = []
    ngram_sizes = set(map(len, item_ids_by_ngram))
    for _, text in rows:
        matched_positions, item_ids = set(), set()
        for n in ngram_sizes:
            for start, ngram in enumerate(get_ngrams(tokenize_normalized(text), n)):
                if ngram in item_ids_by_ngram:
                    matched_positions.update(range(start, start + n))
                    item_ids |= item_ids_by_ngram[ngram]
        results.append((matched_positions, item_ids))
    return results


def remove_repeated_ngrams(rows: list[tuple], n: int) -> list[list[str]]:
    min_id_by_ngram = {}
    for doc_id, text in rows:
        for ngram in get_ngrams(split_words(text), n) if doc_id is not None else []:
            min_id_by_ngram[ngram] = min(doc_id, min_id_by_ngram.get(ngram, doc_id))
    results = []
    for doc_id, text in rows:
        words, removed_positions = split_words(text), set()
        for start, ngram in enumerate(get_ngrams(words, n)):
            if doc_id is not None and min_id_by_ngram[ngram] < doc_id:
                removed_positions.update(range(start, start + n))
        results.append(
            [
                word
                for position, word in enumerate(words)
                if position not in removed_positions
            ]
        )
    return results


@cache
def tokenizer(name: str = PACKING_TOKENIZER) -> Tokenizer:
    hf_tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    hf_tokenizer.encode_special_tokens = True
    return hf_tokenizer


def pieces(rows: list[tuple], capacity: int = 1024) -> list[tuple]:
    """Tokenize and chunk documents, returning (document ID, piece index, start offset, token IDs) per piece."""
    results = []
    for doc_id, text in rows:
        token_ids = [*tokenizer().encode(text or "", add_special_tokens=False).ids, 2]
        for piece_index, end in enumerate(sorted(range(len(token_ids), 0, -capacity))):
            start = max(end - capacity, 0)
            results.append((doc_id, piece_index, start, token_ids[start:end]))
    return results
