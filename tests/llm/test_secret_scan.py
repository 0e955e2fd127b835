"""Tests that high-confidence findings match reference regexes and low-confidence ones need a complementary match."""

import random
import re

from starloom.llm import jobs
from starloom.llm.secret_scan import scan_secrets
from tests.helpers import assert_same_rows
from tests.llm.corpus import create_documents_df, read_rows, sha256

# All credentials in this module are fake test values.
FAKE_ACCESS_KEY_ID = "AKIA" + "MADEUP00" * 2
FAKE_SECRET_KEY = "MadeUp0/" * 5

HIGH_CONFIDENCE_RULES = {
    "assign": (
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]+)", 24),
}


def _find_high_confidence_spans(text: str | None) -> list[tuple]:
    matches = (
        (kind, match)
        for kind, (pattern, _) in HIGH_CONFIDENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
    )
    spans = [
        (kind, *match.span())
        for kind, match in matches
        if len(match[1]) >= HIGH_CONFIDENCE_RULES[kind][1]
    ]
    return sorted(spans, key=lambda span: span[1])


def _scan_texts(spark, texts: list[str | None], **options) -> list[list]:
    return [
        row.secrets
        for row in sorted(
            scan_secrets(
                create_documents_df(spark, enumerate(texts)), **options
            ).collect()
        )
    ]


def test_secret_spans_match_brute_force(spark, corpus):
    expected = []
    for doc_id, text in read_rows(corpus):
        spans = _find_high_confidence_spans(text)
        counts = (
            sum(span[0] == kind for span in spans) for kind in HIGH_CONFIDENCE_RULES
        )
        expected.append(
            (
                doc_id,
                *counts,
                sha256(",".join(":".join(map(str, span)) for span in spans)),
            )
        )
    assert_same_rows(jobs.secret_spans(spark, corpus).drop("spans"), expected)


def test_spans_match_reference_regexes_on_random_text_with_duplicate_rows(
    spark, no_broadcasts
):
    rng = random.Random(2)
    fragments = [
        "token",
        "API_Key",
        "paſſwd",
        "to\u212aen",
        "AKIA",
        "Z" * 8,
        "0a" * 6,
        "abc",
        *"==::  \"'\n😀é",
    ]
    rows = [
        (rng.choice([None, 1, 2]), "".join(rng.choices(fragments, k=60)))
        for _ in range(600)
    ]
    actual = scan_secrets(create_documents_df(spark, rows + rows[:50])).collect()
    assert len(actual) == 650 and sum(len(row.secrets) for row in actual) > 200
    for row in actual:
        high_confidence_spans = [
            (span.kind, span.start, span.end)
            for span in row.secrets
            if span.kind in HIGH_CONFIDENCE_RULES
        ]
        assert high_confidence_spans == _find_high_confidence_spans(row.text)


def test_low_confidence_findings_require_complementary_match_in_scope(spark):
    cases = {
        FAKE_SECRET_KEY: [],
        f"{FAKE_ACCESS_KEY_ID},{FAKE_SECRET_KEY}": ["access", "opaque"],
        f"{FAKE_ACCESS_KEY_ID}\n \n{FAKE_SECRET_KEY}": ["access"],
        "user=ada host=db.test": [],
        "pwd=1234 token: abc": [],
        "user=ada\npwd=1234\nhost=db.test:5432": ["account", "key_assign", "host"],
        "[one]\nuser=ada\n[two]\nlogin: bob\npassword=abcd": [
            "account",
            "short_assign",
        ],
        "see postgres://ada:pw@db.test/x": ["url", "url_login"],
        "token=abcdef" + "😀" * 200 + "https://api.test": ["assign", "url"],
        "token=abcdef" + "😀" * 201 + "https://api.test": ["assign"],
        "f" * 5000 + " user=ada": ["hex", "account"],
    }
    assert [
        [span.kind for span in spans] for spans in _scan_texts(spark, list(cases))
    ] == list(cases.values())


def test_findings_in_long_text_pair_with_nearest_match_within_max_distance(spark):
    rng, text, fragments = random.Random(5), "", []
    for _ in range(3000):
        fragment = rng.choice(["user=ada", "pwd=1234"])
        fragments.append((fragment, len(text)))
        text += fragment + " " * rng.randint(1, 25)
    expected = []
    for index, (fragment, start) in enumerate(fragments):
        candidates = [
            (abs(offset - start), offset)
            for other, offset in fragments[max(index - 4, 0) : index + 5]
            if other != fragment
        ]
        if candidates and min(candidates)[0] - len(fragment) <= 20:
            expected.append((start, min(candidates)[1]))
    assert [
        (span.start, span.partner) for span in _scan_texts(spark, [text], reach=20)[0]
    ] == expected
