"""A small corpus with every kind of awkward row. All its text is made up for the tests."""

import hashlib
import random
import re
import string
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from starloom.sources.tables import create_small_dataframe

# The operators' internal and output column names, plus two names that need quoting.
CONFLICTING_COLUMNS = (
    *(
        "_found",
        "_FOUND_",
        "_salt",
        "_bucket",
        "row",
        "row_hash",
        "shard",
        "cuts",
        "page",
        "found",
        "stratum",
    ),
    *(
        "position",
        "kept",
        "n_words",
        "fingerprint",
        "length",
        "ids",
        "offset",
        "matches",
        "secrets",
        "a.b",
        "c d",
    ),
)

_ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_ascii(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWERCASE_MAP)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def generate_text(rng: random.Random, n_words: int) -> str:
    """Generate random words that mix several Unicode scripts."""
    syllables = [
        "ka",
        "Lo",
        "mi",
        "É",
        "ßu",
        "to",
        "Ra",
        "né",
        "su,",
        "vi.",
        "語",
        "😀",
        "7",
        "'s",
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_small_dataframe(spark, rows, "doc_id long, text string")


def read_rows(
    corpus_dir: str,
    table: str = "documents",
    columns: Iterable[str] = ("doc_id", "text"),
) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(f"{corpus_dir}/{table}.parquet")
        .select(columns)
        .to_pylist()
    ]


def _generate_texts(rng: random.Random, benchmark_texts: list[str]) -> list[str | None]:
    boilerplate = "All Rights Reserved By Nobody At All"
    passage = generate_text(rng, 120)
    original = generate_text(rng, 400)
    texts = [None, None, "", " \t\n\x0b\x0c\r ", "\n\n", "one", "Two words"]
    texts += ["nul\x00byte\u00a0and\u2028other  \x85blanks"]
    texts += [
        "again " * 300,
        "again " * 70 + generate_text(rng, 5),
        "tic tac " * 90,
        "x" * 50_000,
        "a <|endoftext|>   b \n c",
    ]
    texts += [
        generate_text(rng, 30_000),
        original,
        original,
        original.upper(),
        original.replace(" ", " \t"),
    ]
    texts += [" ".join(split_words(texts[13])[500:3500])]
    for _ in range(25):
        edited_words = original.split(" ")
        edited_words[rng.randrange(400)] = generate_text(rng, 1)
        texts.append(" ".join(edited_words))
    for _ in range(150):
        start = rng.randrange(60)
        extra_lines = [
            boilerplate,
            f" \t{boilerplate.upper()}\r",
            "short line",
            "",
            " ".join(passage.split(" ")[start : start + 55]),
        ]
        extra_lines += [rng.choice(benchmark_texts)[rng.randrange(9) :].upper()] * (
            rng.random() < 0.3
        )
        lines = [
            generate_text(rng, rng.randint(10, 60)) for _ in range(3)
        ] + rng.choices(extra_lines, k=rng.randrange(4))
        texts.append("\n".join(rng.sample(lines, len(lines))))
    return texts + [generate_text(rng, 90).replace(" ", "## ") for _ in range(12)]


def write_corpus(output_dir: Path, empty: bool = False) -> str:
    """Write ``documents``, ``labels`` and ``benchmark`` tables with nulls, duplicates, ties and conflicting columns."""
    rng = random.Random(11)
    benchmark_texts = [
        generate_text(rng, n_words) for n_words in (6, 9, 10, 11, 25, 40)
    ]
    texts = _generate_texts(rng, benchmark_texts)
    ids = rng.sample(range(-50, 1000), len(texts))
    rows = [
        *zip(ids, texts),
        (2**63 - 1, texts[14]),
        (-(2**63), generate_text(rng, 60)),
    ]
    rows += [
        rows[-1],
        rows[14],
        *rows[50:56],
        (ids[60], texts[61]),
        (None, texts[14]),
        (None, generate_text(rng, 70)),
    ] * 2
    languages = [
        None if index % 29 == 28 else "de" if index % 17 == 16 else "en"
        for index in range(len(rows))
    ]
    labels = [(doc_id, int("##" not in (text or ""))) for doc_id, text in rows] + [
        (ids[0], None),
        (ids[70], 0),
    ]
    benchmark = [
        *enumerate(benchmark_texts, 8),
        (9, benchmark_texts[1]),
        (100, benchmark_texts[4]),
        (20, None),
        (21, "?!"),
        (22, "again " * 15),
    ]
    tables = {
        "documents": {
            **dict(zip(("doc_id", "text"), zip(*rows))),
            "lang": languages,
            "n_chars": [text and len(text) or None for _, text in rows],
            **{
                name: [f"{name} of {doc_id}" for doc_id, _ in rows]
                for name in CONFLICTING_COLUMNS
            },
        },
        "labels": dict(zip(("doc_id", "quality"), zip(*labels))),
        "benchmark": dict(zip(("item_id", "text"), zip(*benchmark))),
    }
    for name, columns in tables.items():
        pq.write_table(
            pa.table(columns)[: 0 if empty else None], output_dir / f"{name}.parquet"
        )
    return str(output_dir)
