"""Test archive and text file ingestion against a sequential, pure-Python reference implementation."""

import io
import random
import re
import zipfile
from collections import Counter

import pandas as pd
import pytest
from starloom.plans import ingestion
from starloom.sources.store import TableStore
from starloom.sources.tables import read_table
from tests.helpers import assert_same_rows, write_tables

INTEGER_PATTERN = " *([0-9]{1,18}) *"
VALID_RATING_PATTERN = re.compile(
    rf"{INTEGER_PATTERN}::{INTEGER_PATTERN}:: *([0-9]+(?:\.[0-9]+)?) *::{INTEGER_PATTERN}"
)


@pytest.fixture(params=["small", "awkward"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def _read_uploads(data_dir: str) -> list[tuple]:
    return sorted(
        pd.read_parquet(f"{data_dir}/rating_archives.parquet").itertuples(index=False)
    )


def _members(content: bytes, base_name: str) -> dict[str, list[str]]:
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return {}
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        names = [
            name for name in archive.namelist() if name.split("/")[-1] == base_name
        ]
        lines_by_member = {
            name: re.split("\r?\n", archive.read(name).decode(errors="replace"))
            for name in names
        }
    return {
        name: lines if lines[-1] else lines[:-1]
        for name, lines in lines_by_member.items()
    }


def _extract_lines(uploads: list[tuple], *base_names: str) -> list[tuple]:
    return [
        (archive_id, name, line_number, line)
        for archive_id, _, content in uploads
        for base_name in base_names
        for name, lines in _members(content, base_name).items()
        for line_number, line in enumerate(lines, 1)
    ]


def _parse_valid_ratings(lines: list[str]) -> list[tuple]:
    fields = (
        match.groups() for match in map(VALID_RATING_PATTERN.fullmatch, lines) if match
    )
    return [
        (int(user), int(movie), float(rating), int(ts))
        for user, movie, rating, ts in fields
        if float(rating) <= 5
    ]


def _build_expected_ledger(uploads: list[tuple]) -> list[tuple]:
    entries, seen = [], set()
    for upload in uploads:
        archive_id, file_name, content = upload
        if not zipfile.is_zipfile(io.BytesIO(content)):
            entries.append((archive_id, file_name, "damaged", 0, 0))
        elif content in seen:
            entries.append((archive_id, file_name, "duplicate", 0, 0))
        else:
            status = "loaded" if _members(content, "ratings.dat") else "no_ratings"
            line_counts = (
                len(_extract_lines([upload], base_name))
                for base_name in ("ratings.dat", "movies.dat")
            )
            entries.append((archive_id, file_name, status, *line_counts))
        seen.add(content)
    return entries


def test_reads_lines_from_all_archives(spark, folder):
    assert_same_rows(
        ingestion.read_archive_lines(spark, folder),
        _extract_lines(_read_uploads(folder), "ratings.dat", "movies.dat"),
    )


def test_ingest_joins_valid_ratings_to_latest_titles_and_quarantines_invalid_input(
    spark, folder, tmp_path
):
    uploads = _read_uploads(folder)
    catalogue = {}
    n_invalid_movie_lines = 0
    for *_, line in _extract_lines(uploads, "movies.dat"):
        id_text, title, genres, *_ = *line.split("::", 2), "", ""
        if re.fullmatch(INTEGER_PATTERN, id_text):
            catalogue[int(id_text)] = title, genres
        else:
            n_invalid_movie_lines += 1
    rating_lines = [line for *_, line in _extract_lines(uploads, "ratings.dat")]
    expected = [
        (*row, *catalogue.get(row[1], (None, None)))
        for row in _parse_valid_ratings(rating_lines)
    ]

    assert_same_rows(ingestion.ingest_archives(spark, folder, tmp_path), expected)
    table_store = TableStore(spark, tmp_path)
    assert (
        table_store.read("bad_lines").count()
        == len(rating_lines) - len(expected) + n_invalid_movie_lines
    )
    corrupt_archive_ids = [
        entry[:1] for entry in _build_expected_ledger(uploads) if entry[2] == "damaged"
    ]
    assert_same_rows(
        table_store.read("damaged_archives").select("archive_id"), corrupt_archive_ids
    )


def test_ledger_records_status_of_every_upload(spark, folder):
    assert_same_rows(
        ingestion.archive_load_ledger(spark, folder),
        _build_expected_ledger(_read_uploads(folder)),
    )


def test_byte_order_mark_is_preserved_on_any_line(spark, tmp_path):
    # Synthetic lines; the byte order marks are intentional.
    lines = ["\ufeff1::2::3::4", "\ufeff1::2::3::4", "5::6::3::4"]
    rating_lines = [(line_id, "a.dat", line) for line_id, line in enumerate(lines)]
    data_dir = write_tables(
        tmp_path, rating_lines=rating_lines, movie_lines=enumerate(lines)
    )
    assert_same_rows(ingestion.read_ratings(spark, data_dir), [(5, 6, 3.0, 4)])
    assert_same_rows(
        ingestion.read_movies(spark, data_dir).select("movie_id"), zip([None, None, 5])
    )


def test_every_input_line_is_parsed_or_quarantined_unchanged(spark, folder, tmp_path):
    n_valid = ingestion.read_ratings(spark, folder, tmp_path).count()
    quarantined = Counter(
        row[:2] for row in TableStore(spark, tmp_path).read("quarantine").collect()
    )
    lines = pd.read_parquet(f"{folder}/rating_lines.parquet")
    assert quarantined <= Counter(zip(lines.file_name, lines.line_text))
    assert n_valid + quarantined.total() == len(lines)
