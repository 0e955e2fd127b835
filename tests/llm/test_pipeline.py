"""Tests that each stage applies its operator to the previous stage's output and preserves unrelated columns."""

import re
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from starloom.llm import jobs
from starloom.llm.decontamination import find_contamination
from starloom.llm.line_dedup import dedup_lines
from starloom.llm.quality import evaluate_quality
from starloom.llm.secret_scan import scan_secrets
from starloom.llm.simhash import group_near_duplicates
from starloom.llm.substring_dedup import dedup_substrings
from starloom.llm.token_counts import count_tokens
from starloom.sources.store import TableStore
from tests.helpers import (
    assert_same_rows,
    inject_task_failure,
    get_physical_plan,
    get_staged_table_sizes,
)
from tests.llm import brute_force
from tests.llm.corpus import CONFLICTING_COLUMNS
from tests.losses import losing_executors


def _extract_texts(rows: list) -> list[tuple]:
    return [(row.doc_id, row.text) for row in rows]


def test_each_stage_matches_brute_force(spark, corpus, tmp_path):
    staged_before = get_staged_table_sizes(spark)
    packed_rows = corpus_pipeline.run(spark, corpus, tmp_path).collect()
    assert get_staged_table_sizes(spark) == staged_before
    docs_df = jobs.read_corpus_table(spark, corpus)
    store = TableStore(spark, tmp_path)
    stage_dfs = [store.read(name) for name, _ in corpus_pipeline.STAGES[:-1]]
    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs)
    filtered, line_deduped, doc_deduped, decontaminated = (
        df.collect() for df in stage_dfs
    )

    quality_df = evaluate_quality(
        docs_df, jobs.read_corpus_table(spark, corpus, "labels")
    )
    assert_same_rows(
        _extract_texts(filtered), quality_df.filter("kept").select("doc_id", "text")
    )
    assert Counter(filtered) <= Counter(docs_df.collect())

    expected_lines = brute_force.deduplicate_lines(_extract_texts(filtered))
    assert_same_rows(
        _extract_texts(line_deduped),
        [
            (row.doc_id, "\n".join(lines))
            for row, lines in zip(filtered, expected_lines)
        ],
    )
    assert all(row.n_chars == len(row.text) for row in line_deduped)

    groups = {
        frozenset(group)
        for _, group in brute_force.find_near_duplicate_groups(
            _extract_texts(line_deduped)
        )
    }
    min_ids = (
        min({line_deduped[i].doc_id for i in group} - {None}, default=None)
        for group in groups
    )
    assert Counter(row.doc_id for row in doc_deduped) == Counter(min_ids) and Counter(
        doc_deduped
    ) <= Counter(line_deduped)

    matches = brute_force.find_benchmark_matches(
        _extract_texts(doc_deduped),
        jobs.read_corpus_table(spark, corpus, "benchmark").collect(),
    )
    assert Counter(decontaminated) == Counter(
        row for row, (positions, _) in zip(doc_deduped, matches) if not positions
    )

    expected = [
        (*location, np.array(ids, "<u4").tobytes())
        for *location, ids in brute_force.pieces(_extract_texts(decontaminated))
    ]
    assert Counter(
        (row.doc_id, row.piece, row.start, bytes(row.ids)) for row in packed_rows
    ) == Counter(expected)
    assert (
        docs_df.isEmpty()
        or docs_df.count() > len(filtered) > len(doc_deduped) > len(decontaminated) > 0
    )


def test_resumed_run_with_task_failures_matches_uninterrupted_run(
    spark, tiny, tmp_path, monkeypatch
):
    def interrupt(*_: object) -> None:
        raise InterruptedError("this stop is made up for the test")

    def with_task_failure(stage):
        return lambda spark, docs_df, corpus_dir: stage(
            spark, inject_task_failure(docs_df), corpus_dir
        )

    expected = corpus_pipeline.run(spark, tiny).drop("sequence_id").toArrow()
    stages = corpus_pipeline.STAGES
    flaky_stages = [(name, with_task_failure(stage)) for name, stage in stages]
    interrupted_stages = [(name, interrupt) for name, _ in stages]
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", flaky_stages[:3] + interrupted_stages[3:]
    )
    with pytest.raises(InterruptedError):
        corpus_pipeline.run(spark, tiny, tmp_path)
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", interrupted_stages[:3] + flaky_stages[3:]
    )
    assert_same_rows(
        corpus_pipeline.run(spark, tiny, tmp_path).drop("sequence_id"), expected
    )


@pytest.mark.parametrize("job", [jobs.repeated_passages, jobs.near_duplicate_groups])
def test_results_are_unchanged_after_shuffle_output_loss(spark, tiny, job):
    with losing_executors(spark):
        actual = job(spark, tiny).toArrow()
    assert_same_rows(actual, job(spark, tiny))


OPERATORS = {
    "lines": (lambda df, _: dedup_lines(df), []),
    "quality": (
        lambda df, read_table: evaluate_quality(df, read_table("labels")),
        ["kept", "n_words"],
    ),
    "tokens": (lambda df, _: count_tokens(df, ["ka", "##mi"]), ["n_words"]),
    "near duplicates": (lambda df, _: group_near_duplicates(df), ["fingerprint"]),
    "benchmark": (
        lambda df, read_table: find_contamination(df, read_table("benchmark")),
        ["n_words", "matches"],
    ),
    "substrings": (lambda df, _: dedup_substrings(df), ["n_words"]),
    "secrets": (lambda df, _: scan_secrets(df), ["secrets"]),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_operators_overwrite_only_their_output_columns(spark, odd_corpus, name):
    (operator, overwritten_columns), docs_df = OPERATORS[name], jobs.read_corpus_table(
        spark, odd_corpus
    )
    result_df = operator(
        docs_df, lambda table: jobs.read_corpus_table(spark, odd_corpus, table)
    )
    assert result_df.columns[: len(docs_df.columns)] == docs_df.columns and len(
        set(result_df.columns)
    ) == len(result_df.columns)
    for row in result_df.collect():
        assert [
            column
            for column in CONFLICTING_COLUMNS
            if row[column] != f"{column} of {row.doc_id}"
        ] == overwritten_columns


@pytest.mark.parametrize("job", [jobs.word_piece_counts, jobs.benchmark_hits])
def test_token_counting_and_benchmark_search_do_not_shuffle(spark, tiny, job):
    plan = get_physical_plan(job(spark, tiny))
    assert "Exchange" not in plan and len(re.findall("ArrowEvalPython", plan)) == 1
