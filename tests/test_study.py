"""Test the end-to-end studies: results, stored tables and recovery after an interruption."""

from dataclasses import replace

import pandas as pd
import pytest
from starloom.plans import exploration, exploration_sql, holdouts_sql
from starloom.sources.store import TableStore
from tests.helpers import assert_same_rows, run_sql


def _compute_baselines(data_dir: str) -> pd.DataFrame:
    """Return each split's row count (``n``) and baseline ``rmse`` when predicting the training mean."""
    splits = run_sql(holdouts_sql.THREE_WAY_SPLIT, data_dir).to_pandas()
    squared_errors = (
        (splits.rating - splits.rating[splits.split == "train"].mean()) ** 2
    ).groupby(splits.split)
    return pd.DataFrame(
        {"n": squared_errors.size(), "rmse": squared_errors.mean() ** 0.5}
    )


def _raise_interrupt(*_: object, **__: object) -> None:
    raise InterruptedError("this stop is made up for the test")


def test_exploration_report_stores_source_table_for_every_figure(
    spark, small, tmp_path
):
    exploration.exploration_report(spark, small, tmp_path)
    table_store = TableStore(spark, tmp_path)
    reference_queries = {
        "movie_histogram": exploration_sql.MOVIE_MEAN_HISTOGRAM,
        "user_histogram": exploration_sql.USER_MEAN_HISTOGRAM,
        "genre_error_bars": exploration_sql.GENRE_ERROR_BARS,
        "year_trend": exploration_sql.YEAR_TREND,
        "weekly_trend": exploration_sql.WEEKLY_TREND,
        "sparsity_cells": holdouts_sql.SPARSITY_MAP,
    }
    for table_name, query in reference_queries.items():
        assert_same_rows(
            table_store.read(table_name), run_sql(query, small), tolerance=1e-7
        )
    assert_same_rows(
        table_store.read("year_correlation"),
        exploration.year_rating_correlation(spark, small),
    )
    assert_same_rows(
        table_store.read("popularity_correlation"),
        exploration.popularity_correlation(spark, small),
    )
