"""Test that bias model cross-validation shuffles ratings rather than sums and leaves no shuffle files."""

import pytest

from starloom import session
from starloom.models import tuning
from starloom.operators.lookup import BROADCAST_LIMIT_SETTING
from starloom.plans import bias_models, bias_models_sql
from starloom.sources.scratch import checkpoint
from tests.helpers import assert_same_rows, run_sql
from tests.usage import (
    generate_skewed_ratings,
    list_shuffle_files,
    measure_shuffle_write_bytes,
)


def test_checkpoint_releases_shuffle_files_and_keeps_source_usable(spark):
    counts_df = generate_skewed_ratings(spark).groupBy("movie_id").count()
    files_before = list_shuffle_files(spark)
    checkpointed_df = checkpoint(counts_df)
    assert list_shuffle_files(spark) <= files_before
    assert_same_rows(checkpointed_df, counts_df)


def test_shuffle_size_does_not_grow_with_penalty_grid(spark):
    ratings_df = generate_skewed_ratings(spark)
    single_penalty_bytes = measure_shuffle_write_bytes(
        spark, lambda: tuning.cross_validate_penalties(ratings_df, [1.0])
    )
    assert (
        0
        < measure_shuffle_write_bytes(
            spark, lambda: tuning.cross_validate_penalties(ratings_df)
        )
        < 1.5 * single_penalty_bytes
    )


@pytest.mark.parametrize(
    "name", ["lambda_cross_validation", "yearly_backtest", "attach_effects"]
)
def test_jobs_match_reference_sql_when_only_hot_keys_are_broadcast(
    spark, tiny, monkeypatch, name
):
    monkeypatch.setattr(session, "TASK_ROWS", 800)
    with session.setting(spark, BROADCAST_LIMIT_SETTING, "4000"):
        assert_same_rows(
            getattr(bias_models, name)(spark, tiny),
            run_sql(getattr(bias_models_sql, name.upper()), tiny),
        )
