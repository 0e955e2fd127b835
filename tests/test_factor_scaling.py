"""Test that factorization disk usage is independent of the number of iterations and fits."""

import pytest

from starloom.models import factorization
from starloom.models.factorization import RatingMatrix, factorize
from starloom.models.factors import FactorSettings
from starloom.sources.tables import read_table
from tests.usage import list_checkpoints, generate_skewed_ratings, list_shuffle_files


def test_fit_retains_only_factor_checkpoints_and_rating_blocks_are_compact(spark):
    matrix = RatingMatrix.of(generate_skewed_ratings(spark), n_blocks=2)
    for blocks in matrix.blocks.ratings.values():
        assert (
            sum(len(block.records) for block in blocks.collect()) < 8 * matrix.n_ratings
        )
    checkpoints_before = list_checkpoints(spark)
    model = matrix.fit(FactorSettings(iterations=2))
    assert len(list_checkpoints(spark) - checkpoints_before) == len(model.vectors)


def test_model_predicts_after_rating_blocks_are_released(spark):
    ratings_df = generate_skewed_ratings(spark, 2000)
    checkpoints_before = list_checkpoints(spark)
    model = factorize(ratings_df, FactorSettings(iterations=1))
    with RatingMatrix.of(ratings_df) as matrix:
        new_checkpoints = list_checkpoints(spark) - checkpoints_before
    assert len(new_checkpoints - list_checkpoints(spark)) >= len(
        matrix.blocks.ratings
    ) + len(matrix.blocks.links)
    assert model.predict(ratings_df).dropna().count() == 2000


def test_staging_shuffle_files_for_large_input_are_removed_before_fit(
    spark, monkeypatch
):
    monkeypatch.setattr(factorization, "_LARGE_BLOCK_CELLS", 1000)
    original_stage = factorization.stage
    files_before = list_shuffle_files(spark)
    staging_files = set()

    def stage_spy(df):
        staged = original_stage(df)
        staging_files.update(list_shuffle_files(spark) - files_before)
        return staged

    monkeypatch.setattr(factorization, "stage", stage_spy)
    with RatingMatrix.of(generate_skewed_ratings(spark, 2000).repartition(3)):
        assert not staging_files & list_shuffle_files(spark)
