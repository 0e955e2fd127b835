"""Test bias models against reference values computed with exact fractions and against their defining equations."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from starloom.functions.numeric import rmse
from starloom.models import tuning
from starloom.models.backtest import backtest_by_year
from starloom.models.bias import BiasModel, Penalties
from starloom.models.incremental import IncrementalBiasModel, read_bucket_ratings
from starloom.operators.upserts import split_into_batches
from starloom.plans import bias_models, bias_models_sql
from starloom.sources import store
from starloom.sources.store import IncompleteTableError
from starloom.sources.tables import (
    read_table,
    create_small_dataframe,
    read_valid_ratings,
)
from tests.helpers import (
    assert_same_rows,
    create_ratings_df,
    run_sql,
    read_valid_ratings_pandas,
)

TRAIN = [
    *[(1, 10, 5.0), (1, 20, 4.0), (1, 30, 3.5), (2, 10, 4.5), (2, 20, 3.0)],
    *[(3, 10, 4.0), (3, 30, 1.0), (4, 10, 2.5), (4, 20, 0.5), (4, 40, 5.0)],
]
TEST = [(1, 40, 5.0), (2, 30, 2.5), (3, 20, 2.0), (4, 30, 0.5)]
YEARS = [(10, 1995), (20, 1995), (30, 1971), (40, 2004)]

EXPECTED_EFFECTS = {
    "mu": {None: 3.35},
    "movie": {10: 0.52, 20: -0.6375, 30: -0.733333, 40: 0.825},
    "user": {1: 0.660167, 2: 0.229375, 3: -0.371667, 4: -0.5515},
    "year": {1971: -0.510917, 1995: -0.060274, 2004: 1.3765},
}


@pytest.fixture(scope="module")
def years(spark):
    return create_small_dataframe(spark, YEARS, "movie_id long, release_year int")


@pytest.fixture(scope="module")
def model(spark, years):
    train_df = create_ratings_df(spark, TRAIN)
    return BiasModel.fit(train_df).with_year_effects(train_df, years)


def test_effects_match_reference_values(model):
    expected = [
        (term, key, effect)
        for term, effects in EXPECTED_EFFECTS.items()
        for key, effect in effects.items()
    ]
    assert_same_rows(model.parameters().drop("n_ratings"), expected, tolerance=1e-6)


def test_rmse_uses_clipped_predictions(spark, model, years):
    predictions_df = model.predict(
        create_ratings_df(spark, TEST).join(years, "movie_id")
    )
    metrics_df = predictions_df.agg(
        F.max("raw_prediction"), F.max("prediction"), rmse(col("prediction"))
    )
    assert_same_rows(metrics_df, [(6.211667, 5.0, 0.551666)], tolerance=1e-6)


def test_backtest_trains_only_on_prior_years_even_with_outlier_timestamps(spark):
    year_seconds = 366 * 86_400
    ts_millis = 1_000_000_000_000
    rows = [
        (1, 1, 1.0, 0),
        (1, 1, 3.0, year_seconds),
        (1, 1, 5.0, 2 * year_seconds),
        (2, 1, 5.0, 2 * year_seconds),
        (1, 1, 0.0, None),
    ]
    backtest_df = backtest_by_year(
        create_ratings_df(
            spark, [*rows, (2, 1, 1.0, ts_millis), (2, 7, 1.0, ts_millis)]
        )
    )
    assert_same_rows(
        backtest_df, [(1971, 1, 1, 0, 2.0), (1972, 2, 1, 1, 3.0), (33658, 4, 1, 1, 3.0)]
    )


def test_rmse_tie_selects_smaller_movie_penalty(spark):
    tied_rows = [(0.3, 0.0, 1.0), (0.15, 0.6, 1.0), (0.15, 0.45, 1.0), (0.0, 0.0, 1.1)]
    error_surface_df = create_small_dataframe(
        spark, tied_rows, "lambda_movie double, lambda_user double, rmse double"
    )
    assert tuning.select_best_penalties(error_surface_df) == Penalties(0.15, 0.45)


def test_save_overwrites_existing_model_and_round_trips_exactly(spark, model, tmp_path):
    BiasModel.fit(create_ratings_df(spark, TEST), Penalties(0.5, 0.25)).save(tmp_path)
    assert BiasModel.load(spark, tmp_path).penalties == Penalties(0.5, 0.25)
    model.save(tmp_path)
    assert_same_rows(
        BiasModel.load(spark, tmp_path).parameters(), model.parameters(), tolerance=0
    )


def test_load_rejects_uncommitted_model(spark, model, tmp_path, monkeypatch):
    monkeypatch.setattr(store.Transaction, "commit", lambda txn: None)
    model.save(tmp_path)
    with pytest.raises(IncompleteTableError):
        BiasModel.load(spark, tmp_path)


def _assert_converged(spark, data_dir: str) -> None:
    effects = (
        bias_models.bias_effects_converged(spark, data_dir)
        .toArrow()
        .to_pandas()
        .set_index(["side", "id"])
    )
    ratings = read_valid_ratings_pandas(data_dir)
    mu = np.average(
        ratings.rating, weights=ratings.groupby("movie_id").rating.transform("size")
    )
    np.testing.assert_allclose(effects.mu, mu)
    for side, other_side, penalty in [("movie", "user", 1), ("user", "movie", 2)]:
        residuals = (
            ratings.rating
            - mu
            - ratings[f"{other_side}_id"].map(effects.effect[other_side])
        )
        groups = residuals.groupby(ratings[f"{side}_id"])
        side_effects = effects.loc[side].sort_index()
        assert side_effects.n_ratings.to_dict() == groups.size().to_dict()
        np.testing.assert_allclose(
            side_effects.effect, groups.sum() / (groups.size() + penalty), atol=0.001
        )


def test_joint_effects_converge_to_fixed_point(spark, small):
    _assert_converged(spark, small)


def test_joint_effects_converge_under_skew_without_broadcasts(
    spark, awkward, no_broadcasts
):
    _assert_converged(spark, awkward)


def test_out_of_order_and_duplicate_batches_match_full_refit(spark, awkward, tmp_path):
    feed_df = read_table(spark, awkward, "rating_feed")
    latest_batch_df = split_into_batches(feed_df, "event_id", 3)[-1]
    for batch_df in (latest_batch_df, latest_batch_df, feed_df):
        resumed_model = IncrementalBiasModel(spark, tmp_path)
        resumed_model.start(read_valid_ratings(spark, awkward))
        resumed_model.add_events(batch_df)
    assert_same_rows(
        resumed_model.current().parameters(),
        run_sql(bias_models_sql.REFRESH_BIAS_MODEL, awkward),
    )


def test_batch_with_few_movies_scans_small_fraction_of_stored_ratings(spark, tmp_path):
    ratings_df = spark.range(1_000_000).selectExpr(
        "id % 977 AS user_id", "id % 5000 AS movie_id", "3D AS rating"
    )
    IncrementalBiasModel(spark, tmp_path).start(ratings_df)
    bucket_ratings_df = read_bucket_ratings(
        store.TableStore(spark, tmp_path),
        create_small_dataframe(spark, zip([5, 77, 901]), "movie_id long"),
    )
    assert (
        sum(row.movie_id in (5, 77, 901) for row in bucket_ratings_df.collect()) == 600
    )
    scan = bucket_ratings_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 600 <= scan.metrics().apply("numOutputRows").value() < 100_000
