"""Jobs that fit, tune, persist, apply and evaluate the bias models.

Models are trained on the rating log and evaluated on the more recent event feed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starloom.functions.numeric import double
from starloom.functions.scale import clip
from starloom.models import evaluation, tuning
from starloom.models.backtest import backtest_by_year
from starloom.models.bias import (
    DEFAULT_PENALTIES,
    NO_PENALTIES,
    BiasModel,
    MovieTotals,
    fit_user_effects,
)
from starloom.models.incremental import IncrementalBiasModel
from starloom.models.joint import fit_jointly
from starloom.models.recommend import recommend_by_bias
from starloom.models.trials import BiasFamily
from starloom.operators.features import movie_years
from starloom.operators.upserts import split_into_batches
from starloom.sources.scratch import resolve_output_folder
from starloom.sources.tables import (
    USER_MOVIE_KEY,
    read_table,
    read_valid_events,
    read_valid_ratings,
)


def _fit_model(spark: SparkSession, data_dir: str) -> BiasModel:
    return BiasModel.fit(read_valid_ratings(spark, data_dir))


def _fit_year_model(spark: SparkSession, data_dir: str) -> BiasModel:
    release_years = movie_years(read_table(spark, data_dir, "movies"))
    return _fit_model(spark, data_dir).with_year_effects(
        read_valid_ratings(spark, data_dir), release_years
    )


def _compute_error_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    candidate_models = BiasFamily.fit(
        read_valid_ratings(spark, data_dir), tuning.PENALTY_GRID
    )
    return tuning.compute_error_surface(
        candidate_models, read_valid_events(spark, data_dir)
    )


def movie_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the regularized effect of each movie on its ratings."""
    totals = MovieTotals.of(read_valid_ratings(spark, data_dir))
    effects = totals.effects(totals.weighted_mean, DEFAULT_PENALTIES.movie).rows
    return effects.select(
        "movie_id", "n_ratings", double(totals.weighted_mean).alias("mu"), "b_movie"
    )


def user_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the regularized effect of each user after removing movie effects."""
    ratings = read_valid_ratings(spark, data_dir)
    totals = MovieTotals.of(ratings)
    fitted_movie_effects = totals.effects(totals.weighted_mean, DEFAULT_PENALTIES.movie)
    return fit_user_effects(
        ratings, totals.weighted_mean, fitted_movie_effects, DEFAULT_PENALTIES.user
    )


def year_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit release-year effects on the residuals left after removing movie and user effects."""
    return _fit_year_model(spark, data_dir).years.rows


def genre_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the effect of each genre combination, before and after removing movie and user effects."""
    ratings = read_valid_ratings(spark, data_dir)
    movies = read_table(spark, data_dir, "movies")
    return (
        BiasModel.fit(ratings)
        .leftover_by(ratings, movies, "genres")
        .withColumnRenamed("residual", "b_genres")
    )


def attach_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each rating into movie, user and year effects and a residual."""
    model = _fit_year_model(spark, data_dir)
    ratings = read_valid_ratings(spark, data_dir)
    enriched_df = model.with_effects(ratings, read_table(spark, data_dir, "movies"))
    return enriched_df.withColumn("residual", col("rating") - model.estimate()).drop(
        "release_year"
    )


def bias_effects_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit movie and user effects jointly, so that user bias does not distort the movie effects."""
    model = fit_jointly(read_valid_ratings(spark, data_dir))
    effects = (
        model.parameters()
        .filter(col("term") != "mu")
        .toDF("side", "id", "n_ratings", "effect")
    )
    return effects.select(
        "side", "id", "n_ratings", double(model.mu).alias("mu"), "effect"
    )


def predict_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the requested pairs with the bias model, before and after clipping to the rating scale."""
    return (
        _fit_model(spark, data_dir)
        .predict(read_table(spark, data_dir, "score_requests"))
        .drop("b_movie", "b_user")
    )


def predict_bias_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the requested pairs with movie, user and release-year effects, including each in the output."""
    requests, movies = (
        read_table(spark, data_dir, name) for name in ("score_requests", "movies")
    )
    return (
        _fit_year_model(spark, data_dir)
        .predict(requests, movies)
        .drop("release_year", "raw_prediction")
    )


def predict_unregularized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the requested pairs with the standard baseline: the unweighted mean plus unregularized effects."""
    model = BiasModel.fit(
        read_valid_ratings(spark, data_dir), NO_PENALTIES, weighted=False
    )
    return model.predict(read_table(spark, data_dir, "score_requests")).select(
        "request_id", *USER_MOVIE_KEY, "prediction"
    )


def recommend_unseen_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend each user's top ten unrated movies, ranked by the bias model's prediction."""
    return recommend_by_bias(
        _fit_model(spark, data_dir), read_valid_ratings(spark, data_dir)
    )


def lambda_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RMSE for all 441 movie and user penalty pairs, and flag the best pair."""
    return tuning.with_is_best(_compute_error_surface(spark, data_dir))


def best_lambdas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the penalty pair with the lowest RMSE."""
    return tuning.select_best_row(_compute_error_surface(spark, data_dir)).select(
        "lambda_movie", "lambda_user", "n", "rmse"
    )


def lambda_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the RMSE curve for each penalty, holding the other at its best value."""
    return tuning.compute_error_profiles(_compute_error_surface(spark, data_dir))


def lambda_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five-fold cross-validated RMSE for all 441 penalty pairs, using every valid rating."""
    return tuning.cross_validate_penalties(
        read_valid_ratings(spark, data_dir)
    ).withColumnRenamed("rmse", "cv_rmse")


def prediction_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bias model's RMSE, counting cold-start events instead of dropping them."""
    return evaluation.error_by_scope(
        _fit_model(spark, data_dir).predict(read_valid_events(spark, data_dir))
    )


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RMSE for the mean baseline and after each added effect, with the improvement at each step."""
    model = _fit_year_model(spark, data_dir)
    scored_df = model.with_effects(
        read_valid_events(spark, data_dir), read_table(spark, data_dir, "movies")
    )
    prediction_exprs = {
        "mean": double(model.plain_mean),
        "movie": clip(model.estimate("b_movie")),
        "bias": clip(model.estimate("b_movie", "b_user")),
        "bias_year": clip(model.estimate("b_movie", "b_user", "b_year")),
    }
    return evaluation.compare(
        scored_df.dropna(subset=["b_movie", "b_user"]), prediction_exprs
    )


def rmse_by_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare RMSE with and without regularization, by number of training ratings per user or movie."""
    return evaluation.error_by_support(
        read_valid_ratings(spark, data_dir), read_valid_events(spark, data_dir)
    )


def yearly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bias model's RMSE and coverage for each calendar year, training on all earlier years."""
    return backtest_by_year(read_valid_ratings(spark, data_dir))


def save_load_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the bias model with year effects, reload it and return its parameters."""
    model_dir = resolve_output_folder(spark, "bias-model", output_dir)
    _fit_year_model(spark, data_dir).save(model_dir)
    return BiasModel.load(spark, model_dir).parameters().drop("n_ratings")


def refresh_bias_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and persist a model on the log, update it from the feed in batches and return its parameters."""
    model = IncrementalBiasModel(
        spark, resolve_output_folder(spark, "incremental-model", output_dir)
    )
    model.start(read_valid_ratings(spark, data_dir))
    for batch in split_into_batches(
        read_table(spark, data_dir, "rating_feed"), "event_id", 2
    ):
        model.add_events(batch)
    return model.current().parameters()
