"""Grid search over the movie and user penalties of the bias model.

Test rows are exploded across the grid only after all joins, so partial aggregation reduces them
before any shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, expr, get, posexplode, sqrt

from starloom.functions.hashing import fold_of_pair
from starloom.functions.records import union_with_label
from starloom.models.bias import NO_PENALTIES, Penalties
from starloom.models.trials import (
    BiasFamily,
    fold_trials,
    movie_estimate,
    trial_prediction,
)
from starloom.session import repartition_across_cores
from starloom.sources.scratch import checkpoint, stage, temporary_tables
from starloom.sources.tables import USER_MOVIE_KEY

# Candidate values for each penalty: 0 to 3 in steps of 0.15.
PENALTY_GRID = tuple(0.15 * step for step in range(21))
N_FOLDS = 5


def _penalty_at_step(grid: Sequence[float], step_col: str) -> Column:
    return get(
        expr(f"array({', '.join(f'double({penalty})' for penalty in grid)})"), step_col
    )


def _build_surface(
    trials: DataFrame, movie_grid: Sequence[float], user_grid: Sequence[float]
) -> DataFrame:
    errors = {
        f"error_{step}": expr(
            f"{trial_prediction('estimate', 'user_excess', penalty)} - rating"
        )
        for step, penalty in enumerate(user_grid)
    }
    squared_error_sums = array(*(expr(f"sum({name} * {name})") for name in errors))
    by_movie_step = (
        trials.select(
            "*", posexplode("user_excesses").alias("movie_step", "user_excess")
        )
        .withColumn("lambda_movie", _penalty_at_step(movie_grid, "movie_step"))
        .withColumn("estimate", expr(movie_estimate("lambda_movie")))
        .withColumns(errors)
        .groupBy("movie_step")
        .agg(count("*").alias("n"), squared_error_sums.alias("square_sums"))
    )
    return by_movie_step.select(
        "*", posexplode("square_sums").alias("user_step", "square_sum")
    ).select(
        "movie_step",
        "user_step",
        _penalty_at_step(movie_grid, "movie_step").alias("lambda_movie"),
        _penalty_at_step(user_grid, "user_step").alias("lambda_user"),
        "n",
        sqrt(col("square_sum") / col("n")).alias("rmse"),
    )


def compute_error_surface(
    family: BiasFamily, test: DataFrame, user_penalties: Sequence[float] | None = None
) -> DataFrame:
    """Compute the ``rmse`` on the ``n`` scorable test rows for every combination of movie and user penalty.

    Movie penalties come from ``family``. User penalties default to the same values.
    """
    with temporary_tables(test.sparkSession):
        # Stage the test rows: large joins read them repeatedly and should not share task memory with the upstream plan.
        trials = family.trials(stage(test.select(*USER_MOVIE_KEY, "rating")))
        return checkpoint(
            _build_surface(
                trials, family.movie_penalties, user_penalties or family.movie_penalties
            )
        )


def cross_validate_penalties(
    ratings: DataFrame,
    grid: Sequence[float] = PENALTY_GRID,
    n_folds: int = N_FOLDS,
    seed: int = 1,
) -> DataFrame:
    """Like :func:`compute_error_surface`, but with errors pooled over k-fold cross-validation."""
    with temporary_tables(ratings.sparkSession):
        # Stage the fold assignments once, since hashing costs more than any later pass.
        with_folds = stage(
            repartition_across_cores(ratings).select(
                *USER_MOVIE_KEY, "rating", fold_of_pair(n_folds, seed).alias("fold")
            )
        )
        return checkpoint(
            _build_surface(fold_trials(with_folds, n_folds, grid), grid, grid)
        )


def select_best_row(surface: DataFrame) -> DataFrame:
    """Return the row with the lowest RMSE, breaking ties by smaller movie penalty, then smaller user penalty."""
    return surface.orderBy("rmse", "lambda_movie", "lambda_user").limit(1)


def select_best_penalties(
    surface: DataFrame, min_penalties: Penalties = NO_PENALTIES
) -> Penalties:
    """Return the penalties of :func:`select_best_row`. With no scored rows all pairs tie, so return ``min_penalties``."""
    best = select_best_row(surface).first()
    return Penalties(best.lambda_movie, best.lambda_user) if best else min_penalties


def with_is_best(surface: DataFrame) -> DataFrame:
    """Add an ``is_best`` column that flags the best pair of penalties."""
    best = select_best_penalties(surface)
    return surface.withColumn(
        "is_best",
        (col("lambda_movie") == best.movie) & (col("lambda_user") == best.user),
    )


def compute_error_profiles(surface: DataFrame) -> DataFrame:
    """Return the RMSE along each ``axis`` of the surface, with the other penalty fixed at its best value."""
    best = select_best_penalties(surface)
    axis_filters = {
        "movie": col("lambda_user") == best.user,
        "user": col("lambda_movie") == best.movie,
    }
    profiles = {
        axis: surface.filter(condition).withColumn("step", col(f"{axis}_step"))
        for axis, condition in axis_filters.items()
    }
    return union_with_label(profiles, "axis").select(
        "axis", "step", "lambda_movie", "lambda_user", "rmse"
    )
