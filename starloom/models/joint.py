"""Joint, rather than sequential, fitting of movie and user effects."""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from starloom.models.bias import DEFAULT_PENALTIES, BiasModel, Penalties, fit_effect
from starloom.operators.lookup import FactTable, Lookup
from starloom.session import repartition_across_cores
from starloom.sources.scratch import RollingCheckpoint
from starloom.sources.tables import USER_MOVIE_KEY

_log = logging.getLogger(__name__)

CONVERGENCE_TOLERANCE = 0.0009


def fit_jointly(
    ratings: DataFrame,
    penalties: Penalties = DEFAULT_PENALTIES,
    tolerance: float = CONVERGENCE_TOLERANCE,
) -> BiasModel:
    """Minimize the penalized squared error over movie and user effects, with mu held fixed.

    Users and movies are refitted alternately until no movie effect changes by more than ``tolerance``.
    Each effect is then within that tolerance of its optimum given all the others.

    Alternating updates converge slowly in one direction: raising all movie effects and lowering all user
    effects changes no prediction. Each iteration therefore shifts the effects in that direction to minimize the penalty.
    """
    with FactTable(
        repartition_across_cores(ratings).select(*USER_MOVIE_KEY, "rating")
    ) as facts:
        initial_model = BiasModel.fit(facts.rows, penalties)
        movies, users = initial_model.movies, initial_model.users
        penalty_curvature = (
            penalties.movie * movies.n_rows + penalties.user * users.n_rows
        )

        def refit(
            entity: str, penalty: float, other_lookup: Lookup, other_effect: str
        ) -> DataFrame:
            residual = col("rating") - initial_model.estimate(other_effect)
            return fit_effect(
                facts.joined_to(other_lookup.select(other_effect)),
                entity,
                residual,
                penalty,
            )

        movie_checkpoint = RollingCheckpoint()
        user_checkpoint = RollingCheckpoint()
        while True:
            previous = movies.select(before="b_movie").rows
            refitted = movie_checkpoint.advance(
                refit("movie", penalties.movie, users, "b_user").join(
                    previous, "movie_id"
                )
            )
            movies = replace(movies, rows=refitted.drop("before"))
            delta = col("b_movie") - col("before")
            max_delta, weighted_delta_sum = refitted.agg(
                F.max(F.abs(delta)), F.sum(delta * col("n_ratings"))
            ).first()
            if max_delta is None or max_delta <= tolerance:
                return replace(initial_model, movies=movies, users=users)

            _log.info("movie effects still move by up to %.4f", max_delta)
            shift = weighted_delta_sum / penalty_curvature if penalty_curvature else 0.0
            movies = movies.select("n_ratings", b_movie=col("b_movie") + shift)
            users = replace(
                users,
                rows=user_checkpoint.advance(
                    refit("user", penalties.user, movies, "b_movie")
                ),
            )
