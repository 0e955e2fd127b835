"""A persisted bias model that is updated incrementally and always matches a full refit.

For n ratings that sum to s, a movie's effect is level - mu * pull, where level = s / (n + penalty) is the
regularized mean and pull = n / (n + penalty) is the shrinkage factor. Neither depends on mu. Both are summed
per user, so a new mu needs no recomputation, and a batch updates only its movies and the users who rated them.
Stored ratings are sorted by a hash of the movie id, so those users can be found without a full scan.
"""

from dataclasses import asdict
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, when

from starloom.functions.numeric import double
from starloom.models.bias import (
    DEFAULT_PENALTIES,
    BiasModel,
    MovieTotals,
    Penalties,
    sum_residuals,
    regularized_effect,
)
from starloom.operators.lookup import Lookup, attach
from starloom.operators.summaries import compute_moments
from starloom.operators.upserts import KeyedTable
from starloom.session import run_concurrently
from starloom.sources.store import Transaction, TableStore, changing
from starloom.sources.tables import (
    USER_MOVIE_KEY,
    deduplicate_events,
    create_small_dataframe,
)

_USER_SUM_COLUMNS = ("n_ratings", "rating_sum", "level_sum", "pull_sum")

# Number of movie hash buckets. This bounds the size of the filter that a batch pushes down to the scan.
_N_BUCKETS = 65_536

_MOVIES_TABLE = KeyedTable.of_sums("movies", "movie_id")
_USERS_TABLE = KeyedTable.of_sums("users", "user_id")


def _regularize(value: Column, n_ratings: Column, penalty: float) -> Column:
    return when(n_ratings > 0, value / (n_ratings + penalty)).otherwise(0.0)


def _compute_movie_updates(
    batch_totals: DataFrame, stored_totals: DataFrame, penalty: float
) -> Lookup:
    """Return each movie's batch totals, its updated ``level`` and ``pull``, and the deltas of both."""
    joined = batch_totals.join(
        stored_totals.toDF("movie_id", "old_n", "old_sum"), "movie_id", "left"
    ).fillna(0)
    old_n, old_sum = col("old_n"), col("old_sum")
    new_n = old_n + col("n_ratings")
    new_sum = old_sum + col("rating_sum")
    regularized_mean = _regularize(new_sum, new_n, penalty)
    shrinkage = _regularize(new_n, new_n, penalty)
    updates = joined.select(
        *batch_totals.columns,
        regularized_mean.alias("level"),
        shrinkage.alias("pull"),
        (regularized_mean - _regularize(old_sum, old_n, penalty)).alias("level_move"),
        (shrinkage - _regularize(old_n, old_n, penalty)).alias("pull_move"),
    )
    return Lookup.computed(updates, "movie_id")


def _movie_bucket() -> Column:
    return pmod(F.hash("movie_id"), lit(_N_BUCKETS)).alias("shelf")


def read_bucket_ratings(store: TableStore, movies: DataFrame) -> DataFrame:
    """Read the stored ratings in the hash buckets (``shelf``) of the given movies."""
    buckets = ", ".join(
        map(
            str,
            movies.select(_movie_bucket()).distinct().toArrow()["shelf"].to_pylist(),
        )
    )
    return store.read("ratings").filter(f"shelf IN ({buckets or 'NULL'})")


def _apply_batch(txn: Transaction, batch: DataFrame) -> None:
    """Append a batch to the ratings and upsert its movie and user totals. ``batch`` should be cheap to re-read."""
    batch = batch.select(*USER_MOVIE_KEY, "rating")
    is_initial_load = "ratings" not in txn.names
    batch_totals = compute_moments(batch, "movie_id").drop("square_sum")
    stored_totals = (
        batch_totals.limit(0)
        if is_initial_load
        else _MOVIES_TABLE.read(txn, around=batch)
    )
    movie_updates = _compute_movie_updates(
        batch_totals, stored_totals, txn.note("penalties")["movie"]
    )

    new_rows = attach(batch, movie_updates.select("level", "pull"), how="inner")
    user_updates = new_rows.select(
        "user_id", lit(1).cast("long"), "rating", "level", "pull"
    )
    if not is_initial_load:
        old_rows = attach(
            read_bucket_ratings(txn, movie_updates.rows),
            movie_updates.select("level_move", "pull_move"),
            how="inner",
        )
        user_updates = user_updates.union(
            old_rows.select("user_id", lit(0), lit(0.0), "level_move", "pull_move")
        )
    writes = [
        partial(
            txn.append, "ratings", batch.select("*", _movie_bucket()), sort_by="shelf"
        ),
        partial(
            _USERS_TABLE.upsert, txn, user_updates.toDF("user_id", *_USER_SUM_COLUMNS)
        ),
        partial(
            _MOVIES_TABLE.upsert, txn, movie_updates.rows.select(batch_totals.columns)
        ),
    ]
    run_concurrently(txn.spark, writes)


class IncrementalBiasModel:
    """A bias model persisted in a folder along with its ratings and the ids of the applied events."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder

    def start(
        self, ratings: DataFrame, penalties: Penalties = DEFAULT_PENALTIES
    ) -> None:
        """Fit the initial model on the log's valid ratings, unless the folder already contains a model."""
        if TableStore(self._spark, self._folder).version:
            return
        with changing(self._spark, self._folder) as txn:
            txn.notes["penalties"] = asdict(penalties)
            txn.replace(
                "applied_events",
                create_small_dataframe(self._spark, [], "event_id long"),
            )
            _apply_batch(txn, ratings)

    def add_events(self, events: DataFrame) -> None:
        """Apply valid events, deduplicating within this batch and against all earlier batches."""
        with changing(self._spark, self._folder) as txn:
            # Event ids increase over time, so a range filter lets the scan skip most applied events.
            min_id, max_id = events.agg(F.min("event_id"), F.max("event_id")).first()
            applied = txn.read("applied_events").filter(
                col("event_id").between(min_id, max_id)
            )
            new_events = Lookup.computed(
                deduplicate_events(events).join(applied, "event_id", "left_anti"),
                "event_id",
            )
            if new_events.n_rows:
                txn.append("applied_events", new_events.rows.select("event_id"))
                _apply_batch(txn, new_events.rows)

    def current(self) -> BiasModel:
        """Return the model for all ratings applied so far."""
        store = TableStore(self._spark, self._folder)
        penalties = Penalties(**store.note("penalties"))
        totals = MovieTotals.stored(_MOVIES_TABLE.read(store))
        mu = totals.weighted_mean
        residual_sum = sum_residuals(double(mu)) - (
            col("level_sum") - double(mu) * col("pull_sum")
        )
        user_sums = Lookup.computed(_USERS_TABLE.read(store), "user_id")
        users = user_sums.select(
            "n_ratings", b_user=regularized_effect(residual_sum, penalties.user)
        )
        return BiasModel(
            mu,
            totals.plain_mean,
            totals.n_ratings,
            penalties,
            totals.effects(mu, penalties.movie),
            users,
        )
