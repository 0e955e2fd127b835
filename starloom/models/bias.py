"""Regularized bias model: rating = mu + b_movie + b_user, and optionally + b_year.

The effects are fitted in that order, in one pass each. An effect is the sum of residuals divided by
the rating count plus a penalty, which shrinks the effects of ids with few ratings towards zero.
"""

from dataclasses import asdict, dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, get, when

from starloom.functions.numeric import double
from starloom.functions.records import union_with_label
from starloom.functions.scale import clip
from starloom.operators.features import year_lookup
from starloom.operators.lookup import Lookup, attach
from starloom.operators.summaries import compute_moments, overall_means
from starloom.sources.scratch import checkpoint
from starloom.sources.store import TableStore, changing
from starloom.sources.tables import (
    USER_MOVIE_KEY,
    ENTITY_ID_COLUMNS,
    create_small_dataframe,
)

# 10,000 possible four-digit release years, plus one group for movies with a null year.
_MAX_YEARS = 10_001


@dataclass(frozen=True)
class Penalties:
    """Regularization terms added to the movie and user rating counts."""

    movie: float = 1.0
    user: float = 2.0


DEFAULT_PENALTIES = Penalties()
NO_PENALTIES = Penalties(0.0, 0.0)


def sum_residuals(mu: Column) -> Column:
    """Compute the sum of residuals from the ``n_ratings`` and ``rating_sum`` columns."""
    return col("rating_sum") - col("n_ratings") * mu


def regularized_effect(residual_sum: Column, penalty: float) -> Column:
    """Compute the effect as ``residual_sum / (n_ratings + penalty)``."""
    return residual_sum / (col("n_ratings") + penalty)


@dataclass(frozen=True)
class MovieTotals:
    """Per-movie ``n_ratings`` and ``rating_sum``, with the global statistics derived from them."""

    table: Lookup
    n_ratings: int
    plain_mean: float | None
    weighted_mean: float | None

    @classmethod
    def of(cls, ratings: DataFrame) -> Self:
        """Aggregate valid ratings into per-movie totals."""
        return cls.stored(
            checkpoint(compute_moments(ratings, "movie_id").drop("square_sum"))
        )

    @classmethod
    def stored(cls, by_movie: DataFrame) -> Self:
        """Build from precomputed totals. The table should be cheap to rescan."""
        n_movies, *global_stats = by_movie.agg(count("*"), *overall_means()).first()
        return cls(
            Lookup(by_movie, ("movie_id",), n_movies).asked_for("n_ratings"),
            *global_stats,
        )

    def effects(self, mu: float | None, penalty: float) -> Lookup:
        """Return a ``movie_id, n_ratings, b_movie`` lookup. Movies with equal totals get exactly equal effects."""
        return self.table.select(
            "n_ratings", b_movie=regularized_effect(sum_residuals(double(mu)), penalty)
        )


def fit_effect(
    df: DataFrame, entity: str, residual: Column, penalty: float
) -> DataFrame:
    """Compute ``n_ratings`` and the regularized mean of ``residual`` as ``b_<entity>`` for each entity id."""
    sums = df.groupBy(ENTITY_ID_COLUMNS[entity]).agg(
        count("*").alias("n_ratings"), F.sum(residual).alias("residual_sum")
    )
    return sums.withColumn(
        f"b_{entity}", regularized_effect(col("residual_sum"), penalty)
    ).drop("residual_sum")


def fit_user_effects(
    ratings: DataFrame, mu: float | None, movies: Lookup, penalty: float
) -> DataFrame:
    """Return ``user_id, n_ratings, b_user``, fitted on the residuals after ``mu`` and the movie effects."""
    joined = attach(
        ratings.select(*USER_MOVIE_KEY, "rating"), movies.select("b_movie"), how="inner"
    )
    return fit_effect(
        joined, "user", col("rating") - double(mu) - col("b_movie"), penalty
    )


@dataclass(frozen=True)
class BiasModel:
    """A fitted bias model. Each effect table holds its key, ``n_ratings`` and the effect."""

    mu: float | None
    plain_mean: float | None
    n_ratings: int
    penalties: Penalties
    movies: Lookup
    users: Lookup
    years: Lookup | None = None

    @classmethod
    def fit(
        cls,
        ratings: DataFrame,
        penalties: Penalties = DEFAULT_PENALTIES,
        weighted: bool = True,
    ) -> Self:
        """Fit on valid ratings. ``mu`` is the popularity-weighted mean if ``weighted``, else the unweighted mean."""
        totals = MovieTotals.of(ratings)
        mu = totals.weighted_mean if weighted else totals.plain_mean
        movies = totals.effects(mu, penalties.movie)
        users = Lookup.computed(
            fit_user_effects(ratings, mu, movies, penalties.user), "user_id"
        )
        return cls(
            mu,
            totals.plain_mean,
            totals.n_ratings,
            penalties,
            movies,
            users.asked_for("n_ratings"),
        )

    def leftover_by(
        self, ratings: DataFrame, movie_features: DataFrame, feature_col: str
    ) -> DataFrame:
        """Group by ``feature_col`` and compute ``n_ratings``, the mean of rating - mu as ``raw_effect``, and
        the mean ``residual`` after movie and user effects.

        ``movie_features`` has one row per movie. Movies missing from it fall into the null group.
        """
        joined = attach(
            ratings.select(*USER_MOVIE_KEY, "rating"),
            self.users.select("b_user"),
            how="inner",
        )
        by_movie = joined.groupBy("movie_id").agg(
            count("*").alias("n"),
            F.sum(col("rating") - double(self.mu)).alias("raw_sum"),
            F.sum("b_user").alias("user_sum"),
        )
        residual_sum = col("raw_sum") - col("user_sum") - col("n") * col("b_movie")
        return (
            by_movie.join(self.movies.select("b_movie").rows, "movie_id")
            .join(movie_features.select("movie_id", feature_col), "movie_id", "left")
            .groupBy(feature_col)
            .agg(
                F.sum("n").alias("n_ratings"),
                (F.sum("raw_sum") / F.sum("n")).alias("raw_effect"),
                (F.sum(residual_sum) / F.sum("n")).alias("residual"),
            )
        )

    def with_year_effects(self, ratings: DataFrame, release_years: DataFrame) -> Self:
        """Return a copy with year effects: the unregularized mean residual per release year, including null."""
        year_residuals = self.leftover_by(ratings, release_years, "release_year")
        years = checkpoint(
            year_residuals.select(
                "release_year", "n_ratings", col("residual").alias("b_year")
            )
        )
        return replace(self, years=Lookup(years, ("release_year",), _MAX_YEARS))

    def narrowed_to(self, batch: DataFrame) -> Self:
        """Filter the model to the ids in a small batch of user-movie pairs; see :meth:`Lookup.narrowed_to`."""
        return replace(
            self,
            movies=self.movies.narrowed_to(batch),
            users=self.users.narrowed_to(batch),
        )

    def _year_effect(self) -> Column:
        """Look up the effect for ``release_year``. There are few enough years to use an array literal."""
        effects = dict(self.years.select("b_year").rows.collect())
        null_year_effect = effects.pop(None, None)
        min_year = min(effects, default=0)
        values = (
            effects.get(year) for year in range(min_year, max(effects, default=0) + 1)
        )
        by_year = expr(
            f"array({', '.join('double(null)' if value is None else f'{value}D' for value in values)})"
        )
        year = col("release_year")
        return when(year.isNull(), double(null_year_effect)).otherwise(
            get(by_year, year - min_year)
        )

    def with_effects(
        self, pairs: DataFrame, catalogue: DataFrame | None = None
    ) -> DataFrame:
        """Add a column for each effect, null for keys not seen in training.

        Year effects use ``release_year`` from ``catalogue`` if provided, otherwise from ``pairs``.
        """
        year_lookups = [] if catalogue is None else [year_lookup(catalogue)]
        joined = attach(
            pairs,
            *year_lookups,
            self.movies.select("b_movie"),
            self.users.select("b_user"),
        )
        return (
            joined
            if self.years is None
            else joined.withColumn("b_year", self._year_effect())
        )

    def estimate(self, *effects: str) -> Column:
        """Return the unclipped sum of mu and the given effect columns (all of the model's effects by default)."""
        effects = (
            effects or ("b_movie", "b_user", "b_year")[: 2 if self.years is None else 3]
        )
        return sum(map(col, effects), double(self.mu))

    def predict(
        self, pairs: DataFrame, catalogue: DataFrame | None = None
    ) -> DataFrame:
        """Add the effects, ``raw_prediction`` and the clipped ``prediction``; null for unknown ids."""
        raw = self.estimate()
        return self.with_effects(pairs, catalogue).withColumns(
            {"raw_prediction": raw, "prediction": clip(raw)}
        )

    def residuals(self, ratings: DataFrame) -> DataFrame:
        """Replace ``rating`` with its residual after subtracting the unclipped prediction."""
        residual = col("rating") - self.estimate()
        return (
            self.with_effects(ratings)
            .withColumn("rating", residual)
            .select(ratings.columns)
        )

    def _terms(self) -> dict[str, Lookup]:
        terms = {"movie": self.movies, "user": self.users, "year": self.years}
        return {term: table for term, table in terms.items() if table is not None}

    def parameters(self) -> DataFrame:
        """Return all model parameters as ``term, term_key, n_ratings, effect`` rows."""
        schema = "term_key long, n_ratings long, effect double"
        mu = create_small_dataframe(
            self.movies.rows.sparkSession, [(None, self.n_ratings, self.mu)], schema
        )
        effects = {
            term: table.rows.select(*table.keys, "n_ratings", f"b_{term}").toDF(
                *mu.columns
            )
            for term, table in self._terms().items()
        }
        return union_with_label({"mu": mu, **effects}, "term")

    def save(self, path: str) -> None:
        """Save the model. Any existing model at ``path`` is replaced only once the write completes."""
        with changing(self.movies.rows.sparkSession, path) as transaction:
            transaction.replace_all(
                {f"{term}_effects": table.rows for term, table in self._terms().items()}
            )
            transaction.notes["bias_model"] = {
                "mu": self.mu,
                "plain_mean": self.plain_mean,
                "n_ratings": self.n_ratings,
                "penalties": asdict(self.penalties),
                "sizes": {term: table.n_rows for term, table in self._terms().items()},
            }

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load the latest committed model. Raises ``IncompleteTableError`` if there is none."""
        store = TableStore(spark, path)
        metadata = store.note("bias_model")
        tables = {term: store.read(f"{term}_effects") for term in metadata["sizes"]}
        effects = [
            Lookup(df, (df.columns[0],), metadata["sizes"][term])
            for term, df in tables.items()
        ]
        return cls(
            metadata["mu"],
            metadata["plain_mean"],
            metadata["n_ratings"],
            Penalties(**metadata["penalties"]),
            *effects,
        )
