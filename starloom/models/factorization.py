"""Training and hyperparameter tuning for the matrix factorization model."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import product
from statistics import fmean
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from starloom.functions.numeric import total
from starloom.models.alternating import RatingBlocks, Trial
from starloom.models.factors import FactorModel, FactorSettings, build_vector_lookup
from starloom.models.tuning import N_FOLDS
from starloom.operators.lookup import Lookup
from starloom.session import run_concurrently, repartition_across_cores
from starloom.sources.scratch import trigger_shuffle_cleanup, stage, temporary_tables
from starloom.sources.tables import (
    USER_MOVIE_KEY,
    ENTITY_ID_COLUMNS,
    create_small_dataframe,
)

DEFAULT_SETTINGS = FactorSettings()

# Hyperparameter grid and the number of iterations per trial.
FACTOR_COUNTS = (10, 20)
FACTOR_PENALTIES = (0.01, 0.1)
TUNING_ITERATIONS = 5

# Minimum block size when splitting for parallelism, and maximum block size. Each vector is sent
# once to every block that needs it, so fewer blocks mean less shuffle data.
_SMALL_BLOCK_CELLS = 10_000
_LARGE_BLOCK_CELLS = 2_000_000

# Trials are batched into shared passes, up to these per-block and total limits on factors sent per iteration.
# The limits correspond to 128 MB of task memory and 640 MB of shuffle files.
_FACTORS_PER_BLOCK = 32_000_000
_FACTORS_PER_ITERATION = 160_000_000


def assign_folds(ratings: DataFrame, n_folds: int, seed: int) -> DataFrame:
    """Assign ratings to folds, with ``weight`` counting the rows per distinct user, movie, rating and ``fold``.

    Duplicates are distributed round-robin from a hashed offset, so folds stay balanced even if one
    row dominates the data, and the assignment is independent of row order.
    """
    counts = ratings.groupBy(*USER_MOVIE_KEY, "rating").agg(count("*").alias("copies"))
    exploded = counts.withColumn(
        "step", explode(sequence(lit(0), least("copies", lit(n_folds)) - 1))
    )
    fold = (
        pmod(xxhash64(lit(seed), *USER_MOVIE_KEY, "rating"), lit(n_folds)) + col("step")
    ) % n_folds
    weight = expr(f"(copies - step - 1) div {n_folds} + 1")
    return exploded.select(
        *USER_MOVIE_KEY,
        "rating",
        fold.cast("short").alias("fold"),
        weight.alias("weight"),
    )


def _batch_trials(trials: list[Trial], max_factors: int) -> list[list[Trial]]:
    """Bin-pack trials into batches of up to ``max_factors`` factors, raising the limit to fit the largest trial."""
    max_factors = max([max_factors, *(trial.n_factors for trial in trials)])
    batches: list[list[Trial]] = []
    for trial in sorted(trials, key=lambda trial: -trial.n_factors):
        for batch in batches:
            if sum(other.n_factors for other in batch) + trial.n_factors <= max_factors:
                batch.append(trial)
                break
        else:
            batches.append([trial])
    return batches


@dataclass(frozen=True)
class RatingMatrix:
    """Ratings partitioned into folds and blocks once, for reuse across fits.

    When used as a context manager, it deletes the blocks on exit. Fitted models remain usable.
    """

    spark: SparkSession
    blocks: RatingBlocks
    n_ratings: int
    n_folds: int

    @classmethod
    def of(
        cls,
        ratings: DataFrame,
        n_blocks: int | None = None,
        n_folds: int = N_FOLDS,
        seed: int = 1,
    ) -> Self:
        """Partition ratings into folds and blocks. ``n_blocks`` affects speed and memory use, but not results."""
        spark = ratings.sparkSession
        with temporary_tables(spark):
            cells = stage(
                assign_folds(
                    repartition_across_cores(ratings.select(*USER_MOVIE_KEY, "rating")),
                    n_folds,
                    seed,
                )
            )
            n_cells, n_ratings = cells.agg(count("*"), total("weight")).first()
            parallelism = min(
                spark.sparkContext.defaultParallelism, n_cells // _SMALL_BLOCK_CELLS
            )
            min_blocks = n_cells // _LARGE_BLOCK_CELLS + 1
            if min_blocks > 1:
                trigger_shuffle_cleanup(spark)
            n_blocks = n_blocks or max(parallelism, min_blocks)
            n_tasks = min(
                n_blocks,
                max(int(spark.conf.get("spark.sql.shuffle.partitions")), min_blocks),
            )
            return cls(
                spark,
                RatingBlocks.of(cells, n_cells, n_blocks, n_tasks),
                n_ratings,
                n_folds,
            )

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.blocks.storage.release()

    def fit(self, settings: FactorSettings = DEFAULT_SETTINGS) -> FactorModel:
        """Fit a factor model on all ratings."""
        vectors = self.blocks.vectors(
            Trial(settings.n_factors, settings.penalty),
            settings.iterations,
            settings.seed,
        )

        def build_lookup(entity: str) -> Lookup:
            return build_vector_lookup(
                vectors[entity],
                ENTITY_ID_COLUMNS[entity],
                vectors[entity].count(),
                settings,
            )

        tables = run_concurrently(
            self.spark, [partial(build_lookup, entity) for entity in ENTITY_ID_COLUMNS]
        )
        return FactorModel(settings, dict(zip(ENTITY_ID_COLUMNS, tables)))

    def cross_validate(
        self,
        factor_counts: Sequence[int] = FACTOR_COUNTS,
        penalties: Sequence[float] = FACTOR_PENALTIES,
        iterations: int = TUNING_ITERATIONS,
        seed: int = 1,
    ) -> DataFrame:
        """Grid-search ``n_factors`` and ``penalty``, returning ``n_ratings``, ``n_scored``, ``cv_rmse`` and ``is_best``.

        ``cv_rmse`` is the mean RMSE across folds, each scored by a short fit on the other folds. Rows whose user
        or movie was not seen in training are not scored. Ties are broken by fewer factors, then lower penalty.
        """
        candidates = sorted(set(product(factor_counts, penalties)))
        trials = [
            Trial(*candidate, fold)
            for candidate in candidates
            for fold in range(self.n_folds)
        ]
        factor_budget, scores = (
            min(_FACTORS_PER_BLOCK * self.blocks.n_blocks, _FACTORS_PER_ITERATION),
            {},
        )
        for batch in _batch_trials(
            trials, factor_budget // max(self.blocks.count_links(), 1)
        ):
            scores |= self.blocks.errors(batch, iterations, seed)

        n_scored, cv_rmse = {}, {}
        for candidate in candidates:
            fold_scores = [
                score
                for trial, score in scores.items()
                if (trial.n_factors, trial.penalty) == candidate
            ]
            n_scored[candidate] = sum(n for n, _ in fold_scores)
            cv_rmse[candidate] = (
                fmean(math.sqrt(square_sum / n) for n, square_sum in fold_scores)
                if fold_scores
                else None
            )
        best = min(candidates, key=lambda candidate: cv_rmse[candidate] or 0.0)
        return create_small_dataframe(
            self.spark,
            [
                (
                    *candidate,
                    self.n_ratings,
                    n_scored[candidate],
                    cv_rmse[candidate],
                    candidate == best,
                )
                for candidate in candidates
            ],
            "n_factors int, penalty double, n_ratings long, n_scored long, cv_rmse double, is_best boolean",
        )


def select_best_settings(
    cv_results: DataFrame, iterations: int = DEFAULT_SETTINGS.iterations
) -> FactorSettings:
    """Return the best settings from :meth:`RatingMatrix.cross_validate`, with the full number of iterations."""
    best = cv_results.filter("is_best").first()
    return FactorSettings(best.n_factors, best.penalty, iterations)


def factorize(
    ratings: DataFrame, settings: FactorSettings = DEFAULT_SETTINGS
) -> FactorModel:
    """Fit a factor model to the ``rating`` column, which may also hold the residuals of another model."""
    with RatingMatrix.of(ratings) as matrix:
        return matrix.fit(settings)
