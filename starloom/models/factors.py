"""Matrix factorization model: a rating is the dot product of user and movie latent factor vectors.

This module handles prediction and persistence; see :mod:`starloom.models.factorization` for training and tuning.
"""

from collections.abc import Iterator, Mapping
from dataclasses import asdict, dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr

from starloom.functions.records import union_with_label
from starloom.functions.vectors import dot, to_list_array, to_matrix
from starloom.models.ridge import solve_equations
from starloom.operators.lookup import Lookup, attach
from starloom.sources.store import TableStore, changing
from starloom.sources.tables import USER_MOVIE_KEY, ENTITY_ID_COLUMNS


@dataclass(frozen=True)
class FactorSettings:
    """Hyperparameters. The loss per rating is its squared error plus ``penalty`` times both vectors' squared L2 norms."""

    n_factors: int = 10
    penalty: float = 0.1
    iterations: int = 10
    seed: int = 1


def build_vector_lookup(
    df: DataFrame, key: str, n_rows: int, settings: FactorSettings
) -> Lookup:
    """Wrap a table of at most ``n_rows`` ``factors`` vectors in a lookup, estimating its size without a scan."""
    return Lookup(
        df, (key,), n_rows, {"factors": n_rows * (16 + 4 * settings.n_factors)}
    )


def solve_vectors(df: DataFrame, key: str, settings: FactorSettings) -> DataFrame:
    """Return ``n_ratings`` and ``factors`` per ``key``, by ridge regression of ``rating`` on the input ``factors``.

    The normal equations are built from sums, so even a heavily skewed key is aggregated in parallel.
    """
    rank = settings.n_factors
    penalty = settings.penalty
    upper = np.triu_indices(rank)
    products = ", ".join(
        f"sum(double(factors[{i}]) * factors[{j}])" for i, j in zip(*upper)
    )
    targets = ", ".join(f"sum(rating * factors[{i}])" for i in range(rank))
    equations = df.groupBy(key).agg(
        count("*").alias("n_ratings"),
        expr(f"array({products})").alias("products"),
        expr(f"array({targets})").alias("targets"),
    )

    def solve_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            gram = np.zeros((batch.num_rows, rank, rank))
            gram[:, upper[0], upper[1]] = gram[:, upper[1], upper[0]] = to_matrix(
                batch["products"], len(upper[0])
            )
            vectors = solve_equations(
                gram,
                to_matrix(batch["targets"], rank),
                penalty * batch["n_ratings"].to_numpy(),
            )
            yield batch.select([key, "n_ratings"]).append_column(
                "factors", to_list_array(vectors.astype(np.float32))
            )

    key_type = df.schema[key].dataType.simpleString()
    return equations.mapInArrow(
        solve_batches, f"{key} {key_type}, n_ratings long, factors array<float>"
    )


@dataclass(frozen=True)
class FactorModel:
    """A fitted factor model, with user and movie tables that each hold ids, ``n_ratings`` and ``factors``."""

    settings: FactorSettings
    vectors: Mapping[str, Lookup]

    def predict(
        self,
        pairs: DataFrame,
        output_col: str = "prediction",
        base: DataFrame | None = None,
    ) -> DataFrame:
        """Add the unclipped dot product, null for users or movies not seen in training. See ``attach`` for ``base``."""
        tables = (
            table.select(**{f"_{entity}_factors": "factors"})
            for entity, table in self.vectors.items()
        )
        prediction = dot("_user_factors", "_movie_factors", self.settings.n_factors)
        return attach(pairs, *tables, base=base).select(
            *pairs.columns, prediction.alias(output_col)
        )

    def fold_in(self, ratings: DataFrame) -> DataFrame:
        """Compute factor vectors for new users from their ratings of movies already in the model."""
        new_user_ratings = attach(
            ratings.select(*USER_MOVIE_KEY, "rating"),
            self.vectors["user"].select(),
            how="left_anti",
        )
        joined = attach(
            new_user_ratings,
            self.vectors["movie"].select("factors"),
            how="inner",
            base=ratings,
        )
        return solve_vectors(joined, "user_id", self.settings)

    def save(self, path: str) -> None:
        """Save the model. Any existing model at ``path`` is replaced only once the write completes."""
        with changing(self.vectors["user"].rows.sparkSession, path) as transaction:
            transaction.replace_all(
                {
                    f"{entity}_vectors": table.rows
                    for entity, table in self.vectors.items()
                }
            )
            transaction.notes["factor_model"] = {
                "settings": asdict(self.settings),
                "sizes": {
                    entity: table.n_rows for entity, table in self.vectors.items()
                },
            }

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load the latest committed model. Raises ``IncompleteTableError`` if there is none."""
        store = TableStore(spark, path)
        metadata = store.note("factor_model")
        settings = FactorSettings(**metadata["settings"])
        vectors = {
            entity: build_vector_lookup(
                store.read(f"{entity}_vectors"),
                ENTITY_ID_COLUMNS[entity],
                n_rows,
                settings,
            )
            for entity, n_rows in metadata["sizes"].items()
        }
        return cls(settings, vectors)


def union_vector_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union per-entity vector tables into one with columns ``side, id, n_ratings, factors``."""
    return union_with_label(
        {
            entity: df.toDF("id", "n_ratings", "factors")
            for entity, df in tables.items()
        },
        "side",
    )
