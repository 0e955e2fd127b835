"""Skew-aware aggregation by key and join-back, for aggregates that are larger than their input rows.

Most keys have few rows, so partial aggregation would only enlarge the shuffle. Their raw rows are
shuffled once instead, and all later steps reuse that partitioning. Hot keys would overload a single
task, so they are aggregated map-side and only their few partial aggregates are shuffled.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from starloom.operators.lookup import Lookup, attach, attach_and_repartition
from starloom.operators.salting import SaltingPlan
from starloom.session import estimate_num_partitions


@dataclass(frozen=True)
class KeySubset:
    """The hot values of ``key`` if ``frequent`` is set, otherwise all remaining values."""

    key: str
    salting: SaltingPlan
    frequent: bool

    def _chosen(self, df: DataFrame) -> DataFrame:
        return self.salting.only(df, self.frequent)

    def _gathered(self, df: DataFrame) -> DataFrame:
        return (
            df if self.frequent else df.repartition(self.salting.n_partitions, self.key)
        )

    def of(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to this subset, ready for grouping by the key and any additional columns."""
        return self._gathered(self._chosen(df))

    def attach(self, df: DataFrame, lookup: Lookup) -> DataFrame:
        """Like :meth:`of`, but also inner join ``df`` to a lookup on a different key."""
        return attach_and_repartition(self._chosen(df), lookup, self._gathered)

    def join(self, df: DataFrame, aggregates: DataFrame, *extra_keys: str) -> DataFrame:
        """Inner join this subset's rows to their ``aggregates``, which are unique by the key and ``extra_keys``."""
        if self.frequent:
            return attach(
                df, Lookup.computed(aggregates, self.key, *extra_keys), how="inner"
            )
        aliases = {name: f"_other_{name}" for name in extra_keys}
        joined = df.join(
            aggregates.withColumnsRenamed(aliases).hint("shuffle_hash"), self.key
        )
        for name, alias in aliases.items():
            # Spark would treat an equality predicate as a join key and reshuffle both sides.
            joined = joined.filter(col(name).between(col(alias), col(alias))).drop(
                alias
            )
        return joined


def apply_by_key_frequency(
    df: DataFrame, key: str, transform: Callable[[KeySubset], DataFrame]
) -> DataFrame:
    """Apply ``transform`` to the cold and hot key subsets and union the results. Reads ``df`` to detect hot keys."""
    (salting,) = SaltingPlan.for_keys(
        df, [(key,)], df.sparkSession.sparkContext.defaultParallelism
    ).values()
    result = transform(KeySubset(key, salting, frequent=False))
    return (
        result.unionByName(transform(KeySubset(key, salting, frequent=True)))
        if salting.is_skewed
        else result
    )


def deduplicate_rows(df: DataFrame, key: str, n_rows: int) -> DataFrame:
    """Deduplicate a table of at most ``n_rows`` rows, partitioning large inputs by ``key`` first to limit task memory."""
    if (
        estimate_num_partitions(n_rows)
        <= df.sparkSession.sparkContext.defaultParallelism
    ):
        return df.distinct()
    return apply_by_key_frequency(df, key, lambda subset: subset.of(df).distinct())
