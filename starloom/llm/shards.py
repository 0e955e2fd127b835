"""Partition rows into shards that are small enough for a task to hold in memory.

Rows are hash-partitioned by key. A skewed key, such as one row duplicated millions of times, is
salted across as many consecutive shards as its load requires.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    xxhash64,
)

from starloom.operators.lookup import Lookup, attach
from starloom.sources.scratch import stage, temporary_tables

SHARD_KEY = "shard_key"

# A key is salted once its rows exceed this fraction of a shard.
_MAX_PART_FRACTION = 0.25


@dataclass(frozen=True)
class ShardingPlan:
    """The shard assignment for one table. ``crowded`` maps each skewed key to its salt count, ``n_parts``."""

    n_shards: int
    crowded: Lookup

    @classmethod
    def of(cls, df: DataFrame, row_size: Column, shard_size: int) -> Self:
        """Build a plan for rows with a hash in ``SHARD_KEY``. Only per-key totals are shuffled."""
        with temporary_tables(df.sparkSession):
            key_loads = stage(
                df.groupBy(SHARD_KEY).agg(
                    F.sum(row_size).alias("load"), count("*").alias("n_rows")
                )
            )
            n_shards = (key_loads.agg(F.sum("load")).first()[0] or 0) // shard_size + 1
            n_parts = least(
                ceil(col("load") / (_MAX_PART_FRACTION * shard_size)),
                "n_rows",
                lit(n_shards),
            )
            skewed_keys = key_loads.filter(n_parts > 1).select(
                SHARD_KEY, n_parts.alias("n_parts")
            )
            return cls(n_shards, Lookup.computed(skewed_keys, SHARD_KEY))

    def deal(self, df: DataFrame) -> DataFrame:
        """Assign each row to one ``shard`` and drop ``SHARD_KEY``.

        Duplicate rows differ only by position, so the salt is nondeterministic. Salted rows are staged
        to prevent a task retry from reassigning them.
        """
        if not self.crowded.n_rows:
            return self._placed(df, lit(0))
        salt = pmod(xxhash64(monotonically_increasing_id()), "n_parts")
        return self._with_the_rest(
            df, stage(self._placed(attach(df, self.crowded, how="inner"), salt))
        )

    def replicate(self, df: DataFrame) -> DataFrame:
        """Copy each row to every ``shard`` that :meth:`deal` could assign, and drop ``SHARD_KEY``. May deduplicate rows."""
        if not self.crowded.n_rows:
            return self._placed(df, lit(0))
        salts = explode(sequence(lit(0), col("n_parts") - 1))
        return self._with_the_rest(
            df, self._placed(attach(df, self.crowded, how="inner").distinct(), salts)
        )

    def _with_the_rest(self, df: DataFrame, salted_df: DataFrame) -> DataFrame:
        return self._placed(
            attach(df, self.crowded, how="left_anti"), lit(0)
        ).unionByName(salted_df)

    def _placed(self, df: DataFrame, salt: Column) -> DataFrame:
        shard = (pmod(SHARD_KEY, lit(self.n_shards)) + col("shard")) % self.n_shards
        return (
            df.withColumn("shard", salt)
            .withColumn("shard", shard.cast("int"))
            .drop(SHARD_KEY, "n_parts")
        )
