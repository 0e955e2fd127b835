"""Key salting for skewed shuffle joins, which spreads hot keys over tasks according to their row counts.

Keys are hashed into a fixed number of buckets, and one pass counts the fact rows per bucket. A bucket
larger than a set fraction of a partition gets multiple salts. Each of its fact rows is assigned one
salt, and its lookup rows are replicated for every salt. Because salt counts scale with bucket size,
a large lookup table grows by at most 25%.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    lit,
    pmod,
    posexplode,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from starloom.session import estimate_num_partitions

SALT_COLUMN = "_salt"

_BUCKETS_PER_PARTITION = 32

# Maximum rows per salt of a key, as a fraction of the average partition size.
_SALT_LOAD = 0.25


def _salts_by_bucket(buckets: np.ndarray, required_salts: np.ndarray) -> Column:
    """Map ``_bucket`` to its salt count, rounded up to a power of two to keep the expression short."""
    salt_counts = 2 ** np.ceil(np.log2(required_salts))
    salt_count_expr = lit(1)
    for salt_count in np.unique(salt_counts[salt_counts > 1]):
        bucket_ids = ", ".join(map(str, np.sort(buckets[salt_counts == salt_count])))
        salt_count_expr = when(
            expr(f"_bucket IN ({bucket_ids})"), int(salt_count)
        ).otherwise(salt_count_expr)
    return salt_count_expr


@dataclass(frozen=True)
class SaltingPlan:
    """A plan for salting one join key when shuffling ``n_facts`` rows into ``n_partitions`` partitions."""

    n_partitions: int
    bucket: Column
    n_salts: Column
    n_facts: int
    is_skewed: bool

    @classmethod
    def for_keys(
        cls,
        fact_df: DataFrame,
        join_keys: Sequence[tuple[str, ...]],
        n_partitions: int | None = None,
    ) -> dict[tuple[str, ...], Self]:
        """Build a salting plan for each join key in one pass over the fact table.

        ``n_partitions`` defaults to the session's shuffle partition count. If the table needs more
        partitions, the plans are rebuilt with a higher count in a second pass.
        """
        if not join_keys:
            return {}
        n_partitions = n_partitions or int(
            fact_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )

        def build_bucket_expr(keys: tuple[str, ...]) -> Column:
            # Cast so that both sides of the join hash a key identically, even if their column types differ.
            key_hash = xxhash64(
                *(col(key).try_cast(fact_df.schema[key].dataType) for key in keys)
            )
            return pmod(key_hash, lit(n_partitions * _BUCKETS_PER_PARTITION))

        bucket_exprs = [build_bucket_expr(keys) for keys in join_keys]
        by_bucket = fact_df.select(
            posexplode(array(*bucket_exprs)).alias("key_no", "bucket")
        ).groupBy("key_no", "bucket")
        key_indexes, buckets, row_counts = (
            column.to_numpy() for column in by_bucket.count().toArrow().columns
        )
        n_rows = int(row_counts.sum()) // len(join_keys)
        plans = {}
        if estimate_num_partitions(n_rows) > n_partitions:
            return cls.for_keys(fact_df, join_keys, estimate_num_partitions(n_rows))
        for key_index, keys in enumerate(join_keys):
            key_mask = key_indexes == key_index
            required_salts = row_counts[key_mask] / n_rows * n_partitions / _SALT_LOAD
            n_salts = _salts_by_bucket(buckets[key_mask], required_salts)
            plans[keys] = cls(
                n_partitions,
                bucket_exprs[key_index],
                n_salts,
                n_rows,
                bool((required_salts > 1).any()),
            )
        return plans

    def scatter(self, fact_df: DataFrame) -> DataFrame:
        """Assign each fact row a salt by hashing its integer columns and source partition id.

        The partition id spreads exact duplicates across salts. Unlike a random salt, the hash is
        stable across task retries.
        """
        integer_cols = [
            field.name
            for field in fact_df.schema
            if isinstance(field.dataType, IntegralType)
        ]
        return self._with_salt(
            fact_df, pmod(F.hash(spark_partition_id(), *integer_cols), self.n_salts)
        )

    def replicate(self, lookup_df: DataFrame) -> DataFrame:
        """Replicate each lookup row once per salt of its key."""
        return self._with_salt(lookup_df, explode(sequence(lit(0), self.n_salts - 1)))

    def only(self, fact_df: DataFrame, keep_hot_keys: bool) -> DataFrame:
        """Filter to keys with multiple salts if ``keep_hot_keys`` is true, otherwise to keys with one salt."""
        return (
            fact_df.withColumn("_bucket", self.bucket)
            .filter((self.n_salts > 1) == keep_hot_keys)
            .drop("_bucket")
        )

    def _with_salt(self, df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.withColumn("_bucket", self.bucket)
            .withColumn(SALT_COLUMN, salt)
            .drop("_bucket")
        )
