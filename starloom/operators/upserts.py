"""Persisted tables maintained by idempotent upserts. Replaying a batch changes no stored value."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    isnull,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from starloom.operators.matrix import greatest_per_key
from starloom.operators.summaries import sum_by_keys
from starloom.session import repartition_across_cores
from starloom.sources.scratch import stage, temporary_tables
from starloom.sources.store import Transaction, TableStore, changing
from starloom.sources.tables import USER_MOVIE_KEY, RATING_COLUMNS, filter_valid_ratings
from starloom.sources.text_files import sort_movie_lines

# A keyed table starts with MIN_BUCKETS buckets and doubles the count to keep each within BUCKET_BYTES.
MIN_BUCKETS = 8
BUCKET_BYTES = 256 * 1024 * 1024

# Buckets are merged in partitions of about this size on disk, with one task and one output file each.
_SLICE_BYTES = 16 * 1024 * 1024


@dataclass(frozen=True)
class KeyedTable:
    """A persisted table with ``keys`` as its unique, non-null primary key.

    ``combine`` reduces rows to one per key and must be associative: applying it incrementally must give the
    same result as applying it once. Rows are hash-bucketed by key, and an upsert rewrites the affected buckets.
    """

    name: str
    keys: tuple[str, ...]
    combine: Callable[[DataFrame, Sequence[str]], DataFrame]

    @classmethod
    def of_sums(cls, name: str, key: str) -> Self:
        """Create a table that merges batches by summing values per key."""
        return cls(name, (key,), lambda rows, keys: sum_by_keys(rows, *keys))

    def _n_buckets(self, store: TableStore) -> int:
        return store.notes.get(f"buckets of {self.name}", MIN_BUCKETS)

    def _bucket(self, n_buckets: int) -> Column:
        return pmod(
            xxhash64(*(col(key).cast("string") for key in self.keys)), lit(n_buckets)
        )

    def _touched(self, batch: DataFrame, n_buckets: int) -> set[int]:
        return {
            bucket
            for (bucket,) in batch.select(self._bucket(n_buckets)).distinct().collect()
        }

    def upsert(self, txn: Transaction, batch: DataFrame) -> None:
        """Upsert a batch within a transaction. The batch is read only once."""
        if self.name not in txn.names:
            txn.replace_buckets(
                self.name,
                self.combine(batch, self.keys),
                self._bucket(MIN_BUCKETS),
                replaced=(),
            )
            return
        n_buckets = self._n_buckets(txn)
        n_target_buckets = max(
            n_buckets, 1 << (txn.n_bytes(self.name) // BUCKET_BYTES).bit_length()
        )
        with temporary_tables(txn.spark):
            batch = stage(self.combine(batch, self.keys))
            affected_buckets = (
                self._touched(batch, n_buckets)
                if n_target_buckets == n_buckets
                else range(n_buckets)
            )
            rows = txn.read(self.name, affected_buckets).unionByName(batch)
            # Each partition belongs to a single bucket, so the merge and the write share one shuffle.
            n_partitions = n_target_buckets * (
                txn.n_bytes(self.name) // n_target_buckets // _SLICE_BYTES + 1
            )
            partitioned_df = rows.withColumn(
                "_slice", self._bucket(n_partitions).cast("int")
            ).repartitionById(n_partitions, "_slice")
            merged_df = self.combine(partitioned_df, (*self.keys, "_slice")).drop(
                "_slice"
            )
            txn.replace_buckets(
                self.name, merged_df, self._bucket(n_target_buckets), affected_buckets
            )
        txn.notes[f"buckets of {self.name}"] = n_target_buckets

    def read(self, store: TableStore, around: DataFrame | None = None) -> DataFrame:
        """Read the table, pruning to the buckets that contain the keys in ``around`` if it is given."""
        return store.read(
            self.name,
            None if around is None else self._touched(around, self._n_buckets(store)),
        )


def split_into_batches(
    rows: DataFrame, sequence_col: str, n_batches: int
) -> list[DataFrame]:
    """Split rows into batches by consecutive ranges of ``sequence_col``, an increasing, non-null id."""
    min_id, max_id = rows.agg(F.min(sequence_col), F.max(sequence_col)).first()
    if min_id is None:
        return [rows]
    boundaries = sorted(
        {min_id + (max_id + 1 - min_id) * i // n_batches for i in range(n_batches + 1)}
    )
    return [
        rows.filter(col(sequence_col).between(start, end - 1))
        for start, end in pairwise(boundaries)
    ]


def _get_latest_per_pair(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    # Log rows have a null event_id, so events take precedence when timestamps tie.
    return greatest_per_key(
        rows, keys, ["ts", "event_id", "rating"], bool_or("in_log").alias("in_log")
    )


class CurrentRatings:
    """A persisted table of the latest rating for each user-movie pair."""

    _TABLE = KeyedTable("current_ratings", USER_MOVIE_KEY, _get_latest_per_pair)

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder

    def merge_log(self, ratings: DataFrame) -> None:
        """Upsert the rating log."""
        self._merge(
            repartition_across_cores(ratings).withColumn(
                "event_id", lit(None).cast("long")
            ),
            in_log=True,
        )

    def merge_events(self, events: DataFrame) -> None:
        """Upsert a batch of events, which may be late, duplicated or out of order."""
        self._merge(events, in_log=False)

    def _merge(self, rows: DataFrame, in_log: bool) -> None:
        batch = filter_valid_ratings(rows).select(
            *RATING_COLUMNS, "event_id", lit(in_log).alias("in_log")
        )
        with changing(self._spark, self._folder) as txn:
            self._TABLE.upsert(txn, batch)

    def read(self) -> DataFrame:
        """Read the current ratings. ``outcome`` indicates whether events inserted, updated or kept each row."""
        current_df = self._TABLE.read(TableStore(self._spark, self._folder))
        outcome = (
            when(~col("in_log"), "inserted")
            .when(isnull("event_id"), "kept")
            .otherwise("updated")
        )
        return current_df.select(*RATING_COLUMNS, outcome.alias("outcome"))


class Catalogue:
    """A persisted movie catalogue, updated by upserting incoming catalogue files."""

    _TABLE = "movies"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder

    def replace(self, movies: DataFrame) -> None:
        """Overwrite the catalogue with ``movies``, which must have one row per movie."""
        with changing(self._spark, self._folder) as txn:
            catalogue_df = movies.select(
                "movie_id", "title", "genres", lit("unchanged").alias("outcome")
            )
            txn.replace(self._TABLE, catalogue_df)

    def upsert(self, lines: DataFrame) -> None:
        """Upsert raw ``line_id, line_text`` rows, keeping the last line for each movie id.

        Lines without a valid movie id are quarantined.
        """
        attributes = struct("title", "genres")
        old, new = col("old"), col("new")
        outcome = (
            when(old.isNull(), "inserted")
            .when(new != old, "updated")
            .otherwise("unchanged")
        )
        with changing(self._spark, self._folder) as txn:
            valid_df, invalid_df = sort_movie_lines(lines)
            updates_df = greatest_per_key(
                valid_df, ["movie_id"], ["line_id", "title", "genres"]
            )
            merged_df = (
                txn.read(self._TABLE)
                .select("movie_id", attributes.alias("old"))
                .join(
                    updates_df.select("movie_id", attributes.alias("new")),
                    "movie_id",
                    "full",
                )
                .select(
                    "movie_id",
                    coalesce(new, old).alias("entry"),
                    outcome.alias("outcome"),
                )
            )
            txn.replace(self._TABLE, merged_df.select("movie_id", "entry.*", "outcome"))
            if "quarantine" in txn.names:
                invalid_df = invalid_df.join(
                    txn.read("quarantine"), lines.columns, "left_anti"
                )
            txn.append("quarantine", invalid_df)

    def read(self) -> DataFrame:
        """Read the catalogue, including each movie's ``outcome`` from the latest upsert."""
        return TableStore(self._spark, self._folder).read(self._TABLE)
