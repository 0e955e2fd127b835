"""Joins between a large, skewed fact table and lookup tables with one row per key.

Each lookup's size is estimated first. Small lookups are broadcast. For larger ones, only the hot rows are
broadcast. The remaining facts use a salted shuffle join that spreads each skewed key over many tasks.
"""

from collections.abc import Callable, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, field, replace
from functools import reduce
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    broadcast,
    coalesce,
    col,
    count,
    lit,
    map_entries,
    octet_length,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from starloom.operators.salting import SALT_COLUMN, SaltingPlan
from starloom.session import estimate_num_partitions
from starloom.sources.scratch import checkpoint, stage, temporary_tables

# Lookups are broadcast up to Spark's threshold if the session sets it, otherwise up to the default limit.
BROADCAST_LIMIT_SETTING = "spark.sql.autoBroadcastJoinThreshold"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024

# Target amount of lookup data sorted by each shuffle join task.
_TASK_BYTES = 64 * 1024 * 1024

_FIELD_BYTES = 8
_ROW_OVERHEAD_BYTES = 24


def _extra_bytes(value: Column, data_type: DataType) -> Column | None:
    """Estimate the bytes a value uses beyond its fixed-width field. Return None for fixed-width types."""
    if isinstance(data_type, (StringType, BinaryType)):
        return coalesce(octet_length(value), lit(0))
    if isinstance(data_type, StructType):
        field_sizes = (
            _extra_bytes(value[struct_field.name], struct_field.dataType)
            for struct_field in data_type
        )
        return sum(
            (size for size in field_sizes if size is not None),
            lit(_FIELD_BYTES * (len(data_type) + 1)),
        )
    if isinstance(data_type, MapType):
        entry_type = (
            StructType().add("key", data_type.keyType).add("value", data_type.valueType)
        )
        return _extra_bytes(map_entries(value), ArrayType(entry_type))
    if isinstance(data_type, ArrayType):
        size = (array_size(value).cast("long") + 2) * _FIELD_BYTES
        element_type = data_type.elementType
        if _extra_bytes(value[0], element_type) is not None:
            size = aggregate(
                value, size, lambda acc, x: acc + _extra_bytes(x, element_type)
            )
        return coalesce(size, lit(0))
    return None


def _fixed_bytes(rows: DataFrame) -> int:
    return _ROW_OVERHEAD_BYTES + _FIELD_BYTES * len(rows.columns)


def _get_broadcast_limit(spark: SparkSession) -> int:
    if spark.conf.get(BROADCAST_LIMIT_SETTING, None) is None:
        return DEFAULT_BROADCAST_LIMIT
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


@dataclass(frozen=True)
class Lookup:
    """A table with at most one row per value of ``keys``, along with its size statistics.

    ``n_rows`` bounds the row count, and ``extra_bytes`` the size of each variable-length column. ``demand``
    optionally holds the expected number of fact rows per key. It affects performance only, never results.
    """

    rows: DataFrame
    keys: tuple[str, ...]
    n_rows: int
    extra_bytes: dict[str, int] = field(default_factory=dict)
    demand: DataFrame | None = None

    @classmethod
    def stored(cls, rows: DataFrame, *keys: str) -> Self:
        """Build a lookup from a table that is cheap to re-read, computing its size statistics."""
        sizes = {
            struct_field.name: _extra_bytes(
                col(struct_field.name), struct_field.dataType
            )
            for struct_field in rows.schema
        }
        sizes = {name: size for name, size in sizes.items() if size is not None}
        n_rows, *totals = rows.agg(count("*"), *map(F.sum, sizes.values())).first()
        return cls(
            rows, keys, n_rows, {name: size or 0 for name, size in zip(sizes, totals)}
        )

    @classmethod
    def computed(cls, rows: DataFrame, *keys: str) -> Self:
        """Checkpoint a table to the shared folder and build a lookup with its size statistics."""
        return cls.stored(checkpoint(rows), *keys)

    @classmethod
    def of_keys(cls, rows: DataFrame, *keys: str) -> Self:
        """Build a lookup of the distinct values of ``keys`` in any table, for semi and anti joins."""
        return cls.computed(rows.select(*keys).distinct(), *keys)

    def select(self, *cols: str, **aliased_cols: str | Column) -> Self:
        """Select the keys, ``cols`` and ``aliased_cols``. The latter are renamed columns or fixed-width expressions."""
        sources = {name: name for name in (*self.keys, *cols)} | aliased_cols
        renamed = {
            name: source for name, source in sources.items() if isinstance(source, str)
        }
        columns = sources | {name: col(source) for name, source in renamed.items()}
        return replace(
            self,
            rows=self.rows.select(
                *(column.alias(name) for name, column in columns.items())
            ),
            extra_bytes={
                name: self.extra_bytes.get(source, 0)
                for name, source in renamed.items()
            },
        )

    def keyed_by(self, *keys: str) -> Self:
        """Return a copy with different join keys, which must also be unique."""
        return replace(self, keys=keys, demand=None)

    def asked_for(self, count_col: str) -> Self:
        """Return a copy that takes key frequencies from ``count_col``, so joins need not count the facts per key."""
        return replace(
            self, demand=self.rows.select(*self.keys, col(count_col).alias("_demand"))
        )

    def narrowed_to(self, batch: DataFrame) -> Self:
        """Prune a large lookup to the keys in a small ``batch``, so it is scanned rather than shuffled."""
        if self.is_small:
            return self
        batch_keys = self.of_keys(batch, *self.keys)
        return (
            self.computed(attach(self.rows, batch_keys, how="left_semi"), *self.keys)
            if batch_keys.is_small
            else self
        )

    @property
    def n_bytes(self) -> int:
        """The approximate size in memory."""
        return self.n_rows * _fixed_bytes(self.rows) + sum(self.extra_bytes.values())

    @property
    def is_small(self) -> bool:
        """Whether the table is small enough to broadcast."""
        return self.n_bytes <= _get_broadcast_limit(self.rows.sparkSession)


def _join(
    facts: DataFrame,
    lookup_df: DataFrame,
    keys: tuple[str, ...],
    how: str,
    null_safe: bool,
) -> DataFrame:
    if not null_safe:
        return facts.join(lookup_df, list(keys), how)
    aliases = {key: f"_other_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return facts.join(lookup_df.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def _salted_join(
    salted_facts: DataFrame,
    lookup: Lookup,
    salting: SaltingPlan,
    how: str,
    null_safe: bool,
) -> DataFrame:
    return _join(
        salted_facts,
        salting.replicate(lookup.rows),
        (*lookup.keys, SALT_COLUMN),
        how,
        null_safe,
    ).drop(SALT_COLUMN)


def _shuffle_join(
    facts: DataFrame,
    lookup: Lookup,
    salting: SaltingPlan,
    how: str,
    null_safe: bool = False,
) -> DataFrame:
    """Perform a salted join, choosing the partition count from the sizes of both sides."""
    n_partitions = max(
        estimate_num_partitions(salting.n_facts), lookup.n_bytes // _TASK_BYTES
    )
    if null_safe or n_partitions <= facts.sparkSession.sparkContext.defaultParallelism:
        return _salted_join(salting.scatter(facts), lookup, salting, how, null_safe)
    keys = [*lookup.keys, SALT_COLUMN]
    replicated = salting.replicate(lookup.rows).repartition(n_partitions, *keys)
    return (
        salting.scatter(facts)
        .repartition(n_partitions, *keys)
        .join(replicated, keys, how)
        .drop(SALT_COLUMN)
    )


def _find_demand_threshold(
    key_counts: DataFrame,
    row_bytes: Column,
    byte_budget: int,
    n_facts: int | None = None,
) -> int | None:
    """Return the lowest ``_demand`` cutoff whose rows fit ``byte_budget``, or None if they cover under 25% of the facts."""
    histogram = (
        key_counts.groupBy("_demand").agg(F.sum("_demand"), F.sum(row_bytes)).collect()
    )
    threshold = None
    n_covered = 0
    for frequency, n_matches, n_bytes in sorted(histogram, reverse=True):
        if n_bytes > byte_budget:
            break
        threshold = frequency
        n_covered = n_covered + n_matches
        byte_budget = byte_budget - n_bytes
    return (
        threshold
        if 4 * n_covered >= (n_facts or sum(n_matches for _, n_matches, _ in histogram))
        else None
    )


def _select_hot_rows(lookup: Lookup, facts: DataFrame, n_facts: int) -> Lookup | None:
    """Return the most referenced rows of a large lookup, or None if broadcasting them would save little shuffling."""
    # Reserve half the limit for the hot keys, which are broadcast separately to identify the remaining facts.
    byte_budget = _get_broadcast_limit(facts.sparkSession) // 2
    if (
        byte_budget <= 0
        or estimate_num_partitions(n_facts) == 1
        or n_facts < 2 * lookup.n_rows
    ):
        return None
    extra_sizes = (
        _extra_bytes(col(struct_field.name), struct_field.dataType)
        for struct_field in lookup.rows.schema
    )
    extra_sizes = [size for size in extra_sizes if size is not None]
    row_bytes = sum(extra_sizes, lit(_fixed_bytes(lookup.rows)))
    if lookup.demand is not None and not extra_sizes:
        if not (
            threshold := _find_demand_threshold(lookup.demand, row_bytes, byte_budget)
        ):
            return None
        hot_keys = broadcast(
            lookup.demand.filter(col("_demand") >= threshold).drop("_demand")
        )
        return Lookup.computed(
            lookup.rows.join(hot_keys, list(lookup.keys), "left_semi"), *lookup.keys
        )
    key_counts = (
        facts.groupBy(*lookup.keys)
        .agg(count("*").alias("_demand"))
        .filter(col("_demand") > 1)
    )
    with temporary_tables(facts.sparkSession):
        candidates = stage(lookup.rows.join(key_counts, list(lookup.keys)))
        if not (
            threshold := _find_demand_threshold(
                candidates, row_bytes, byte_budget, n_facts
            )
        ):
            return None
        return Lookup.computed(
            candidates.filter(col("_demand") >= threshold).drop("_demand"), *lookup.keys
        )


def _filter_by_broadcast_keys(
    rows: DataFrame, small_lookup: Lookup, how: str
) -> DataFrame:
    return rows.join(
        broadcast(small_lookup.select().rows), list(small_lookup.keys), how
    )


def _join_cold_keys(
    facts: DataFrame,
    lookup: Lookup,
    head: Lookup | None,
    salting: SaltingPlan,
    how: str,
) -> DataFrame:
    """Shuffle join only the facts that match no hot row in ``head``. :func:`_fill_hot_values` fills in the rest later."""
    if head is None:
        return _shuffle_join(facts, lookup, salting, how)
    cold_lookup = replace(
        lookup, rows=_filter_by_broadcast_keys(lookup.rows, head, "left_anti")
    )
    cold_joined = _shuffle_join(
        _filter_by_broadcast_keys(facts, head, "left_anti"), cold_lookup, salting, how
    )
    return (
        cold_joined
        if how == "left_anti"
        else cold_joined.unionByName(
            _filter_by_broadcast_keys(facts, head, "left_semi"),
            allowMissingColumns=True,
        )
    )


def _fill_hot_values(joined: DataFrame, head: Lookup) -> DataFrame:
    """Fill in hot-key values by broadcasting ``head``. Deferring this keeps the values out of earlier shuffles."""
    aliases = {
        name: f"_late_{name}" for name in head.rows.columns if name not in head.keys
    }
    enriched = joined.join(
        broadcast(head.rows.withColumnsRenamed(aliases)), list(head.keys), "left"
    )
    return enriched.withColumns(
        {name: coalesce(name, alias) for name, alias in aliases.items()}
    ).drop(*aliases.values())


def _merge_lookups_by_key(lookups: Sequence[Lookup]) -> list[Lookup]:
    """Merge large lookups that share join keys, so the facts are shuffled once for all of them. For left joins only."""
    merged: dict[object, Lookup] = {}
    for index, lookup in enumerate(lookups):
        group_key = index if lookup.is_small else lookup.keys
        if existing := merged.get(group_key):
            combined = existing.rows.join(lookup.rows, list(lookup.keys), "full")
            sizes = (
                existing.n_rows + lookup.n_rows,
                existing.extra_bytes | lookup.extra_bytes,
            )
            lookup = Lookup(
                combined,
                lookup.keys,
                *sizes,
                existing.demand if lookup.demand is None else lookup.demand,
            )
        merged[group_key] = lookup
    return list(merged.values())


def attach(
    facts: DataFrame,
    *lookups: Lookup,
    how: str = "left",
    null_safe: bool = False,
    base: DataFrame | None = None,
) -> DataFrame:
    """Join ``facts`` to each lookup in turn, keeping the columns of ``facts`` first.

    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``. With ``null_safe``, null keys
    match each other. If any lookup is too large to broadcast, ``facts`` is scanned again to detect
    hot keys. If ``facts`` is itself a join result, pass its source table as ``base`` to scan that instead.
    """
    shuffle_keys = sorted({lookup.keys for lookup in lookups if not lookup.is_small})
    base = facts if base is None else base
    salting_plans = SaltingPlan.for_keys(base, shuffle_keys)
    joined = facts
    pending_hot_lookups = []
    join_order = lookups
    if how == "left" and not null_safe:
        # A left join drops no facts, so join small lookups last to keep their columns out of the shuffles.
        join_order = sorted(
            _merge_lookups_by_key(lookups),
            key=lambda lookup: 0 if lookup.is_small else -lookup.n_rows,
        )
    for lookup in join_order:
        if lookup.is_small:
            joined = reduce(_fill_hot_values, pending_hot_lookups, joined)
            pending_hot_lookups = []
            joined = _join(joined, broadcast(lookup.rows), lookup.keys, how, null_safe)
        elif null_safe:
            joined = _shuffle_join(
                joined, lookup, salting_plans[lookup.keys], how, null_safe
            )
        else:
            salting = salting_plans[lookup.keys]
            hot_lookup = _select_hot_rows(lookup, base, salting.n_facts)
            joined = _join_cold_keys(joined, lookup, hot_lookup, salting, how)
            if hot_lookup and how in ("left", "inner"):
                pending_hot_lookups.append(hot_lookup)
    joined = reduce(_fill_hot_values, pending_hot_lookups, joined)
    column_order = dict.fromkeys(
        [*facts.columns, *(name for lookup in lookups for name in lookup.rows.columns)]
    )
    joined_columns = set(joined.columns)
    return joined.select(*(name for name in column_order if name in joined_columns))


def attach_and_repartition(
    facts: DataFrame, lookup: Lookup, repartition: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Inner join to ``lookup`` and apply ``repartition``. Broadcast rows are joined last to avoid shuffling them."""
    if lookup.is_small:
        return attach(repartition(facts), lookup, how="inner")
    (salting,) = SaltingPlan.for_keys(facts, [lookup.keys]).values()
    hot_lookup = _select_hot_rows(lookup, facts, salting.n_facts)
    joined = repartition(_join_cold_keys(facts, lookup, hot_lookup, salting, "inner"))
    return _fill_hot_values(joined, hot_lookup) if hot_lookup else joined


class FactTable:
    """Context manager for a large table that is joined to new lookups on every iteration.

    Its ``rows`` are staged once. For lookups that are too large to broadcast, a copy per join key is
    salted, partitioned, sorted and cached on first use. Later joins then shuffle only the lookup.
    Hot lookup rows are broadcast instead, so later lookups on a key should be no wider than the first.
    """

    def __init__(self, rows: DataFrame) -> None:
        self._source = rows
        self._arranged: dict[tuple[str, ...], tuple[SaltingPlan, DataFrame]] = {}
        self._heads: dict[tuple[str, ...], Lookup | None] = {}

    def __enter__(self) -> Self:
        with ExitStack() as cleanup:
            cleanup.enter_context(temporary_tables(self._source.sparkSession))
            self.rows = stage(self._source)
            self._cleanup = cleanup.pop_all()
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._cleanup.close()

    def joined_to(self, lookup: Lookup) -> DataFrame:
        """Inner join the fact rows to ``lookup``."""
        # Prefer a copy sorted by another key, so aggregation on that key can finish before its shuffle.
        other_copies = (
            cached.drop(SALT_COLUMN)
            for keys, (_, cached) in self._arranged.items()
            if keys != lookup.keys
        )
        probe_df = next(other_copies, self.rows)
        if lookup.is_small:
            return attach(probe_df, lookup, how="inner")
        if lookup.keys not in self._arranged:
            salting, _ = self._arranged[lookup.keys] = self._arrange(lookup.keys)
            self._heads[lookup.keys] = _select_hot_rows(
                lookup, self.rows, salting.n_facts
            )
        (salting, cached), hot_lookup = (
            self._arranged[lookup.keys],
            self._heads[lookup.keys],
        )
        if hot_lookup is None:
            return _salted_join(cached, lookup, salting, "inner", null_safe=False)
        hot_joined = probe_df.join(
            broadcast(_filter_by_broadcast_keys(lookup.rows, hot_lookup, "left_semi")),
            list(lookup.keys),
        )
        cold_lookup = replace(
            lookup, rows=_filter_by_broadcast_keys(lookup.rows, hot_lookup, "left_anti")
        )
        return hot_joined.unionByName(
            _salted_join(cached, cold_lookup, salting, "inner", null_safe=False)
        )

    def _arrange(self, keys: tuple[str, ...]) -> tuple[SaltingPlan, DataFrame]:
        salting = SaltingPlan.for_keys(self.rows, [keys])[keys]
        columns = (*keys, SALT_COLUMN)
        partitioned = (
            salting.scatter(self.rows)
            .repartition(salting.n_partitions, *columns)
            .sortWithinPartitions(*columns)
        )
        self._cleanup.callback(partitioned.unpersist)
        # The planner only sees a cached table's partitioning once the cache is materialized.
        partitioned.persist().count()
        return salting, partitioned
