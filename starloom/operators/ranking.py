"""Exact global row indexes and quantiles, computed without a single-partition sort."""

import math
from bisect import bisect_right
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exists,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from starloom.functions.numeric import map_values
from starloom.sources.scratch import checkpoint

# Frequency tables with at most this many distinct values are searched on the driver.
LOCAL_TALLY_ROWS = 20_000


def with_row_index(
    rows: DataFrame, order_by: Sequence[Column | str], index_col: str
) -> tuple[DataFrame, int]:
    """Return the rows with a zero-based index, and the row count. ``order_by`` must have no ties.

    Each partition of a distributed sort numbers its own rows. Only per-partition statistics are
    collected, to compute the offsets that make the index global.
    """
    indexed_df = checkpoint(
        rows.orderBy(*order_by).withColumns(
            {"_slice": spark_partition_id(), index_col: monotonically_increasing_id()}
        )
    )
    partition_stats = sorted(
        indexed_df.groupBy("_slice").agg(F.min(index_col), count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    n_rows = 0
    for partition_id, min_id, partition_size in partition_stats:
        offsets[partition_id] = n_rows - min_id
        n_rows += partition_size
    offset = get(
        expr(f"array({', '.join(f'{value}L' for value in offsets)})"), "_slice"
    )
    return (
        indexed_df.withColumn(index_col, col(index_col) + offset).drop("_slice"),
        n_rows,
    )


class FrequencyTable:
    """The distinct rows of a DataFrame and their counts, sorted by all columns with nulls first.

    Duplicates are aggregated before sorting, so a dominant value does not skew the sort.
    """

    def __init__(self, rows: DataFrame) -> None:
        self._columns = rows.columns
        counts_df = rows.groupBy(*self._columns).agg(count("*").alias("_copies"))
        head = counts_df.limit(LOCAL_TALLY_ROWS + 1).collect()
        if len(head) <= LOCAL_TALLY_ROWS:
            self._sliced = None
            self._entries = sorted(
                head, key=lambda row: [(value is not None, value) for value in row]
            )
        else:
            partitioned_df = counts_df.repartitionByRange(*self._columns)
            self._sliced = checkpoint(
                partitioned_df.withColumn("_slice", spark_partition_id())
            )
            self._entries = sorted(
                self._sliced.groupBy("_slice").agg(F.sum("_copies")).collect()
            )
        *self._starts, self.n_rows = accumulate(
            (entry[-1] for entry in self._entries), initial=0
        )

    def at(self, positions: Sequence[int]) -> list[tuple]:
        """Return the row at each zero-based position in the sorted input."""
        entry_indexes = [
            bisect_right(self._starts, position) - 1 for position in positions
        ]
        if self._sliced is None:
            return [self._entries[index][:-1] for index in entry_indexes]
        rows_by_start = self._search_slices(
            {self._entries[index][0]: self._starts[index] for index in entry_indexes},
            positions,
        )
        starts = sorted(rows_by_start)
        return [
            rows_by_start[starts[bisect_right(starts, position) - 1]]
            for position in positions
        ]

    def _search_slices(
        self, partition_offsets: dict[int, int], positions: Sequence[int]
    ) -> dict[int, tuple]:
        """Return the distinct rows at ``positions``, keyed by the position of their first occurrence."""
        partition_window = Window.partitionBy("_slice").orderBy(*self._columns)
        end = map_values(col("_slice"), partition_offsets, "long") + F.sum(
            "_copies"
        ).over(partition_window)
        start = col("_start")
        frequency = col("_copies")
        matched_df = (
            self._sliced.filter(col("_slice").isin(list(partition_offsets)))
            .withColumn("_start", end - frequency)
            .filter(
                exists(
                    lit(list(positions)),
                    lambda pos: (pos >= start) & (pos < start + frequency),
                )
            )
        )
        return {
            row[0]: row[1:]
            for row in matched_df.select(start, *self._columns).collect()
        }


def compute_quantiles(
    rows: DataFrame, column: str, probabilities: Sequence[float]
) -> list[float]:
    """Return exact, linearly interpolated quantiles, or an empty list if the column has no non-null values."""
    frequency_table = FrequencyTable(rows.select(column).dropna())
    if not frequency_table.n_rows:
        return []
    positions = [
        (frequency_table.n_rows - 1) * probability for probability in probabilities
    ]
    bounding_indexes = [
        round_fn(position)
        for position in positions
        for round_fn in (math.floor, math.ceil)
    ]
    values = [value for (value,) in frequency_table.at(bounding_indexes)]
    return [
        lower + (upper - lower) * (position - math.floor(position))
        for position, lower, upper in zip(positions, values[::2], values[1::2])
    ]
