"""A versioned store of Parquet tables with atomic multi-table commits.

Data is only ever written to new subfolders. A transaction commits when a JSON manifest listing
them is moved into ``_versions/``, so an interrupted job leaves the last version readable and readers
never see a partially written model. Nothing is overwritten or deleted. A store supports one writer at a time.
"""

import json
import logging
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import xxhash64
from pyspark.sql.types import StructType

from starloom.session import run_concurrently, estimate_num_partitions
from starloom.sources.folders import Folder, join_path
from starloom.sources.scratch import temporary_tables, generate_unique_name

_log = logging.getLogger(__name__)

_VERSIONS = "_versions"

# Target file size for compaction.
_FILE_BYTES = 128 * 1024 * 1024

# Partition column that determines each row's output subfolder.
_FOLDER = "_folder"


class IncompleteTableError(RuntimeError):
    """Raised when a table or metadata entry was never committed, or data files are missing."""


def _get_version_path(version: int) -> str:
    return f"{_VERSIONS}/{version:010d}.json"


def _find_latest_version(folder: Folder) -> int:
    """Find the latest version by exponential search, avoiding a full listing. Versions are contiguous from 1."""
    version, step = 0, 1
    while folder.exists(_get_version_path(step)):
        version, step = step, step * 2
    while step := step // 2:
        if folder.exists(_get_version_path(version + step)):
            version += step
    return version


def _quote_identifier(column: str) -> str:
    return "`" + column.replace("`", "``") + "`"


def _range_partition_and_sort(rows: DataFrame, sort_by: str, n_files: int) -> DataFrame:
    # Salt with a row hash so that a skewed value can span several files.
    row_hash = xxhash64(*map(_quote_identifier, rows.columns))
    return rows.repartitionByRange(n_files, sort_by, row_hash).sortWithinPartitions(
        sort_by
    )


def _parse_bucket_id(part: str) -> int:
    return int(part.rpartition("=")[2])


class TableStore:
    """A snapshot of the latest committed version: named tables and a metadata dictionary, ``notes``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._folder = Folder(spark, path)
        self.version = _find_latest_version(self._folder)
        manifest = (
            json.loads(self._folder.read_text(_get_version_path(self.version)))
            if self.version
            else {}
        )
        self._tables = manifest.get("tables", {})
        self.notes = manifest.get("notes", {})

    @property
    def names(self) -> list[str]:
        """The sorted names of the tables in this version."""
        return sorted(self._tables)

    @property
    def fragmented(self) -> list[str]:
        """The names of appended tables that have more than one part."""
        return [
            name
            for name in self.names
            if self._tables[name].get("appended") and self.n_parts(name) > 1
        ]

    def note(self, name: str) -> Any:
        """Return a metadata value, raising :class:`IncompleteTableError` if it is missing."""
        if name not in self.notes:
            raise IncompleteTableError(
                f"{self._folder.path} holds no completely written {name!r}"
            )
        return self.notes[name]

    def read(self, name: str, buckets: Collection[int] | None = None) -> DataFrame:
        """Read a table, or only the given ``buckets`` of a bucketed table."""
        if name not in self._tables:
            raise IncompleteTableError(
                f"{self._folder.path} holds no completely written table {name!r}"
            )
        parts = [
            entry
            for entry in self._parts(name).items()
            if buckets is None or _parse_bucket_id(entry[0]) in buckets
        ]
        for part, size in parts:
            if not self._folder.exists(part) or self._folder.size(part) < size:
                raise IncompleteTableError(
                    f"files are missing from {join_path(self._folder.path, part)}"
                )
        return self._scan(name, [part for part, _ in parts])

    def n_parts(self, name: str) -> int:
        """Return the number of parts in a table, or 0 if it does not exist."""
        return len(self._parts(name))

    def n_bytes(self, name: str) -> int:
        """Return the size of a table in bytes, or 0 if it does not exist."""
        return sum(self._parts(name).values())

    def _parts(self, name: str) -> dict[str, int]:
        """Return a table's subfolders mapped to their sizes in bytes."""
        return self._tables[name]["parts"] if name in self._tables else {}

    def _scan(self, name: str, parts: list[str]) -> DataFrame:
        schema = StructType.fromJson(self._tables[name]["schema"])
        paths = [join_path(self._folder.path, part) for part in parts]
        return (
            self.spark.read.schema(schema)
            .parquet(*paths)
            .select(*map(_quote_identifier, schema.names))
        )


class Transaction(TableStore):
    """The pending next version of a store. It reads its own writes; other readers see them after the commit."""

    def replace(
        self, name: str, rows: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Replace the table's contents with ``rows`` and return a DataFrame over the written files."""
        return self._write(name, rows, kept_parts={}, partition_by=partition_by)

    def replace_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Replace several tables concurrently and return DataFrames over the written files."""
        writes = [partial(self.replace, name, df) for name, df in tables.items()]
        return dict(zip(tables, run_concurrently(self.spark, writes)))

    def replace_buckets(
        self, name: str, rows: DataFrame, bucket: Column, replaced: Collection[int]
    ) -> None:
        """Write ``rows`` partitioned by ``bucket`` in place of the ``replaced`` buckets. Others keep their files.

        Each task writes one file per bucket in its partition.
        """
        kept_parts = {
            part: size
            for part, size in self._parts(name).items()
            if _parse_bucket_id(part) not in replaced
        }
        new_parts = self._write_folders(name, rows.withColumn(_FOLDER, bucket))
        self._list(name, rows, kept_parts, new_parts.values())

    def append(self, name: str, rows: DataFrame, sort_by: str | None = None) -> None:
        """Append ``rows`` as a new part. Existing parts are not read or rewritten; see :func:`compact_small_files`.

        With ``sort_by`` the part is sorted, which enables data skipping for filters on that column.
        """
        if sort_by:
            rows = _range_partition_and_sort(
                rows, sort_by, estimate_num_partitions(rows.count())
            )
        self._write(name, rows, self._parts(name))
        self._tables[name] |= {"appended": True, "sort_by": sort_by}

    def merge_parts(self, name: str) -> None:
        """Compact an appended table into one part of large files, preserving its sort order."""
        df = self.read(name)
        sort_by = self._tables[name]["sort_by"]
        n_files = self.n_bytes(name) // _FILE_BYTES + 1
        self.replace(
            name,
            (
                _range_partition_and_sort(df, sort_by, n_files)
                if sort_by
                else df.repartition(n_files)
            ),
        )

    def sort_into(
        self, rows: DataFrame, table: Column, columns: Mapping[str, Sequence[str]]
    ) -> None:
        """Replace several tables in one pass, routing rows by ``table``. ``columns`` lists each table's columns."""
        all_columns = dict.fromkeys(
            name for names in columns.values() for name in names
        )
        new_parts = self._write_folders(
            "-".join(columns), rows.select(*all_columns, table.alias(_FOLDER))
        )
        for name, table_columns in columns.items():
            self._list(
                name,
                rows.select(*table_columns),
                {},
                [new_parts[name]] if name in new_parts else [],
            )

    def commit(self) -> None:
        """Commit this version. Fails if another writer has committed since the transaction started."""
        temp_path = generate_unique_name(f"{_VERSIONS}/draft")
        self._folder.write_text(
            temp_path, json.dumps({"tables": self._tables, "notes": self.notes})
        )
        self._folder.move(temp_path, _get_version_path(self.version + 1))
        _log.info("committed version %d of %s", self.version + 1, self._folder.path)

    def _write(
        self,
        name: str,
        rows: DataFrame,
        kept_parts: dict[str, int],
        partition_by: str | None = None,
    ) -> DataFrame:
        part = generate_unique_name(f"{name}/v{self.version + 1}")
        rows.write.parquet(join_path(self._folder.path, part), partitionBy=partition_by)
        self._list(name, rows, kept_parts, [part])
        return self._scan(name, [part])

    def _write_folders(self, prefix: str, rows: DataFrame) -> dict[str, str]:
        """Write ``rows`` partitioned by the folder column and return the new part for each partition value."""
        parent = generate_unique_name(f"{prefix}/v{self.version + 1}")
        rows.write.parquet(join_path(self._folder.path, parent), partitionBy=_FOLDER)
        entries = (
            entry for entry in self._folder.list(parent) if entry.startswith(_FOLDER)
        )
        return {entry.partition("=")[2]: f"{parent}/{entry}" for entry in entries}

    def _list(
        self,
        name: str,
        rows: DataFrame,
        kept_parts: dict[str, int],
        new_parts: Collection[str],
    ) -> None:
        parts = kept_parts | {part: self._folder.size(part) for part in new_parts}
        self._tables[name] = {"schema": rows.schema.jsonValue(), "parts": parts}


@contextmanager
def changing(spark: SparkSession, path: str) -> Iterator[Transaction]:
    """Open a transaction on the store at ``path`` and commit it only if the block exits without an error.

    Temporary tables staged within the block are deleted afterwards.
    """
    txn = Transaction(spark, path)
    with temporary_tables(spark):
        yield txn
        txn.commit()


def compact_small_files(spark: SparkSession, path: str) -> TableStore:
    """Compact each fragmented table into one part and commit. Must not run concurrently with other writers."""
    txn = Transaction(spark, path)
    if names := txn.fragmented:
        run_concurrently(spark, [partial(txn.merge_parts, name) for name in names])
        txn.commit()
    return TableStore(spark, path)
