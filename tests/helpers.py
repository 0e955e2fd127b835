"""Helpers for building small test inputs and comparing results."""

import io
import zipfile
from collections.abc import Iterable, Iterator, Mapping
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from starloom.sources.folders import Folder
from starloom.sources.scratch import get_shared_folder
from starloom.sources.tables import SCHEMAS, create_small_dataframe

_ARROW_TYPES = {
    "long": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def write_tables(folder: Path, **tables: Iterable[tuple]) -> str:
    """Write all input tables to ``folder`` as Parquet and return its path. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name, ddl in SCHEMAS.items():
        schema = pa.schema(
            (column, _ARROW_TYPES[dtype])
            for column, dtype in map(str.split, ddl.split(","))
        )
        records = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{name}.parquet"
        )
    return str(folder)


def create_ratings_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a ratings DataFrame from ``(user_id, movie_id, rating[, ts])`` tuples."""
    return create_small_dataframe(spark, rows, SCHEMAS["ratings"])


def build_zip_archive(
    members: Mapping[str, bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    """Build a deterministic zip archive from ``members`` and return its bytes."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, content in members.items():
            archive.writestr(zipfile.ZipInfo(name), content, compression)
    return buffer.getvalue()


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB statement against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()


def read_valid_ratings_pandas(data_dir: str, table: str = "ratings") -> pd.DataFrame:
    """Read the valid ratings of the log or feed into pandas. Feed events are deduplicated by ``event_id``."""
    pdf = pd.read_parquet(f"{data_dir}/{table}.parquet").query("0 <= rating <= 5")
    return pdf.drop_duplicates("event_id") if "event_id" in pdf else pdf


def _sort_canonically(rows: DataFrame | pa.Table | Iterable[tuple]) -> pa.Table:
    """Sort by all columns, rounding float sort keys so that floating-point noise does not affect the order."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    elif not isinstance(rows, pa.Table):
        rows = pa.table(
            {
                f"column {index}": values
                for index, values in enumerate(zip(*rows, strict=True))
            }
        )
    if not rows.num_rows:
        return rows
    exact_keys = [
        column for column in rows.columns if not pa.types.is_floating(column.type)
    ]
    rounded_keys = [
        pc.round(pc.add(column, 1e-7 / 3), 5)
        for column in rows.columns
        if pa.types.is_floating(column.type)
    ]
    sort_keys = pa.table(
        {str(index): column for index, column in enumerate(exact_keys + rounded_keys)}
    )
    return rows.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that both inputs have the same rows, including duplicates, in any order and within float ``tolerance``."""
    actual = _sort_canonically(actual)
    expected = _sort_canonically(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    if not len(actual):
        return
    for name, actual_col, expected_col in zip(
        actual.column_names, actual.columns, expected.columns, strict=True
    ):
        assert actual_col.is_null().equals(
            expected_col.is_null()
        ), f"{name} is null in other rows"
        actual_col = actual_col.drop_null().to_numpy()
        expected_col = expected_col.drop_null().to_numpy()
        matches = actual_col == expected_col
        if actual_col.dtype.kind == expected_col.dtype.kind == "f":
            matches |= (
                abs(actual_col - expected_col)
                <= tolerance * np.maximum(abs(expected_col), 1)
            ) | (np.isnan(actual_col) & np.isnan(expected_col))
        assert (
            matches.all()
        ), f"{name} has {actual_col[~matches][:5]} instead of {expected_col[~matches][:5]}"


def inject_task_failure(df: DataFrame) -> DataFrame:
    """Return the same rows, but make each task fail on its first attempt after emitting its output."""

    def fail_first_attempt(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("this failure is made up for the test")

    return df.mapInArrow(fail_first_attempt, df.schema)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def get_staged_table_sizes(spark: SparkSession) -> dict[str, int]:
    """Return the size in bytes of each staged table in the shared folder."""
    folder = Folder(spark, get_shared_folder(spark))
    return {
        name: folder.size(name) for name in folder.list("") if name.startswith("stage-")
    }
