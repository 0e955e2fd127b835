"""Tests that a sorted append balances rows across tasks."""

import pyarrow.parquet as pq

from starloom import session
from starloom.sources.store import changing


def test_skewed_sort_key_is_split_across_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(session, "TASK_ROWS", 1000)
    with changing(spark, tmp_path) as transaction:
        transaction.append(
            "sorted",
            spark.range(9000).selectExpr("if(id % 2 = 0, 7, id) AS key", "id"),
            sort_by="key",
        )
    row_counts = [
        pq.read_metadata(file).num_rows for file in tmp_path.glob("sorted/*/*.parquet")
    ]
    assert sum(row_counts) == 9000 and max(row_counts) < 2000
