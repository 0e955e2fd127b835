"""Test that table updates are atomic and intermediate results are written to the shared directory."""

from types import SimpleNamespace

import pytest

from starloom.cli import get_jobs, main
from starloom.operators import upserts
from starloom.operators.upserts import (
    Catalogue,
    CurrentRatings,
    KeyedTable,
    split_into_batches,
)
from starloom.plans import ingestion_sql
from starloom.sources import scratch, store
from starloom.sources.store import (
    Transaction,
    IncompleteTableError,
    TableStore,
    changing,
)
from starloom.sources.tables import read_table, create_small_dataframe
from tests.helpers import assert_same_rows, run_sql, get_staged_table_sizes


def test_interrupted_transaction_preserves_last_committed_version(spark, tmp_path):
    with changing(spark, tmp_path) as txn:
        txn.replace("numbers", spark.range(3))
    with pytest.raises(KeyboardInterrupt), changing(spark, tmp_path) as txn:
        txn.replace_all({"numbers": spark.range(5), "more": spark.range(1)})
        raise KeyboardInterrupt
    table_store = TableStore(spark, tmp_path)
    assert (
        table_store.version,
        table_store.names,
        table_store.read("numbers").count(),
    ) == (1, ["numbers"], 3)


def test_second_concurrent_commit_fails(spark, tmp_path):
    first_txn = Transaction(spark, tmp_path)
    second_txn = Transaction(spark, tmp_path)
    first_txn.commit()
    with pytest.raises(FileExistsError):
        second_txn.commit()


def test_read_rejects_table_with_truncated_file(spark, tmp_path):
    with changing(spark, tmp_path) as txn:
        txn.replace("numbers", spark.range(100))
    next(tmp_path.rglob("part-*.parquet")).write_bytes(b"")
    with pytest.raises(IncompleteTableError):
        TableStore(spark, tmp_path).read("numbers")


def test_appends_rewrite_no_files_and_compaction_merges_all_rows_into_one_part(
    spark, tmp_path
):
    files = set()
    for batch_index in range(14):
        with changing(spark, tmp_path) as txn:
            txn.append(
                "numbers",
                spark.range(batch_index * 1000, (batch_index + 1) * 1000, 1, 1),
            )
        files |= set(txn.read("numbers").inputFiles())
    original_store = TableStore(spark, tmp_path)
    assert original_store.version == original_store.n_parts("numbers") == 14
    assert set(original_store.read("numbers").inputFiles()) == files
    for _ in range(2):
        main(["merge-files", str(tmp_path)])
    compacted_store = TableStore(spark, tmp_path)
    assert (
        compacted_store.version,
        compacted_store.n_parts("numbers"),
        len(compacted_store.read("numbers").inputFiles()),
    ) == (15, 1, 1)
    for snapshot in (original_store, compacted_store):
        assert_same_rows(snapshot.read("numbers"), spark.range(14_000))


def test_compaction_preserves_sort_order_buckets_and_metadata(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store, "_FILE_BYTES", 4000)
    batch_df = spark.range(1000).selectExpr("id % 7 AS key", "id AS n")
    for _ in range(2):
        with changing(spark, tmp_path) as txn:
            txn.append("sorted", batch_df, sort_by="key")
            txn.replace_buckets("keyed", batch_df, batch_df["key"], range(7))
            txn.notes["batch_id"] = 1
    compacted_store = store.compact_small_files(spark, tmp_path)
    files = sorted(compacted_store.read("sorted").inputFiles())
    keys = [row.key for file in files for row in spark.read.parquet(file).collect()]
    assert compacted_store.n_parts("sorted") == 1 < len(files) and keys == sorted(keys)
    assert_same_rows(compacted_store.read("sorted"), batch_df.union(batch_df))
    assert set(compacted_store.read("keyed").inputFiles()) == set(
        txn.read("keyed").inputFiles()
    )
    assert compacted_store.notes == {"batch_id": 1}


def _upsert_and_read(spark, store_dir, batch: list[tuple]):
    with changing(spark, store_dir) as txn:
        KeyedTable.of_sums("sums", "key").upsert(
            txn, create_small_dataframe(spark, batch, "key long, n long")
        )
    return TableStore(spark, store_dir).read("sums")


def test_upsert_rewrites_only_affected_buckets_and_keeps_one_row_per_key(
    spark, tmp_path
):
    files_before = set(
        _upsert_and_read(
            spark, tmp_path, [(key, 1) for key in range(5000)]
        ).inputFiles()
    )
    files_after = set(_upsert_and_read(spark, tmp_path, [(7, 1), (7, 1)]).inputFiles())
    assert (
        len(files_before) == len(files_after) == upserts.MIN_BUCKETS
        and len(files_before - files_after) == 1
    )
    for batch in ([(-1, 5)], [], [(-1, 1)]):
        stored_df = _upsert_and_read(spark, tmp_path, batch)
    assert_same_rows(stored_df, (dict.fromkeys(range(5000), 1) | {7: 3, -1: 6}).items())


def test_bucket_count_grows_with_table_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(upserts, "BUCKET_BYTES", 2000)
    for batch in ([(key, 1) for key in range(5000)], [(7, 1)], [(7, 1), (8, 1)]):
        stored_df = _upsert_and_read(spark, tmp_path, batch)
    assert TableStore(spark, tmp_path).n_parts("sums") > upserts.MIN_BUCKETS
    assert_same_rows(stored_df, (dict.fromkeys(range(5000), 1) | {7: 3, 8: 2}).items())


def test_feed_merge_is_order_independent_and_idempotent(spark, awkward, tmp_path):
    current_ratings = CurrentRatings(spark, tmp_path)
    feed_df = read_table(spark, awkward, "rating_feed")
    current_ratings.merge_log(read_table(spark, awkward, "ratings"))
    for batch_df in [*reversed(split_into_batches(feed_df, "event_id", 3)), feed_df]:
        current_ratings.merge_events(batch_df)
    assert_same_rows(
        current_ratings.read(), run_sql(ingestion_sql.MERGE_FEED_INTO_RATINGS, awkward)
    )
    assert (
        TableStore(spark, tmp_path).read("current_ratings").count()
        == current_ratings.read().count()
    )


def test_catalogue_upsert_is_idempotent(spark, awkward, tmp_path):
    catalogue = Catalogue(spark, tmp_path)
    catalogue.replace(read_table(spark, awkward, "movies"))
    for _ in range(2):
        catalogue.upsert(read_table(spark, awkward, "movie_lines"))
    expected = run_sql(
        f"SELECT * REPLACE ('unchanged' AS outcome) FROM ({ingestion_sql.UPSERT_CATALOGUE})",
        awkward,
    )
    assert_same_rows(catalogue.read(), expected)
    quarantined_df = (
        TableStore(spark, tmp_path).read("quarantine").select("line_text", "reason")
    )
    assert_same_rows(
        quarantined_df,
        [("a::b", "bad_id"), ("", "bad_id"), ("movie::title::genres", "bad_id")],
    )


@pytest.mark.parametrize(
    "name", ["three_way_split", "report_figures", "ingest_archives", "dense_core"]
)
def test_jobs_clean_up_staged_tables(spark, awkward, name):
    sizes_before = get_staged_table_sizes(spark)
    result_df = get_jobs()[name](spark, awkward)
    assert get_staged_table_sizes(spark) == sizes_before and result_df.count()


def _make_session_stub(master: str, settings: dict[str, str]) -> SimpleNamespace:
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        setCheckpointDir=checkpoint_dirs.append,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
    )
    return SimpleNamespace(sparkContext=context, conf=settings)


def test_shared_directory_uses_configured_checkpoint_dir():
    session = _make_session_stub("yarn", {"spark.checkpoint.dir": "hdfs:///shared"})
    assert scratch.resolve_output_folder(session, "stage").startswith(
        "hdfs:///shared/stage-"
    )


def test_cluster_never_falls_back_to_local_directory():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(_make_session_stub("yarn", {}))
