"""Test that lookup joins match plain joins, respect the broadcast limit and salt hot keys."""

from dataclasses import replace

import pytest
from pyspark.sql.functions import (
    array_repeat,
    col,
    expr,
    get,
    length,
    lit,
    monotonically_increasing_id,
    raise_error,
    spark_partition_id,
    struct,
)

from starloom import session
from starloom.operators.lookup import BROADCAST_LIMIT_SETTING, FactTable, Lookup, attach
from starloom.operators.salting import SaltingPlan
from starloom.session import setting
from starloom.sources.tables import create_small_dataframe
from tests.helpers import assert_same_rows, inject_task_failure, get_physical_plan
from tests.usage import generate_skewed_ratings, measure_shuffle_write_bytes

N_FACT_ROWS = 24_000


@pytest.fixture
def facts(spark):
    """Return a skewed fact table: a third of the rows are duplicates with key 7, and a third have a null key."""
    key = expr("CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 3000 END")
    return spark.range(0, N_FACT_ROWS, 1, 8).select(
        key.alias("key"), lit("fact").alias("origin")
    )


@pytest.fixture
def table(spark):
    return create_small_dataframe(
        spark,
        [(key, f"name {key}") for key in [None, *range(2000)]],
        "key int, name string",
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("limit", ["0", "1000000"])
def test_attach_matches_plain_join(spark, facts, table, how, limit):
    with setting(spark, BROADCAST_LIMIT_SETTING, limit):
        assert_same_rows(
            attach(facts, Lookup.stored(table, "key"), how=how),
            facts.join(table, "key", how),
        )


def test_null_safe_join_matches_null_keys(facts, table, no_broadcasts):
    joined_df = attach(facts, Lookup.stored(table, "key"), null_safe=True)
    assert joined_df.where("name = 'name None'").count() == N_FACT_ROWS // 3


@pytest.mark.parametrize("from_one_partition", [False, True])
def test_hot_keys_are_distributed_across_partitions(
    spark, facts, table, no_broadcasts, from_one_partition
):
    if from_one_partition:
        facts = facts.withColumn("serial", monotonically_increasing_id()).repartition(1)
    with (
        setting(spark, "spark.sql.shuffle.partitions", "64"),
        setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"),
    ):
        partition_ids_df = attach(facts, Lookup.stored(table, "key")).select(
            "name", spark_partition_id().alias("task")
        )
        assert (
            partition_ids_df.toArrow().to_pandas().task.value_counts().max()
            < N_FACT_ROWS / 6
        )


def test_salt_count_scales_with_key_frequency_and_replication_is_bounded(spark):
    key = expr(
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 2000 = 1 THEN 1 ELSE id END"
    ).alias("key")
    with setting(spark, "spark.sql.shuffle.partitions", "5000"):
        (salting_plan,) = SaltingPlan.for_keys(
            spark.range(600_000).select(key), [("key",)]
        ).values()
    replica_counts = (
        salting_plan.replicate(spark.range(600_000).toDF("key"))
        .toArrow()
        .to_pandas()
        .key.value_counts()
    )
    avg_partition_rows = 600_000 / 5000
    assert (
        200_000 / replica_counts[0] <= avg_partition_rows / 4
        and 200 / replica_counts[1] <= avg_partition_rows / 4
    )
    assert replica_counts.sum() < 1.25 * 600_000


def test_salted_join_recovers_from_task_failures(facts, table, no_broadcasts):
    assert_same_rows(
        attach(inject_task_failure(facts), Lookup.stored(table, "key")),
        facts.join(table, "key", "left"),
    )


def test_long_strings_make_lookup_too_large_to_broadcast(spark):
    lookup = Lookup.stored(
        create_small_dataframe(
            spark, [(1, "x" * 5000), (2, None)], "key long, name string"
        ),
        "key",
    )
    with setting(spark, BROADCAST_LIMIT_SETTING, "1000"):
        assert not lookup.is_small
        assert not lookup.select(renamed="name").is_small
        assert lookup.select(length=length("name")).is_small


def test_size_estimate_includes_arrays(spark):
    df = spark.range(2).select(
        "id", array_repeat(struct(lit("x" * 100)), 50).alias("nested")
    )
    assert Lookup.stored(df, "id").n_bytes > 2 * 50 * 100


def test_large_lookup_filtered_to_batch_keys_is_broadcastable(spark, table):
    batch_df = create_small_dataframe(spark, [(3,), (3,), (None,), (5000,)], "key int")
    with setting(spark, BROADCAST_LIMIT_SETTING, "1000"):
        filtered_lookup = Lookup.stored(table, "key").narrowed_to(batch_df)
        assert filtered_lookup.is_small
        assert_same_rows(
            attach(batch_df, filtered_lookup), batch_df.join(table, "key", "left")
        )


def test_repeated_joins_shuffle_only_the_lookup(spark, facts, table, no_broadcasts):
    lookup = Lookup.stored(table.withColumn("key", col("key").cast("long")), "key")
    with FactTable(facts) as fact_table:
        joined_df = fact_table.joined_to(lookup)
        plan_above_cache = get_physical_plan(joined_df).partition("InMemoryTableScan")[
            0
        ]
        assert (
            "SortMergeJoin" in plan_above_cache and "Exchange" not in plan_above_cache
        )
        assert_same_rows(joined_df, facts.join(table, "key"))
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()


def test_large_lookups_with_same_join_key_shuffle_facts_once(
    spark, facts, table, no_broadcasts
):
    other_df = create_small_dataframe(
        spark, [(key, -key) for key in range(1500, 2500)], "key int, negative int"
    )
    joined_df = attach(
        facts, Lookup.stored(table, "key"), Lookup.stored(other_df, "key")
    )
    assert get_physical_plan(joined_df).count("LeftOuter") == 1
    assert_same_rows(
        joined_df, facts.join(table, "key", "left").join(other_df, "key", "left")
    )


def test_hot_keys_are_detected_on_base_table_without_evaluating_facts(
    facts, table, no_broadcasts
):
    failing_df = facts.where(
        raise_error("this failure is made up for the test").isNull()
    )
    assert "_salt" in get_physical_plan(
        attach(failing_df, Lookup.stored(table, "key"), base=facts)
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_partially_broadcast_lookup_matches_plain_join(
    spark, facts, table, monkeypatch, how
):
    monkeypatch.setattr(session, "TASK_ROWS", 2000)
    with setting(spark, BROADCAST_LIMIT_SETTING, "1000"):
        joined_df = attach(facts, Lookup.stored(table, "key"), how=how)
        assert "BroadcastHashJoin" in get_physical_plan(
            joined_df
        ) and "_salt" in get_physical_plan(joined_df)
        assert_same_rows(joined_df, facts.join(table, "key", how))


def test_fact_rows_with_hot_keys_are_not_shuffled(spark, monkeypatch):
    monkeypatch.setattr(session, "TASK_ROWS", 20_000)
    ratings_df = generate_skewed_ratings(spark, 100_000)
    movie_lookup = Lookup.stored(spark.range(2000).toDF("movie_id"), "movie_id")

    def measure_join_shuffle_bytes(broadcast_limit: int) -> int:
        with setting(spark, BROADCAST_LIMIT_SETTING, str(broadcast_limit)):
            return measure_shuffle_write_bytes(
                spark,
                lambda: attach(
                    ratings_df, movie_lookup.select(double=2 * col("movie_id"))
                ).toArrow(),
            )

    assert measure_join_shuffle_bytes(30_000) < 0.5 * measure_join_shuffle_bytes(-1)


def test_broadcast_columns_are_not_shuffled_by_another_lookup_join(spark):
    ratings_df = generate_skewed_ratings(spark)
    user_lookup = Lookup.stored(spark.range(20_000).toDF("user_id"), "user_id")
    movie_lookup = Lookup.stored(
        spark.range(2000).selectExpr("id AS movie_id", "sha2(string(id), 256) AS tag"),
        "movie_id",
    )
    with setting(spark, BROADCAST_LIMIT_SETTING, str(movie_lookup.n_bytes)):
        user_lookup = replace(user_lookup, rows=user_lookup.rows.hint("merge"))
        baseline_bytes = measure_shuffle_write_bytes(
            spark, attach(ratings_df, user_lookup).toArrow
        )
        assert (
            0
            < measure_shuffle_write_bytes(
                spark, attach(ratings_df, movie_lookup, user_lookup).toArrow
            )
            < 1.1 * baseline_bytes
        )


@pytest.mark.parametrize("how", ["left", "inner"])
def test_two_partially_broadcast_lookups_match_plain_joins(spark, monkeypatch, how):
    monkeypatch.setattr(session, "TASK_ROWS", 5000)
    ratings_df = generate_skewed_ratings(spark).withColumn(
        "user_id", expr("nullif(2000 div (user_id + 1), 3)")
    )
    movies_df = spark.range(2, 1500).selectExpr(
        "id AS movie_id", "nullif(id % 5, 0) AS genre"
    )
    users_df = spark.range(900).selectExpr("id AS user_id", "array(id) AS tastes")
    with setting(spark, BROADCAST_LIMIT_SETTING, "4000"):
        joined_df = attach(
            ratings_df,
            Lookup.stored(movies_df, "movie_id"),
            Lookup.stored(users_df, "user_id"),
            how=how,
        )
        assert "_late_genre" in get_physical_plan(
            joined_df
        ) and "_late_tastes" in get_physical_plan(joined_df)
        expected_df = ratings_df.join(movies_df, "movie_id", how).join(
            users_df, "user_id", how
        )
        assert_same_rows(
            *(
                df.select(*ratings_df.columns, "genre", get("tastes", 0))
                for df in (joined_df, expected_df)
            )
        )
