"""Tests that shards stay small and results stay complete when duplicates of one row make up a third of the table."""

import random
from collections import Counter

from pyspark.sql.functions import greatest, lit, xxhash64

from starloom.llm.packing import PackingSettings, pack_pieces
from starloom.llm.shards import SHARD_KEY, ShardingPlan
from starloom.llm.substring_dedup import dedup_substrings
from starloom.sources.tables import create_small_dataframe
from tests.helpers import assert_same_rows
from tests.llm.brute_force import remove_repeated_ngrams
from tests.llm.corpus import create_documents_df, generate_text, split_words


def test_skewed_key_is_split_and_replicated_across_same_shards(spark):
    df = spark.range(6000).select(
        "id", xxhash64(greatest("id", lit(2000))).alias(SHARD_KEY)
    )
    sharding_plan = ShardingPlan.of(df, lit(1), shard_size=200)
    sharded_rows = sharding_plan.deal(df).collect()
    assert sorted(row.id for row in sharded_rows) == list(range(6000))
    assert max(Counter(row.shard for row in sharded_rows).values()) < 300

    replicas = sharding_plan.replicate(df.filter("id <= 2000").drop("id")).collect()
    assert sorted(row.shard for row in replicas) == sorted(
        {row.shard for row in sharded_rows if row.id <= 2000}
    )


def test_repeated_passage_is_removed_from_every_duplicate_row(spark):
    rng = random.Random(2)
    passage = generate_text(rng, 8)
    rows = [
        (i, f"{generate_text(rng, 12)} {passage * (i % 50 == 0)}") for i in range(200)
    ]
    rows += [
        (500, f"{generate_text(rng, 6)} {passage} {generate_text(rng, 6)}")
    ] * 150 + [(None, passage), (None, None)] * 50
    deduped_rows = dedup_substrings(
        create_documents_df(spark, rows), window=5, shard_bytes=3000
    ).collect()
    expected = [
        (doc_id, " ".join(words))
        for (doc_id, _), words in zip(rows, remove_repeated_ngrams(rows, 5))
    ]
    assert_same_rows(
        [(row.doc_id, " ".join(split_words(row.text))) for row in deduped_rows],
        expected,
    )


def test_duplicate_pieces_pack_efficiently_across_shards(spark):
    rows = [(None, 0, 8, "a clashing column")] * 400 + [
        (doc_id, 0, 1, "is kept") for doc_id in range(800)
    ]
    pieces_df = create_small_dataframe(
        spark, rows, "doc_id long, piece int, length long, shard string"
    )
    packed_rows = pack_pieces(
        pieces_df, PackingSettings(capacity=10, shard_pieces=120)
    ).collect()
    assert_same_rows([row[:4] for row in packed_rows], rows)
    token_positions = [
        (row.sequence_id, row.offset + i)
        for row in packed_rows
        for i in range(row.length)
    ]
    assert (
        len(set(token_positions)) == len(token_positions)
        and max(offset for _, offset in token_positions) < 10
    )
    assert len({row.sequence_id for row in packed_rows}) <= 420
