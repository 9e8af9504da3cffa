from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.samples import make_documents_df, generate_text
from tests.support import NO_BROADCAST, session_settings, collect_tuples
from vitrine.llm import blocks, chunk_reuse, packing, sharding
from vitrine.llm.floods import salt_hot_keys
from vitrine.operators.ordering import with_running_total


def make_hashed_df(spark, key_expr):
    return spark.range(900).withColumn("draw", F.xxhash64(F.expr(key_expr)))


@pytest.mark.parametrize("settings", [{}, NO_BROADCAST])
def test_only_hot_keys_are_salted(spark, settings):
    df = make_hashed_df(spark, "IF(id % 3 = 0, NULL, id DIV 10)")
    with session_settings(spark, settings):
        salted = salt_hot_keys(df, "draw", 50)
        salted_rows = collect_tuples(salted)
        assert collect_tuples(salted) == salted_rows
    assert [row for row in salted_rows if row[0] % 3] == [
        row for row in collect_tuples(df) if row[0] % 3
    ]
    assert (
        len(salted_rows) == 900
        and len({key_hash for row_id, key_hash in salted_rows if row_id % 3 == 0})
        == 300
    )


def test_salting_is_noop_without_hot_keys(spark):
    df = make_hashed_df(spark, "id DIV 50")
    assert salt_hot_keys(df, "draw", 50) is df


def test_skewed_null_ids_are_numbered_in_small_blocks(spark, monkeypatch):
    captured_dfs = []

    def running_total_spy(df, *args, **kwargs):
        captured_dfs.append(df)
        return with_running_total(df, *args, **kwargs)

    monkeypatch.setattr(sharding, "with_running_total", running_total_spy)
    docs = spark.range(3000).selectExpr("IF(id % 3 = 0, NULL, id) AS doc_id")
    sharded = collect_tuples(sharding.with_shard(docs, 8, rows_per_block=50))
    assert [row[:1] for row in sharded] == collect_tuples(docs)
    assert sorted(row[1:] for row in sharded) == [
        (shard, slot) for shard in range(8) for slot in range(375)
    ]
    assert max(
        collect_tuples(captured_dfs[0].groupBy("arc", "block").count(), "count")
    ) < (100,)


def test_duplicate_sequences_are_spread_across_batches(spark):
    sequences = spark.range(3000).selectExpr(
        "IF(id % 3 = 0, 0, id) doc_id", "0L start", "1L length", "1L doc_tokens"
    )
    assignments = collect_tuples(
        packing.assign_buckets(sequences, tokens_per_batch=256, max_in_a_row=50),
        "position",
        "batch_no",
        "doc_id",
    )
    assert [position for position, _, _ in assignments] == list(range(3000))
    duplicates_per_batch = Counter(
        batch_no for _, batch_no, doc_id in assignments if doc_id == 0
    )
    assert (
        duplicates_per_batch.total() == 1000
        and max(duplicates_per_batch.values()) < 128
    )


def test_skewed_vector_id_is_searched_in_small_blocks(spark):
    def score_by_block_size(query_batch, block):
        return blocks.Hits(np.array([0]), np.array([0]), np.array([len(block.ids)]))

    df = spark.range(3000).selectExpr(
        "IF(id % 3 = 0, 0, id) AS id", "array(1L) AS vector", "0 AS partition"
    )
    hits = blocks.search_blocks(
        df,
        [3000],
        df.filter("id = 1"),
        1,
        score_by_block_size,
        "bigint",
        60,
        rows_per_block=50,
    )
    sizes = [size for (size,) in collect_tuples(hits, "score")]
    assert sum(sizes) == 3000 and max(sizes) < 100


def test_heavily_duplicated_row_is_encoded_across_many_tasks(
    spark, bpe_file, tokenizer
):
    text = generate_text(80)
    n_rows = 2 * chunk_reuse.REPEATS_PER_TASK
    encoded = chunk_reuse.encode_documents(
        make_documents_df(spark, [text] * n_rows, ids=[None] * n_rows), bpe_file
    )
    rows = collect_tuples(encoded, "token_ids", F.spark_partition_id())
    assert [ids for ids, _ in rows] == [
        np.array(tokenizer.encode(text).ids, "<u4").tobytes()
    ] * n_rows
    assert max(Counter(partition_id for _, partition_id in rows).values()) < n_rows / 4
