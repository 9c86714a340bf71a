from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit

from tallymark.llm import jobs, sharding
from tests.llm.corpus import with_conflicting_columns


def assert_contiguous_slots(rows) -> None:
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_every_document_gets_a_slot_and_scale_out_moves_rows_only_to_new_shard(
    spark, corpus
):
    actual = jobs.shard_assignment(spark, corpus.path).collect()
    contents = [(row["doc_id"], (row["text"] or "").encode()) for row in corpus.rows]
    assert Counter(row[:4] for row in actual) == Counter(
        (doc_id, len(content) + 8, zlib.crc32(content), "key")
        for doc_id, content in contents
    )
    assert_contiguous_slots(actual)
    assert all(
        0 <= row.shard < 24 and row.grown_shard in (row.shard, 24) for row in actual
    )
    assert len({(row.doc_id, row.shard) for row in actual}) == len(
        {row.doc_id for row in actual}
    )


def test_shard_sizes_are_proportional_to_weights(spark):
    weights = {3: 1.0, 7: 2.0, 9: 5.0}
    counts = (
        spark.range(40_000).groupBy(sharding.shard_for_key(col("id"), weights)).count()
    )
    expected = {shard: 5_000 * weight for shard, weight in weights.items()}
    assert dict(counts.collect()) == pytest.approx(expected, rel=0.05)


def test_resharding_minimizes_moved_rows(spark):
    df = spark.range(20_000).toDF("doc_id")
    scale_out_moves = sharding.find_moved_rows(df, 9, 10).groupBy("to_shard").count()
    assert dict(scale_out_moves.collect()) == pytest.approx({9: 2_000}, rel=0.1)
    scale_in_moves = (
        sharding.find_moved_rows(df, 3, {0: 1, 2: 1}).select("from_shard").distinct()
    )
    assert scale_in_moves.collect() == [(1,)]


def test_hot_key_gets_contiguous_slots_and_write_preserves_columns(spark, tmp_path):
    df = with_conflicting_columns(
        spark.range(3_000).selectExpr("id", "if(id < 1000, 0, id) doc_id")
    )
    sharding.write_shards(
        sharding.assign_shards(df, 4, tie_cols=["id"]), str(tmp_path / "out")
    )
    written_df = spark.read.parquet(str(tmp_path / "out"))
    assert sorted(written_df.columns) == sorted(df.columns)
    assert written_df.count() == 3_000
    assert_contiguous_slots(written_df.collect())


@pytest.mark.parametrize("shards", [0, {1: 0.0}])
def test_rejects_zero_shard_count_or_weight(spark, shards):
    with pytest.raises(ValueError):
        sharding.shard_for_key(lit(1), shards)
