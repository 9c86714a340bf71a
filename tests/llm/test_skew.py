from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tallymark.llm import skew
from tallymark.llm.selection import row_key, replicate_documents
from tallymark.storage import materialize
from tests.llm.corpus import table


def test_lookup_matches_join_when_hot_keys_exceed_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(skew, "HOT_KEYS", 2)
    df = spark.range(1_000).selectExpr(
        "id", "if(id < 600, id % 4, nullif(id, 999)) AS k"
    )
    lookup_df = (
        df.where("k != 700").groupBy("k").agg(count("*").alias("uses"), F.max("id"))
    )
    expected = df.join(lookup_df.drop("uses"), "k")
    assert sorted(
        skew.skew_aware_lookup(df, lookup_df, ["k"], "uses").collect()
    ) == sorted(expected.collect())


def test_prefix_sum_accumulates_across_buckets_within_each_group(spark):
    df = spark.range(3_000).selectExpr(
        "id % 7 amount", "nullif(id % 3, 0) g", "xxhash64(id) o"
    )
    result_df = skew.with_prefix_sum(df, "before", col("amount"), col("g"), col("o"))
    totals = defaultdict(int)
    for row in result_df.orderBy("o").collect():
        assert row.before == totals[row.g]
        totals[row.g] += row.amount
    assert sum(totals.values()) == sum(n % 7 for n in range(3_000))


def test_replication_shuffles_documents_and_copy_counts_once_each(spark, plan_of):
    docs = table(spark, [(1, "a"), (1, "a"), (None, "b"), (2, "c")])
    key = row_key("doc_id", "text")
    copy_counts = docs.where("text < 'c'").select(
        key.alias("key"), lit(2).alias("copies")
    )
    replicated_df = replicate_documents(docs, key, materialize(copy_counts).rows)
    assert plan_of(replicated_df).count("Exchange") == 2
    assert sorted(row.text for row in replicated_df.collect()) == [*"aaaabb"]
