from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import lit, raise_error
from pyspark.sql.types import StructType

from tallymark.operators.folds import merge_by, total
from tallymark.sources.count_tables import BackfilledCounts
from tallymark.sources.stream_tables import (
    MergedTable,
    TimeBucketedTable,
    append_micro_batch,
)
from tallymark.storage import (
    CHECKPOINT_DIR_CONFIG_KEY,
    create_scratch_folder,
    scratch_scope,
)
from tests.tables import at, multiset, make_df, collect_rows

TOTALS_SCHEMA = "key string, n bigint"


def make_totals_table(folder, **options):
    merge = partial(merge_by, keys=["key"], folds={"n": total("n")})
    return MergedTable(folder, StructType.fromDDL(TOTALS_SCHEMA), merge, **options)


def test_scratch_folder_is_under_checkpoint_dir_and_deleted_on_scope_exit(spark):
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONFIG_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    with scratch_scope():
        scratch = create_scratch_folder(spark)
        assert scratch.exists() and scratch.path.startswith(checkpoint_dir)
    assert not scratch.exists()


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_CONFIG_KEY):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_commit_does_not_overwrite_existing_folder(spark, folder):
    (folder / "t").commit(spark.range(1))
    with pytest.raises(OSError, match="cannot create"):
        (folder / "t").commit(spark.range(5))
    assert collect_rows((folder / "t").read("id bigint")) == multiset((0,))
    assert folder.names("*") == ["t"]


def test_failed_commit_leaves_no_partial_output(spark, folder):
    with pytest.raises(Exception, match="disk full"):
        (folder / "t").commit(
            spark.range(1).where(raise_error(lit("disk full")).isNull())
        )
    assert folder.names("*") == []


def test_add_files_supports_concurrent_writers(spark, folder):
    with ThreadPoolExecutor(4) as pool:
        list(
            pool.map(lambda n: folder.add_files(spark.range(n, n + 1, 1, 1)), range(8))
        )
    assert collect_rows(folder.read("id bigint")) == multiset(*((n,) for n in range(8)))


def test_append_micro_batch_is_idempotent(spark, folder):
    append_micro_batch(folder, 0, spark.range(2))
    assert collect_rows(append_micro_batch(folder, 0, spark.range(9))) == multiset(
        (0,), (1,)
    )


@pytest.mark.parametrize("always_rewrite_bytes", [0, 2**30])
def test_upsert_accumulates_totals_and_is_idempotent(
    spark, folder, always_rewrite_bytes
):
    filler_rows = [(f"key {i * 7919}", i) for i in range(3000)]
    micro_batches = [
        [("a", 1), ("a", 1), *filler_rows],
        [("a", 3)],
        [(None, 4), ("b", 1)],
        [(None, 1)],
    ]
    table = make_totals_table(folder, always_rewrite_bytes=always_rewrite_bytes)
    assert table.read().isEmpty()
    for micro_batch_id in (0, 1, 1, 2, 3, 3):
        table.upsert(
            micro_batch_id, make_df(spark, TOTALS_SCHEMA, micro_batches[micro_batch_id])
        )
    assert collect_rows(table.read()) == multiset(
        ("a", 5), (None, 5), ("b", 1), *filler_rows
    )
    active_versions = {
        Path(file).parent.name.partition("=")[2] for file in table.read().inputFiles()
    }
    assert active_versions == ({"0-3"} if always_rewrite_bytes else {"0-0", "1-3"})
    with pytest.raises(ValueError, match="checkpoint lost"):
        table.upsert(0, make_df(spark, TOTALS_SCHEMA, []))


def test_upsert_deletes_only_versions_written_by_current_run(spark, folder):
    updates_df = make_df(spark, TOTALS_SCHEMA, [("a", 1)])
    make_totals_table(folder).upsert(0, updates_df)
    restarted_table = make_totals_table(folder)
    for micro_batch_id in (1, 2, 3):
        restarted_table.upsert(micro_batch_id, updates_df)
    assert folder.names("*") == [f"deliveries=0-{last_id}" for last_id in (0, 2, 3)]


def test_time_bucketed_table_reads_only_adjacent_buckets(spark, folder):
    def process_micro_batch(micro_batch_id, *seconds):
        batch_df = make_df(
            spark, "arrived_at timestamp", [(at(second),) for second in seconds]
        )
        return [
            collect_rows(df)
            for df in TimeBucketedTable(folder, 600).add_and_recall(
                micro_batch_id, batch_df
            )
        ]

    process_micro_batch(0, 0, 700, 9000)
    assert (
        process_micro_batch(1, 1300)
        == process_micro_batch(1, 1300)
        == [multiset((at(1300),)), multiset((at(700),))]
    )
    assert process_micro_batch(2) == [multiset(), multiset()]
    assert not list(Path(folder.path).glob("_staging*"))


def test_backfill_overwrites_only_matching_batches(spark, folder):
    schema = "batch_seconds int, batch_id bigint, value_text string, n bigint"
    table = BackfilledCounts(folder)
    table.replace(
        make_df(spark, schema, [(5, 1, "a", 1), (5, 2, "gone", 1), (15, 2, "a", 7)])
    )
    table.replace(make_df(spark, schema, [(5, 2, None, 3)]))
    assert collect_rows(table.read()) == multiset(
        (5, 1, "a", 1), (5, 2, None, 3), (15, 2, "a", 7)
    )
