"""Tests for transactional table writes and scratch storage."""

from types import SimpleNamespace

import pytest

from martwright import Store, scratch_scope
from martwright.session import run_concurrently
from martwright.sources.folders import Folder
from martwright.sources.scratch import materialize, materialize_all, get_shared_folder
from martwright.sources.store import RETENTION_SETTING
from tests.support import assert_rows, list_scratch_tables, session_settings


@pytest.fixture
def store(spark, target):
    return Store(spark, target)


def test_transaction_commits_atomically(spark, store):
    store.replace("a", spark.range(1))
    with store.transaction() as txn:
        txn.replace_all({"a": spark.range(2), "b": spark.range(3)})
        assert txn.read("a").count() == 2
        assert store.read("a").count() == 1
        assert "b" not in store.snapshot()
    assert [store.read(name).count() for name in store.snapshot().tables] == [2, 3]


def test_failed_transaction_rolls_back(spark, store):
    store.replace("a", spark.range(1))
    failing_df = spark.range(1).selectExpr("int(raise_error('stopped')) AS id")
    with pytest.raises(Exception, match="stopped"), store.transaction() as txn:
        txn.marks["batch"] = 1
        txn.replace_all({"a": spark.range(2), "b": failing_df})
    assert store.read("a").count() == 1
    assert store.snapshot().marks == {}
    assert store.superseded() == []


def test_uncommitted_files_from_killed_writer_are_ignored(spark, store, target):
    store.replace("a", spark.range(1))
    spark.range(5).write.parquet(f"{target}/tables/a/v2-killed")
    assert store.read("a").count() == 1
    assert store.superseded() == [f"{target}/tables/a/v2-killed"]


def test_snapshot_remains_readable_after_later_runs(spark, store, target):
    store.replace("a", spark.range(1))
    old_snapshot = store.snapshot()
    later_store = Store(spark, target)
    later_store.replace("a", spark.range(2))
    later_store.replace("a", spark.range(3))
    with session_settings(spark, {RETENTION_SETTING: 0}):
        later_store.prune()
    assert old_snapshot.read("a").count() == 1
    assert later_store.superseded() == old_snapshot.paths("a")


def test_conflicting_concurrent_commit_is_rejected(spark, store, target):
    with pytest.raises(FileExistsError), store.transaction() as stale_txn:
        stale_txn.replace("a", spark.range(1))
        Store(spark, target).replace("a", spark.range(2))
    assert store.read("a").count() == 2


def test_append_preserves_existing_rows_and_rejects_column_mismatch(spark, store):
    store.replace("a", spark.range(1))
    with store.transaction() as txn:
        assert_rows(txn.append("a", spark.range(5, 6)), [(5,)])
        with pytest.raises(ValueError, match="columns"):
            txn.append("a", spark.range(1).toDF("other"))
    store.snapshot().register("appended")
    assert_rows(spark.table("appended.a"), [(0,), (5,)])


def test_split_truncates_table_with_no_matching_rows(spark, store):
    store.replace("bad", spark.range(9))
    df = spark.range(2).selectExpr("id", "'why' AS reason", "'good' AS part")
    with store.transaction() as txn:
        txn.split(df, {"good": ["id"], "bad": ["id", "reason"]})
    assert_rows(store.read("good"), [(0,), (1,)])
    assert store.read("bad").columns == ["id", "reason"]
    assert store.read("bad").isEmpty()
    store.snapshot().register("split")
    assert_rows(spark.table("split.good"), [(0,), (1,)])
    assert spark.table("split.bad").dtypes == [("id", "bigint"), ("reason", "string")]


def test_partitions_are_overwritten_or_appended_independently(spark, store):
    def make_df(*values):
        return spark.sql(
            f"SELECT col, left(col, 1) AS part FROM explode(array{values})"
        )

    with store.transaction() as txn:
        txn.replace_parts("t", make_df("a1", "b1", "c1", "d1"))
    with store.transaction() as txn:
        txn.replace_parts("t", make_df("a2", "c2"), outdated=["a", "b"])
    assert_rows(store.read("t"), [("a2",), ("c1",), ("c2",), ("d1",)])
    assert_rows(store.snapshot().read("t", ["b", "c"]), [("c1",), ("c2",)])
    assert [folder.rpartition("/")[2] for folder in store.superseded()] == [
        "part=a",
        "part=b",
    ]
    assert not set(store.superseded()) & set(store.snapshot().paths("t"))


def test_compaction_skips_large_files(spark, store):
    with store.transaction() as txn:
        for num_rows in (5, 200_000, 6, 7):
            txn.append("t", spark.range(num_rows, numPartitions=1))
        large_path = txn.paths("t")[1]
        txn.compact("t", lambda df: df)
    assert store.snapshot().paths("t")[:-1] == [large_path]
    assert store.read("t").count() == 200_018


def test_latest_version_lookup_uses_few_existence_checks(
    spark, store, target, monkeypatch
):
    for _ in range(300):
        with store.transaction():
            pass
    calls, real_exists = [], Folder.exists
    monkeypatch.setattr(
        Folder, "exists", lambda *args: calls.append(args) or real_exists(*args)
    )
    assert Store(spark, target).snapshot().version == store.snapshot().version == 300
    assert len(calls) < 40


def test_missing_table_error_includes_table_name(store):
    with pytest.raises(KeyError, match="nothing named orders"):
        store.read("orders")


def test_discard_rejects_folders_not_created_by_current_run(spark, tmp_path):
    (tmp_path / "theirs").mkdir()
    with pytest.raises(ValueError, match="not made by this run"):
        Folder(spark, tmp_path).discard("theirs")
    assert (tmp_path / "theirs").exists()


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    tables_before = list_scratch_tables(spark)
    with scratch_scope():
        materialize_all(spark.range(1), spark.range(2))
        assert len(list_scratch_tables(spark) - tables_before) == 2
    assert list_scratch_tables(spark) == tables_before
    assert outer_df.count() == 3


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_run_concurrently_preserves_input_order(spark):
    assert run_concurrently(
        spark, lambda size: spark.range(size).count(), [3, 0, 2]
    ) == [3, 0, 2]


def test_default_codec_compresses_hex_ids_and_session_codec_overrides_it(spark, store):
    ids_df = spark.range(20_000, numPartitions=1).selectExpr("md5(string(id)) AS id")
    store.replace("dense", ids_df)
    assert store.folder.size("tables/dense") < 20 * 20_000
    with session_settings(spark, {"spark.sql.parquet.compression.codec": "snappy"}):
        assert (
            store.replace("chosen", ids_df).inputFiles()[0].endswith(".snappy.parquet")
        )
