"""Test atomic table publishing, keyed upserts and scratch directory cleanup."""

from __future__ import annotations

from pathlib import Path

import pytest

from tests.support import collect_sorted
from tillstar.incremental.keyed import KeyedTable
from tillstar.operators.components import connected_components
from tillstar.operators.concurrency import run_concurrently
from tillstar.operators.frames import create_small_dataframe
from tillstar.operators.staging import scratch_scope, stage
from tillstar.sources import published
from tillstar.sources.published import TableGroup


@pytest.fixture
def group(spark, tmp_path) -> TableGroup:
    return TableGroup(spark, str(tmp_path / "a group"))


def test_uncommitted_writes_are_invisible_and_roll_back_on_failure(
    spark, group, tmp_path
):
    with group.publish() as txn:
        txn.replace("a", spark.range(1))
    with pytest.raises(ZeroDivisionError), group.publish() as txn:
        txn.replace("a", spark.range(5))
        txn.replace("b", spark.range(5))
        assert list(group.current()) == ["a"]
        raise ZeroDivisionError
    assert collect_sorted(group.current().read("a")) == [(0,)]
    assert len(list((tmp_path / "a group" / "data").iterdir())) == 1


def test_reader_keeps_its_snapshot_after_new_commit(spark, group):
    with group.publish() as txn:
        txn.replace("a", spark.range(1))
    old_snapshot = group.current()
    with group.publish() as txn:
        txn.replace("a", spark.range(2))
    assert (old_snapshot.read("a").count(), group.current().read("a").count()) == (1, 2)
    (unused_dir,) = group.unused_folders()
    assert old_snapshot.folders("a")[0].startswith(unused_dir)


def test_conflicting_concurrent_commit_is_rejected(spark, group):
    with pytest.raises(FileExistsError), group.publish() as slow_txn:
        slow_txn.replace("a", spark.range(5))
        with group.publish() as fast_txn:
            fast_txn.replace("a", spark.range(1))
    assert collect_sorted(group.current().read("a")) == [(0,)]


def test_append_rejects_schema_mismatch(spark, group):
    with pytest.raises(ValueError, match="Cannot append"), group.publish() as txn:
        txn.append("a", spark.range(1))
        txn.append("a", spark.range(1).toDF("other"))


def test_keyed_table_preserves_upserts_and_deletes_across_compaction(
    spark, group, monkeypatch
):
    monkeypatch.setattr(published, "FOLDERS_PER_MERGE", 2)
    table, expected = KeyedTable("t", "key"), {}
    steps = [
        ([1, 2, 3], []),
        ([2], [1, 2]),
        ([], [3, 9]),
        ([1], []),
        ([4], [2]),
        ([3], [4]),
    ]
    for step, (upsert_keys, delete_keys) in enumerate(steps):
        updates_df = create_small_dataframe(
            spark, [(key, step) for key in upsert_keys], "key bigint, step int"
        )
        with group.publish() as txn:
            table.upsert(
                txn,
                updates_df,
                replacing=create_small_dataframe(spark, zip(delete_keys), "key bigint"),
            )
        expected = {
            key: value for key, value in expected.items() if key not in delete_keys
        }
        expected |= dict.fromkeys(upsert_keys, step)
        assert dict(collect_sorted(table.read(group.current()))) == expected
    assert len(group.current().folders("t")) == 3


def test_scratch_scope_uses_checkpoint_dir_and_removes_only_its_own_data(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    unscoped_df = stage(spark.range(3), "kept")
    initial_paths = set(checkpoint_dir.iterdir())
    with scratch_scope():
        run_concurrently(spark, ["a", "b"], lambda label: stage(spark.range(3), label))
        assert len(set(checkpoint_dir.iterdir()) - initial_paths) == 2
    assert set(checkpoint_dir.iterdir()) == initial_paths
    assert unscoped_df.count() == 3


def test_scratch_cleanup_retains_only_last_iteration_and_scope_result(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    initial_paths = set(checkpoint_dir.glob("tillstar-*"))
    with scratch_scope() as retain:
        components_df = connected_components(
            spark.range(20), spark.range(19).selectExpr("id", "id + 1")
        )
        assert len(set(checkpoint_dir.glob("tillstar-*")) - initial_paths) == 1
        components_df = retain(components_df)
    assert len(set(checkpoint_dir.glob("tillstar-*")) - initial_paths) == 1
    assert collect_sorted(components_df) == [(node, 0, 20) for node in range(20)]
