"""Tests for warehouse commits, merges and scratch storage."""

import tempfile
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.compare import sorted_rows, rows_written
from tests.feeds import make_dataframe
from tillhouse.operators import sieve
from tillhouse.sources.folder import Folder
from tillhouse.sources.scratch import Scratch
from tillhouse.sources.warehouse import CommitConflictError, Warehouse
from tillhouse.tables import SchemaError, Table

ITEMS = Table(
    "items", {"id": "bigint", "name": "string"}, key=("id",), partition="id div 10"
)
LOG = Table("log", ITEMS.columns)


def items(spark, name: str, *ids: int):
    return make_dataframe(spark, ITEMS, [(item_id, name) for item_id in ids])


def local(location: str) -> Path:
    return Path(location.removeprefix("file:"))


def test_unwritten_table_is_empty_with_declared_schema(warehouse):
    assert warehouse.read(ITEMS).dtypes == list(ITEMS.columns.items())
    assert warehouse.read(ITEMS).isEmpty()


def test_publish_rejects_schema_mismatch(spark, warehouse):
    with pytest.raises(
        SchemaError, match="id must be bigint but is int; name .* is missing"
    ):
        warehouse.publish(ITEMS, spark.sql("SELECT 1 AS id"))


def test_failed_transaction_commits_nothing(spark, warehouse):
    warehouse.publish(ITEMS, items(spark, "old", 1))
    with pytest.raises(InterruptedError), warehouse.transaction() as tx:
        tx.replace(ITEMS, items(spark, "new", 1))
        tx.append(LOG, items(spark, "new", 1))
        assert sorted_rows(tx.read(ITEMS)) == [(1, "new")]
        raise InterruptedError
    assert sorted_rows(warehouse.read(ITEMS)) == [(1, "old")]
    assert not warehouse.snapshot().has(LOG)


def test_snapshot_reads_are_isolated_from_later_commits(spark, warehouse):
    original_df = warehouse.publish(LOG, items(spark, "old", 1))
    warehouse.publish(LOG, items(spark, "new", 2))
    assert (
        sorted_rows(original_df)
        == sorted_rows(warehouse.snapshot(1).read(LOG))
        == [(1, "old")]
    )
    assert sorted_rows(warehouse.read(LOG)) == [(2, "new")]


def test_concurrent_writes_conflict_only_on_same_table(spark, warehouse):
    with warehouse.transaction() as tx:
        tx.replace(ITEMS, items(spark, "mine", 1))
        warehouse.publish(LOG, items(spark, "theirs", 1))
    with pytest.raises(CommitConflictError, match="log"), warehouse.transaction() as tx:
        tx.append(LOG, items(spark, "mine", 2))
        warehouse.publish(LOG, items(spark, "theirs", 3))
    assert sorted_rows(warehouse.read(ITEMS)) == [(1, "mine")]
    assert sorted_rows(warehouse.read(LOG)) == [(3, "theirs")]


def test_snapshot_defaults_to_latest_commit(warehouse):
    for version in range(1, 20):
        with warehouse.transaction() as tx:
            tx.marks["runs"] = tx.marks.get("runs", 0) + 1
        snapshot = warehouse.snapshot()
        assert (snapshot.version, snapshot.marks) == (version, {"runs": version})


@pytest.mark.parametrize(
    "broadcast_keys", [0, 1, 100], ids=["shuffled", "mixed", "sifted"]
)
def test_upsert_does_not_rewrite_existing_rows(
    spark, warehouse, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(sieve, "MAX_BROADCAST_KEYS", broadcast_keys)
    warehouse.publish(ITEMS, items(spark, "old", 1, 2, 11, 12, 13, 21))
    with warehouse.transaction() as tx:
        tx.upsert(ITEMS, items(spark, "new", 2, 12, 13, 14, 31))
    expected = dict.fromkeys([1, 11, 21], "old") | dict.fromkeys(
        [2, 12, 13, 14, 31], "new"
    )
    assert sorted_rows(warehouse.read(ITEMS)) == sorted(expected.items())
    assert rows_written(warehouse) == {"items": 5, "items_replaced": 3}
    assert sorted_rows(warehouse.snapshot().read(ITEMS, [0, 2]), "id") == [
        (1,),
        (2,),
        (21,),
    ]


def test_merge_callback_receives_only_rows_with_matching_keys(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(sieve, "MAX_BROADCAST_KEYS", 2)
    table = replace(ITEMS, partition="coalesce(id div 10, 0)")
    warehouse.publish(table, items(spark, "old", None, 1, 11, 12, 13))
    with warehouse.transaction() as tx:
        merge_result = tx.merge(
            table,
            items(spark, "new", None, 12, 12),
            lambda target_df, source_df: target_df.union(source_df),
        )
    assert sorted_rows(merge_result.replaced) == [(12, "old"), (None, "old")]
    assert (merge_result.written.count(), warehouse.read(table).count()) == (5, 8)


def test_compaction_preserves_rows_and_allows_later_upserts(spark, warehouse):
    warehouse.publish(ITEMS, items(spark, "first", 1, 2, 11))
    with warehouse.transaction() as tx:
        tx.upsert(ITEMS, items(spark, "second", 1, 3))
        tx.upsert(ITEMS, items(spark, "third", 1))
    uncompacted_df = warehouse.read(ITEMS)
    for expected_partitions in ([0], []):
        with warehouse.transaction() as tx:
            assert tx.compact(ITEMS) == expected_partitions
    assert warehouse.snapshot().version == 3
    assert [len(tx.folders_of(name)) for name in ("items", "items_replaced")] == [2, 0]
    expected = [(1, "third"), (2, "first"), (3, "second"), (11, "first")]
    assert sorted_rows(uncompacted_df) == sorted_rows(warehouse.read(ITEMS)) == expected
    with warehouse.transaction() as tx:
        tx.upsert(ITEMS, items(spark, "fourth", 1))
    assert sorted_rows(warehouse.read(ITEMS)) == [(1, "fourth"), *expected[1:]]
    assert (
        sorted_rows(warehouse.publish(ITEMS, uncompacted_df))
        == sorted_rows(warehouse.read(ITEMS))
        == expected
    )


def test_read_appended_returns_new_rows_and_fails_after_overwrite(spark, warehouse):
    for item_id in (1, 2):
        with warehouse.transaction() as tx:
            tx.append(LOG, items(spark, "row", item_id))
    assert sorted_rows(
        warehouse.snapshot().read_appended(LOG, warehouse.snapshot(1))
    ) == [(2, "row")]
    warehouse.publish(LOG, warehouse.read(LOG))
    with pytest.raises(ValueError, match="rewritten"):
        warehouse.snapshot().read_appended(LOG, warehouse.snapshot(1))


def test_superseded_folders_excludes_external_folders(spark, warehouse, tmp_path):
    with warehouse.transaction() as tx:
        tx.adopt(LOG, str(tmp_path))
    for item_id in (1, 2):
        warehouse.publish(LOG, items(spark, "row", item_id))
    (superseded_folder,) = warehouse.snapshot(2).folders_of(LOG.name)
    assert warehouse.superseded_folders(keep=2) == []
    assert warehouse.superseded_folders(keep=1) == [
        f"{warehouse.location}/{superseded_folder}"
    ]
    assert (local(warehouse.location) / superseded_folder).exists()


def test_cleanup_deletes_only_own_folders_unreferenced_by_retained_commits(
    spark, warehouse
):
    Warehouse(spark, warehouse.location).publish(LOG, items(spark, "theirs", 1))
    for item_id in (2, 3, 4):
        warehouse.publish(LOG, items(spark, "mine", item_id))
    with warehouse.transaction() as tx:
        tx.replace(ITEMS, items(spark, "open", 5))
        warehouse.free_own_folders(keep=2)
    assert warehouse.snapshot().data_files(LOG) == 3 * warehouse.snapshot().data_files(
        ITEMS
    )
    for version in (1, 3, 4):
        assert sorted_rows(warehouse.snapshot(version).read(LOG), "id") == [(version,)]
    assert sorted_rows(warehouse.read(ITEMS)) == [(5, "open")]
    with pytest.raises(ValueError, match="latest commit"):
        warehouse.free_own_folders(keep=0)


@pytest.mark.parametrize("is_set", [True, False])
def test_scratch_is_created_in_checkpoint_dir_and_deleted_on_exit(
    spark, tmp_path, monkeypatch, is_set
):
    if is_set:
        monkeypatch.setattr(
            spark.sparkContext, "getCheckpointDir", lambda: str(tmp_path)
        )
    original_checkpoint_dir = spark.sparkContext.getCheckpointDir()
    with Scratch(spark) as scratch:
        assert sorted_rows(scratch.store(spark.range(2))) == [(0,), (1,)]
    expected_parent_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or original_checkpoint_dir
        or tempfile.gettempdir()
    )
    assert local(scratch.location).parent == local(expected_parent_dir)
    assert not local(scratch.location).exists()
    assert spark.sparkContext.getCheckpointDir() == original_checkpoint_dir


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_requires_checkpoint_dir_on_cluster(master):
    fake_sc = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="set spark.checkpoint.dir"):
        Scratch(SimpleNamespace(conf={}, sparkContext=fake_sc))


def test_preexisting_folder_is_never_deleted(spark, tmp_path):
    (tmp_path / "theirs").mkdir()
    folder = Folder(spark, str(tmp_path))
    with pytest.raises(FileExistsError):
        folder.make_temporary("theirs")
    folder.remove_temporary("theirs")
    for name in ("theirs", f"{folder.new_name('theirs')}/.."):
        with pytest.raises(PermissionError):
            folder.remove_own(name)
    assert (tmp_path / "theirs").exists()
