"""Test that loads are atomic and published data is immutable."""

from pathlib import Path

import pytest

from formline.session import run_in_parallel
from formline.sources.scratch import ScratchTable, materialize, scratch_scope
from formline.sources.store import MAX_KEYED_FOLDERS, Store
from tests.compare import assert_same_rows


def ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def test_failed_load_leaves_tables_unchanged(spark, store):
    store.publish(left=spark.range(2), right=spark.range(3))
    with pytest.raises(ZeroDivisionError), store.load() as transaction:
        transaction.replace("left", spark.range(9))
        transaction.marks["done"] = 1 / 0
    assert ids(store.read("left")) == [0, 1]
    assert [Path(directory).parent.name for directory in store.unused_folders()] == [
        "left"
    ]


def test_snapshot_is_isolated_from_table_replacement(spark, store):
    snapshot = store.publish(numbers=spark.range(2))
    store.publish(numbers=spark.range(5, 6))
    assert ids(snapshot.read("numbers")) == [0, 1]
    assert ids(Store(spark, store.folder).read("numbers")) == [5]


def test_write_conflict_rejects_later_commit(spark, store):
    with pytest.raises(FileExistsError), store.load() as transaction:
        transaction.replace("numbers", spark.range(1))
        store.publish(numbers=spark.range(2))
    assert ids(store.read("numbers")) == [0, 1]


def test_replace_keys_does_not_rewrite_existing_files(spark, store):
    def create_df(*rows):
        return spark.createDataFrame(rows, "id int, note string")

    initial_dirs = store.publish(
        notes=create_df((1, "kept"), (2, "old"), (2, "older"), (4, "gone"))
    ).folders("notes")
    changes_df = create_df((2, "new"), (5, "added"), (5, "too"), (4, None))
    with store.load() as transaction:
        transaction.replace_keys("notes", ["id"], changes_df.dropna(), clear=changes_df)
    assert_same_rows(
        store.read("notes"), [(1, "kept"), (2, "new"), (5, "added"), (5, "too")]
    )
    assert store.snapshot().folders("notes")[:1] == initial_dirs
    with pytest.raises(ValueError, match="with the key"), store.load() as transaction:
        transaction.replace_keys("notes", ["note"], changes_df)


@pytest.mark.parametrize("size", [20, 50_000])
def test_compacts_small_writes_without_rewriting_large_base_table(spark, store, size):
    initial_dirs = store.publish(
        numbers=spark.range(size, numPartitions=1).selectExpr("id", "-1 AS turn")
    ).folders("numbers")
    expected = dict.fromkeys(range(size), -1)
    for batch_id in range(MAX_KEYED_FOLDERS + 2):
        changes_df = spark.range(batch_id, batch_id + 3, numPartitions=1).selectExpr(
            "id", f"{batch_id} AS turn"
        )
        with store.load() as transaction:
            transaction.replace_keys(
                "numbers",
                ["id"],
                changes_df.filter(f"id > {batch_id}"),
                clear=changes_df,
            )
        expected |= {batch_id + 1: batch_id, batch_id + 2: batch_id}
        del expected[batch_id]
    final_dirs = store.snapshot().folders("numbers")
    assert sorted(store.read("numbers").collect()) == list(expected.items())
    assert len(final_dirs) < MAX_KEYED_FOLDERS and (final_dirs[:1] == initial_dirs) == (
        size > 20
    )


def test_scratch_scope_removes_only_its_own_tables(spark):
    def exists(df) -> bool:
        return Path(df.inputFiles()[0].removeprefix("file:")).exists()

    unscoped_df = materialize(spark.range(1))
    with scratch_scope():
        scoped_dfs = [
            materialize(unscoped_df),
            *run_in_parallel(spark, [lambda: materialize(unscoped_df)]),
        ]
        assert all(map(exists, scoped_dfs))
    assert exists(unscoped_df) and not any(map(exists, scoped_dfs))


def test_scratch_table_update_removes_previous_files(spark):
    table = ScratchTable()
    initial_df = table.update(spark.range(3))
    files = [Path(file.removeprefix("file:")) for file in initial_df.inputFiles()]
    assert all(file.exists() for file in files)
    assert ids(table.update(initial_df.filter("id > 0"))) == [1, 2]
    assert not any(file.exists() for file in files)
