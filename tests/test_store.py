"""Tests for the table store and its atomic multi-table commits."""

import pytest

from tests.builders import make_df, collect_rows, sorted_rows
from tidelex.sources import store as store_module
from tidelex.sources.store import Store, Table

TOTALS = Table("totals", "key string, n bigint", keys=("key",))
EVENTS = Table("events", "n bigint")


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


def test_new_table_is_empty(store):
    assert store.read(TOTALS).columns == ["key", "n"]
    assert collect_rows(store.read(TOTALS)) == []
    assert not store.holds(TOTALS)


def test_upsert_keeps_latest_row_per_key_after_compaction(spark, store, monkeypatch):
    monkeypatch.setattr(store_module, "FOLDERS_PER_GENERATION", 2)
    expected = {"untouched": 0, None: 0}
    with store.commit() as txn:
        txn.replace(TOTALS, make_df(spark, "key n", list(expected.items())))
    for step in range(1, 8):
        updates = {None: step, f"key{step % 3}": step}
        expected.update(updates)
        with store.commit(step=step) as txn:
            txn.upsert(TOTALS, make_df(spark, "key n", list(updates.items())))
            txn.append(EVENTS, make_df(spark, "n", [(step,)]))
    assert sorted_rows(store.read(TOTALS)) == sorted_rows(
        make_df(spark, "k n", [*expected.items()])
    )
    assert sorted_rows(store.read(EVENTS)) == [(step,) for step in range(1, 8)]
    assert len({uri.rsplit("/", 1)[0] for uri in store.read(EVENTS).inputFiles()}) == 3
    assert store.progress == {"step": 7}


def test_failed_commit_leaves_tables_and_progress_unchanged(spark, store):
    with store.commit(step=1) as txn:
        txn.append(EVENTS, make_df(spark, "n", [(1,)]))
    with pytest.raises(InterruptedError), store.commit(step=2) as txn:
        txn.append(EVENTS, make_df(spark, "n", [(2,)]))
        raise InterruptedError
    assert collect_rows(store.read(EVENTS)) == [(1,)]
    assert store.progress == {"step": 1}
    assert len(store.unused_folders()) == 1


def test_reads_have_snapshot_isolation(spark, store):
    with store.commit() as txn:
        txn.replace(EVENTS, make_df(spark, "n", [(1,)]))
    snapshot_df = store.read(EVENTS)
    with store.commit() as txn:
        txn.replace(EVENTS, make_df(spark, "n", [(2,)]))
    assert (collect_rows(snapshot_df), collect_rows(store.read(EVENTS))) == (
        [(1,)],
        [(2,)],
    )


def test_concurrent_writer_that_commits_second_fails(store):
    with pytest.raises(FileExistsError), store.commit(writer="slow"):
        with store.commit(writer="fast"):
            pass
    assert store.progress == {"writer": "fast"}


def test_upsert_requires_keys_and_append_rejects_keyed_tables(store):
    with store.commit() as txn:
        with pytest.raises(ValueError, match="no keys"):
            txn.upsert(EVENTS, store.read(EVENTS))
        with pytest.raises(ValueError, match="has keys"):
            txn.append(TOTALS, store.read(TOTALS))
