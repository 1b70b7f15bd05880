"""Test atomic table transactions and shared scratch storage."""

import os
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from tidevault.operators.parallel import run_all
from tidevault.plans.maintenance import compact_tables, query_store
from tidevault.storage.files import FileSystem
from tidevault.storage.lease import AlreadyRunningError, single_run
from tidevault.storage.scratch import materialize, scratch_scope, get_checkpoint_folder
from tidevault.storage.store import (
    ConcurrentWriteError,
    TableStore,
    parse_partition_values,
)
from tidevault.streaming.state import IncrementalAggregate


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, tmp_path)


@pytest.fixture
def rows(spark):
    return lambda values, columns="key, value": spark.sql(
        f"SELECT * FROM VALUES {values} AS listed({columns})"
    )


def test_failed_transaction_rolls_back_all_tables(store, rows):
    store.publish("kept", rows("(1, 'old')"))
    with pytest.raises(RuntimeError), store.transaction() as transaction:
        transaction.replace("kept", rows("(1, 'new')"))
        transaction.append("added", rows("(2, 'new')"))
        assert transaction.read("kept").collect() == [(1, "new")]
        raise RuntimeError
    assert store.read("kept").collect() == [(1, "old")]
    assert store.snapshot().read_if_exists("added") is None


def test_concurrent_writes_to_same_table_fail_on_second_commit(store, rows):
    with pytest.raises(ConcurrentWriteError), store.transaction() as transaction:
        transaction.append("contested", rows("(1, 'slow')"))
        TableStore(store.spark, store.root).publish("contested", rows("(1, 'quick')"))
    assert store.read("contested").collect() == [(1, "quick")]


def test_concurrent_writes_to_different_areas_succeed(store, rows):
    with store.area("marts").transaction() as transaction:
        transaction.append("mart", rows("(1, 'slow')"))
        store.publish("vault", rows("(1, 'quick')"))
    assert (
        store.area("marts").read("mart").first().value,
        store.read("vault").first().value,
    ) == ("slow", "quick")


def test_incremental_aggregate_updates_deletes_and_reinserts_survive_compaction(
    store, rows
):
    aggregate = IncrementalAggregate("stock", ["key"], gone_if="value = 0")
    for batch in (
        "(1, 1), (2, 1), (3, 1), (NULL, 1)",
        "(1, -1), (2, -1), (NULL, 4)",
        "(2, 7), (4, 0)",
    ):
        with store.transaction() as transaction:
            aggregate.add(transaction, rows(batch))
    before_df = aggregate.read(store.snapshot())
    assert compact_tables(store.spark, store.root).count() == 3
    assert len(store.snapshot().folders(aggregate.table)) == 1
    after_df = query_store(store.spark.newSession(), store.root, "SELECT * FROM stock")
    assert (
        dict(after_df.collect()) == dict(before_df.collect()) == {2: 7, 3: 1, None: 5}
    )


def test_incremental_aggregate_compacts_when_entries_double(store):
    aggregate = IncrementalAggregate("sums", ["key"])
    batch_df = store.spark.range(100_000).selectExpr(
        "xxhash64(id) AS key", "1 AS value"
    )
    for _ in range(3):
        with store.transaction() as transaction:
            aggregate.add(transaction, batch_df)
    assert store.read(aggregate.table).groupBy("value").count().collect() == [
        (3, 100_000)
    ]


def test_partition_overwrite_can_empty_partitions_and_matches_direct_parquet_read(
    store, rows
):
    with store.transaction() as transaction:
        transaction.append(
            "sliced", rows("(1, 'a'), (2, 'a'), (3, 'c'), (NULL, 'd')"), ["key"]
        )
        outdated = [
            folder
            for folder in transaction.folders("sliced")
            if parse_partition_values(folder) in (("1",), ("2",))
        ]
        transaction.append("sliced", rows("(1, 'b')"), replacing=outdated)
    assert sorted(store.read("sliced").fillna(0).collect()) == [
        (0, "d"),
        (1, "b"),
        (3, "c"),
    ]
    arrow_tables = (
        pq.read_table(f"{store.root}/sliced/{folder}")
        for folder in store.snapshot().folders("sliced")
    )
    assert sorted(
        value for table in arrow_tables for value in table["value"].to_pylist()
    ) == ["b", "c", "d"]


def test_run_deletes_only_its_own_replaced_folders_after_grace_period(store, rows):
    TableStore(store.spark, store.root).publish("report", rows("(1, 'earlier run')"))
    for value in ("replaced", "in use"):
        store.publish("report", rows(f"(1, '{value}')"))
    for grace_seconds, remaining in (
        (3600, {"earlier run", "replaced", "in use"}),
        (0, {"earlier run", "in use"}),
    ):
        store.discard_own_replaced(grace_seconds)
        assert (
            set(pq.read_table(f"{store.root}/report")["value"].to_pylist()) == remaining
        )


def test_append_rejects_schema_mismatch(store, rows):
    store.publish("typed", rows("(1, 'a')"))
    with pytest.raises(
        ValueError, match="value:int"
    ), store.transaction() as transaction:
        transaction.append("typed", rows("(1, 2)"))


def test_only_one_run_holds_the_lease(store):
    with single_run(store, "job"):
        with pytest.raises(AlreadyRunningError), single_run(store, "job"):
            pass
    with single_run(store, "job"):
        pass


def test_stale_lease_expires(store, tmp_path):
    stale_lease = tmp_path / "_leases" / "job" / "killed"
    stale_lease.parent.mkdir(parents=True)
    stale_lease.touch()
    os.utime(stale_lease, (0, 0))
    with single_run(store, "job"):
        assert stale_lease.exists()


def test_scratch_scope_deletes_only_its_own_files(spark):
    fs = FileSystem(spark, get_checkpoint_folder(spark))
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        (scoped_file,) = run_all(
            spark, lambda: materialize(spark.range(3)).inputFiles()[0]
        )
        assert fs.exists(scoped_file)
    assert not fs.exists(scoped_file)
    assert outer_df.count() == 3


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    assert (
        get_checkpoint_folder(
            SimpleNamespace(
                sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:/c/"}
            )
        )
        == "hdfs:/c"
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))
