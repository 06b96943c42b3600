"""Test the run store, keyed tables and the shared checkpoint directory."""

from __future__ import annotations

from types import SimpleNamespace
from urllib.parse import unquote

import pytest

from kerbline.session import map_concurrently
from kerbline.sources.files import Folder, materialise, get_shared_folder
from kerbline.sources.keyed_table import KeyedTable
from kerbline.sources.runs import RunNotFoundError, RunStore, read_published
from tests.builders import make_df
from tests.comparison import assert_same_rows


@pytest.fixture
def store(spark, tmp_path) -> RunStore:
    return RunStore(spark, str(tmp_path / "with space"))


def publish(store: RunStore, row_count: int) -> int:
    with store.new_run() as run:
        run.write_audit("numbers", store.spark.range(0, row_count, 1, 1))
    return run.run_id


def test_tables_are_visible_only_after_run_commits(spark, store):
    publish(store, 1)
    with store.new_run() as run:
        run.write_audit("numbers", spark.range(2))
        assert read_published(spark, store.root, "numbers").count() == 1
        assert [row.status for row in store.log().collect()] == ["succeeded", "running"]
    assert read_published(spark, store.root, "numbers").count() == 2


def test_failed_run_is_logged_but_not_published(spark, store):
    publish(store, 1)
    with pytest.raises(ValueError), store.new_run() as run:
        run.write_audit("numbers", spark.range(5))
        raise ValueError("disk on fire")
    publish(store, 2)
    log_rows = store.log().collect()
    assert [row.status for row in log_rows] == ["succeeded", "failed", "succeeded"]
    assert [row.error_message for row in log_rows] == [
        None,
        "ValueError: disk on fire",
        None,
    ]
    assert all(row.duration_seconds > 0 for row in log_rows)
    assert_same_rows(store.history("numbers").collect(), [(1, 0), (3, 0), (3, 1)])


def test_existing_reader_is_isolated_from_reset_and_new_run(store):
    publish(store, 3)
    previous_df = store.open().read("numbers")
    store.reset()
    publish(store, 1)
    assert previous_df.count() == 3


def test_reset_hides_earlier_runs_without_reusing_their_ids(store):
    publish(store, 1)
    store.reset()
    store.reset()
    assert store.latest() is None
    with pytest.raises(RunNotFoundError, match="no successful run"):
        store.open()
    assert publish(store, 1) == 2
    assert store.published_ids() == [2]


def test_concurrent_runs_get_unique_ids(spark, store):
    assert sorted(map_concurrently(spark, lambda _: publish(store, 1), range(6))) == [
        1,
        2,
        3,
        4,
        5,
        6,
    ]


def test_empty_partitioned_table_is_readable(spark, store):
    with store.new_run() as run:
        run.write(
            "core", "nothing", spark.range(0).selectExpr("id", "1 AS part"), ["part"]
        )
    assert store.open().read("nothing").collect() == []


def test_upserts_survive_compaction_and_a_failed_run(spark, store):
    table = KeyedTable(store, "status", "k", max_changes=2)
    expected = {}
    assert table.current() is None
    for step in range(6):
        changes = {step: step, step // 2: -step}
        with store.new_run() as run:
            table.upsert(run, make_df(spark, "k int, v int", changes.items()))
        expected |= changes
        assert_same_rows(table.current().collect(), expected.items())
    assert all(len(parts) <= 3 for parts in store.open().details["status"])
    with pytest.raises(KeyError), store.new_run() as run:
        table.upsert(run, make_df(spark, "k int, v int", [(0, 99)]))
        raise KeyError
    assert_same_rows(table.current().collect(), expected.items())


def test_small_upsert_io_stays_bounded_as_table_grows(spark, store, monkeypatch):
    monkeypatch.setattr(
        Folder, "names_in", lambda *_: pytest.fail("the log was listed")
    )
    table = KeyedTable(store, "status", "k", max_changes=1, bucket_rows=50)
    expected = {}

    def upsert(keys, value: int) -> int:
        with store.new_run() as run:
            table.upsert(
                run, make_df(spark, "k int, v int", [(key, value) for key in keys])
            )
        expected.update(dict.fromkeys(keys, value))
        return run.read("status").count()

    def count_scanned_rows(key: int) -> int:
        matched_df = table.matching(make_df(spark, "k int", [(key,)]))
        assert matched_df.collect() == [(key, expected[key])]
        return spark.read.parquet(*map(unquote, matched_df.inputFiles())).count()

    for size in (90, 1000):
        upsert(range(size // 2, size), size)
        upsert(range(0, size, 2), -size)
        assert max(upsert([7], value) for value in (1, 2)) < 100
        assert count_scanned_rows(7) < 100
    assert_same_rows(table.current().collect(), expected.items())


def test_materialise_writes_to_configured_checkpoint_dir(spark):
    materialised_df = materialise(spark.range(3))
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialised_df.inputFiles()
    )
    assert materialised_df.count() == 3


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_published_tables_use_zstd_compression(spark, tmp_path):
    with RunStore(spark, str(tmp_path)).new_run() as run:
        published_df = run.write("core", "number", spark.range(10))
    assert published_df.count() == 10
    assert all(path.endswith(".zstd.parquet") for path in published_df.inputFiles())
