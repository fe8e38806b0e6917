"""Tests for table store commits and the materialization of intermediate results."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from tallystar.errors import ConcurrentUpdateError, MissingTableError
from tallystar.operators.frames import create_local_dataframe, build_schema
from tallystar.scratch import (
    materialize_and_clean_up,
    materialize,
    ensure_checkpoint_dir,
)
from tallystar.sources import publish_table
from tallystar.sources.schemas import BIGINT, TEXT


def ids(df):
    return sorted(row.id for row in df.collect())


def make_partitioned_range(spark, start, end):
    return spark.range(start, end).selectExpr("id", "id div 10 AS tens")


def test_writes_commit_atomically_and_old_snapshots_stay_readable(spark, store):
    publish_table(store, "a", spark.range(1))
    old_snapshot = store.snapshot()
    with store.update() as update:
        update.write("a", spark.range(2))
        update.write("b", spark.range(3))
        assert ids(update.read("a")) == [0, 1]
        assert ids(store.read("a")) == [0]
        assert store.snapshot().table_names() == ["a"]
    assert (ids(store.read("a")), ids(store.read("b"))) == ([0, 1], [0, 1, 2])
    assert ids(old_snapshot.read("a")) == [0]


def test_failed_update_publishes_nothing(spark, store):
    with pytest.raises(ZeroDivisionError), store.update() as update:
        update.write("a", spark.range(2))
        raise ZeroDivisionError
    with pytest.raises(MissingTableError):
        store.read("a")


def test_concurrent_update_rejects_later_commit(spark, store):
    with pytest.raises(ConcurrentUpdateError), store.update() as stale_update:
        stale_update.write("a", spark.range(5))
        publish_table(store, "a", spark.range(1))
    assert ids(store.read("a")) == [0]


def test_rewrite_overwrites_or_clears_only_specified_partitions(spark, store):
    with store.update() as update:
        update.write("a", make_partitioned_range(spark, 0, 30), "tens")
    untouched_files = store.snapshot().read("a", partitions=[0]).inputFiles()
    with store.update() as update:
        update.rewrite(
            "a", make_partitioned_range(spark, 10, 12), "tens", partitions=[1, 2]
        )
    assert ids(store.read("a")) == list(range(12))
    assert store.snapshot().read("a", partitions=[0]).inputFiles() == untouched_files


def test_table_metadata_persists_until_full_overwrite(spark, store):
    publish_table(store, "a", spark.range(1))
    for version in range(2, 20):
        with store.update() as update:
            update.note("a", seen=version)
        assert store.newest_version() == version
    with store.update() as update:
        update.append("a", spark.range(1))
    assert store.snapshot().notes("a") == {"seen": 19}
    publish_table(store, "a", spark.range(1))
    assert store.snapshot().notes("a") == {}


def test_retired_folders_exclude_retained_versions_and_uncommitted_updates(
    spark, store
):
    first_version_df, *_ = [publish_table(store, "a", spark.range(1)) for _ in range(3)]
    with store.update() as pending_update:
        pending_update.write("a", spark.range(1))
        (retired_folder,) = store.retired_folders(keep_versions=2)
    assert retired_folder.rpartition("/")[2] in first_version_df.inputFiles()[0]


def test_materialize_writes_to_checkpoint_dir(spark):
    file, *_ = materialize(spark.range(1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_materialize_and_clean_up_deletes_only_its_own_intermediate_tables(spark):
    materialized_dfs = [materialize(spark.range(3))]

    def build_df():
        materialized_dfs.append(
            materialize_and_clean_up(
                lambda: materialize(materialized_dfs[0].where("id > 0"))
            )
        )
        return materialized_dfs[1].selectExpr("id * 2 AS id")

    assert ids(materialize_and_clean_up(build_df)) == [2, 4]
    files = [Path(urlparse(df.inputFiles()[0]).path) for df in materialized_dfs]
    assert [file.exists() for file in files] == [True, False]


def test_cluster_does_not_fall_back_to_local_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_upsert_deletes_earlier_rows_and_keeps_later_rows_with_same_key(spark, store):
    def make_df(*rows):
        return create_local_dataframe(spark, rows, build_schema(key=TEXT, id=BIGINT))

    initial_df = make_df(("x", 1), ("x", 2), (None, 3), ("y", 4))
    initial_files = publish_table(store, "a", initial_df).inputFiles()
    with store.update() as update:
        update.upsert("a", make_df(("x", 5), (None, 6)), ["key"])
        update.upsert("a", make_df(("x", 7)), ["key"])
        update.append("a", make_df((None, 8)))
        with pytest.raises(ValueError, match="another key"):
            update.remove("a", spark.range(1))
    without_key_df = store.snapshot().read("a", build_schema(id=BIGINT))
    assert ids(store.read("a")) == ids(without_key_df) == [4, 6, 7, 8]
    assert set(initial_files) < set(store.read("a").inputFiles())
    assert store.retired_folders(keep_versions=1) == []


def test_compaction_applies_deletes_and_preserves_partitions(spark, store):
    with store.update() as update:
        update.write("a", make_partitioned_range(spark, 8, 12), "tens")
        update.append("a", spark.range(50, 52))
    for deleted_id in (9, 50):
        with store.update() as update:
            update.remove("a", spark.range(deleted_id, deleted_id + 1))
        store.compact("a")
    assert ids(store.read("a")) == [8, 10, 11, 51]
    assert ids(store.snapshot().read("a", partitions=[1])) == [10, 11, 51]
    assert len(store.read("a").inputFiles()) == 3
