"""Tests for scratch tables and atomic commits."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from tablecensus.concurrency import run_concurrently
from tablecensus.sources.storage import (
    MERGED,
    IterationCheckpoint,
    Store,
    materialize,
    scratch_scope,
    shared_folder,
)
from tests.support import collect_rows


def make_stub_session(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(sparkContext=context, conf={})


def test_materialize_writes_to_shared_folder(spark):
    materialized_df = materialize(spark.range(3))
    assert sorted(collect_rows(materialized_df)) == [(0,), (1,), (2,)]
    assert all(
        shared_folder(spark).removeprefix("file:") in file
        for file in materialized_df.inputFiles()
    )


def test_scratch_scope_deletes_only_its_own_tables(spark):
    def get_first_input_file(df):
        return Path(df.inputFiles()[0].removeprefix("file://"))

    file_before = get_first_input_file(materialize(spark.range(3)))
    with scratch_scope(spark):
        [thread_df] = run_concurrently(spark, [lambda: materialize(spark.range(3))])
        scoped_files = [
            get_first_input_file(materialize(spark.range(3))),
            get_first_input_file(thread_df),
        ]
        assert all(file.exists() for file in scoped_files)
    file_after = get_first_input_file(materialize(spark.range(3)))
    assert (
        file_before.exists()
        and file_after.exists()
        and not any(file.exists() for file in scoped_files)
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(make_stub_session(master))


def test_failed_commit_is_not_visible(spark, tmp_path):
    def write(value, fail=False):
        with Store(spark, str(tmp_path)).commit(f"load-{value}") as folder:
            spark.range(value, value + 1).write.parquet(f"{folder}/numbers")
            if fail:
                raise OSError("lost the cluster")

    write(1)
    with pytest.raises(OSError):
        write(2, fail=True)
    assert collect_rows(Store(spark, str(tmp_path)).read_latest("numbers")) == [(1,)]

    write(3)
    store = Store(spark, str(tmp_path))
    assert [(commit.number, commit.label) for commit in store.commits] == [
        (1, "load-1"),
        (2, "load-3"),
    ]
    assert collect_rows(store.read_latest("numbers")) == [(3,)]
    assert sorted(collect_rows(store.read_all("numbers"))) == [(1,), (3,)]


def test_empty_store_has_no_rows_and_read_latest_raises(spark, tmp_path):
    store = Store(spark, str(tmp_path / "new"))
    assert collect_rows(store.read_all("numbers", "id bigint")) == []
    with pytest.raises(FileNotFoundError):
        store.read_latest("numbers")


def test_checkpoint_retains_only_latest_iteration(spark):
    checkpoint = IterationCheckpoint()
    first_df = checkpoint.advance(spark.range(1))
    files = first_df.inputFiles()
    assert collect_rows(checkpoint.advance(first_df.selectExpr("id + 1 AS id"))) == [
        (1,)
    ]
    assert not any(Path(file.removeprefix("file://")).exists() for file in files)


def test_store_deletes_only_its_own_parts_after_two_merges(spark, tmp_path):
    for labels in ["earlier"], ["own", MERGED, "own", MERGED]:
        store = Store(spark, str(tmp_path))
        for label in labels:
            with store.commit(label) as folder:
                Path(folder, "part").mkdir(parents=True)
            store.release_merged(["part"])
    assert [Path(commit.path, "part").exists() for commit in store.commits] == [
        True,
        False,
        True,
        True,
        True,
    ]
