from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallyline.sources import keyed_table
from tallyline.sources.keyed_table import KeyedTable
from tallyline.sources.scratch import (
    IterationStore,
    materialize,
    scratch_folder,
    scratch_scope,
    shared_folder,
)
from tests.support import make_df, rows

SCHEMA = "key string, n long"


def counts_table(spark, path):
    return KeyedTable(spark, str(path), ["key"], [F.sum("n").alias("n")])


def test_upsert_keeps_latest_row_even_with_null_value(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "odd [name]"), ["key"])
    table.upsert(make_df(spark, [("a", 1), ("b", 2), (None, 3)], SCHEMA))
    snapshot = table.read()
    table.upsert(make_df(spark, [("b", None), (None, 4), ("c", 5)], SCHEMA))
    assert rows(table.read()) == [(None, 4), ("a", 1), ("b", None), ("c", 5)]
    assert rows(snapshot) == [(None, 3), ("a", 1), ("b", 2)]


def test_replayed_batch_is_skipped_across_runs(spark, tmp_path):
    df = make_df(spark, [("a", 1)], SCHEMA)
    applied = [
        counts_table(spark, tmp_path).upsert(df, batch)
        for batch in ("tuesday", 0, "monday", "tuesday", 1, 0)
    ]
    assert applied == [True, True, True, False, True, False]
    assert rows(counts_table(spark, tmp_path).read()) == [("a", 4)]


def test_failed_upsert_leaves_table_unchanged(spark, tmp_path):
    table = counts_table(spark, tmp_path)
    table.upsert(make_df(spark, [("a", 1)], SCHEMA))
    failing_col = F.when(F.col("id") == 7, F.raise_error("stopped")).otherwise(
        F.col("id")
    )
    with pytest.raises(PySparkException, match="stopped"):
        table.upsert(
            spark.range(8).select(
                F.col("id").cast("string").alias("key"), failing_col.alias("n")
            ),
            "second",
        )
    assert rows(table.read()) == [("a", 1)]
    assert table.batch_names() == set()


def test_compaction_merges_layers_and_deletes_only_current_run_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_table, "_LAYERS_PER_MERGE", 2)
    KeyedTable(spark, str(tmp_path), ["key"]).upsert(
        make_df(spark, [("first", 0), ("last", 0)], SCHEMA)
    )
    previous_run_files = set(tmp_path.glob("*/*"))
    table = KeyedTable(spark, str(tmp_path), ["key"])
    for i in range(1, 8):
        table.upsert(make_df(spark, [("last", i)], SCHEMA).coalesce(1))
    assert rows(table.read()) == [("first", 0), ("last", 7)]
    assert len({path.rpartition("/")[0] for path in table.read().inputFiles()}) == 1
    assert previous_run_files <= set(tmp_path.glob("*/*"))
    assert len(list(tmp_path.glob("layers/*"))) < 10


def test_superseded_paths_lists_obsolete_files_from_previous_runs(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_table, "_LAYERS_PER_MERGE", 2)
    for _ in range(3):
        counts_table(spark, tmp_path).upsert(make_df(spark, [("a", 1)], SCHEMA))
    table = counts_table(spark, tmp_path)
    live_paths = {f"file:{path}" for path in tmp_path.glob("*/*")} - set(
        table.superseded_paths()
    )
    layers = {
        f"file:{Path(file.removeprefix('file:')).parent}"
        for file in table.read().inputFiles()
    }
    assert len(layers) == 2 and live_paths == {
        *layers,
        f"file:{tmp_path}/commits/000000000003.json",
    }


@pytest.mark.parametrize("note", ["", "1", "2", "7"])
def test_finds_latest_commit_regardless_of_version_hint(
    spark, tmp_path, monkeypatch, note
):
    for _ in range(2):
        counts_table(spark, tmp_path).upsert(make_df(spark, [("a", 1)], SCHEMA))
    (tmp_path / "recent-version").write_text(note)
    if note in ("1", "2"):
        monkeypatch.delattr(KeyedTable, "_listed_version")
    assert rows(counts_table(spark, tmp_path).read()) == [("a", 2)]


def test_iteration_store_keeps_only_latest_iteration(spark):
    iteration_store = IterationStore(spark)
    first_df = iteration_store.store(spark.range(3))
    first_files = [Path(file.removeprefix("file:")) for file in first_df.inputFiles()]
    assert rows(iteration_store.store(first_df.selectExpr("id + 1"))) == [
        (1,),
        (2,),
        (3,),
    ]
    assert first_files and not any(file.exists() for file in first_files)


def test_upsert_rejects_schema_mismatch(spark, tmp_path):
    table = counts_table(spark, tmp_path)
    table.create(make_df(spark, [], SCHEMA).schema)
    with pytest.raises(ValueError, match="holds struct"):
        table.upsert(make_df(spark, [("a", 0.5)], "key string, n double"))
    assert rows(table.read()) == []


def test_materialize_writes_to_session_shared_directory(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        shared_folder(spark).removeprefix("file:") in path for path in files
    )


def test_scratch_scope_deletes_only_directories_created_inside_it(spark):
    before = scratch_folder(spark, "before")
    with scratch_scope():
        inside = scratch_folder(spark, "inside")
    after = scratch_folder(spark, "after")
    assert [
        Path(path.removeprefix("file:")).exists() for path in (before, inside, after)
    ] == [True, False, True]


def test_shared_folder_has_no_local_fallback_on_cluster():
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(session)
