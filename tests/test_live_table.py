from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor

from tests.helpers import make_df, setting, collect_values
from tickloom import workspace
from tickloom.sources.live_table import GRACE_SETTING, VersionedTable
from tickloom.storage import HadoopPath

SCHEMA = "key bigint, total bigint"


def add_up(rows):
    return rows.groupBy("key").agg(F.sum("total").alias("total"))


def open_table(spark, path, **options):
    return VersionedTable(
        spark, str(path), SCHEMA, add_up, floor(col("key") / 10), **options
    )


def add(table, version, *rows):
    table.merge(make_df(table.spark, SCHEMA, rows), version)


def totals(rows):
    return dict(collect_values(rows, "key", "total"))


def test_merge_is_idempotent_and_leaves_other_partitions_unchanged(spark, tmp_path):
    table = open_table(spark, tmp_path)
    assert totals(table.read()) == {}
    add(table, 0, (1, 1), (-15, 1))
    snapshot_df = table.read()
    untouched_files = table.read([-2]).inputFiles()
    for _ in range(2):
        add(table, 1, (1, 5), (25, 5))
    assert totals(table.read()) == {1: 6, -15: 1, 25: 5}
    assert totals(snapshot_df) == totals(table.read(before=1)) == {1: 1, -15: 1}
    assert table.read([-2]).inputFiles() == untouched_files


def test_merge_rejects_new_checkpoint_on_existing_table(spark, tmp_path):
    table = open_table(spark, tmp_path)
    add(table, 7, (1, 1))
    with pytest.raises(ValueError, match="wrong checkpoint"):
        add(table, 0, (1, 1))


def test_cleanup_deletes_superseded_files_but_keeps_snapshots_and_earlier_runs(
    spark, tmp_path, quick_folds
):
    add(open_table(spark, tmp_path / "live"), 0, (1, 1))
    table = open_table(spark, tmp_path / "live")
    with setting(spark, GRACE_SETTING, "0"):
        add(table, 1, (1, 1), (11, 1))
        add(table, 2, (1, 1))
        snapshot_df = table.freeze(f"{tmp_path}/frozen")
        for version in (3, 4, 5):
            add(table, version, (1, 1))
    versions = sorted(path.name.split("-")[0] for path in tmp_path.glob("live/v*"))
    assert versions == ["v0", "v1", "v3", "v4", "v5", "v5"]
    assert totals(table.read()) == {1: 6, 11: 1}
    assert totals(snapshot_df) == {1: 3, 11: 1}


def test_compaction_bounds_file_count_and_prunes_only_on_full_compaction(
    spark, tmp_path, quick_folds
):
    table = open_table(spark, tmp_path, prune=lambda df: df.where("total > 0"))
    for version in range(8):
        add(table, version, (1, 1), (2, {0: 5, 7: -5}.get(version, 0)))
        assert totals(table.read()) == {1: version + 1} | (
            {2: 5} if version < 7 else {}
        )
        assert len(table.read().inputFiles()) <= 2
    assert spark.read.parquet(*table.read().inputFiles()).count() == 1


def test_materialize_writes_to_checkpoint_dir_and_cleans_up_on_scope_exit(spark):
    with workspace.scratch_scope():
        (file,) = workspace.materialize(spark.range(0, 3, 1, 1)).inputFiles()
        path = Path(file.removeprefix("file://"))
        assert path.exists() and path.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not path.exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(
            SimpleNamespace(sparkContext=spark_context, conf={})
        )


def test_directory_listing_handles_special_characters(spark, tmp_path):
    folder = tmp_path / "a, {b} %20"
    names = ["0", "x,y", "{Ø}", "segment=it%27s "]
    assert HadoopPath(spark, str(folder)).names() == []
    for name in names:
        (folder / name).mkdir(parents=True)
    assert sorted(HadoopPath(spark, str(folder)).names()) == sorted(names)
    assert (HadoopPath(spark, str(folder)) / "0").names() == []
