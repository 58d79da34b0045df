"""Tests for size limits, shared storage and the CLI."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from riskloom import cli, storage
from riskloom.sizing import collect_bounded, broadcast_if_small
from tests.helpers import get_physical_plan


def test_broadcasts_only_within_row_limit(spark, cluster_plans):
    for max_rows, strategy in ((10, "BroadcastHashJoin"), (9, "SortMergeJoin")):
        joined_df = spark.range(100).join(
            broadcast_if_small(spark.range(10), max_rows), "id"
        )
        assert strategy in get_physical_plan(joined_df) and joined_df.count() == 10


def test_collect_bounded_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="at most 3 things"):
        collect_bounded(spark.range(4), "things", 3)


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        storage.get_shared_root(SimpleNamespace(sparkContext=context, conf={}))


def test_iteration_checkpoint_retains_only_latest_version(spark):
    def get_table_dir(df):
        return Path(urlparse(df.inputFiles()[0]).path).parent

    checkpoint = storage.IterationCheckpoint(spark, "counter")
    first_df = checkpoint.replace(spark.range(3))
    second_df = checkpoint.replace(first_df.selectExpr("id + 1 AS id"))
    assert (
        sorted(second_df.collect()) == [(1,), (2,), (3,)]
        and not get_table_dir(first_df).exists()
    )
    assert get_table_dir(second_df).parent == Path(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cli_prints_and_writes_result(spark, small_data, tmp_path, capsys):
    cli.main(["class_distribution", small_data, "--output", str(tmp_path)])
    assert "share_text" in capsys.readouterr().out
    assert spark.read.parquet(str(tmp_path / "class_distribution")).count() == 2
