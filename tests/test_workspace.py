"""Tests for intermediate result storage, session configuration and cleanup."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from rowsieve.settings import (
    get_broadcast_threshold,
    estimate_heap_per_task,
    overriding,
    using_defaults,
)
from rowsieve.workspace import (
    cached,
    discarding_snapshots,
    get_checkpoint_dir,
    snapshot,
)


def test_snapshot_writes_to_checkpoint_dir_and_reports_metrics(spark):
    result = snapshot(
        spark.range(10).withColumn("text", F.lit("é" * 50)), "test", highest=F.max("id")
    )
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in result.frame.inputFiles()
    )
    assert (result.rows, result.metrics) == (10, {"highest": 9})
    assert 1_000 < result.size_bytes < 2_000


def test_retained_snapshot_is_kept_until_outer_block_exits(spark):
    def list_snapshot_labels() -> list[str]:
        return [
            path.name.split("-")[1]
            for path in Path(get_checkpoint_dir(spark)).glob("rowsieve/*/sparing-*")
        ]

    with discarding_snapshots():
        with discarding_snapshots() as retain:
            retain(
                snapshot(
                    snapshot(spark.range(3), "sparing-step").frame, "sparing-result"
                )
            )
        assert list_snapshot_labels() == ["result"]
    assert list_snapshot_labels() == []


def test_cluster_requires_checkpoint_dir():
    fake_sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=fake_sc))


def test_cached_unpersists_on_error(spark):
    df = spark.range(3)
    with pytest.raises(KeyError), cached(df):
        assert df.storageLevel.useDisk
        raise KeyError
    assert not df.storageLevel.useDisk


def test_defaults_apply_only_to_unset_keys_and_are_reverted_on_exit(spark):
    with overriding(spark, {"test.chosen": "theirs"}):
        with using_defaults(spark, {"test.chosen": "ours", "test.open": "ours"}):
            assert (spark.conf.get("test.chosen"), spark.conf.get("test.open")) == (
                "theirs",
                "ours",
            )
        assert (spark.conf.get("test.chosen"), spark.conf.get("test.open", None)) == (
            "theirs",
            None,
        )


@pytest.mark.parametrize(
    ("setting", "limit"),
    [("-1", -1), ("512", 512), ("9b", 9), ("8MB", 2**23), ("1g", 2**30)],
)
def test_broadcast_threshold_is_parsed_from_session_conf(spark, setting, limit):
    with overriding(spark, {"spark.sql.autoBroadcastJoinThreshold": setting}):
        assert get_broadcast_threshold(spark) == limit


@pytest.mark.parametrize("memory", ["16g", "16384"])
def test_heap_per_task_is_derived_from_executor_memory_and_cores(memory):
    conf = {"spark.executor.memory": memory, "spark.executor.cores": "4"}
    assert (
        estimate_heap_per_task(
            SimpleNamespace(conf=conf, sparkContext=SimpleNamespace(master="yarn"))
        )
        == 4 * 2**30
    )
