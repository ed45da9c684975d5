"""Tests for shared SparkSession utilities: config overrides, concurrency and scratch storage."""

import time

import pytest

from cartlake.session import run_concurrently, temporary_settings, unset_settings
from cartlake.sources.scratch import make_scratch_folder

PARTITIONS = "spark.sql.shuffle.partitions"
CASE_SENSITIVE = "spark.sql.caseSensitive"


def test_temporary_settings_restores_config_on_failure(spark):
    overrides = {PARTITIONS: "3", CASE_SENSITIVE: "true"}
    with pytest.raises(InterruptedError), temporary_settings(spark, overrides):
        assert spark.conf.get(PARTITIONS) == "3"
        raise InterruptedError

    assert spark.conf.get(PARTITIONS) == "8"
    assert unset_settings(spark, overrides) == {CASE_SENSITIVE: "true"}


def test_run_concurrently_waits_for_all_steps_before_raising(spark):
    finished = []

    def step(name):
        if name == "failing":
            raise InterruptedError
        time.sleep(0.2)
        finished.append(name)

    with pytest.raises(InterruptedError):
        run_concurrently(spark, step, ["failing", "slow"])
    assert finished == ["slow"]


def test_scratch_folder_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda conf, key, default: default)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        make_scratch_folder(spark, "step")
