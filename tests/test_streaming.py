"""Running indicators over a stream of report files: one file per
micro-batch in modification-time order, snapshots that equal the batch
result over the files so far, restarts from the checkpoint and a failing
sink."""

import os
import time

import pytest
from adrlens.operators.normalize import normalize_reports


def test_state_partitions_are_held_for_the_run_and_restored(spark):
    from adrlens.session import stream_state_partitions

    before = spark.conf.get("spark.sql.shuffle.partitions")
    with stream_state_partitions(spark, 3):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
