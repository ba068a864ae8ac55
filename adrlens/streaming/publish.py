"""Publishing snapshots from ``foreachBatch``.

Each micro-batch's output is persisted once, counted, and rolled up into
one or more named results that replace the previous ones. An empty
snapshot is not published, so a header-only file changes nothing. A
failed write raises, which fails the query; on restart from the
checkpoint Spark replays the same micro-batch, so the published totals
are repaired rather than left stale.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from adrlens.sinks.results import ResultTarget, publish_results

#: Rows of a snapshot that one task rolls up.
ROWS_PER_TASK = 100_000

Rollup = Callable[[DataFrame], dict[str, DataFrame]]


class SnapshotPublisher:
    """``foreachBatch`` callback: publish ``rollup(snapshot)`` unless empty."""

    def __init__(self, target: ResultTarget, rollup: Rollup):
        self.target = target
        self.rollup = rollup

    def __call__(self, snapshot: DataFrame, batch_id: int) -> None:
        snapshot.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            rows = snapshot.count()
            if rows == 0:
                return
            # A small snapshot is rolled up and written in one task, without shuffles or many tiny files.
            publish_results(self.rollup(snapshot.coalesce(math.ceil(rows / ROWS_PER_TASK))), self.target)
        finally:
            snapshot.unpersist()
