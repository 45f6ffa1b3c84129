"""Run a streaming query to the end of its input, or stop it after some rounds."""

from __future__ import annotations

import time
from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

Result = TypeVar("Result")


def with_conf(spark: SparkSession, settings: dict[str, str], action: Callable[[], Result]) -> Result:
    """Run ``action`` with some session settings in force, then restore them."""
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        return action()
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def run_to_end(writer: DataStreamWriter, path: str | None = None) -> StreamingQuery:
    """Process everything available now, in rounds, and wait for the query to finish."""
    q = writer.trigger(availableNow=True).start(path) if path else writer.trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return q


def committed_rounds(q: StreamingQuery) -> int:
    return sum(1 for p in q.recentProgress if p.get("numInputRows", 0) >= 0 and "batchId" in p)


def stop_after_rounds(q: StreamingQuery, rounds: int) -> int:
    """Let ``q`` commit at least ``rounds`` rounds, then stop it; returns the rounds seen.

    Waits as long as the query runs. Raises if it ended without any round.
    """
    while q.isActive and committed_rounds(q) < rounds:
        time.sleep(0.2)
    done = committed_rounds(q)
    q.stop()
    exc = q.exception()
    if exc is not None:
        raise exc
    if not done:
        raise RuntimeError("the query stopped before it committed a round")
    return done
