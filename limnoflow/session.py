"""Helpers to create a Spark session, set temporary options and run steps concurrently."""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# These options do not affect results. They write standard Parquet timestamps, split highly
# compressed files across more tasks, merge streaming session windows before the shuffle, let the
# steps of a job reuse generated code, and speed up query plan construction.
_RUNTIME_OPTIONS = {
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.files.openCostInBytes": "1m",
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    "spark.sql.codegen.useIdInClassName": "false",
}
_SESSION_OPTIONS = {
    **_RUNTIME_OPTIONS,
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_conf_lock = threading.Lock()
_option_ref_counts: Counter[tuple[SparkSession, str]] = Counter()


def start_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, it is left to ``spark-submit``."""
    builder = SparkSession.builder.appName("limnoflow").config(
        map={**_SESSION_OPTIONS, **(options or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def apply_session_defaults(spark: SparkSession) -> SparkSession:
    """Apply default runtime options to an existing session, keeping any that are already set."""
    for key, value in _RUNTIME_OPTIONS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def temporary_default_option(
    spark: SparkSession, key: str, value: object
) -> Iterator[None]:
    """Set a tuning option until the last context using it exits, unless the user has set it."""
    with _conf_lock:
        is_managed = (
            _option_ref_counts[spark, key] > 0 or spark.conf.get(key, None) is None
        )
        if is_managed:
            spark.conf.set(key, str(value))
            _option_ref_counts[spark, key] += 1
    try:
        yield
    finally:
        with _conf_lock:
            if is_managed:
                _option_ref_counts[spark, key] -= 1
                if not _option_ref_counts[spark, key]:
                    del _option_ref_counts[spark, key]
                    spark.conf.unset(key)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps in parallel threads to improve core utilization.

    Waits for all steps to finish before returning their results or raising the first error.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        targets = [inheritable_thread_target(spark)(step) for step in steps]
        futures = [pool.submit(copy_context().run, target) for target in targets]
    return [future.result() for future in futures]
