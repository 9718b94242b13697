"""Fault injection helpers that simulate job and task failures."""

import threading
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from unittest import mock

from tallyloom.sources import filesystem
from tallyloom.sources.folders import PartitionSpec


class SimulatedCrash(Exception):
    """Raised to simulate a crash of the whole application."""


def crash_before_commit(table):
    """Patch writes to ``table`` to crash after writing the data files but before committing."""
    original_create_text = filesystem.create_text

    def create_or_crash(spark, path, text):
        if f"/{table}/_commits/" in path:
            raise SimulatedCrash(path)
        original_create_text(spark, path, text)

    return mock.patch.object(filesystem, "create_text", create_or_crash)


def crash_during_write(table, rows_written=1):
    """Patch writes to ``table`` to crash after ``rows_written`` rows have become visible."""
    original_write = PartitionSpec.write

    def write_or_crash(partition_spec, df, path, *mode):
        if f"/{table}/" not in f"{path}/":
            return original_write(partition_spec, df, path, *mode)
        original_write(partition_spec, df.limit(rows_written), path, *mode)
        raise SimulatedCrash(path)

    return mock.patch.object(PartitionSpec, "write", write_or_crash)


@contextmanager
def losing_work(spark, times=3, pause=0.5):
    """Kill running tasks and discard all shuffle output up to ``times`` times within the context.

    This is the closest approximation of executor loss available in local mode.
    """
    sc = spark.sparkContext._jsc.sc()
    stop_event = threading.Event()

    def inject_failures():
        for _ in range(times):
            if stop_event.wait(pause):
                return
            sc.env().mapOutputTracker().removeOutputsOnExecutor(sc.env().executorId())
            next_task_id = sc.taskScheduler().nextTaskId()
            for task_id in range(next_task_id - sc.defaultParallelism(), next_task_id):
                sc.killTaskAttempt(task_id, False, "lost on purpose")

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_failures)
        try:
            yield
        finally:
            stop_event.set()
        future.result()
