"""Fault injection for recovery tests: crashes after a commit and loss of shuffle output."""

import re
import threading
from contextlib import contextmanager
from unittest import mock

from starmart import storage


class InjectedFailure(Exception):
    """A failure raised deliberately by a test."""


@contextmanager
def stop_after_commit(pattern: str):
    """Within the block, fail right after a commit renames a folder to a path matching `pattern`."""
    original_rename = storage.rename

    def rename_then_fail(spark, source, target):
        original_rename(spark, source, target)
        if re.search(pattern, target):
            raise InjectedFailure(target)

    with mock.patch.object(storage, "rename", rename_then_fail):
        yield


@contextmanager
def losing_shuffles(spark):
    """Simulate host loss within the block by repeatedly unregistering all shuffle output.

    The interval grows exponentially so that every job eventually completes.
    """
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    host = spark_env.blockManager().blockManagerId().host()
    stop_event = threading.Event()

    def drop_shuffle_outputs():
        delay_seconds = 0.1
        while not stop_event.wait(delay_seconds):
            spark_env.mapOutputTracker().removeOutputsOnHost(host)
            delay_seconds *= 1.1

    thread = threading.Thread(target=drop_shuffle_outputs)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()
