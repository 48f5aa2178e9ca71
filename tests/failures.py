"""Fault injection helpers that fail a job at a chosen commit or simulate executor loss."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

import pytest
from pyspark.sql import SparkSession

from tallyhouse.files import HadoopFileSystem


@contextmanager
def stopped_before(table: str, version: int) -> Iterator[None]:
    """Inject a failure after ``table`` writes its rows but before it commits ``version``. The block must raise."""
    original_publish = HadoopFileSystem.publish_text
    failing_suffix = f"{table.replace('.', '/')}/versions/{version:010}.json"

    def publish_or_fail(fs: HadoopFileSystem, path: str, text: str) -> None:
        if path.endswith(failing_suffix):
            raise OSError("stopped by the test")
        original_publish(fs, path, text)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(HadoopFileSystem, "publish_text", publish_or_fail)
        yield


@contextmanager
def losing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Simulate executor loss by repeatedly unregistering all shuffle output while the block runs.

    The interval backs off exponentially so that the job eventually finishes, even on a slow machine.
    """
    spark_env = spark.sparkContext._jsc.sc().env()
    stop_event = Event()

    def drop_shuffle_outputs() -> None:
        delay = 0.2
        while not stop_event.wait(delay):
            spark_env.mapOutputTracker().removeOutputsOnHost(
                spark_env.blockManager().blockManagerId().host()
            )
            delay *= 1.25

    with ThreadPoolExecutor(max_workers=1) as pool:
        future = pool.submit(drop_shuffle_outputs)
        try:
            yield
        finally:
            stop_event.set()
        future.result()
