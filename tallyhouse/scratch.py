"""Materialize intermediate DataFrames in the cluster's shared checkpoint directory.

Writing a result and reading it back truncates its lineage in a way that survives executor loss. It also
avoids recomputing a shared step and gives the optimizer accurate size statistics.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.files import HadoopFileSystem


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's ``spark.checkpoint.dir``. Only a session on one machine may do without that setting."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyhouse-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession) -> str:
    """Create a subdirectory of the checkpoint directory that is removed when the application exits."""
    checkpoint_dir = get_checkpoint_dir(spark)
    return HadoopFileSystem(spark, checkpoint_dir).folder_until_exit(checkpoint_dir)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet and read them back. The files are kept until the application exits."""
    return _write_and_reload(rows, create_scratch_dir(rows.sparkSession))


def make_iteration_materializer(
    spark: SparkSession,
) -> Callable[[DataFrame], DataFrame]:
    """Return a ``materialize`` variant that deletes older results. Each iteration may read only the previous one."""
    checkpoint_dir = get_checkpoint_dir(spark)
    scratch_dirs = HadoopFileSystem(spark, checkpoint_dir).rolling_folders(
        checkpoint_dir
    )
    return lambda rows: _write_and_reload(rows, next(scratch_dirs))


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` for the duration of the ``with`` block, so long-running jobs do not accumulate files."""
    checkpoint_dir = get_checkpoint_dir(rows.sparkSession)
    with HadoopFileSystem(rows.sparkSession, checkpoint_dir).temporary_folder(
        checkpoint_dir
    ) as scratch_dir:
        yield _write_and_reload(rows, scratch_dir)


def _write_and_reload(rows: DataFrame, empty_dir: str) -> DataFrame:
    rows.write.parquet(empty_dir, mode="append")
    return rows.sparkSession.read.schema(rows.schema).parquet(empty_dir)
