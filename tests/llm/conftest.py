import io
import pickle

import pytest
from pyspark import cloudpickle
from pyspark.sql import SparkSession
from pyspark.sql.udf import _wrap_function


class ExecutorUnpickler(pickle.Unpickler):
    def find_class(self, module, name):
        assert not module.startswith(
            "tallyhouse"
        ), f"A task needs {module}.{name} to be installed on the executors."
        return super().find_class(module, name)


@pytest.fixture(autouse=True)
def tasks_carry_their_code(monkeypatch):
    def validate_and_wrap(sc, func, *args):
        ExecutorUnpickler(io.BytesIO(cloudpickle.dumps(func))).load()
        return _wrap_function(sc, func, *args)

    monkeypatch.setattr("pyspark.sql.udf._wrap_function", validate_and_wrap)


@pytest.fixture(autouse=True)
def few_partitions(configure):
    configure({"spark.sql.shuffle.partitions": 3})


@pytest.fixture
def as_if_large(configure):
    """Disable automatic broadcast joins and partition coalescing to simulate a large corpus."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )


@pytest.fixture
def no_python_tasks(spark: SparkSession, monkeypatch: pytest.MonkeyPatch):
    """Fail as soon as a DataFrame uses a Python UDF."""

    def reject_udf(*_):
        raise AssertionError("This operator must use built-in functions only.")

    monkeypatch.setattr("pyspark.sql.udf._wrap_function", reject_udf)
