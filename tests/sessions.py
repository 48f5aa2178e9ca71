"""Temporary configuration overrides for the test Spark session."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

from tallyhouse import settings

# Forces small test tables through the code paths for large tables and hot keys.
LARGE_SCALE_CONF = {
    settings.HOT_GROUP_ROWS.key: 3,
    settings.LISTED_BASKET_SIZE.key: 4,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.shuffle.partitions": 3,
}


@contextmanager
def configured(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
