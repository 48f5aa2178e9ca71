"""Library-specific Spark settings. They control how work is partitioned and never affect job results."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

GIB = 2**30


@dataclass(frozen=True)
class Setting:
    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Row count above which a group is treated as skewed and sorted across multiple tasks.
HOT_GROUP_ROWS = Setting("spark.tallyhouse.hotGroupRows", 100_000)

# Maximum number of lines in an order for its product pairs to be enumerated explicitly.
LISTED_BASKET_SIZE = Setting("spark.tallyhouse.listedBasketSize", 200)

# Maximum micro-batch size, so that a stream processes a backlog incrementally and commits after each batch.
BYTES_PER_BATCH = Setting("spark.tallyhouse.bytesPerBatch", 256 * GIB)

# Number of rows per task when matching a micro-batch's orders and order lines.
MATCHED_ROWS_PER_TASK = Setting("spark.tallyhouse.matchedRowsPerTask", 500_000)
