"""Write streams to warehouse tables with exactly-once semantics.

Rows can arrive weeks late and none may be dropped, so a watermark could never evict state. Streaming state
is therefore stored in tables under ``state``. A micro-batch reads only the id ranges it touches and writes
only the rows it changes, so nothing accumulates in executor memory.

After a restart, Spark replays the unfinished micro-batch with the same id and rows. Every table commits the
batch id together with its rows, so the replay skips the tables that the first attempt already committed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.amounts import zero_if_null
from tallyhouse.sources.tables import Table
from tallyhouse.sources.warehouse import Warehouse


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch with idempotent writes: each is a no-op if the table has already committed this batch."""

    rows: DataFrame
    id: int

    def is_in(self, table: Table) -> bool:
        last_id = table.notes.get("batch", -1)
        if last_id > self.id:
            raise RuntimeError(
                f"{table.name} holds batch {last_id}, but the stream's checkpoint is back at {self.id}."
            )
        return last_id == self.id

    def append(self, table: Table, df: DataFrame) -> None:
        if not self.is_in(table):
            table.append(df, batch=self.id)

    def append_new(self, table: Table, df: DataFrame, key: str) -> None:
        """Deduplicate ``df`` by ``key`` and append the rows whose key is not yet in the table."""
        self.append(table, get_new_records(df, table, key))

    def merge(self, table: Table, df: DataFrame, key: str) -> None:
        if not self.is_in(table):
            table.merged(df, key).publish(batch=self.id)

    def add_up(self, table: Table, increments: DataFrame, keys: Sequence[str]) -> None:
        """Add ``increments`` to an aggregate table, dropping rows whose first measure (a count) falls to zero.

        These tables have a daily or hourly grain regardless of input volume, so they are overwritten in full.
        """
        if not self.is_in(table):
            measures = [field for field in table.schema if field.name not in keys]
            sums = [
                zero_if_null(F.sum(field.name)).cast(field.dataType).alias(field.name)
                for field in measures
            ]
            totals = (
                table.read()
                .unionByName(increments, allowMissingColumns=True)
                .groupBy(*keys)
                .agg(*sums)
            )
            table.replace(totals.filter(F.col(measures[0].name) != 0), batch=self.id)


@dataclass(frozen=True)
class StreamRunner:
    """Runs streams into ``warehouse`` until caught up, or indefinitely if the trigger interval ``every`` is set."""

    warehouse: Warehouse
    every: str | None = None

    def run(
        self, name: str, stream: DataFrame, process_batch: Callable[[MicroBatch], None]
    ) -> None:
        """Process ``stream``, resuming from the checkpoint for ``name``."""
        writer = stream.writeStream.foreachBatch(
            lambda df, batch_id: process_batch(MicroBatch(df, batch_id))
        )
        writer = (
            writer.trigger(processingTime=self.every)
            if self.every
            else writer.trigger(availableNow=True)
        )
        query = writer.start(
            checkpointLocation=f"{self.warehouse.folder}/_streams/{name}"
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()


def get_new_records(df: DataFrame, table: Table, key: str) -> DataFrame:
    """Deduplicate ``df`` by ``key`` and return the rows whose key is not in ``table``."""
    return df.dropDuplicates([key]).join(table.read_near(df, key), key, "left_anti")
