"""Versioned Parquet tables with atomic commits.

Spark's overwrite mode deletes a table before writing the new data, so a failed job leaves nothing to read, and a
job cannot overwrite its own input. Here every write goes to a new folder and is committed by a small version
file that lists the folders to read. Until that file exists, readers see the previous version.

Upserts use merge-on-read: a merge only appends rows and readers take the latest per key, so write cost scales with
the size of the change. Partitioning and pruning are left to Spark. A table supports one writer at a time, and its
files are never deleted.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import asdict, dataclass, field, replace
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from tallyhouse.files import HadoopFileSystem
from tallyhouse.operators.ids import (
    BITMASK_SCHEMA,
    prefilter_by_id_ranges,
    pack_ids,
    filter_by_ids,
    exclude_packed_ids,
)
from tallyhouse.operators.keys import aggregate_for_skew_join, union_all

# Metadata columns on merged rows: the tombstone flag and the sequence number of the merge.
DELETED, SEQUENCE = "_deleted", "_sequence"
# Number of data folders that triggers automatic compaction.
MAX_FOLDERS = 1000


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot: the base rows in ``folders``, superseded by rows with the same ``key`` in ``merges``.

    ``masks`` lists each merge's id bitmasks, if the key is an id. They are much cheaper to broadcast than the keys.
    ``notes`` holds metadata that must be committed atomically with the data, such as a change feed offset.
    """

    number: int = 0
    schema: dict[str, Any] | None = None
    folders: list[str] = field(default_factory=list)
    merges: list[str] = field(default_factory=list)
    masks: list[str] = field(default_factory=list)
    key: str | None = None
    partition_by: str | None = None
    added_columns: list[str] = field(default_factory=list)
    notes: dict[str, Any] = field(default_factory=dict)


@dataclass(frozen=True)
class StagedChange:
    """Rows written but not yet committed to ``table``. They are merged on ``key`` if it is set, otherwise appended."""

    table: Table
    folder: str
    rows: DataFrame
    key: str | None = None

    def publish(self, **notes: Any) -> StagedChange:
        """Commit the change, adding ``notes`` to the table's existing metadata."""
        self.table._publish(self, notes)
        return self

    def labelled(self, label: str, kept_as: str | bool) -> DataFrame:
        """Return the merged table with the staged rows' extra ``label`` column. Unchanged rows get ``kept_as``."""
        unchanged_df = (
            self.table.read()
            .join(self.rows, self.key, "left_anti")
            .withColumn(label, F.lit(kept_as))
        )
        return (
            self.rows.filter(~F.col(DELETED))
            .select(*self.table.schema.names, label)
            .unionByName(unchanged_df)
        )


class Table:
    """A table pinned to its version at first access, plus any writes made through this instance.

    A job that updates several tables first stages all changes, possibly concurrently, and then commits
    them in a safe order.
    """

    def __init__(self, spark: SparkSession, name: str, folder: str) -> None:
        self.name = name
        self.folder = folder
        self._spark = spark
        self._files = HadoopFileSystem(spark, folder)
        self._last_merge = 0

    @cached_property
    def version(self) -> TableVersion:
        latest_file = self._files.last_match(f"{self.folder}/versions/*.json")
        return (
            TableVersion(**json.loads(self._files.read_text(latest_file)))
            if latest_file
            else TableVersion()
        )

    @property
    def exists(self) -> bool:
        return self.version.number > 0

    @property
    def notes(self) -> dict[str, Any]:
        return self.version.notes

    @property
    def schema(self) -> StructType:
        if not self.exists:
            raise LookupError(f"Table {self.name} has not been written yet.")
        return StructType.fromJson(self.version.schema)

    def read(self) -> DataFrame:
        base_df = self._scan(self.version.folders, self.schema)
        key = self.version.key
        if not self.version.merges:
            return base_df
        if len(self.version.masks) == len(self.version.merges):
            unchanged_df = exclude_packed_ids(
                base_df,
                key,
                self._spark.read.schema(BITMASK_SCHEMA).parquet(*self.version.masks),
            )
        else:
            unchanged_df = base_df.join(
                self._last_merges(self.version.merges), key, "left_anti"
            )
        return unchanged_df.select(*base_df.columns).unionByName(
            self._current_rows(self.version.merges)
        )

    def read_near(self, rows: DataFrame, key: str) -> DataFrame:
        """Return a superset of the stored rows matching ``rows`` on id ``key``. Parquet pruning skips most others."""
        is_empty = not self.version.folders and not self.version.merges
        return (
            self.read()
            if is_empty
            else prefilter_by_id_ranges(self.read(), key, rows.select(key))
        )

    def as_of(self, number: int) -> Table:
        """Return the table at version ``number`` (time travel). Use it only for reading."""
        snapshot = Table(self._spark, self.name, self.folder)
        snapshot.version = TableVersion(
            **json.loads(self._files.read_text(self._version_file(number)))
        )
        return snapshot

    def merges_since(self, number: int | None) -> list[str] | None:
        """Return the merge folders after version ``number``, or None if it is unset or the base folders changed."""
        start_version = self.as_of(number).version if number else None
        if start_version is None or start_version.folders != self.version.folders:
            return None
        return self.version.merges[len(start_version.merges) :]

    def keys_since(self, number: int) -> DataFrame:
        """Return the keys upserted or deleted after version ``number``."""
        return self._merged_rows(self.merges_since(number)).select(self.version.key)

    def rows_since(self, number: int) -> DataFrame:
        """Return the current rows for keys changed after version ``number``, reading only the later merges."""
        return self._current_rows(self.merges_since(number))

    def states_since(self, number: int) -> DataFrame:
        """Return all row versions merged after version ``number``, plus pre-images. Tombstones are mostly null."""
        merged_df = self._merged_rows(self.merges_since(number)).select(
            *self.schema.names
        )
        key = self.version.key
        if not self.merges_since(number):
            return merged_df
        preimage_df = filter_by_ids(
            self.as_of(number).read(), key, merged_df.select(key)
        )
        return merged_df.unionByName(preimage_df, allowMissingColumns=True)

    def create(self, schema: StructType, partition_by: str | None = None) -> Table:
        """Create an empty table if it does not exist."""
        if not self.exists:
            self._commit(schema=_serialize_schema(schema), partition_by=partition_by)
        return self

    def adopt(self, path: str, schema: StructType, **notes: Any) -> Table:
        """Create the table from the Parquet files at ``path`` if it does not exist. The files are not copied."""
        if not self.exists:
            self._commit(
                schema=_serialize_schema(schema),
                folders=[HadoopFileSystem(self._spark, path).qualify(path)],
                notes=notes,
            )
        return self

    def add_columns(self, columns: StructType) -> Table:
        """Add any of ``columns`` missing from the schema. They are null in existing rows."""
        if missing := [
            column for column in columns if column.name not in self.schema.names
        ]:
            added_columns = [
                *self.version.added_columns,
                *(column.name for column in missing),
            ]
            self._commit(
                schema=_serialize_schema(StructType([*self.schema, *missing])),
                added_columns=added_columns,
            )
        return self

    def completed(self, rows: DataFrame) -> DataFrame:
        """Return ``rows`` with any missing ``added_columns`` filled with nulls."""
        missing = (
            name for name in self.version.added_columns if name not in rows.columns
        )
        return rows.select(
            "*",
            *(
                F.lit(None).cast(self.schema[name].dataType).alias(name)
                for name in missing
            ),
        )

    def replace(self, rows: DataFrame, **notes: Any) -> DataFrame:
        """Overwrite the table's data with ``rows`` and its metadata with ``notes``. Return the stored rows."""
        added_columns = [
            name for name in self.version.added_columns if name in rows.columns
        ]
        updates = {
            "folders": [self._write(rows)],
            "merges": [],
            "masks": [],
            "key": None,
            "added_columns": added_columns,
        }
        self._commit(schema=_serialize_schema(rows.schema), notes=notes, **updates)
        return self.read()

    def compact(self) -> None:
        """Rewrite the table into a single folder to remove the merge-on-read overhead."""
        if self.version.merges or len(self.version.folders) > 1:
            self.replace(self.read(), **self.notes)

    def append(self, rows: DataFrame, **notes: Any) -> None:
        self.create(rows.schema).appended(rows).publish(**notes)

    def appended(self, rows: DataFrame) -> StagedChange:
        """Stage an append of ``rows``, which may have extra columns beyond the table schema."""
        if missing := {column.simpleString() for column in self.schema} - {
            c.simpleString() for c in rows.schema
        }:
            raise TypeError(f"Rows for {self.name} lack {', '.join(sorted(missing))}.")
        folder = self._write(rows)
        return StagedChange(self, folder, self._scan([folder], rows.schema))

    def merged(
        self, rows: DataFrame, key: str, deleting: DataFrame | None = None
    ) -> StagedChange:
        """Stage an upsert in which ``rows`` replace all stored rows whose ``key`` is in ``rows`` or ``deleting``."""
        if self.version.key not in (None, key):
            raise ValueError(
                f"{self.name} is merged by {self.version.key}, not by {key}."
            )
        delta_df = rows.withColumn(DELETED, F.lit(False))
        if deleting is not None:
            delta_df = delta_df.unionByName(
                deleting.select(key, F.lit(True).alias(DELETED)),
                allowMissingColumns=True,
            )
        self._last_merge = max(self._last_merge, self.version.number) + 1
        return replace(
            self.appended(
                delta_df.withColumn(SEQUENCE, F.lit(self._last_merge).cast("long"))
            ),
            key=key,
        )

    def deleted(self, keys: DataFrame, key: str) -> StagedChange:
        """Stage a delete of the stored rows whose ``key`` is in ``keys``."""
        return self.merged(self._scan([], self.schema), key, deleting=keys)

    def unused_folders(self) -> list[str]:
        """List the folders left by old versions and uncommitted writes, which a retention job may remove."""
        all_folders = {
            f"{self.folder}/data/{name}"
            for name in self._files.names_in(f"{self.folder}/data")
        }
        return sorted(
            all_folders
            - {*self.version.folders, *self.version.merges, *self.version.masks}
        )

    def _new_folder(self) -> str:
        return f"{self.folder}/data/{uuid.uuid4().hex}"

    def _write_masks(self, change: StagedChange) -> list[str]:
        if self.schema[change.key].dataType != LongType():
            return []
        folder = self._new_folder()
        pack_ids(change.rows, change.key).write.parquet(folder)
        return [folder]

    def _write(self, rows: DataFrame) -> str:
        folder = self._new_folder()
        partition_by = self.version.partition_by
        # Rebalancing avoids small files in each partition while still splitting skewed partitions across tasks.
        (rows.hint("rebalance", partition_by) if partition_by else rows).write.parquet(
            folder, partitionBy=partition_by
        )
        return folder

    def _scan(self, folders: list[str], schema: StructType) -> DataFrame:
        if not folders:
            return self._spark.sql(empty_relation_sql(schema))
        reader = self._spark.read.schema(schema)
        if self.version.partition_by:
            return union_all(
                reader.parquet(folder).select(*schema.names) for folder in folders
            )
        return reader.parquet(*folders)

    def _merged_rows(self, folders: list[str]) -> DataFrame:
        metadata_fields = StructField(DELETED, BooleanType()), StructField(
            SEQUENCE, LongType()
        )
        return self._scan(folders, StructType([*self.schema, *metadata_fields]))

    def _last_merges(self, folders: list[str]) -> DataFrame:
        return aggregate_for_skew_join(
            self._merged_rows(folders),
            [self.version.key],
            F.max(SEQUENCE).alias(SEQUENCE),
        )

    def _current_rows(self, folders: list[str]) -> DataFrame:
        """Return the latest non-deleted rows per key in these merges. Keys scale with rows, so avoid a broadcast."""
        rows = self._merged_rows(folders).filter(~F.col(DELETED))
        key = self.version.key
        if len(folders) > 1:
            rows = rows.join(
                self._last_merges(folders).hint("merge"), [key, SEQUENCE], "left_semi"
            )
        elif folders:
            rows = rows.filter(F.col(key).isNotNull())
        return rows.select(*self.schema.names)

    def _publish(self, change: StagedChange, notes: dict[str, Any]) -> None:
        folders = self.version.folders
        merges = self.version.merges
        notes = self.notes | notes
        if change.key is None:
            self._commit(folders=[*folders, change.folder], notes=notes)
        elif change.rows.isEmpty():
            self._commit(notes=notes)
        else:
            masks = [*self.version.masks, *self._write_masks(change)]
            self._commit(
                merges=[*merges, change.folder],
                masks=masks,
                key=change.key,
                notes=notes,
            )
        if len(folders) + len(merges) >= MAX_FOLDERS:
            self.compact()

    def _commit(self, **changes: Any) -> None:
        version = replace(self.version, number=self.version.number + 1, **changes)
        self._files.publish_text(
            self._version_file(version.number), json.dumps(asdict(version))
        )
        self.version = version

    def _version_file(self, number: int) -> str:
        return f"{self.folder}/versions/{number:010}.json"


def empty_relation_sql(schema: StructType) -> str:
    """Build a query with the given schema that the optimizer recognizes as empty."""
    null_columns = (
        f"CAST(NULL AS {column.dataType.simpleString()}) AS `{column.name}`"
        for column in schema
    )
    return f"SELECT {', '.join(null_columns)} WHERE false"


def _serialize_schema(schema: StructType) -> dict[str, Any]:
    return schema.toNullable().jsonValue()
