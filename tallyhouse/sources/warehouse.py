"""A warehouse of tables named ``layer.table``, stored under one root folder on any file system."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.files import HadoopFileSystem
from tallyhouse.scratch import create_scratch_dir
from tallyhouse.session import apply_sql_defaults
from tallyhouse.sources.tables import Table

TABLE_NAME_PATTERN = re.compile(r"[a-z][a-z0-9_]*\.[a-z][a-z0-9_]*")


class Warehouse:
    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        """Open the warehouse in ``folder``, or create a temporary one that is removed when the application exits."""
        folder = str(folder or create_scratch_dir(spark))
        self.spark = apply_sql_defaults(spark)
        self.files = HadoopFileSystem(spark, folder)
        self.folder = self.files.qualify(folder)
        self.runs_folder = f"{self.folder}/_runs"

    def table(self, name: str) -> Table:
        if not TABLE_NAME_PATTERN.fullmatch(name):
            raise ValueError(f"A table is named layer.table, in lower case: {name!r}")
        return Table(self.spark, name, f"{self.folder}/{name.replace('.', '/')}")

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def table_names(self) -> list[str]:
        names = (
            f"{layer}.{table}"
            for layer in self.files.names_in(self.folder)
            for table in self.files.names_in(f"{self.folder}/{layer}")
        )
        return [
            name
            for name in names
            if TABLE_NAME_PATTERN.fullmatch(name) and self.table(name).exists
        ]
