"""Synthetic text generators and DataFrame builders for the corpus tests."""

from __future__ import annotations

import random
import re
from collections.abc import Hashable, Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SYLLABLES = "ka lo mi ne su ta vor wen dé ßu pra chi".split()

# Covers nulls in every column, blank and very long texts, unusual whitespace, a duplicate row and a duplicate id.
EDGE_CASE_ROWS = [
    (1, None, "a"),
    (2, "", None),
    (3, " \t\n\x0b\x0c\r ", "a"),
    (4, "One", "b"),
    (5, "one\n", "b"),
    (6, "x" * 200_000, "c"),
    (7, " ".join(f"w{i}" for i in range(30_000)), "c"),
    (8, " ".join(f"twice{i}" for i in range(25)), "é"),
    (8, " ".join(f"twice{i}" for i in range(25)), "é"),
    (8, "the same id with another text \U0001f600", "é"),
    (None, " ".join(f"nameless{i}" for i in range(25)), "a"),
    (None, None, None),
    (2**63 - 1, "last", "a"),
    (-(2**63), "first", "a"),
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "key row node root size count score kept spans removed words target weight origin label draw a.b".split()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_word(rng: random.Random) -> str:
    return "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4)))


def random_text(rng: random.Random, num_words: int) -> str:
    return " ".join(
        random_word(rng) + "." * (rng.random() < 0.1) for _ in range(num_words)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    tokens = text.split(" ")
    for index in rng.sample(range(len(tokens)), num_edits):
        tokens[index] = random_word(rng)
    return " ".join(tokens)


def table(spark: SparkSession, rows: Iterable[tuple], schema_ddl: str) -> DataFrame:
    """Create a DataFrame with up to three partitions. Uses Arrow so that scans do not need a Python worker."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema)).coalesce(3)


def create_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return table(spark, enumerate(texts), "doc_id long, text string")


def create_edge_case_documents(spark: SparkSession) -> DataFrame:
    docs = table(spark, EDGE_CASE_ROWS, "doc_id long, text string, source string")
    return docs.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def reference_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    parent = {node: node for node in nodes}

    def find(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find, edge))
        parent[high] = low
    return {node: find(node) for node in parent}
