"""Shared utilities for text operators: keyed document rows and materialization of intermediate results."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tallyhouse.scratch import materialize, materialized
from tallyhouse.session import apply_sql_defaults

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Materializer = Callable[[DataFrame], DataFrame]


def words(text: Column | str) -> Column:
    """Split ``text`` into words on ASCII whitespace. Null text returns an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), 0)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if ``func`` reads it for every array element."""
    return F.transform(F.array(value), lambda computed: func(computed))[0]


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the library's SQL defaults and, unless already set, limit the Arrow batch size for Python workers."""
    if spark.conf.get(ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_CONF, "4m")
    return apply_sql_defaults(spark)


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Return ``docs`` as a unique ``key``, the ``text``, and the original ``row`` as a struct to avoid name collisions.

    Each row is a separate document, and keys ascend in document order. If ``doc_id`` is a unique, non-null integer,
    it is used as the key. Otherwise, surrogate keys are assigned in order of ``doc_id`` (nulls last) and then content
    hash, so duplicate rows get distinct keys and count as later copies.
    """
    configure_session(docs.sparkSession)
    rows = docs.select(
        F.col("text").cast("string").alias("text"), F.struct("*").alias("row")
    )
    invalid_ids_df = (
        docs.groupBy("doc_id").count().filter("count > 1 OR doc_id IS NULL")
    )
    if (
        isinstance(docs.schema["doc_id"].dataType, IntegralType)
        and invalid_ids_df.isEmpty()
    ):
        return rows.select(F.col("row.doc_id").cast("long").alias("key"), "text", "row")
    # The last sort key is only a tiebreaker that lets Spark split a long run of identical rows across partitions.
    sort_keys = (F.asc_nulls_last("row.doc_id"), F.xxhash64(F.to_json("row")), "key")
    keyed_df = rows.select(F.monotonically_increasing_id().alias("key"), "text", "row")
    return keep(
        keyed_df.orderBy(*sort_keys).withColumn("key", F.monotonically_increasing_id())
    )


def from_keyed_rows(rows: DataFrame, **results: Column) -> DataFrame:
    """Restore the original columns of keyed ``rows`` and add ``results``, replacing columns with the same name."""
    column_names = rows.schema["row"].dataType.names
    original_columns = [
        results.pop(name.lower(), F.col("row")[name]).alias(name)
        for name in column_names
    ]
    return rows.select(
        *original_columns, *(value.alias(name) for name, value in results.items())
    )


def join_on_key(rows: DataFrame, results: DataFrame, how: str = "inner") -> DataFrame:
    """Join keyed ``rows`` to a narrow table of per-key ``results``.

    A shuffle hash join gives the same plan at any data size and avoids sorting the text.
    """
    return rows.join(results.hint("shuffle_hash"), "key", how)


def keep(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in the shared scratch directory for the lifetime of the application."""
    with _shuffle_cleanup(rows.sparkSession):
        return materialize(rows)


@contextmanager
def workspace() -> Iterator[Materializer]:
    """Yield a function that materializes DataFrames in the shared scratch directory until the context exits."""
    with ExitStack() as stack:

        def materialize_scoped(rows: DataFrame) -> DataFrame:
            with _shuffle_cleanup(rows.sparkSession):
                return stack.enter_context(materialized(rows))

        yield materialize_scoped


@contextmanager
def _shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup, unless it is already configured.

    A materialized table's shuffle files are never read again, so Spark can delete them once the table is written.
    """
    if spark.conf.get(SHUFFLE_CLEANUP_CONF, None) is not None:
        yield
        return
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.unset(SHUFFLE_CLEANUP_CONF)
