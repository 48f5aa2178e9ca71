"""Parse text dumps of the order table: tab-separated, unquoted, with ``\\N`` for null.

Spark's CSV reader is too permissive here. It trims whitespace, accepts other number formats, rolls over invalid
dates and cannot report which field failed, so each field is validated against a strict pattern instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from tallyhouse.scratch import materialized
from tallyhouse.session import run_concurrently
from tallyhouse.sources.schemas import ID, INSTANT, SCHEMAS, TOTAL
from tallyhouse.sources.warehouse import Warehouse

NULL_MARKER = r"\N"
NULLABLE_FIELDS = ("total_amount",)

# Required format for each data type. Invalid calendar dates are rejected by the cast.
TYPE_PATTERNS = {
    ID: r"[0-9]{1,18}",
    TOTAL: r"-?[0-9]{1,10}\.[0-9]{2}",
    INSTANT: (
        r"(19[7-9][0-9]|2[0-9]{3})-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
        r"(\.[0-9]{1,6})?[+-](0[0-9]|1[0-4])"
    ),
}


def read_dump_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the text files at ``path`` into the columns ``line_id``, ``file_name`` and ``line``."""
    return spark.read.text(path).selectExpr(
        "monotonically_increasing_id() AS line_id",
        "_metadata.file_name AS file_name",
        "value AS line",
    )


def parse_order_lines(lines: DataFrame) -> DataFrame:
    """Parse the ``line`` column, adding the seven order columns and ``error``.

    ``error`` is ``field_count`` or the name of the first invalid field. If it is set, all seven columns are null.
    """
    fields = SCHEMAS["orders"].fields
    raw_values = [F.get("_texts", position) for position in range(len(fields))]
    parsed_df = lines.withColumn("_texts", F.split("line", "\t")).withColumns(
        {
            field.name: _parse_field(raw_value, field)
            for raw_value, field in zip(raw_values, fields)
        }
    )
    error = F.when(F.size("_texts") != len(fields), "field_count")
    for raw_value, field in zip(raw_values, fields):
        is_invalid = F.col(field.name).isNull()
        if field.name in NULLABLE_FIELDS:
            is_invalid &= raw_value != NULL_MARKER
        error = error.when(is_invalid, field.name)
    null_on_error = {
        field.name: F.when(F.col("error").isNull(), F.col(field.name))
        for field in fields
    }
    return (
        parsed_df.withColumn("error", error).withColumns(null_on_error).drop("_texts")
    )


def _parse_field(raw_value: Column, field: StructField) -> Column:
    if field.dataType not in TYPE_PATTERNS:
        return F.when(raw_value != NULL_MARKER, raw_value)
    return F.when(
        raw_value.rlike(rf"\A{TYPE_PATTERNS[field.dataType]}\z"),
        raw_value.try_cast(field.dataType),
    )


def load_order_dump(
    lines: DataFrame, warehouse: Warehouse, table: str = "raw.archived_orders"
) -> DataFrame:
    """Overwrite ``table`` with the valid lines and quarantine the invalid ones. Return one row per input line."""
    columns = ["line_id", *SCHEMAS["orders"].names]
    parsed_df = parse_order_lines(lines)
    # Parsing is expensive, so materialize the result once. Keep the raw text only for invalid lines.
    with materialized(
        parsed_df.withColumn("line", F.when(F.col("error").isNotNull(), F.col("line")))
    ) as staged_df:
        invalid_df = staged_df.filter("error IS NOT NULL").select(
            "line_id", "file_name", "line", "error"
        )
        valid_df, quarantined_df = run_concurrently(
            warehouse.spark,
            lambda: warehouse.table(table).replace(
                staged_df.filter("error IS NULL").select(columns)
            ),
            lambda: warehouse.table("quarantine.order_dump").replace(invalid_df),
        )
    return valid_df.unionByName(
        quarantined_df.select("line_id", "error"), allowMissingColumns=True
    )
