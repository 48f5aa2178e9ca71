"""Single-pass upsert by business key, equivalent to applying the batch row by row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.keys import union_all
from tallyhouse.operators.ordering import with_position

MAX_ID = 2**63 - 1


def build_upsert_rows(
    target: DataFrame,
    batch: DataFrame,
    key: str,
    updates: Sequence[str],
    sequence: str,
    reserved: Sequence[DataFrame] = (),
) -> DataFrame:
    """Return the rows to upsert into ``target``, each with an ``action`` of 'updated' or 'inserted'.

    Columns in ``updates`` come from the last row per key in ``sequence`` order. Other columns keep their existing
    value or, for a new key, come from its first row. New ids are deterministic, start after the highest existing
    id, and skip every ``id`` in ``reserved``.
    """
    insert_only_cols = [
        column for column in target.columns if column not in ("id", key, *updates)
    ]
    first = F.min_by(F.struct(sequence, *insert_only_cols), sequence)
    last = F.max_by(F.struct(*updates), sequence)
    incoming = (
        batch.groupBy(key)
        .agg(first.alias("first"), last.alias("last"))
        .select(key, "first.*", "last.*")
    )
    with_ids = _with_new_ids(incoming, batch, sequence, target, reserved)
    joined = with_ids.join(
        target.select(key, F.struct("id", *insert_only_cols).alias("stored")),
        key,
        "left",
    )
    return joined.selectExpr(
        *(
            (
                f"if(stored IS NULL, `{column}`, stored.`{column}`) AS `{column}`"
                if column in ("id", *insert_only_cols)
                else column
            )
            for column in target.columns
        ),
        "if(stored IS NULL, 'inserted', 'updated') AS action",
    )


def _with_new_ids(
    incoming: DataFrame,
    batch: DataFrame,
    sequence: str,
    target: DataFrame,
    reserved: Sequence[DataFrame],
) -> DataFrame:
    """Assign ids like a database sequence: every batch position consumes an id, even if it inserts no row.

    This avoids a sort. Fall back to consecutive numbering only if the range of positions does not fit the free ids.
    """
    ids_and_positions = target.selectExpr("id", "NULL AS place").union(
        batch.selectExpr("NULL", sequence)
    )
    bounds = ids_and_positions.selectExpr(
        "greatest(max(id), 0)", "ifnull(min(place), 0)", "ifnull(max(place), 0)"
    )
    last_id, min_position, max_position = bounds.first()
    id_offset = _find_free_id_range(last_id, max_position - min_position + 1, reserved)
    if id_offset + max_position - min_position < MAX_ID:
        return incoming.withColumn(
            "id", F.col(sequence).cast("bigint") - min_position + (id_offset + 1)
        )
    id_offset = _find_free_id_range(last_id, incoming.count(), reserved)
    new_id = f"ifnull(try_add(id, {id_offset}L), raise_error('There are no ids left for new rows.'))"
    return with_position(incoming, [sequence], "id").withColumn("id", F.expr(new_id))


def _find_free_id_range(last_id: int, count: int, reserved: Sequence[DataFrame]) -> int:
    """Return an id at or shortly after ``last_id`` that is followed by ``count`` unreserved ids.

    Ids are bucketed into blocks of size ``count``. The result is the last used id before the first empty block.
    """
    if not reserved or not 0 < count <= MAX_ID - last_id:
        return last_id
    reserved_ids = union_all(df.select("id") for df in reserved).filter(
        F.col("id") > last_id
    )
    blocks = reserved_ids.groupBy(
        F.expr(f"(id - {last_id + 1}L) div {count}L AS block")
    ).agg(F.max("id").alias("id"))
    used_blocks = blocks.union(reserved_ids.sparkSession.sql(f"SELECT -1L, {last_id}L"))
    # Each used block emits a null for itself and its max id for the next block. A block with only the latter is empty.
    markers = used_blocks.selectExpr(
        "stack(2, block, bigint(NULL), block + 1, id) AS (place, offer)"
    )
    candidates = markers.groupBy("place").agg(
        F.max("offer").alias("offer"), F.count("*").alias("entries")
    )
    return candidates.filter("entries = 1").agg(F.min("offer")).first()[0]
