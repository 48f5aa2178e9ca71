"""Tests that table commits are atomic and write only the changed rows."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from tallyhouse.layers.refresh import Lineage, refresh_staging_table
from tallyhouse.sources import tables
from tallyhouse.sources.warehouse import Warehouse
from tests.plans import get_broadcast_join_keys


@pytest.fixture
def numbers(spark):
    return lambda start, stop, label="old": spark.range(start, stop).selectExpr(
        "id", f"'{label}' AS label"
    )


@pytest.fixture
def thirty(warehouse, numbers):
    table = warehouse.table("raw.numbers")
    table.replace(numbers(0, 30), position=1)
    return table


def read_labels(table):
    return dict(table.read().collect())


def test_failed_write_preserves_previous_version(spark, warehouse, numbers):
    warehouse.table("raw.numbers").replace(numbers(0, 3), position=1)
    with pytest.raises(Exception, match="broken row"):
        failing_df = numbers(0, 9).filter("assert_true(id < 8, 'broken row') IS NULL")
        warehouse.table("raw.numbers").replace(failing_df, position=2)
    reopened = Warehouse(spark, warehouse.folder).table("raw.numbers")
    assert (reopened.read().count(), reopened.notes) == (3, {"position": 1})


def test_self_overwrite_preserves_reader_snapshot(warehouse, numbers):
    table = warehouse.table("raw.numbers")
    before_df = table.replace(numbers(0, 4))
    after_df = table.replace(before_df.filter("id > 1"))
    assert (before_df.count(), after_df.count()) == (4, 2)


def test_conflicting_write_fails_to_prevent_lost_update(warehouse, numbers):
    first_writer = warehouse.table("raw.numbers")
    second_writer = warehouse.table("raw.numbers")
    assert not second_writer.exists
    first_writer.replace(numbers(0, 1))
    with pytest.raises(FileExistsError):
        second_writer.replace(numbers(0, 2))


def test_append_rejects_mismatched_column_types(warehouse, numbers):
    table = warehouse.table("raw.numbers")
    table.replace(numbers(0, 1))
    with pytest.raises(TypeError):
        table.append(numbers(1, 2).selectExpr("int(id)", "label"))


def test_merge_writes_only_changed_rows_and_latest_merge_wins(thirty, numbers):
    base_dirs = thirty.version.folders
    thirty.merged(numbers(28, 34, "new"), "id").publish()
    change = thirty.merged(numbers(33, 35, "newer"), "id").publish()
    assert read_labels(thirty) == {
        n: "old" if n < 28 else "new" if n < 33 else "newer" for n in range(35)
    }
    assert (thirty.version.folders, thirty.unused_folders(), change.rows.count()) == (
        base_dirs,
        [],
        2,
    )


def test_change_is_visible_only_after_publish_and_adds_no_label_columns(
    warehouse, numbers
):
    table = warehouse.table("raw.numbers")
    table.replace(numbers(0, 2))
    change = table.merged(
        numbers(1, 3, "new").withColumn("origin", F.lit("loaded")), "id"
    )
    assert read_labels(warehouse.table("raw.numbers")) == {0: "old", 1: "old"}
    labelled_df = change.publish().labelled("origin", kept_as="kept")
    assert sorted(labelled_df.collect()) == [
        (0, "old", "kept"),
        (1, "new", "loaded"),
        (2, "new", "loaded"),
    ]
    assert read_labels(warehouse.table("raw.numbers")) == {0: "old", 1: "new", 2: "new"}


def test_deleted_rows_stay_deleted_until_merged_again(thirty, numbers):
    thirty.deleted(numbers(9, 21), "id").publish()
    thirty.merged(numbers(20, 23, "new"), "id", deleting=numbers(22, 29)).publish()
    assert read_labels(thirty) == dict.fromkeys([*range(9), 29], "old") | dict.fromkeys(
        [20, 21, 22], "new"
    )


def test_merge_does_not_modify_registered_external_files(
    warehouse, numbers, spark, tmp_path
):
    source_path = str(tmp_path / "source")
    numbers(-15, 70).write.parquet(source_path)
    table = warehouse.table("raw.numbers").adopt(source_path, numbers(0, 0).schema)
    table.merged(numbers(5, 6, "new"), "id").publish()
    assert read_labels(table) == {row_id: "old" for row_id in range(-15, 70)} | {
        5: "new"
    }
    assert spark.read.parquet(source_path).filter("label = 'old'").count() == 85


def test_table_exposes_change_history_of_merged_rows(thirty, numbers):
    thirty.merged(numbers(0, 0), "id").publish(position=2)
    assert thirty.merges_since(1) == []
    for label in ("new", "newer"):
        thirty.merged(numbers(4, 5, label), "id").publish()
    assert sorted(thirty.states_since(1).collect()) == [
        (4, "new"),
        (4, "newer"),
        (4, "old"),
    ]
    thirty.replace(numbers(0, 1))
    assert thirty.merges_since(1) is None


def test_merge_on_read_broadcasts_only_packed_ids(thirty, numbers):
    for label in ("new", "newer"):
        thirty.merged(numbers(4, 9, label), "id").publish()
    assert get_broadcast_join_keys(thirty.read()) == {"_block"}


def test_merges_stored_without_masks_are_still_applied(thirty, numbers):
    thirty.merged(numbers(0, 2, "new"), "id").publish()
    thirty._commit(masks=[])
    thirty.deleted(numbers(1, 29), "id").publish()
    assert sorted(thirty.read().collect()) == [(0, "new"), (29, "old")]


def test_staging_refresh_reads_only_merge_files(warehouse, thirty, numbers):
    lineage = Lineage.of(warehouse.table("stg.numbers"), [thirty])
    input_files = []
    lineage.table.replace(thirty.read(), **lineage.notes)
    thirty.merged(numbers(4, 9, "new"), "id").publish()
    thirty.merged(numbers(8, 9, "newer"), "id", deleting=numbers(0, 6)).publish()
    refresh_staging_table(lineage, lambda df: input_files.extend(df.inputFiles()) or df)
    assert read_labels(lineage.table) == {
        6: "new",
        7: "new",
        8: "newer",
    } | dict.fromkeys(range(9, 30), "old")
    assert {Path(file).parent.name for file in input_files} == {
        Path(folder).name for folder in thirty.version.merges
    }


def test_auto_compaction_preserves_rows_and_metadata(thirty, numbers, monkeypatch):
    monkeypatch.setattr(tables, "MAX_FOLDERS", 3)
    for start in range(3):
        thirty.deleted(numbers(start, start + 1), "id").publish(batch=start)
    assert (len(thirty.version.folders), thirty.version.merges) == (1, [])
    assert (sorted(read_labels(thirty)), thirty.notes) == (
        list(range(3, 30)),
        {"position": 1, "batch": 2},
    )


def test_old_versions_are_listed_as_unused_but_not_deleted(warehouse, numbers):
    table = warehouse.table("raw.numbers")
    table.replace(numbers(0, 1))
    (old_dir,) = table.version.folders
    table.replace(numbers(0, 2))
    assert table.unused_folders() == [old_dir]
    assert Path(urlparse(old_dir).path).exists()


@pytest.mark.parametrize(
    "name", ["orders", "Raw.orders", "raw.../orders", "raw.orders.old"]
)
def test_table_name_must_be_lowercase_layer_dot_table(warehouse, name):
    with pytest.raises(ValueError):
        warehouse.table(name)


def test_reading_missing_table_raises_lookup_error(warehouse):
    with pytest.raises(LookupError, match="raw.orders"):
        warehouse.read("raw.orders")
