"""Test the CLI end to end, from building a warehouse to querying it."""

import pytest

from tallyhouse import cli
from tallyhouse.jobs import JOBS
from tests.exports import (
    append_export_file,
    line,
    order,
    build_valid_tables,
    write_export,
)


@pytest.fixture
def tallyhouse(spark, monkeypatch, capsys):
    """Return a function that runs a CLI command in the test Spark session and returns its exit code and stdout."""
    monkeypatch.setattr(cli, "build_session", lambda master, settings: spark)
    return lambda *argv: (cli.main([str(arg) for arg in argv]), capsys.readouterr().out)


def test_builds_and_queries_warehouse_from_export(tallyhouse, tmp_path):
    export = write_export(tmp_path / "export", **build_valid_tables())
    warehouse_arg = f"--warehouse-dir={tmp_path / 'warehouse'}"
    assert tallyhouse("run", warehouse_arg, "--data-dir", export)[0] == 0
    assert tallyhouse("resume", warehouse_arg)[0] == 0
    assert len(tallyhouse("tables", warehouse_arg)[1].split()) == 15
    assert "2024-08-01" in tallyhouse("preview", warehouse_arg)[1]
    assert (
        "20.00"
        in tallyhouse(
            "sql", warehouse_arg, "SELECT sum(revenue) FROM mart.sales_daily"
        )[1]
    )

    append_export_file(export, "orders", [order(3, status="lost")])
    status, stdout = tallyhouse(
        "run",
        warehouse_arg,
        "--data-dir",
        export,
        "--asset=raw.orders",
        "--asset=stg.orders",
    )
    assert status == 1
    assert "stg.orders.status failed accepted_values: expected 0, found 1" in stdout
    assert len(tallyhouse("tables", warehouse_arg, "--unused-folders")[1].split()) == 2
    assert (
        "raw.order_items"
        in tallyhouse("ingest", warehouse_arg, "--data-dir", export)[1]
    )


def test_loaded_batches_update_marts_and_invalid_rows_are_quarantined(
    tallyhouse, tmp_path
):
    orders = [order(5, 1, "2024-11-05"), order(6, 1, "2024-11-06", status="lost")]
    batches = {"order_batch": orders, "order_item_batch": [line(5, 5, quantity=7)]}
    export = write_export(tmp_path / "export", **build_valid_tables(), **batches)
    warehouse_arg = f"--warehouse-dir={tmp_path / 'warehouse'}"
    tallyhouse("job", "source_load_run", warehouse_arg, "--data-dir", export)
    assert tallyhouse("run", warehouse_arg, "--loaded", "--quarantine")[0] == 0
    assert (
        "90.00"
        in tallyhouse(
            "sql", warehouse_arg, "SELECT sum(revenue) FROM mart.sales_daily"
        )[1]
    )
    assert (
        "status:accepted_values"
        in tallyhouse("preview", warehouse_arg, "quarantine.orders")[1]
    )


def test_job_accepts_parameters_as_cli_options(spark, tallyhouse, small_shop, tmp_path):
    tallyhouse(
        "job",
        "kpi_top_skus",
        "--data-dir",
        small_shop,
        "--count",
        3,
        "--output",
        tmp_path / "top",
    )
    assert spark.read.parquet(str(tmp_path / "top")).count() == 3


def test_usage_error_prints_message_and_uses_distinct_exit_code(
    tallyhouse, tmp_path, capsys
):
    with pytest.raises(SystemExit) as exc_info:
        tallyhouse("run", "--warehouse-dir", tmp_path, "--layer", "mart")
    assert exc_info.value.code == 2
    assert "stg.orders has not been written yet" in capsys.readouterr().err


def test_every_job_has_help(capsys):
    parser = cli.build_parser()
    for name in JOBS:
        with pytest.raises(SystemExit) as exc_info:
            parser.parse_args(["job", name, "--help"])
        assert exc_info.value.code == 0
        assert name in capsys.readouterr().out
