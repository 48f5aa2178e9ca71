"""Warehouse run orchestration: write each asset, validate it, and skip assets downstream of a failure.

The run request is persisted when the run begins, and each asset's result as soon as it is available.
A resumed run therefore builds only unfinished assets, and the report is a query over those records.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Sequence
from concurrent.futures import Future, ThreadPoolExecutor, wait
from dataclasses import asdict, replace
from datetime import UTC, datetime
from functools import cached_property
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import Interval
from tallyhouse.plans.assets import (
    ASSETS,
    Asset,
    TableResolver,
    with_quarantine,
    select_assets,
    with_lineage_tracking,
    with_variant_sales,
    restrict_to_interval,
)
from tallyhouse.quality.declared import DeclaredCheck, run_checks
from tallyhouse.sources.export import Source
from tallyhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

PASSED = "PASS"
FAILED = "FAILED"
SKIPPED = "UPSTREAM FAILED"

RECORD_SCHEMA = """
    asset string, layer string, status string, row_count bigint, start int,
    checks array<struct<
        table_name string, column_name string, check_name string,
        rows_checked bigint, actual bigint, expected bigint, passed boolean, error string
    >>
"""


class Run:
    """A resumable run over a set of assets, which may span multiple attempts."""

    def __init__(self, warehouse: Warehouse, run_id: str | None = None) -> None:
        self.warehouse = warehouse
        self.id = (
            run_id or f"{datetime.now(UTC):%Y%m%dT%H%M%S.%f}-{uuid.uuid4().hex[:6]}"
        )
        self.folder = f"{warehouse.runs_folder}/{self.id}"

    @classmethod
    def begin(cls, warehouse: Warehouse, **request: Any) -> Run:
        """Create a run and persist its ``request`` along with the current table ``versions``."""
        run = cls(warehouse)
        versions = {
            name: warehouse.table(name).version.number
            for name in warehouse.table_names()
        }
        warehouse.files.publish_text(
            f"{run.folder}/request.json", json.dumps(request | {"versions": versions})
        )
        return run

    @classmethod
    def latest(cls, warehouse: Warehouse) -> Run:
        run_ids = warehouse.files.names_in(warehouse.runs_folder)
        if not run_ids:
            raise LookupError(f"Nothing has been run in {warehouse.folder} yet.")
        return cls(warehouse, run_ids[-1])

    @cached_property
    def request(self) -> dict[str, Any]:
        return json.loads(self.warehouse.files.read_text(f"{self.folder}/request.json"))

    def upstream(self, source: Source | None) -> TableResolver:
        """Return a resolver for the ``source`` tables and the current warehouse tables."""

        def resolve_table(name: str) -> DataFrame:
            prefix, _, table = name.partition(".")
            if prefix != "source":
                return self.warehouse.read(name)
            if source is None:
                raise ValueError("The raw layer cannot be built without a source.")
            return source.read(table)

        return resolve_table

    def start(
        self, assets: Sequence[Asset], upstream: TableResolver, gated: bool = True
    ) -> Run:
        """Build this run's unfinished assets, running independent ones concurrently.

        ``assets`` must be in topological order, and ``upstream`` resolves any inputs that are not among them.
        If ``gated`` is false, failed checks are recorded but do not block downstream assets. If an asset raises
        an exception, assets that do not depend on it still finish before it is re-raised here.
        """
        files = self.warehouse.files
        names = {asset.name for asset in assets}
        attempt = len(files.names_in(f"{self.folder}/starts")) + 1
        files.publish_text(
            f"{self.folder}/starts/{attempt}", datetime.now(UTC).isoformat()
        )
        tables = with_variant_sales(
            lambda name: self.warehouse.read(name) if name in names else upstream(name),
            assets,
        )

        def run_asset(asset: Asset, prior_futures: dict[str, Future[str]]) -> str:
            statuses = [
                prior_futures[name].result()
                for name in asset.inputs + asset.after
                if name in names
            ]
            if asset.declared_checks:
                # Declared SQL checks can reference any table, so wait for all preceding assets to finish.
                wait(prior_futures.values())
            path = f"{self.folder}/assets/{asset.name}.json"
            if files.exists(path):
                return self.status_of(asset.name)
            record = {
                "asset": asset.name,
                "layer": asset.layer,
                "start": attempt,
                "status": SKIPPED,
                "checks": [],
            }
            if not gated or all(status == PASSED for status in statuses):
                record |= self._build(asset, tables)
            files.publish_text(path, json.dumps(record))
            level = logging.WARNING if record["status"] == FAILED else logging.INFO
            log.log(level, "Run %s: %s %s", self.id, asset.name, record["status"])
            return record["status"]

        futures: dict[str, Future[str]] = {}
        with ThreadPoolExecutor(max_workers=len(assets)) as pool:
            for asset in assets:
                task = inheritable_thread_target(self.warehouse.spark)(run_asset)
                futures[asset.name] = pool.submit(task, asset, dict(futures))
        for future in futures.values():
            future.result()
        return self

    def finished(self) -> list[str]:
        """Return the names of the assets that have a recorded result."""
        return [
            name.removesuffix(".json")
            for name in self.warehouse.files.names_in(f"{self.folder}/assets")
        ]

    def status_of(self, asset_name: str) -> str:
        return json.loads(
            self.warehouse.files.read_text(f"{self.folder}/assets/{asset_name}.json")
        )["status"]

    def outcomes(self) -> DataFrame:
        """Return one row per finished asset. ``start`` is the number of the attempt that finished it."""
        return self._records().selectExpr(
            "asset",
            "layer",
            "status",
            "row_count",
            "size(checks) AS checks_run",
            "size(filter(checks, result -> NOT result.passed)) AS checks_failed",
            "aggregate(checks, 0L, (total, result) -> total + ifnull(result.actual, 0)) AS violations",
            "start",
        )

    def report(self) -> DataFrame:
        return self.outcomes().drop("violations", "start")

    def check_results(self) -> DataFrame:
        """Return one row per executed check, with its actual and expected values."""
        return self._records().select(F.inline("checks"))

    def _build(self, asset: Asset, tables: TableResolver) -> dict[str, Any]:
        table = self.warehouse.table(asset.name)
        asset.write(asset, table, tables)
        results = asset.check(tables)
        checks = [] if results is None else [row.asDict() for row in results.collect()]
        row_counts = [
            check["rows_checked"]
            for check in checks
            if check["rows_checked"] and not asset.checked_rows
        ]
        if asset.declared_checks:
            warehouse_tables = map(self.warehouse.table, self.warehouse.table_names())
            checks += run_checks(
                self.warehouse.spark, asset.declared_checks, warehouse_tables
            )
        return {
            "status": PASSED if all(check["passed"] for check in checks) else FAILED,
            "row_count": row_counts[0] if row_counts else table.read().count(),
            "checks": checks,
        }

    def _records(self) -> DataFrame:
        return self.warehouse.spark.read.schema(RECORD_SCHEMA).json(
            f"{self.folder}/assets"
        )


def run_warehouse(
    warehouse: Warehouse,
    source: Source | None = None,
    *,
    layer: str | None = None,
    names: Sequence[str] = (),
    start: str | None = None,
    end: str | None = None,
    gated: bool = True,
    quarantine: bool = False,
    checks: Sequence[DeclaredCheck] = (),
) -> Run:
    """Build all assets, one ``layer`` or the given ``names``, optionally for orders from ``start`` to ``end`` only.

    Only raw assets need a ``source``. Any other input that the run does not build is read from the current
    warehouse tables. With ``quarantine``, invalid rows are moved out of a staging table instead of failing it.
    Declared ``checks`` run with the other checks on their tables and affect those tables' status.
    """
    if unknown := {check.table_name for check in checks} - set(ASSETS):
        raise LookupError(
            f"Checks are declared on unknown assets: {', '.join(sorted(unknown))}"
        )
    selected = [asset.name for asset in select_assets(layer, names)]
    request = {
        "assets": selected,
        "start": start,
        "end": end,
        "gated": gated,
        "quarantine": quarantine,
    }
    return resume_run(
        Run.begin(warehouse, kind="full", checks=list(map(asdict, checks)), **request),
        source,
    )


def resume_run(run: Run, source: Source | None = None) -> Run:
    """Build the unfinished assets of ``run`` from its persisted request. A completed run rebuilds nothing."""
    request = run.request
    if request["kind"] != "full":
        raise ValueError(
            f"Run {run.id} is of the kind {request['kind']}, which is repeated rather than resumed."
        )
    interval = (
        Interval.parse(request["start"], request["end"])
        if request["start"] or request["end"]
        else None
    )
    checks = [DeclaredCheck(**check) for check in request["checks"]]
    assets = [
        replace(
            asset,
            declared_checks=tuple(
                check for check in checks if check.table_name == asset.name
            ),
        )
        for asset in restrict_to_interval(
            interval,
            with_lineage_tracking(
                select_assets(names=request["assets"]), run.warehouse, source
            ),
        )
    ]
    return run.start(
        with_quarantine(assets) if request["quarantine"] else assets,
        run.upstream(source),
        request["gated"],
    )
