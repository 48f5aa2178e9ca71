"""Job registry that maps names to the public functions of each package's ``jobs`` module."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tallyhouse.layers import jobs as layers
from tallyhouse.loads import jobs as loads
from tallyhouse.models import jobs as models
from tallyhouse.plans import jobs as plans
from tallyhouse.quality import jobs as quality
from tallyhouse.reports import jobs as reports
from tallyhouse.sources import jobs as sources
from tallyhouse.streaming import jobs as streaming

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in (sources, layers, plans, quality, loads, reports, models, streaming)
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
