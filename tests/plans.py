"""Helpers for inspecting Spark's executed physical plans."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame


def get_broadcast_join_keys(df: DataFrame) -> set[str]:
    """Execute ``df`` and return the build-side key columns of its broadcast hash joins."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    joins = re.findall(
        r"BroadcastHashJoin \[(.*?)\], \[(.*?)\], \w+, Build(Left|Right)", plan
    )
    return {
        key
        for left, right, build_side in joins
        for key in re.findall(r"(\w+)#", left if build_side == "Left" else right)
    }


def count_reused_shuffles(df: DataFrame) -> int:
    """Execute ``df`` and count the reused shuffles (``ReusedExchange`` nodes) in its plan."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().count("ReusedExchange")
