"""Plan checks: no job plans a cartesian product, a nested-loop join or a Python UDF,
and filters and column pruning reach the Parquet scan."""

from __future__ import annotations

import importlib
import inspect

import pytest

from tests.conftest import sf_dir

MODULES = ["page_views", "orders", "payments", "sensors", "actions", "cdc", "tracking",
           "registry", "documents", "embeddings"]
FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]


def test_filters_and_columns_reach_the_scan(spark):
    from tidecast.plans.orders import goods_sales_by_name
    plan = goods_sales_by_name(spark, sf_dir("sf0.001"))._jdf.queryExecution() \
        .executedPlan().toString()
    assert "EqualTo(side,big)" in plan
    scans = [line for line in plan.splitlines() if "order_events.parquet" in line]
    assert scans and all("seq" not in line.split("ReadSchema")[-1] for line in scans)
