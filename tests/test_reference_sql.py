"""Every job that has reference SQL returns the same rows as DuckDB running it over
the same tables: the regular tables and a small copy with NULLs, repeats and
repeated keys."""

from __future__ import annotations

import importlib
import os

import pytest

from tests.compare import assert_same
from tests.conftest import data_root

MODULES = ["page_views", "orders", "payments", "sensors", "actions", "cdc", "tracking",
           "registry", "documents", "members", "shop_reports", "visits"]

# Columns that hold the moment of the run rather than data.
RUN_TIME_COLUMNS = {"tracking_route_upsert": ("createtime",)}


def _cases():
    for mod_name in MODULES:
        mod = importlib.import_module(f"tidecast.plans.{mod_name}")
        for attr in dir(mod):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                job = attr[: -len("_SQL")].lower()
                if hasattr(mod, job):
                    yield pytest.param(mod, job, getattr(mod, attr), id=job)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("mod,job,sql", list(_cases()))
def test_matches_reference_sql(spark, folder, mod, job, sql):
    base = os.path.join(data_root(), folder)
    df = getattr(mod, job)(spark, base)
    assert_same(df, base, sql, ignore=RUN_TIME_COLUMNS.get(job, ()))
