"""Physical plans: no Python evaluation in the reports, no single-task window over data."""

import inspect
import re

import pytest

from mercurio import jobs

# Jobs whose result is written or streamed rather than planned as one query.
NOT_PLANNED = {"report_batch_run"}
# Unpartitioned windows allowed only over inputs of fixed size: twelve months, one row
# per shuffle partition.
BOUNDED_GLOBAL_WINDOWS = {"budget_vs_actual", "abc_classification"}
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")

JOBS = [name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
        and list(inspect.signature(fn).parameters) == ["spark", "data_dir"] and name not in NOT_PLANNED]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_plan_stays_in_the_jvm_and_partitioned(spark, small_dir, name):
    plan = _plan(getattr(jobs, name)(spark, small_dir))
    assert not any(node in plan for node in PYTHON_NODES), name
    global_windows = re.findall(r"Window \[.*\], \[\], \[", plan)
    if name not in BOUNDED_GLOBAL_WINDOWS:
        assert not global_windows, name


def test_year_filter_reaches_the_scan(spark, small_dir):
    plan = _plan(jobs.sales_by_seller(spark, small_dir))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "sold_at" in line]
    assert scans and all("GreaterThanOrEqual(sold_at" in line for line in scans)


def test_only_the_columns_read_are_scanned(spark, small_dir):
    plan = _plan(jobs.top_cities(spark, small_dir))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas and all("description" not in s and "customer_tax_id" not in s for s in schemas)
