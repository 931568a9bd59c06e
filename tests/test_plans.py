"""Physical plans stay inside the JVM and avoid all-pairs joins.

No report may use a Python UDF, a Cartesian product, or a nested-loop join
other than against a one-row scalar; filters on employees reach the scan.
"""

from __future__ import annotations

import inspect

import pytest
from pyspark.sql import functions as F

from staffwise import jobs
from staffwise.operators.numbering import with_position

SKIP = {"main", "headcount_stream", "load_workforce_tables", "append_employee_rows",
        "replace_employee_table", "quarantine_employees", "reporting_chain_depth"}
JOBS = sorted(
    name for name, fn in vars(jobs).items()
    if inspect.isfunction(fn) and not name.startswith("_") and name not in SKIP
    and fn.__module__ == jobs.__name__
)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_no_python_udf_or_cartesian(spark, data_root, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan, plan


def test_filters_and_columns_reach_the_scan(spark, data_root):
    df = jobs.commission_earners(spark, f"{data_root}/sf0.001")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(commission_pct), GreaterThan(commission_pct,0.00)]" in plan
    names = jobs.hired_on_weekday(spark, f"{data_root}/sf0.001")
    scan = _plan(names)
    assert "ReadSchema: struct<first_name:string,last_name:string,hire_date:date>" in scan


@pytest.mark.parametrize("name", ["count_above_department_average", "share_above_department_average", "count_above_region_average"])
def test_no_window_holds_a_department_or_region(spark, data_root, name):
    assert "Window" not in _plan(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))


def test_numbered_reports_have_no_window_over_all_lines(spark, data_root):
    employees = spark.read.parquet(f"{data_root}/sf0.001/employees.parquet").select("last_name", "salary")
    plan = _plan(with_position(employees, F.desc("salary")))
    assert "Window" in plan and "SinglePartition" not in plan
