"""Reports whose result is approximate, checked against exact brute force."""

from __future__ import annotations

from collections import defaultdict

from staffwise.plans.pay import salary_quantiles_by_department
from staffwise.sources.tables import read_table


def _within(sorted_values, value, q, n):
    """``value`` sits at some position within 0.01 * n of position q * n."""
    positions = [i for i, v in enumerate(sorted_values) if v == value]
    return any(abs(p - q * n) <= 0.01 * n + 1 for p in positions)


def test_salary_quantiles_within_one_percent_of_rank(spark, data_root):
    for folder in ("sf0.001", "odd"):
        employees = read_table(spark, f"{data_root}/{folder}", "employees")
        groups = defaultdict(list)
        for r in employees.select("department_id", "salary").collect():
            if r.department_id is not None and r.salary is not None:
                groups[r.department_id].append(r.salary)
        got = {r.department_id: r for r in salary_quantiles_by_department(employees).collect()}
        assert set(got) == set(groups)
        for dept, values in groups.items():
            values.sort()
            row = got[dept]
            assert row.employee_count == len(values)
            assert _within(values, row.median_salary, 0.5, len(values)), (folder, dept)
            assert _within(values, row.p90_salary, 0.9, len(values)), (folder, dept)
