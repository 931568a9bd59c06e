"""Non-default parameters, checked against brute force over the edge-case rows."""

from __future__ import annotations

from collections import Counter
from decimal import Decimal

import pytest

from edge_tables import DEPARTMENTS, EMPLOYEES, write_edge_tables
from staffwise.plans import hierarchy, pay
from staffwise.sources.tables import load_tables

# Column positions in the employee rows.
EID, FIRST, LAST, HIRE, JOB, SAL, MGR, DEPT = 0, 1, 2, 5, 6, 7, 9, 10


def _name(row):
    return None if row[FIRST] is None or row[LAST] is None else f"{row[LAST]}, {row[FIRST]}"


def _fold(text):
    return None if text is None else text.rstrip(" ").lower()


@pytest.fixture(scope="module")
def edge(spark, tmp_path_factory):
    return load_tables(spark, write_edge_tables(spark, str(tmp_path_factory.mktemp("variants"))))


def _bag(rows):
    return Counter(tuple(r) for r in rows)


def test_count_above_department_average_keep_empty(edge):
    got = {r.department_name: r.employee_count for r in pay.count_above_department_average(
        edge.employees, edge.departments, keep_empty=True).collect()}
    names = {d[0]: _fold(d[1]) for d in DEPARTMENTS}
    want = Counter()
    for dept in {r[DEPT] for r in EMPLOYEES if r[DEPT] is not None}:
        sal = [r[SAL] for r in EMPLOYEES if r[DEPT] == dept and r[SAL] is not None]
        if not sal:
            continue
        for r in EMPLOYEES:
            if r[DEPT] == dept and r[SAL] is not None and r[SAL] * len(sal) > sum(sal) and dept in names:
                want[names[dept]] += 1
    for name in set(names.values()):
        want.setdefault(name, 0)
    assert got == dict(want)


def test_payroll_by_department_without_zero_fill(edge):
    got = {r.department_name: r.total_salary for r in pay.payroll_by_department(
        edge.employees, edge.departments, zero_fill=False).collect()}
    want = {}
    for dept_id, dept_name, _, _ in DEPARTMENTS:
        sal = [r[SAL] for r in EMPLOYEES if r[DEPT] == dept_id and r[SAL] is not None]
        key = _fold(dept_name)
        if sal:
            want[key] = (want.get(key) or Decimal(0)) + sum(sal)
        else:
            want.setdefault(key, None)
    assert got == want


def test_hired_near_manager_with_lower_bound(edge):
    got = _bag(hierarchy.hired_near_manager(edge.employees, max_days=2, min_days=0).collect())
    want = _bag(
        (_name(e), e[HIRE], _name(m), m[HIRE])
        for e in EMPLOYEES
        for m in EMPLOYEES
        if e[MGR] is not None and m[EID] == e[MGR] and e[HIRE] and m[HIRE]
        and 0 <= (e[HIRE] - m[HIRE]).days <= 2
    )
    assert got == want
    assert any((e[HIRE] - m[HIRE]).days < 0 for e in EMPLOYEES for m in EMPLOYEES
               if m[EID] == e[MGR] and e[HIRE] and m[HIRE])


def test_employee_departments_inner(edge):
    got = _bag(pay.employee_departments(edge.employees, edge.departments, keep_unassigned=False).collect())
    names = {d[0]: d[1] for d in DEPARTMENTS}
    want = _bag((_name(e), names[e[DEPT]]) for e in EMPLOYEES if e[DEPT] in names)
    assert got == want


def test_near_department_top_without_peer(edge):
    got = _bag(pay.near_department_top(edge.employees, ratio="0.9", require_peer=False).collect())
    want = []
    for e in EMPLOYEES:
        if e[DEPT] is None or e[SAL] is None:
            continue
        top = max(r[SAL] for r in EMPLOYEES if r[DEPT] == e[DEPT] and r[SAL] is not None)
        if e[SAL] >= Decimal("0.9") * top:
            want.append((_name(e), e[SAL], e[DEPT]))
    assert got == _bag(want)


@pytest.mark.parametrize("n", [1, 2, 3])
def test_nth_highest_paid(edge, n):
    got = _bag(pay.nth_highest_paid(edge.employees, edge.departments, n=n).collect())
    names = {d[0]: d[1] for d in DEPARTMENTS}
    want = []
    for e in EMPLOYEES:
        if e[DEPT] is None or e[SAL] is None or e[DEPT] not in names:
            continue
        higher = {r[SAL] for r in EMPLOYEES
                  if r[DEPT] == e[DEPT] and r[EID] != e[EID] and r[SAL] is not None and r[SAL] > e[SAL]}
        if len(higher) == n - 1:
            want.append((_name(e), names[e[DEPT]]))
    assert got == _bag(want)


def test_hires_per_department_manager_other_period(edge):
    import datetime as dt

    start, end = dt.date(2020, 1, 1), dt.date(2020, 1, 31)
    got = _bag(hierarchy.hires_per_department_manager(edge.employees, edge.departments, start, end).collect())
    counts = Counter()
    managers = {}
    for dept_id, _, mgr, _ in DEPARTMENTS:
        for m in EMPLOYEES:
            if mgr is not None and m[EID] == mgr:
                managers.setdefault(m[EID], set()).add(_name(m))
                counts[m[EID]] += sum(
                    1 for e in EMPLOYEES if e[DEPT] == dept_id and e[HIRE] and start <= e[HIRE] <= end
                )
    want = _bag((min(names), counts[mid]) for mid, names in managers.items())
    assert got == want


def test_employees_without_id_have_no_reports(spark):
    rows = [(1, "Ann", "Boss", None), (2, "Bob", "Report", 1), (None, "Cal", "Noid", 1)]
    employees = spark.createDataFrame(rows, "employee_id long, first_name string, last_name string, manager_id long")
    found = hierarchy.employees_without_reports(employees).collect()
    assert sorted(r.employee_name for r in found) == ["Noid, Cal", "Report, Bob"]
