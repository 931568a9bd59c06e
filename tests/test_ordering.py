"""With ``ordered=True`` a report returns the same rows as without, in the
promised order (checked on the edge-case tables)."""

from __future__ import annotations

from collections import Counter

import pytest

from edge_tables import write_edge_tables
from staffwise.plans import hierarchy, pay
from staffwise.sources.tables import load_tables


@pytest.fixture(scope="module")
def t(spark, tmp_path_factory):
    return load_tables(spark, write_edge_tables(spark, str(tmp_path_factory.mktemp("ordering"))))


def _name_key(name):
    last, _, first = name.partition(", ")
    return (last, first)


def _non_decreasing(keys):
    return all(a <= b for a, b in zip(keys, keys[1:]))

BY_COUNT = {
    "headcount_by_department": lambda t, o: pay.headcount_by_department(t.employees, t.departments, ordered=o),
    "headcount_all_departments": lambda t, o: pay.headcount_all_departments(t.employees, t.departments, ordered=o),
    "count_above_department_average": lambda t, o: pay.count_above_department_average(
        t.employees, t.departments, keep_empty=True, ordered=o
    ),
    "managers_with_reports": lambda t, o: hierarchy.managers_with_reports(t.employees, 1, ordered=o),
    "payroll_by_department": lambda t, o: pay.payroll_by_department(t.employees, t.departments, ordered=o),
    "near_department_top": lambda t, o: pay.near_department_top(t.employees, "0.5", ordered=o),
}


@pytest.mark.parametrize("name", sorted(BY_COUNT))
def test_ordered_by_count_descending(t, name):
    build = BY_COUNT[name]
    rows = build(t, True).collect()
    assert Counter(map(tuple, rows)) == Counter(map(tuple, build(t, False).collect()))
    counts = [r[1] for r in rows]
    assert len(counts) >= 2
    assert _non_decreasing([-c for c in counts]), counts
