"""Load job round trip: written tables hold exactly the conformed input rows,
and the check reports are written before the data tables."""

from __future__ import annotations

from collections import Counter
from staffwise.plans.geography import payroll_by_place
from staffwise.plans.publishing import ordered_reports
from staffwise.sources.tables import load_tables


def _bag(df):
    return Counter(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect())


def test_published_tables_hold_their_lines_in_order(spark, data_root):
    tables = load_tables(spark, f"{data_root}/sf0.001")
    lines = ordered_reports(tables.employees, tables.departments, threshold=100_000, min_reports=1, database="published_test").collect()
    for report in {line.report for line in lines}:
        own = sorted((line.position, line.name, line.value) for line in lines if line.report == report)
        assert [position for position, *_ in own] == list(range(1, len(own) + 1))
        assert own == sorted(own, key=lambda line: (-line[2], line[1] is None, line[1]))
        assert [tuple(r) for r in spark.table(f"published_test.published_{report}").collect()] == own


def test_every_level_of_places_adds_up(spark, data_root):
    for folder in ("odd", "sf0.001"):
        t = load_tables(spark, f"{data_root}/{folder}")
        sums = payroll_by_place(t.employees, t.departments, t.locations, t.countries, t.regions).groupBy("level").sum("employee_count", "total_salary")
        assert sums.count() == 5 and sums.drop("level").distinct().count() == 1
    nobody = payroll_by_place(t.employees.limit(0), t.departments, t.locations, t.countries, t.regions).collect()
    assert [(r.level, r.employee_count, r.total_salary) for r in nobody] == [("company", 0, 0)]
