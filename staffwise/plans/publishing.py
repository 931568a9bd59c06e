"""Reports published as tables for readers: numbered lines in reading order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffwise.functions import fold, full_name
from staffwise.functions.columns import wide_sum
from staffwise.operators.numbering import with_position
from staffwise.sources.catalog import DEFAULT_DATABASE, replace_table


def report_lines(employees: DataFrame, departments: DataFrame, threshold=5_000_000, min_reports: int = 50) -> dict[str, DataFrame]:
    """The lines (name, value) of each report, unordered.

    headcount_by_department: staff per folded department name.
    large_payrolls: departments whose salaries add up to more than ``threshold``.
    managers_with_reports: people with ``min_reports`` direct reports or more.
    """
    staff = employees.groupBy("department_id").agg(F.count(F.lit(1)).alias("n"), wide_sum("salary").alias("pay"))
    by_department = departments.select("department_id", "department_name").join(staff, "department_id")
    reports = employees.groupBy("manager_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_reports)
    managers = employees.select("employee_id", full_name().alias("name")).join(reports, F.col("employee_id") == F.col("manager_id"))
    value = lambda c: F.col(c).cast("decimal(18,2)").alias("value")
    return {
        "headcount_by_department": by_department.groupBy(fold("department_name").alias("name")).agg(F.sum("n").alias("n")).select("name", value("n")),
        "large_payrolls": by_department.where(F.col("pay") > threshold).select(F.col("department_name").alias("name"), value("pay")),
        "managers_with_reports": managers.select("name", value("n")),
    }


def ordered_reports(
    employees: DataFrame, departments: DataFrame, threshold=5_000_000, min_reports: int = 50, database: str = DEFAULT_DATABASE
) -> DataFrame:
    """Write each report of ``report_lines`` as a table ``published_<report>``, and return the lines of all.

    Lines are numbered from 1: highest value first, then by name, NULL names
    last.  The files of a table hold its lines in that order.
    """
    out = None
    for report, lines in report_lines(employees, departments, threshold, min_reports).items():
        numbered = with_position(lines, F.desc("value"), F.asc_nulls_last("name")).select("position", "name", "value")
        in_order = numbered.repartitionByRange("position").sortWithinPartitions("position")
        written = replace_table(in_order, f"published_{report}", database).select(F.lit(report).alias("report"), "position", "name", "value")
        out = written if out is None else out.unionByName(written)
    return out


ORDERED_REPORTS_SQL = """
WITH lines AS (
  SELECT 'headcount_by_department' AS report, lower(rtrim(d.department_name)) AS name, count(*) AS value
  FROM employees e JOIN departments d USING (department_id) GROUP BY lower(rtrim(d.department_name))
  UNION ALL
  SELECT 'large_payrolls', department_name, pay
  FROM departments JOIN (SELECT department_id, sum(salary) AS pay FROM employees GROUP BY department_id) USING (department_id)
  WHERE pay > 5000000
  UNION ALL
  SELECT 'managers_with_reports', m.last_name || ', ' || m.first_name, n
  FROM employees m JOIN (SELECT manager_id, count(*) AS n FROM employees GROUP BY manager_id) r ON m.employee_id = r.manager_id
  WHERE n >= 50
)
SELECT report, row_number() OVER (PARTITION BY report ORDER BY value DESC, name NULLS LAST) AS position, name,
       CAST(value AS DECIMAL(18,2)) AS value
FROM lines
"""
