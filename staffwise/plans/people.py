"""Reports over the employees table alone: listings, filters and company-wide pay figures.

Every function takes the raw ``employees`` DataFrame and returns a lazy
DataFrame.  Filters are plain column predicates, so Spark pushes them into the
Parquet scan; company-wide figures are one aggregation with partial
aggregation per task.  Scalars such as the company mean are attached with a
scalar subquery, which Spark evaluates once, rather than a join.

Each ``*_SQL`` constant is the same report written independently in DuckDB SQL
over views named after the tables; the tests compare the two.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffwise.functions import (
    completed_months,
    wide_sum,
    decimal_lit,
    ends_with_text,
    full_name,
    month_name,
    month_number,
    rounded_ratio,
    starts_with_text,
    weekday_number,
)
from staffwise.operators.grouping import overall_sum_and_count
from staffwise.operators.ordering import by_name
from staffwise.schema import columns

EMPLOYEE_COLUMNS = columns("employees")


def _date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def all_employees(employees: DataFrame) -> DataFrame:
    """Every employee row with all its columns, repeated rows included."""
    return employees.select(*EMPLOYEE_COLUMNS)


ALL_EMPLOYEES_SQL = "SELECT * FROM employees"


def employee_jobs(employees: DataFrame, ordered: bool = False) -> DataFrame:
    """Each employee's full name (``last, first`` as stored) with their job code."""
    return by_name(employees, ordered).select(full_name().alias("employee_name"), "job_id")


EMPLOYEE_JOBS_SQL = "SELECT last_name || ', ' || first_name AS employee_name, job_id FROM employees"


def hired_by(employees: DataFrame, day: str | dt.date = "1987-08-01") -> DataFrame:
    """Employees hired on or before ``day``."""
    return employees.where(F.col("hire_date") <= F.lit(_date(day))).select(*EMPLOYEE_COLUMNS)


HIRED_BY_SQL = "SELECT * FROM employees WHERE hire_date <= DATE '1987-08-01'"


def commission_earners(employees: DataFrame) -> DataFrame:
    """Employees whose commission is above zero (0.00 and NULL are not earners)."""
    return employees.where(F.col("commission_pct") > 0).select(*EMPLOYEE_COLUMNS)


COMMISSION_EARNERS_SQL = "SELECT * FROM employees WHERE commission_pct > 0"


def hired_on_weekday(employees: DataFrame, day: str = "Monday", ordered: bool = False) -> DataFrame:
    """Names of employees hired on the given English weekday."""
    hired = employees.where(F.dayofweek("hire_date") == weekday_number(day))
    return by_name(hired, ordered).select(full_name().alias("employee_name"))


HIRED_ON_WEEKDAY_SQL = """
SELECT last_name || ', ' || first_name AS employee_name
FROM employees WHERE dayname(hire_date) = 'Monday'
"""


def longest_serving(employees: DataFrame) -> DataFrame:
    """The employee row with the earliest hire date; ties go to the smallest id.

    A distributed top-1 (``TakeOrderedAndProject``): each task keeps its own
    best row and only those are compared, with no full sort.  The remaining
    columns break any further tie so the answer is repeatable.
    """
    rest = [c for c in EMPLOYEE_COLUMNS if c not in ("hire_date", "employee_id")]
    return (
        employees.where(F.col("hire_date").isNotNull())
        .orderBy("hire_date", "employee_id", *rest)
        .limit(1)
        .select(*EMPLOYEE_COLUMNS)
    )


LONGEST_SERVING_SQL = """
SELECT * FROM employees WHERE hire_date IS NOT NULL
ORDER BY hire_date, employee_id, first_name NULLS FIRST, last_name NULLS FIRST,
  email NULLS FIRST, phone_number NULLS FIRST, job_id NULLS FIRST, salary NULLS FIRST,
  commission_pct NULLS FIRST, manager_id NULLS FIRST, department_id NULLS FIRST
LIMIT 1
"""


def salary_ranks(employees: DataFrame, skip: int = 2, take: int = 3) -> DataFrame:
    """Distinct salaries ranked from the highest, ranks ``skip+1`` to ``skip+take``.

    Distinct values come from a partial aggregation; the slice is a top-k, so
    only ``skip + take`` values per task are ever sorted.
    """
    return (
        employees.where(F.col("salary").isNotNull())
        .select("salary")
        .distinct()
        .orderBy(F.col("salary").desc())
        .limit(skip + take)
        .offset(skip)
    )


SALARY_RANKS_SQL = """
SELECT DISTINCT salary FROM employees WHERE salary IS NOT NULL
ORDER BY salary DESC LIMIT 3 OFFSET 2
"""


def first_name_prefix(employees: DataFrame, prefix: str = "J", ordered: bool = False) -> DataFrame:
    """Names of employees whose first name starts with ``prefix``, ignoring case."""
    matched = employees.where(starts_with_text("first_name", prefix))
    return by_name(matched, ordered).select(full_name().alias("employee_name"))


FIRST_NAME_PREFIX_SQL = """
SELECT last_name || ', ' || first_name AS employee_name FROM employees
WHERE starts_with(lower(first_name), 'j')
"""


def last_name_suffix(employees: DataFrame, suffix: str = "son", ordered: bool = False) -> DataFrame:
    """Names of employees whose last name ends with ``suffix``, ignoring case."""
    matched = employees.where(ends_with_text("last_name", suffix))
    return by_name(matched, ordered).select(full_name().alias("employee_name"))


LAST_NAME_SUFFIX_SQL = """
SELECT last_name || ', ' || first_name AS employee_name FROM employees
WHERE lower(last_name) LIKE '%son'
"""


def salary_range(employees: DataFrame) -> DataFrame:
    """Highest minus lowest salary, exact."""
    return employees.agg((F.max("salary") - F.min("salary")).alias("salary_difference"))


SALARY_RANGE_SQL = "SELECT CAST(max(salary) - min(salary) AS DECIMAL(9,2)) AS salary_difference FROM employees"


def average_salary(employees: DataFrame) -> DataFrame:
    """Company mean salary, rounded exactly to cents (halves away from zero)."""
    return employees.agg(
        wide_sum("salary").alias("total"), F.count("salary").alias("n")
    ).select(rounded_ratio("total", "n").alias("average_salary"))


# Exact rounding of a mean in integer cents: (2 * cents + n) // (2 * n).
AVERAGE_SALARY_SQL = """
SELECT CASE WHEN count(salary) = 0 THEN NULL ELSE
  CAST(((2 * CAST(sum(salary) * 100 AS HUGEINT) + count(salary)) // (2 * count(salary))) / 100.0 AS DECIMAL(12,2))
  END AS average_salary
FROM employees
"""


def bonuses(employees: DataFrame, rate: str = "0.1", ordered: bool = False) -> DataFrame:
    """Each employee's bonus: salary times ``rate``, exact and unrounded."""
    return by_name(employees, ordered).select(
        full_name().alias("employee_name"),
        (F.col("salary") * decimal_lit(rate)).alias("performance_bonus"),
    )


BONUSES_SQL = """
SELECT last_name || ', ' || first_name AS employee_name,
       CAST(salary * 0.1 AS DECIMAL(10,3)) AS performance_bonus
FROM employees
"""


def salary_outliers(employees: DataFrame, low: int = 1000, high: int = 250000) -> DataFrame:
    """Employees paid strictly below ``low`` or above ``high``."""
    s = F.col("salary")
    return employees.where((s < decimal_lit(low)) | (s > decimal_lit(high))).select(*EMPLOYEE_COLUMNS)


SALARY_OUTLIERS_SQL = "SELECT * FROM employees WHERE salary < 1000 OR salary > 250000"


def employees_without_job(employees: DataFrame) -> DataFrame:
    """Employees whose job is NULL (a blank job code is not NULL)."""
    return employees.where(F.col("job_id").isNull()).select(*EMPLOYEE_COLUMNS)


EMPLOYEES_WITHOUT_JOB_SQL = "SELECT * FROM employees WHERE job_id IS NULL"


def departments_without_location(departments: DataFrame) -> DataFrame:
    """Departments whose location is NULL."""
    return departments.where(F.col("location_id").isNull()).select(*columns("departments"))


DEPARTMENTS_WITHOUT_LOCATION_SQL = "SELECT * FROM departments WHERE location_id IS NULL"


def hires_by_month(employees: DataFrame) -> DataFrame:
    """Hires per calendar month name, all years merged; NULL dates form one row."""
    return (
        employees.groupBy(month_name("hire_date").alias("month_name"))
        .agg(F.count(F.lit(1)).alias("employee_count"))
    )


HIRES_BY_MONTH_SQL = """
SELECT monthname(hire_date) AS month_name, count(*) AS employee_count
FROM employees GROUP BY monthname(hire_date)
"""


def highest_salary(employees: DataFrame) -> DataFrame:
    """The largest salary in the company."""
    return employees.agg(F.max("salary").alias("highest_salary"))


HIGHEST_SALARY_SQL = "SELECT max(salary) AS highest_salary FROM employees"


def count_above_average(employees: DataFrame) -> DataFrame:
    """How many rows earn strictly more than the exact company mean.

    ``salary > sum / n`` is tested as ``salary * n > sum``: exact, no rounding.
    Both totals come from one scalar subquery evaluated once.
    """
    total, n = overall_sum_and_count(employees)
    return employees.agg(F.count_if(F.col("salary") * n > total).alias("employee_count"))


COUNT_ABOVE_AVERAGE_SQL = """
SELECT count(*) AS employee_count FROM employees
WHERE salary * (SELECT count(salary) FROM employees) > (SELECT sum(salary) FROM employees)
"""


def hired_in_months(
    employees: DataFrame, months: Sequence[str] = ("July", "August", "September")
) -> DataFrame:
    """Employees hired in any of the named months, in any year."""
    numbers = sorted({month_number(m) for m in months})
    return employees.where(F.month("hire_date").isin(numbers)).select(*EMPLOYEE_COLUMNS)


HIRED_IN_MONTHS_SQL = """
SELECT * FROM employees WHERE monthname(hire_date) IN ('July', 'August', 'September')
"""


def quarter_salary_difference(employees: DataFrame, a: int = 3, b: int = 4) -> DataFrame:
    """Mean pay of quarter-``a`` hires minus quarter-``b`` hires, years merged,
    rounded exactly to cents; NULL if either quarter has no salary.

    One pass: both quarters' sums and counts are conditional aggregates, and
    ``sa/na - sb/nb`` is rounded as the single fraction ``(sa*nb - sb*na) / (na*nb)``.
    """
    q = F.quarter("hire_date")
    s = F.col("salary").cast("decimal(18,2)")  # room for the sums
    totals = employees.agg(
        F.sum(F.when(q == a, s)).alias("sa"),
        F.count(F.when(q == a, s)).alias("na"),
        F.sum(F.when(q == b, s)).alias("sb"),
        F.count(F.when(q == b, s)).alias("nb"),
    )
    return totals.select(
        rounded_ratio("sa * nb - sb * na", "na * nb").alias("salary_difference")
    )


QUARTER_SALARY_DIFFERENCE_SQL = """
WITH t AS (
  SELECT CAST(sum(salary) FILTER (WHERE month(hire_date) BETWEEN 7 AND 9) * 100 AS HUGEINT) AS sa,
         count(salary) FILTER (WHERE month(hire_date) BETWEEN 7 AND 9) AS na,
         CAST(sum(salary) FILTER (WHERE month(hire_date) BETWEEN 10 AND 12) * 100 AS HUGEINT) AS sb,
         count(salary) FILTER (WHERE month(hire_date) BETWEEN 10 AND 12) AS nb
  FROM employees
), f AS (SELECT sa * nb - sb * na AS num, CAST(na AS HUGEINT) * nb AS den FROM t)
SELECT CASE WHEN den = 0 OR den IS NULL THEN NULL
            WHEN num < 0 THEN CAST(-((2 * (-num) + den) // (2 * den)) / 100.0 AS DECIMAL(12,2))
            ELSE CAST(((2 * num + den) // (2 * den)) / 100.0 AS DECIMAL(12,2)) END AS salary_difference
FROM f
"""


def average_tenure_months(employees: DataFrame, as_of: str | dt.date = "2026-01-01") -> DataFrame:
    """Mean of the whole calendar months completed from each hire date to ``as_of``
    (truncated toward zero; later hires count as zero or negative)."""
    months = completed_months(F.col("hire_date"), F.lit(_date(as_of)))
    return employees.agg(F.avg(months.cast("double")).alias("average_months"))


# Completed months via p(d) = (12 * year + month) * 32 + day: trunc((p(end) - p(start)) / 32).
AVERAGE_TENURE_MONTHS_SQL = """
SELECT avg(trunc(((12 * 2026 + 1) * 32 + 1 - ((12 * year(hire_date) + month(hire_date)) * 32 + day(hire_date))) / 32.0))
       AS average_months
FROM employees
"""
