"""Department pay and headcount reports.

Employees is the fact table; departments is a dimension.  Wherever a report
only needs per-department figures, employees is aggregated by
``department_id`` first (partial aggregation in every task, then one shuffle
of at most one row per department per task) and only that small result is
joined to departments.  The hot department (a large share of all rows) is
thereby collapsed before any shuffle, and the join moves no employee rows.

Reports that keep employee rows (comparisons with a department's mean or
maximum) attach the department aggregate back to the rows
(``operators.grouping.attach_group_stats``).  Reports that only count such rows
compare each department's distinct salaries instead.

Names are grouped and compared ignoring case and trailing spaces
(``lower(rtrim(name))``), and reported in that folded form.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffwise.functions import contains_text, decimal_lit, fold, full_name, rounded_ratio, wide_sum
from staffwise.operators.grouping import (
    above_group_mean,
    attach_group_stats,
    group_stats,
    has_other_member,
    overall_sum_and_count,
)
from staffwise.operators.ordering import by_name, sorted_by
from staffwise.operators.ranking import nth_distinct_rows
from staffwise.schema import columns
from staffwise.sources.catalog import stored


def _dept_totals(employees: DataFrame) -> DataFrame:
    """Per non-NULL department_id: rows, sum/count/min/max of salary."""
    return group_stats(
        employees,
        "department_id",
        rows=F.count(F.lit(1)),
        total=wide_sum("salary"),
        n=F.count("salary"),
        low=F.min("salary"),
        high=F.max("salary"),
    )


def department_matches(departments: DataFrame, text: str = "Human") -> DataFrame:
    """Departments whose name contains ``text``, ignoring case."""
    return departments.where(contains_text("department_name", text)).select(*columns("departments"))


DEPARTMENT_MATCHES_SQL = "SELECT * FROM departments WHERE lower(department_name) LIKE '%human%'"


def title_matches(employees: DataFrame, jobs: DataFrame, text: str = "Manager") -> DataFrame:
    """Employees whose job title contains ``text`` (ignoring case), with the job's
    title and pay band.  The jobs dimension is filtered before the join."""
    wanted = jobs.where(contains_text("job_title", text)).select("job_id", "job_title", "min_salary", "max_salary")
    return employees.join(wanted, "job_id").select(
        *columns("employees"), "job_title", "min_salary", "max_salary"
    )


TITLE_MATCHES_SQL = """
SELECT e.*, j.job_title, j.min_salary, j.max_salary
FROM employees e JOIN jobs j ON e.job_id = j.job_id
WHERE lower(j.job_title) LIKE '%manager%'
"""


def salary_band_violations(employees: DataFrame, jobs: DataFrame) -> DataFrame:
    """Employees whose salary lies outside their job's pay band, with the band
    and the signed distance outside it (negative below the band).

    Rows join jobs on job_id (inner); a missing bound is not checked, and a
    NULL salary is never a violation.  The jobs dimension has one row per job,
    so this is a broadcast-sized join at any employee count.
    """
    band = jobs.select("job_id", "min_salary", "max_salary")
    s = F.col("salary")
    below = s < F.col("min_salary")
    above = s > F.col("max_salary")
    return (
        employees.join(band, "job_id")
        .where(below | above)
        .select(
            "employee_id",
            full_name().alias("employee_name"),
            "job_id",
            "salary",
            "min_salary",
            "max_salary",
            F.when(below, s - F.col("min_salary"))
            .otherwise(s - F.col("max_salary"))
            .cast("decimal(9,2)")
            .alias("outside_by"),
        )
    )


SALARY_BAND_VIOLATIONS_SQL = """
SELECT e.employee_id, e.last_name || ', ' || e.first_name AS employee_name, e.job_id, e.salary,
       j.min_salary, j.max_salary,
       CAST(CASE WHEN e.salary < j.min_salary THEN e.salary - j.min_salary ELSE e.salary - j.max_salary END
            AS DECIMAL(9,2)) AS outside_by
FROM employees e JOIN jobs j ON e.job_id = j.job_id
WHERE e.salary < j.min_salary OR e.salary > j.max_salary
"""


def headcount_by_department(employees: DataFrame, departments: DataFrame, ordered: bool = False) -> DataFrame:
    """Headcount of each staffed department, grouped by folded department name
    (ordered: largest first, then by name)."""
    counts = _dept_totals(employees).select("department_id", "rows")
    grouped = (
        counts.join(departments.select("department_id", "department_name"), "department_id")
        .groupBy(fold("department_name").alias("department_name"))
        .agg(F.sum("rows").cast("bigint").alias("employee_count"))
    )
    return sorted_by(grouped, ordered, F.col("employee_count").desc(), "department_name")


HEADCOUNT_BY_DEPARTMENT_SQL = """
SELECT lower(rtrim(d.department_name)) AS department_name, count(*) AS employee_count
FROM employees e JOIN departments d ON e.department_id = d.department_id
GROUP BY lower(rtrim(d.department_name))
"""


def department_average_salary(employees: DataFrame, departments: DataFrame, name: str = "Sales") -> DataFrame:
    """Mean salary over every department named ``name`` (folded), rounded to cents."""
    wanted = departments.where(fold("department_name") == name.rstrip(" ").lower()).select("department_id")
    totals = _dept_totals(employees).join(wanted, "department_id")
    return totals.agg(F.sum("total").alias("total"), F.sum("n").alias("n")).select(
        rounded_ratio("total", "n").alias("average_salary")
    )


DEPARTMENT_AVERAGE_SALARY_SQL = """
WITH t AS (
  SELECT CAST(sum(e.salary) * 100 AS HUGEINT) AS c, count(e.salary) AS n
  FROM employees e
  WHERE e.department_id IN (SELECT department_id FROM departments WHERE lower(rtrim(department_name)) = 'sales')
)
SELECT CASE WHEN n = 0 THEN NULL ELSE CAST(((2 * c + n) // (2 * n)) / 100.0 AS DECIMAL(12,2)) END AS average_salary
FROM t
"""


def employee_departments(
    employees: DataFrame, departments: DataFrame, keep_unassigned: bool = True, ordered: bool = False
) -> DataFrame:
    """Every employee with their department's name (NULL when unmatched);
    with ``keep_unassigned=False`` unmatched employees are left out."""
    how = "left" if keep_unassigned else "inner"
    d = departments.select("department_id", "department_name")
    return by_name(employees.join(d, "department_id", how), ordered).select(
        full_name().alias("employee_name"), "department_name"
    )


EMPLOYEE_DEPARTMENTS_SQL = """
SELECT e.last_name || ', ' || e.first_name AS employee_name, d.department_name
FROM employees e LEFT JOIN departments d ON e.department_id = d.department_id
"""


def payroll_by_department(
    employees: DataFrame, departments: DataFrame, zero_fill: bool = True, ordered: bool = False
) -> DataFrame:
    """Total salary per folded department name over every department, staffed or
    not; empty groups show 0 (NULL with ``zero_fill=False``)."""
    totals = _dept_totals(employees).select("department_id", "total")
    grouped = (
        departments.select("department_id", "department_name")
        .join(totals, "department_id", "left")
        .groupBy(fold("department_name").alias("department_name"))
        .agg(F.sum("total").cast("decimal(18,2)").alias("total_salary"))
    )
    if zero_fill:
        grouped = grouped.withColumn(
            "total_salary", F.coalesce("total_salary", F.lit(0).cast("decimal(18,2)"))
        )
    return sorted_by(grouped, ordered, F.col("total_salary").desc(), "department_name")


PAYROLL_BY_DEPARTMENT_SQL = """
SELECT lower(rtrim(d.department_name)) AS department_name,
       CAST(coalesce(sum(e.salary), 0) AS DECIMAL(18,2)) AS total_salary
FROM departments d LEFT JOIN employees e ON e.department_id = d.department_id
GROUP BY lower(rtrim(d.department_name))
"""


def headcount_all_departments(employees: DataFrame, departments: DataFrame, ordered: bool = False) -> DataFrame:
    """Headcount of every department by id, zeros included."""
    counts = _dept_totals(employees).select("department_id", "rows")
    joined = departments.join(counts, "department_id", "left").select(
        "department_id", "department_name", F.coalesce("rows", F.lit(0)).cast("bigint").alias("employee_count")
    )
    return sorted_by(joined, ordered, F.col("employee_count").desc(), "department_id").select(
        "department_name", "employee_count"
    )


HEADCOUNT_ALL_DEPARTMENTS_SQL = """
SELECT d.department_name, count(e.department_id) AS employee_count
FROM departments d LEFT JOIN employees e ON e.department_id = d.department_id
GROUP BY d.department_id, d.department_name
"""


def best_paid_department(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """The department (by id) with the highest exact mean salary; ties go to the
    smallest id.  The ordering key is the mean at 20 decimal places, so means
    that differ only beyond the reported six places are still told apart."""
    totals = _dept_totals(employees).where(F.col("n") > 0)
    precise = F.col("total").cast("decimal(38,20)") / F.col("n").cast("decimal(20,0)")
    return (
        totals.join(departments.select("department_id", "department_name"), "department_id")
        .orderBy(precise.desc(), F.col("department_id").asc())
        .limit(1)
        .select(
            "department_name",
            (F.col("total") / F.col("n")).cast("decimal(12,6)").alias("average_salary"),
        )
    )


BEST_PAID_DEPARTMENT_SQL = """
WITH t AS (
  SELECT e.department_id, sum(e.salary) AS s, count(e.salary) AS n
  FROM employees e JOIN departments d ON e.department_id = d.department_id
  GROUP BY e.department_id HAVING count(e.salary) > 0
), best AS (
  SELECT a.department_id, a.s, a.n FROM t a
  WHERE NOT EXISTS (
    SELECT 1 FROM t b
    WHERE CAST(b.s * 100 AS HUGEINT) * a.n > CAST(a.s * 100 AS HUGEINT) * b.n
       OR (CAST(b.s * 100 AS HUGEINT) * a.n = CAST(a.s * 100 AS HUGEINT) * b.n AND b.department_id < a.department_id))
)
SELECT d.department_name,
       CAST(((2 * CAST(best.s * 100 AS HUGEINT) * 10000 + best.n) // (2 * best.n)) / 1000000.0 AS DECIMAL(12,6))
         AS average_salary
FROM best JOIN departments d ON d.department_id = best.department_id
"""


def large_payrolls(
    employees: DataFrame, departments: DataFrame, threshold: int = 1000000, ordered: bool = False
) -> DataFrame:
    """Departments (by id) whose total salary is strictly above ``threshold``."""
    totals = _dept_totals(employees).where(F.col("total") > decimal_lit(threshold))
    joined = totals.join(departments.select("department_id", "department_name"), "department_id")
    return sorted_by(joined, ordered, F.col("total").desc(), "department_id").select(
        "department_name", F.col("total").cast("decimal(18,2)").alias("total_salary")
    )


LARGE_PAYROLLS_SQL = """
SELECT d.department_name, CAST(sum(e.salary) AS DECIMAL(18,2)) AS total_salary
FROM employees e JOIN departments d ON e.department_id = d.department_id
GROUP BY d.department_id, d.department_name
HAVING sum(e.salary) > 1000000
"""


def widest_pay_gap(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """The folded department name with the largest max - min salary; ties go to
    the smallest name."""
    totals = _dept_totals(employees).select("department_id", "low", "high")
    return (
        totals.join(departments.select("department_id", "department_name"), "department_id")
        .groupBy(fold("department_name").alias("department_name"))
        .agg((F.max("high") - F.min("low")).alias("pay_gap"))
        .orderBy(F.col("pay_gap").desc_nulls_last(), F.col("department_name").asc_nulls_first())
        .limit(1)
    )


WIDEST_PAY_GAP_SQL = """
SELECT lower(rtrim(d.department_name)) AS department_name,
       CAST(max(e.salary) - min(e.salary) AS DECIMAL(9,2)) AS pay_gap
FROM employees e JOIN departments d ON e.department_id = d.department_id
GROUP BY lower(rtrim(d.department_name))
ORDER BY pay_gap DESC NULLS LAST, department_name NULLS FIRST
LIMIT 1
"""


def salary_counts(employees: DataFrame) -> DataFrame:
    """Per non-NULL department_id and distinct salary (NULL included): ``rows``
    that have it and their ``pay``."""
    return (
        employees.where(F.col("department_id").isNotNull())
        .groupBy("department_id", "salary")
        .agg(F.count(F.lit(1)).alias("rows"), wide_sum("salary").alias("pay"))
    )


def _salaries_with_department_mean(employees: DataFrame) -> DataFrame:
    """``salary_counts`` with the department's sum and count of salaries, joined back."""
    counts = stored(salary_counts(employees), "salary-counts")
    return attach_group_stats(
        counts, "department_id", group_sum=F.sum("pay"), group_n=F.sum(F.when(F.col("salary").isNotNull(), F.col("rows")))
    )


def count_above_department_average(
    employees: DataFrame, departments: DataFrame, keep_empty: bool = False, ordered: bool = False
) -> DataFrame:
    """Per folded department name, how many employees earn strictly more than
    their own department's exact mean (departments by id)."""
    above = (
        _salaries_with_department_mean(employees)
        .where(above_group_mean())
        .groupBy("department_id")
        .agg(F.sum("rows").alias("above"))
    )
    names = departments.select("department_id", fold("department_name").alias("department_name"))
    counted = (
        above.join(names, "department_id")
        .groupBy("department_name")
        .agg(F.sum("above").cast("bigint").alias("employee_count"))
    )
    if keep_empty:
        empty = (
            names.select("department_name")
            .distinct()
            .join(counted, "department_name", "left_anti")
            .select("department_name", F.lit(0).cast("bigint").alias("employee_count"))
        )
        counted = counted.unionByName(empty)
    return sorted_by(counted, ordered, F.col("employee_count").desc(), "department_name")


COUNT_ABOVE_DEPARTMENT_AVERAGE_SQL = """
SELECT lower(rtrim(d.department_name)) AS department_name, count(*) AS employee_count
FROM employees e JOIN departments d ON e.department_id = d.department_id
WHERE e.salary * (SELECT count(x.salary) FROM employees x WHERE x.department_id = e.department_id)
      > (SELECT sum(x.salary) FROM employees x WHERE x.department_id = e.department_id)
GROUP BY lower(rtrim(d.department_name))
"""


def department_pay_extremes(employees: DataFrame, departments: DataFrame, ordered: bool = False) -> DataFrame:
    """Everyone on their department's highest or lowest salary, once each
    (ordered: by department name, then employee name)."""
    rows = attach_group_stats(employees, "department_id", low=F.min("salary"), high=F.max("salary"))
    kept = rows.where((F.col("salary") == F.col("low")) | (F.col("salary") == F.col("high")))
    joined = kept.join(departments.select("department_id", "department_name"), "department_id")
    return sorted_by(joined, ordered, "department_name", "last_name", "first_name").select(
        "department_name", full_name().alias("employee_name"), "salary"
    )


DEPARTMENT_PAY_EXTREMES_SQL = """
SELECT d.department_name, e.last_name || ', ' || e.first_name AS employee_name, e.salary
FROM employees e JOIN departments d ON e.department_id = d.department_id
WHERE e.salary = (SELECT max(x.salary) FROM employees x WHERE x.department_id = e.department_id)
   OR e.salary = (SELECT min(x.salary) FROM employees x WHERE x.department_id = e.department_id)
"""


def near_department_top(
    employees: DataFrame, ratio: str = "0.9", require_peer: bool = True, ordered: bool = False
) -> DataFrame:
    """Employees paid at least ``ratio`` times their department's top salary,
    optionally only where someone else (another id) shares the department."""
    rows = attach_group_stats(
        employees,
        "department_id",
        high=F.max("salary"),
        group_min_id=F.min("employee_id"),
        group_max_id=F.max("employee_id"),
    )
    cond = F.col("salary") >= decimal_lit(ratio) * F.col("high")
    if require_peer:
        cond = cond & has_other_member()
    return sorted_by(rows.where(cond), ordered, F.col("salary").desc()).select(
        full_name().alias("employee_name"), "salary", "department_id"
    )


NEAR_DEPARTMENT_TOP_SQL = """
SELECT e.last_name || ', ' || e.first_name AS employee_name, e.salary, e.department_id
FROM employees e
WHERE e.department_id IS NOT NULL
  AND e.salary >= 0.9 * (SELECT max(x.salary) FROM employees x WHERE x.department_id = e.department_id)
  AND EXISTS (SELECT 1 FROM employees y WHERE y.department_id = e.department_id AND y.employee_id <> e.employee_id)
"""


def employees_with_department_peer(employees: DataFrame) -> DataFrame:
    """Employees who share their department with at least one other id."""
    rows = attach_group_stats(
        employees, "department_id", group_min_id=F.min("employee_id"), group_max_id=F.max("employee_id")
    )
    return rows.where(has_other_member()).select("employee_id", "department_id")


EMPLOYEES_WITH_DEPARTMENT_PEER_SQL = """
SELECT e.employee_id, e.department_id FROM employees e
WHERE EXISTS (SELECT 1 FROM employees y WHERE y.department_id = e.department_id AND y.employee_id <> e.employee_id)
"""


def nth_highest_paid(employees: DataFrame, departments: DataFrame, n: int = 2, ordered: bool = False) -> DataFrame:
    """Everyone paid their department's n-th highest distinct salary, counting
    only other ids' salaries as higher."""
    rows = nth_distinct_rows(employees, "department_id", "salary", "employee_id", n)
    joined = rows.join(departments.select("department_id", "department_name"), "department_id")
    return by_name(joined, ordered).select(
        full_name().alias("employee_name"), "department_name"
    )


NTH_HIGHEST_PAID_SQL = """
SELECT e.last_name || ', ' || e.first_name AS employee_name, d.department_name
FROM employees e JOIN departments d ON e.department_id = d.department_id
WHERE e.salary IS NOT NULL
  AND (SELECT count(DISTINCT x.salary) FROM employees x
       WHERE x.department_id = e.department_id AND x.employee_id <> e.employee_id AND x.salary > e.salary) = 1
"""


def share_above_department_average(employees: DataFrame, min_share: str = "0.4") -> DataFrame:
    """Departments where at least ``min_share`` of rows earn above the
    department's exact mean; the share is compared exactly and reported as a
    percentage rounded to 2 places."""
    stats = (
        _salaries_with_department_mean(employees)
        .groupBy("department_id")
        .agg(
            F.coalesce(F.sum(F.when(above_group_mean(), F.col("rows"))), F.lit(0)).alias("employees_above_average"),
            F.sum("rows").alias("total"),
        )
    )
    return stats.where(
        (F.col("employees_above_average") >= 1)
        & (F.col("employees_above_average") >= decimal_lit(min_share) * F.col("total"))
    ).select(
        "department_id",
        "employees_above_average",
        rounded_ratio("100 * employees_above_average", "total", scale=2, precision=10).alias(
            "percent_above_average"
        ),
    )


SHARE_ABOVE_DEPARTMENT_AVERAGE_SQL = """
WITH s AS (
  SELECT department_id, sum(salary) AS total_salary, count(salary) AS n, count(*) AS total
  FROM employees WHERE department_id IS NOT NULL GROUP BY department_id
), a AS (
  SELECT s.department_id, s.total, count(e.salary) FILTER (WHERE e.salary * s.n > s.total_salary) AS above
  FROM s JOIN employees e ON e.department_id = s.department_id
  GROUP BY s.department_id, s.total
)
SELECT department_id, above AS employees_above_average,
       CAST(((2 * 10000 * CAST(above AS HUGEINT) + total) // (2 * total)) / 100.0 AS DECIMAL(10,2)) AS percent_above_average
FROM a WHERE above >= 1 AND above >= 0.4 * total
"""


def high_paid_non_managers(
    employees: DataFrame, jobs: DataFrame, factor: str = "1.5", text: str = "Manager"
) -> DataFrame:
    """How many employees (joined to their job) lack ``text`` in the job title and
    earn strictly more than ``factor`` times the exact company mean."""
    total, n = overall_sum_and_count(employees)
    titled = employees.join(jobs.select("job_id", "job_title"), "job_id")
    return titled.agg(
        F.count_if(
            ~contains_text("job_title", text) & (F.col("salary") * n > decimal_lit(factor) * total)
        ).alias("employee_count")
    )


HIGH_PAID_NON_MANAGERS_SQL = """
SELECT count(*) AS employee_count
FROM employees e JOIN jobs j ON e.job_id = j.job_id
WHERE NOT (lower(j.job_title) LIKE '%manager%')
  AND e.salary * (SELECT count(salary) FROM employees) > 1.5 * (SELECT sum(salary) FROM employees)
"""


def department_pay_summary(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Per department (staffed or not): headcount, total, rounded mean, lowest
    and highest salary."""
    totals = _dept_totals(employees)
    return departments.select("department_id", "department_name").join(
        totals, "department_id", "left"
    ).select(
        "department_id",
        "department_name",
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("employee_count"),
        F.coalesce("total", F.lit(0)).cast("decimal(18,2)").alias("total_salary"),
        rounded_ratio("total", "n").alias("average_salary"),
        F.col("low").alias("min_salary"),
        F.col("high").alias("max_salary"),
    )


DEPARTMENT_PAY_SUMMARY_SQL = """
SELECT d.department_id, d.department_name, count(e.department_id) AS employee_count,
       CAST(coalesce(sum(e.salary), 0) AS DECIMAL(18,2)) AS total_salary,
       CASE WHEN count(e.salary) = 0 THEN NULL ELSE
         CAST(((2 * CAST(sum(e.salary) * 100 AS HUGEINT) + count(e.salary)) // (2 * count(e.salary))) / 100.0 AS DECIMAL(12,2))
       END AS average_salary,
       min(e.salary) AS min_salary, max(e.salary) AS max_salary
FROM departments d LEFT JOIN employees e ON e.department_id = d.department_id
GROUP BY d.department_id, d.department_name
"""


def department_roster(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Every department with each of its employees (a right outer join of
    employees to departments), plus one NULL-employee row per empty department.

    Written as an inner join plus the departments no employee row names: the
    inner join can broadcast departments or split the hot department's rows,
    which an outer join whose preserved side is the small table cannot.
    """
    d = departments.select("department_id", "department_name")
    matched = employees.select("department_id", "employee_id").join(d, "department_id")
    staffed = employees.where(F.col("department_id").isNotNull()).select("department_id").distinct()
    empty = d.join(staffed, "department_id", "left_anti").select(
        "department_id", "department_name", F.lit(None).cast("bigint").alias("employee_id")
    )
    return matched.select("department_id", "department_name", "employee_id").unionByName(empty)


DEPARTMENT_ROSTER_SQL = """
SELECT d.department_id, d.department_name, e.employee_id
FROM employees e RIGHT JOIN departments d ON e.department_id = d.department_id
"""


def salary_quantiles_by_department(employees: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile salary per department.

    Uses Spark's mergeable quantile sketch (``percentile_approx``): each task
    summarises its rows, so a hot department is never sorted in one place.
    The rank error is at most ``n / accuracy``; the default keeps it well
    within 1% of the department's size.
    """
    return (
        employees.where(F.col("department_id").isNotNull() & F.col("salary").isNotNull())
        .groupBy("department_id")
        .agg(
            F.count(F.lit(1)).alias("employee_count"),
            F.percentile_approx("salary", [0.5, 0.9], accuracy).alias("_q"),
        )
        .select(
            "department_id",
            "employee_count",
            F.col("_q")[0].alias("median_salary"),
            F.col("_q")[1].alias("p90_salary"),
        )
    )
