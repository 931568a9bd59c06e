"""Reporting-line reports: employees paired with their managers.

A manager is the employees row whose ``employee_id`` equals another row's
``manager_id``.  These are self-joins of the fact table on that key.  A few
managers (the president, department heads) have very many reports, so the
join key is skewed on the reports' side.  Spark's adaptive execution splits
those partitions when both sides are plain rows; an aggregate, such as manager
names, is stored first, since it does not split a join fed by one.  Where only
counts per manager are needed, the reports are aggregated by
``manager_id`` first, which collapses the hot ids map-side before any shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffwise.functions import full_name
from staffwise.operators.hierarchy import chain_tops, subtree_spans
from staffwise.operators.ordering import by_name, sorted_by
from staffwise.sources.catalog import stored


def _managers(employees: DataFrame, *extra: str) -> DataFrame:
    return employees.select(
        F.col("employee_id").alias("m_id"),
        full_name().alias("manager_name"),
        *[F.col(c).alias(f"m_{c}") for c in extra],
    )


def _date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def employee_managers(employees: DataFrame) -> DataFrame:
    """Each employee paired with each row of their manager (inner)."""
    e = employees.select(full_name().alias("employee_name"), "manager_id")
    return e.join(_managers(employees), F.col("manager_id") == F.col("m_id")).select(
        "employee_name", "manager_name"
    )


EMPLOYEE_MANAGERS_SQL = """
SELECT e.last_name || ', ' || e.first_name AS employee_name, m.last_name || ', ' || m.first_name AS manager_name
FROM employees e JOIN employees m ON e.manager_id = m.employee_id
"""


def hired_near_manager(
    employees: DataFrame, max_days: int = 2, min_days: int | None = None, ordered: bool = False
) -> DataFrame:
    """Employees hired at most ``max_days`` after their manager (and, if given, at
    least ``min_days``); hires before the manager qualify when no lower bound.
    Ordered: by manager, then by employee name."""
    e = employees.select(
        full_name().alias("employee_name"), "last_name", "first_name", "hire_date", "manager_id"
    )
    m = _managers(employees, "hire_date", "last_name", "first_name")
    gap = F.datediff(F.col("hire_date"), F.col("m_hire_date"))
    cond = gap <= max_days
    if min_days is not None:
        cond = cond & (gap >= min_days)
    kept = e.join(m, F.col("manager_id") == F.col("m_id")).where(cond)
    return sorted_by(kept, ordered, "m_last_name", "m_first_name", "last_name", "first_name").select(
        "employee_name", "hire_date", "manager_name", F.col("m_hire_date").alias("manager_hire_date")
    )


HIRED_NEAR_MANAGER_SQL = """
SELECT e.last_name || ', ' || e.first_name AS employee_name, e.hire_date,
       m.last_name || ', ' || m.first_name AS manager_name, m.hire_date AS manager_hire_date
FROM employees e JOIN employees m ON e.manager_id = m.employee_id
WHERE date_diff('day', m.hire_date, e.hire_date) <= 2
"""


def same_job_as_manager(employees: DataFrame, ordered: bool = False) -> DataFrame:
    """Employees paired with a manager row holding exactly the same job code."""
    e = employees.select(full_name().alias("employee_name"), "last_name", "first_name", "manager_id", "job_id")
    m = _managers(employees, "job_id")
    pairs = e.join(m, (F.col("manager_id") == F.col("m_id")) & (F.col("job_id") == F.col("m_job_id")))
    return by_name(pairs, ordered).select("employee_name", "manager_name")


SAME_JOB_AS_MANAGER_SQL = """
SELECT e.last_name || ', ' || e.first_name AS employee_name, m.last_name || ', ' || m.first_name AS manager_name
FROM employees e JOIN employees m ON e.manager_id = m.employee_id AND e.job_id = m.job_id
"""


def _manager_ids(employees: DataFrame) -> DataFrame:
    """Distinct non-NULL manager ids (a partial aggregation, so hot ids collapse map-side)."""
    return employees.where(F.col("manager_id").isNotNull()).select(F.col("manager_id").alias("_mgr")).distinct()


def employees_without_reports(employees: DataFrame, ordered: bool = False) -> DataFrame:
    """Employees whose id is nobody's manager_id; a row without id is nobody's manager either."""
    alone = employees.join(_manager_ids(employees), F.col("employee_id") == F.col("_mgr"), "left_anti")
    return by_name(alone, ordered).select(full_name().alias("employee_name"))


EMPLOYEES_WITHOUT_REPORTS_SQL = """
SELECT e.last_name || ', ' || e.first_name AS employee_name FROM employees e
WHERE NOT EXISTS (SELECT 1 FROM employees r WHERE r.manager_id = e.employee_id)
"""


def employees_without_manager(employees: DataFrame) -> DataFrame:
    """Employees whose manager id matches no employee (NULL and 0 included).

    Both sides come straight from the table, so adaptive execution can split a
    value that very many rows share, such as 0 or NULL.
    """
    ids = employees.select(F.col("employee_id").alias("_id"))
    rows = employees.select("employee_id", "first_name", "last_name", "manager_id")
    return rows.join(ids, F.col("manager_id") == F.col("_id"), "left_anti")


EMPLOYEES_WITHOUT_MANAGER_SQL = """
SELECT e.employee_id, e.first_name, e.last_name, e.manager_id FROM employees e
WHERE NOT EXISTS (SELECT 1 FROM employees m WHERE m.employee_id = e.manager_id)
"""


def managers_hired_after(
    employees: DataFrame, job: str = "AD_PRES", days: int = 30, ordered: bool = False
) -> DataFrame:
    """Managers hired at least ``days`` after the sole holder of ``job``.

    The reference date is a scalar subquery: no holder gives NULL (an empty
    result), and more than one holder makes the job fail, as a one-row lookup
    must.
    """
    reference = employees.where(F.col("job_id") == job).select("hire_date").scalar()
    managers = employees.join(_manager_ids(employees), F.col("employee_id") == F.col("_mgr"), "left_semi")
    kept = managers.where(F.datediff(F.col("hire_date"), reference) >= days)
    return by_name(kept, ordered).select(full_name().alias("manager_name"))


MANAGERS_HIRED_AFTER_SQL = """
SELECT e.last_name || ', ' || e.first_name AS manager_name FROM employees e
WHERE EXISTS (SELECT 1 FROM employees r WHERE r.manager_id = e.employee_id)
  AND date_diff('day', (SELECT hire_date FROM employees WHERE job_id = 'AD_PRES'), e.hire_date) >= 30
"""


def managers_with_reports(employees: DataFrame, min_reports: int = 5, ordered: bool = False) -> DataFrame:
    """Managers with at least ``min_reports`` direct reports, and how many."""
    counts = (
        employees.where(F.col("manager_id").isNotNull())
        .groupBy("manager_id")
        .agg(F.count(F.lit(1)).alias("report_count"))
        .where(F.col("report_count") >= min_reports)
    )
    joined = _managers(employees).join(counts, F.col("m_id") == F.col("manager_id"))
    return sorted_by(joined, ordered, F.col("report_count").desc(), "m_id").select("manager_name", "report_count")


MANAGERS_WITH_REPORTS_SQL = """
WITH c AS (SELECT manager_id, count(*) AS report_count FROM employees WHERE manager_id IS NOT NULL GROUP BY manager_id)
SELECT m.last_name || ', ' || m.first_name AS manager_name, c.report_count
FROM c JOIN employees m ON m.employee_id = c.manager_id
WHERE c.report_count >= 5
"""


def hires_per_department_manager(
    employees: DataFrame,
    departments: DataFrame,
    start: str | dt.date = "2020-07-01",
    end: str | dt.date = "2020-08-30",
    ordered: bool = False,
) -> DataFrame:
    """For each department head, how many people were hired between ``start`` and
    ``end`` (inclusive) into the departments they head; zeros included.

    Hires are counted per department first (filtered, then partially
    aggregated), so only one row per department meets the heads.
    """
    hires = (
        employees.where(F.col("hire_date").between(_date(start), _date(end)))
        .groupBy("department_id")
        .agg(F.count(F.lit(1)).alias("hires"))
    )
    heads = departments.select("department_id", "manager_id").join(
        _managers(employees), F.col("manager_id") == F.col("m_id")
    )
    counted = (
        heads.join(hires, "department_id", "left")
        .groupBy("m_id")
        .agg(
            F.min("manager_name").alias("manager_name"),
            F.coalesce(F.sum("hires"), F.lit(0)).cast("bigint").alias("employee_count"),
        )
    )
    return sorted_by(counted, ordered, F.col("employee_count").desc(), "m_id").select(
        "manager_name", "employee_count"
    )


HIRES_PER_DEPARTMENT_MANAGER_SQL = """
SELECT min(m.last_name || ', ' || m.first_name) AS manager_name, count(e.employee_id) AS employee_count
FROM departments d
JOIN employees m ON d.manager_id = m.employee_id
LEFT JOIN employees e ON e.department_id = d.department_id
  AND e.hire_date BETWEEN DATE '2020-07-01' AND DATE '2020-08-30'
GROUP BY m.employee_id
"""


def name_lookup(employees: DataFrame, ordered: bool = False) -> DataFrame:
    """Each row's full name fetched by id; fails if one id carries more than one
    distinct full name (NULL counts as a name)."""
    names = employees.groupBy("employee_id").agg(
        F.min(full_name()).alias("_name"),
        (F.count_distinct(full_name()) + F.max(full_name().isNull().cast("int"))).alias("_names"),
    )
    checked = F.when(
        F.col("_names") > 1,
        F.raise_error(F.concat(F.lit("more than one name for employee_id "), F.col("employee_id").cast("string"))),
    ).otherwise(F.col("_name"))
    looked_up = employees.select("employee_id").join(names, "employee_id").select(
        checked.cast("string").alias("employee_name")
    )
    return sorted_by(looked_up, ordered, "employee_name")


NAME_LOOKUP_SQL = """
SELECT (SELECT DISTINCT n.last_name || ', ' || n.first_name FROM employees n WHERE n.employee_id = e.employee_id)
       AS employee_name
FROM employees e
"""


def employee_directory(
    employees: DataFrame,
    jobs: DataFrame,
    departments: DataFrame,
    locations: DataFrame,
    countries: DataFrame,
    regions: DataFrame,
) -> DataFrame:
    """One row per employee with job title, department, manager and workplace names.

    The department → location → country → region chain is joined among the
    dimensions first, so employees meet one pre-joined dimension.  The manager
    name is the smallest full name among the manager id's rows, aggregated per
    id before the join.
    """
    place = (
        departments.select("department_id", "department_name", "location_id")
        .join(locations.select("location_id", "city", "country_id"), "location_id", "left")
        .join(countries.select("country_id", "country_name", "region_id"), "country_id", "left")
        .join(regions.select("region_id", "region_name"), "region_id", "left")
        .select("department_id", "department_name", "city", "country_name", "region_name")
    )
    # Stored, so that adaptive execution can split a manager with very many reports.
    manager_names = stored(
        _managers(employees)
        .join(_manager_ids(employees), F.col("m_id") == F.col("_mgr"), "left_semi")
        .groupBy(F.col("m_id").alias("manager_id"))
        .agg(F.min("manager_name").alias("manager_name")),
        "manager-names",
    )
    placed = (
        employees.select("employee_id", full_name().alias("employee_name"), "job_id", "department_id", "manager_id")
        .join(jobs.select("job_id", "job_title"), "job_id", "left")
        .join(place, "department_id", "left")
    )
    return (
        placed.join(manager_names, "manager_id", "left")
        .select(
            "employee_id",
            "employee_name",
            "job_title",
            "department_name",
            "manager_name",
            "city",
            "country_name",
            "region_name",
        )
    )


EMPLOYEE_DIRECTORY_SQL = """
SELECT e.employee_id, e.last_name || ', ' || e.first_name AS employee_name, j.job_title, d.department_name,
       (SELECT min(m.last_name || ', ' || m.first_name) FROM employees m WHERE m.employee_id = e.manager_id) AS manager_name,
       l.city, c.country_name, r.region_name
FROM employees e
LEFT JOIN jobs j ON j.job_id = e.job_id
LEFT JOIN departments d ON d.department_id = e.department_id
LEFT JOIN locations l ON l.location_id = d.location_id
LEFT JOIN countries c ON c.country_id = l.country_id
LEFT JOIN regions r ON r.region_id = c.region_id
"""


def reporting_chain_depth(employees: DataFrame) -> DataFrame:
    """For each distinct employee id, the top of its reporting chain and the
    number of manager steps to it; ids whose chain enters a cycle get NULLs.

    An id's manager is the smallest non-NULL manager_id among its rows.
    """
    parents = employees.groupBy("employee_id").agg(F.min("manager_id").alias("manager_id"))
    tops = chain_tops(parents, id_col="employee_id", parent_col="manager_id")
    return tops.select("employee_id", F.col("top").alias("top_manager_id"), "depth")


def reporting_span(employees: DataFrame) -> DataFrame:
    """For every manager whose own reporting chain reaches the top: direct
    reports, total reports at all levels below, and how many levels deep the
    organisation below goes.  An id's manager is the smallest non-NULL
    manager_id among its rows; ids in or below a reporting cycle are left out.
    """
    parents = employees.groupBy("employee_id").agg(F.min("manager_id").alias("manager_id"))
    spans = subtree_spans(parents, id_col="employee_id", parent_col="manager_id")
    return spans.select(
        "employee_id",
        F.col("direct").alias("direct_reports"),
        F.col("total").alias("total_reports"),
        F.col("levels").alias("levels_below"),
    )


# Walk every id up its chain; ids whose walk reaches a root give (id, ancestor, steps) pairs.
REPORTING_SPAN_SQL = """
WITH RECURSIVE p AS (
  SELECT employee_id AS id, min(manager_id) AS parent FROM employees GROUP BY employee_id
), node AS (
  SELECT p.id, CASE WHEN p.parent IS NULL OR p.parent = 0 OR p.parent = p.id
                         OR NOT EXISTS (SELECT 1 FROM p q WHERE q.id = p.parent) THEN NULL ELSE p.parent END AS parent
  FROM p
), walk AS (
  SELECT id, id AS cur, 0 AS steps FROM node
  UNION ALL
  SELECT w.id, n.parent, w.steps + 1 FROM walk w JOIN node n ON n.id = w.cur
  WHERE n.parent IS NOT NULL AND w.steps < (SELECT count(*) FROM node)
), resolved AS (
  SELECT DISTINCT w.id FROM walk w JOIN node r ON r.id = w.cur WHERE r.parent IS NULL
)
SELECT w.cur AS employee_id,
       count(*) FILTER (WHERE w.steps = 1) AS direct_reports,
       count(*) AS total_reports,
       CAST(max(w.steps) AS INTEGER) AS levels_below
FROM walk w
WHERE w.steps >= 1 AND w.id IN (SELECT id FROM resolved)
GROUP BY w.cur
"""


REPORTING_CHAIN_DEPTH_SQL = """
WITH RECURSIVE p AS (
  SELECT employee_id AS id, min(manager_id) AS parent FROM employees GROUP BY employee_id
), node AS (
  SELECT p.id, CASE WHEN p.parent IS NULL OR p.parent = 0 OR p.parent = p.id
                         OR NOT EXISTS (SELECT 1 FROM p q WHERE q.id = p.parent) THEN NULL ELSE p.parent END AS parent
  FROM p
), walk AS (
  SELECT id, id AS cur, 0 AS steps FROM node
  UNION ALL
  SELECT w.id, n.parent, w.steps + 1 FROM walk w JOIN node n ON n.id = w.cur
  WHERE n.parent IS NOT NULL AND w.steps < (SELECT count(*) FROM node)
)
SELECT n.id AS employee_id,
       max(CASE WHEN r.parent IS NULL THEN w.cur END) AS top_manager_id,
       CAST(max(CASE WHEN r.parent IS NULL THEN w.steps END) AS INTEGER) AS depth
FROM node n JOIN walk w ON w.id = n.id JOIN node r ON r.id = w.cur
GROUP BY n.id
"""
