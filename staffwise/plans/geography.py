"""Reports that place employees in locations, countries and regions.

The chain department → location → country → region is made of dimension
tables, so each report first joins (and filters) the dimensions among
themselves, and employees - the only large table - is aggregated by
``department_id`` before it meets that result whenever only per-place figures
are needed.  Reports that return employee rows join the rows to the already
filtered department list, which is small enough to broadcast after the
dimension filters, or is joined with adaptive skew splitting otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffwise.functions import contains_text, fold, full_name, is_blank
from staffwise.functions.columns import wide_sum
from staffwise.operators.grouping import above_group_mean, attach_group_stats, group_stats, overall_sum_and_count
from staffwise.operators.ordering import by_name, sorted_by
from staffwise.plans.pay import salary_counts
from staffwise.schema import columns
from staffwise.sources.catalog import stored


def _dept_totals(employees: DataFrame) -> DataFrame:
    return group_stats(
        employees,
        "department_id",
        rows=F.count(F.lit(1)),
        total=wide_sum("salary"),
        n=F.count("salary"),
        high=F.max("salary"),
    )


def employees_in_cities(
    employees: DataFrame,
    departments: DataFrame,
    locations: DataFrame,
    country: str = "US",
    text: str = "South",
    ordered: bool = False,
) -> DataFrame:
    """Employees working in a city of ``country`` whose name contains ``text``."""
    places = (
        locations.where((F.col("country_id") == country) & contains_text("city", text))
        .select("location_id", "city")
        .join(departments.select("department_id", "location_id"), "location_id")
        .select("department_id", "city")
    )
    return by_name(employees.join(places, "department_id"), ordered).select(
        full_name().alias("employee_name"), "city"
    )


EMPLOYEES_IN_CITIES_SQL = """
SELECT e.last_name || ', ' || e.first_name AS employee_name, l.city
FROM employees e JOIN departments d ON e.department_id = d.department_id
JOIN locations l ON d.location_id = l.location_id
WHERE l.country_id = 'US' AND lower(l.city) LIKE '%south%'
"""


def _any_blank(*cols: str):
    cond = None
    for c in cols:
        b = F.coalesce(is_blank(c), F.lit(False))
        cond = b if cond is None else cond | b
    return cond


def employees_at_incomplete_locations(
    employees: DataFrame, departments: DataFrame, locations: DataFrame, ordered: bool = False
) -> DataFrame:
    """Employees whose workplace has a blank street, postal code, city or state."""
    places = (
        locations.where(_any_blank("street_address", "postal_code", "city", "state_province"))
        .select("location_id")
        .join(departments.select("department_id", "location_id"), "location_id")
        .select("department_id")
    )
    return by_name(employees.join(places, "department_id"), ordered).select(full_name().alias("employee_name"))


EMPLOYEES_AT_INCOMPLETE_LOCATIONS_SQL = """
SELECT e.last_name || ', ' || e.first_name AS employee_name
FROM employees e JOIN departments d ON e.department_id = d.department_id
JOIN locations l ON d.location_id = l.location_id
WHERE trim(l.street_address) = '' OR trim(l.postal_code) = '' OR trim(l.city) = '' OR trim(l.state_province) = ''
"""


def weekend_hires(
    employees: DataFrame,
    departments: DataFrame,
    locations: DataFrame,
    countries: DataFrame,
    regions: DataFrame,
    region: str = "Americas",
    ordered: bool = False,
) -> DataFrame:
    """Employees of ``region`` (name folded) hired on a Saturday or Sunday."""
    places = (
        regions.where(fold("region_name") == region.rstrip(" ").lower())
        .select("region_id")
        .join(countries.select("country_id", "region_id"), "region_id")
        .join(locations.select("location_id", "country_id"), "country_id")
        .join(departments.select("department_id", "location_id"), "location_id")
        .select("department_id")
    )
    kept = employees.where(F.dayofweek("hire_date").isin(1, 7)).join(places, "department_id")
    return by_name(kept, ordered).select(full_name().alias("employee_name"), "hire_date")


WEEKEND_HIRES_SQL = """
SELECT e.last_name || ', ' || e.first_name AS employee_name, e.hire_date
FROM employees e JOIN departments d ON e.department_id = d.department_id
JOIN locations l ON d.location_id = l.location_id
JOIN countries c ON l.country_id = c.country_id
JOIN regions r ON c.region_id = r.region_id
WHERE lower(rtrim(r.region_name)) = 'americas' AND dayname(e.hire_date) IN ('Saturday', 'Sunday')
"""


def understaffed_regions(
    employees: DataFrame, departments: DataFrame, locations: DataFrame, countries: DataFrame, regions: DataFrame
) -> DataFrame:
    """Regions with fewer employees than (distinct) locations.

    Inner joins region → country → location; left joins location → department
    → employees, so locations without departments or staff still count.
    """
    counts = _dept_totals(employees).select("department_id", "rows")
    per_location = (
        departments.select("department_id", "location_id")
        .join(counts, "department_id", "left")
        .groupBy("location_id")
        .agg(F.sum("rows").alias("staff"))
    )
    return (
        regions.select("region_id", "region_name")
        .join(countries.select("country_id", "region_id"), "region_id")
        .join(locations.select("location_id", "country_id"), "country_id")
        .join(per_location, "location_id", "left")
        .groupBy("region_name")
        .agg(
            F.coalesce(F.sum("staff"), F.lit(0)).cast("bigint").alias("employee_count"),
            F.count_distinct("location_id").alias("location_count"),
        )
        .where(F.col("employee_count") < F.col("location_count"))
    )


UNDERSTAFFED_REGIONS_SQL = """
SELECT r.region_name, count(e.employee_id) AS employee_count, count(DISTINCT l.location_id) AS location_count
FROM regions r JOIN countries c ON c.region_id = r.region_id
JOIN locations l ON l.country_id = c.country_id
LEFT JOIN departments d ON d.location_id = l.location_id
LEFT JOIN employees e ON e.department_id = d.department_id
GROUP BY r.region_name
HAVING count(e.employee_id) < count(DISTINCT l.location_id)
"""


def _region_of_department(
    departments: DataFrame, locations: DataFrame, countries: DataFrame, regions: DataFrame
) -> DataFrame:
    """Each department reachable from a region, with that region (inner chain)."""
    return (
        regions.select("region_id", "region_name")
        .join(countries.select("country_id", "region_id"), "region_id")
        .join(locations.select("location_id", "country_id"), "country_id")
        .join(departments.select("department_id", "location_id"), "location_id")
        .select("department_id", "region_id", "region_name")
    )


def _regions_with_empty_branch(
    staffed: DataFrame, departments: DataFrame, locations: DataFrame, countries: DataFrame, regions: DataFrame
) -> DataFrame:
    """Regions whose outer-join tree has a branch without any employee: a region
    without countries, a country without locations, a location without
    departments, or a department that is not in ``staffed`` (department_id)."""
    r = regions.select("region_id", "region_name")
    c = countries.select("country_id", "region_id")
    loc = locations.select("location_id", "country_id")
    d = departments.select("department_id", "location_id")

    no_country = r.join(c, "region_id", "left_anti")
    rc = r.join(c, "region_id")
    no_location = rc.join(loc, "country_id", "left_anti")
    rcl = rc.join(loc, "country_id")
    no_department = rcl.join(d, "location_id", "left_anti")
    rcld = rcl.join(d, "location_id")
    no_staff = rcld.join(staffed, "department_id", "left_anti")
    out = None
    for part in (no_country, no_location, no_department, no_staff):
        p = part.select("region_id", "region_name")
        out = p if out is None else out.unionByName(p)
    return out.distinct()


def count_above_region_average(
    employees: DataFrame, departments: DataFrame, locations: DataFrame, countries: DataFrame, regions: DataFrame
) -> DataFrame:
    """Per region, how many employees earn strictly more than the region's exact
    mean, keeping - as an outer join from regions does - regions that have an
    empty branch (with 0 when nobody is above the mean).

    Employees are first counted per department and distinct salary, so only
    those counts meet the dimension chain.
    """
    counts = stored(salary_counts(employees), "salary-counts")
    placed = (
        counts.join(_region_of_department(departments, locations, countries, regions), "department_id")
        .groupBy("region_id", "region_name", "salary")
        .agg(F.sum("rows").alias("rows"), F.sum("pay").alias("pay"))
    )
    paid = F.sum(F.when(F.col("salary").isNotNull(), F.col("rows")))
    above = (
        attach_group_stats(stored(placed, "region-salary-counts"), "region_id", group_sum=F.sum("pay"), group_n=paid)
        .where(above_group_mean())
        .groupBy("region_id", "region_name")
        .agg(F.sum("rows").alias("above"))
    )
    empty = _regions_with_empty_branch(counts.select("department_id").distinct(), departments, locations, countries, regions)
    return (
        above.join(empty, ["region_id", "region_name"], "full")
        .groupBy("region_name")
        .agg(F.coalesce(F.sum("above"), F.lit(0)).cast("bigint").alias("employee_count"))
    )


COUNT_ABOVE_REGION_AVERAGE_SQL = """
WITH tree AS (
  SELECT r.region_id, r.region_name, e.employee_id, e.salary
  FROM regions r
  LEFT JOIN countries c ON c.region_id = r.region_id
  LEFT JOIN locations l ON l.country_id = c.country_id
  LEFT JOIN departments d ON d.location_id = l.location_id
  LEFT JOIN employees e ON e.department_id = d.department_id
), stats AS (
  SELECT region_id, sum(salary) AS s, count(salary) AS n FROM tree GROUP BY region_id
)
SELECT t.region_name, count(t.employee_id) AS employee_count
FROM tree t JOIN stats USING (region_id)
WHERE t.employee_id IS NULL OR t.salary * stats.n > stats.s
GROUP BY t.region_name
"""


def lowest_ceiling_region(
    employees: DataFrame, departments: DataFrame, locations: DataFrame, countries: DataFrame, regions: DataFrame
) -> DataFrame:
    """The staffed region (by name) whose highest salary is the lowest; a region
    whose staff have no salary counts as lowest; ties go to the smallest name."""
    totals = _dept_totals(employees).select("department_id", "rows", "high")
    return (
        _region_of_department(departments, locations, countries, regions)
        .join(totals, "department_id")
        .groupBy("region_name")
        .agg(F.max("high").alias("highest_salary"))
        .orderBy(F.col("highest_salary").asc_nulls_first(), F.col("region_name").asc_nulls_first())
        .limit(1)
    )


LOWEST_CEILING_REGION_SQL = """
SELECT r.region_name, max(e.salary) AS highest_salary
FROM regions r
LEFT JOIN countries c ON c.region_id = r.region_id
LEFT JOIN locations l ON l.country_id = c.country_id
LEFT JOIN departments d ON d.location_id = l.location_id
LEFT JOIN employees e ON e.department_id = d.department_id
GROUP BY r.region_name
HAVING count(e.employee_id) > 0
ORDER BY highest_salary NULLS FIRST, r.region_name NULLS FIRST
LIMIT 1
"""


def above_average_cities(
    employees: DataFrame, departments: DataFrame, locations: DataFrame, countries: DataFrame
) -> DataFrame:
    """Cities (with their country, names folded) whose staff's exact mean salary
    is strictly above the exact mean of all employees."""
    company_total, company_n = overall_sum_and_count(employees)
    totals = _dept_totals(employees).select("department_id", "total", "n")
    grouped = (
        locations.select("location_id", "city", "country_id")
        .join(countries.select("country_id", "country_name"), "country_id")
        .join(departments.select("department_id", "location_id"), "location_id")
        .join(totals, "department_id")
        .groupBy(fold("city").alias("city"), fold("country_name").alias("country_name"))
        .agg(F.sum("total").alias("g_total"), F.sum("n").alias("g_n"))
    )
    return grouped.where(
        (F.col("g_n") > 0) & (F.col("g_total") * company_n > company_total * F.col("g_n"))
    ).select("city", "country_name")


ABOVE_AVERAGE_CITIES_SQL = """
SELECT lower(rtrim(l.city)) AS city, lower(rtrim(c.country_name)) AS country_name
FROM locations l JOIN countries c ON l.country_id = c.country_id
JOIN departments d ON d.location_id = l.location_id
JOIN employees e ON e.department_id = d.department_id
GROUP BY lower(rtrim(l.city)), lower(rtrim(c.country_name))
HAVING count(e.salary) > 0
   AND sum(e.salary) * (SELECT count(salary) FROM employees) > (SELECT sum(salary) FROM employees) * count(e.salary)
"""


def headcount_by_country(
    employees: DataFrame, departments: DataFrame, locations: DataFrame, countries: DataFrame, ordered: bool = False
) -> DataFrame:
    """Headcount per folded country name and folded department name."""
    counts = _dept_totals(employees).select("department_id", "rows")
    grouped = (
        countries.select("country_id", "country_name")
        .join(locations.select("location_id", "country_id"), "country_id")
        .join(departments.select("department_id", "department_name", "location_id"), "location_id")
        .join(counts, "department_id")
        .groupBy(fold("department_name").alias("department_name"), fold("country_name").alias("country_name"))
        .agg(F.sum("rows").cast("bigint").alias("employee_count"))
    )
    return sorted_by(grouped, ordered, F.col("employee_count").desc(), "department_name", "country_name")


HEADCOUNT_BY_COUNTRY_SQL = """
SELECT lower(rtrim(d.department_name)) AS department_name, lower(rtrim(c.country_name)) AS country_name,
       count(*) AS employee_count
FROM countries c JOIN locations l ON l.country_id = c.country_id
JOIN departments d ON d.location_id = l.location_id
JOIN employees e ON e.department_id = d.department_id
GROUP BY lower(rtrim(d.department_name)), lower(rtrim(c.country_name))
"""


def invalid_locations(locations: DataFrame, countries: DataFrame) -> DataFrame:
    """Locations with a blank postal code, city or state, an unknown country, or a
    postal code without any digit (the street is not tested)."""
    known = countries.select(F.col("country_id").alias("_known")).distinct()
    marked = locations.join(known, F.col("country_id") == F.col("_known"), "left")
    unknown_country = F.col("country_id").isNotNull() & F.col("_known").isNull()
    no_digit = F.col("postal_code").isNotNull() & ~F.col("postal_code").rlike("[0-9]")
    return marked.where(
        _any_blank("postal_code", "city", "state_province") | unknown_country | no_digit
    ).select(*columns("locations"))


INVALID_LOCATIONS_SQL = """
SELECT l.* FROM locations l
WHERE trim(l.postal_code) = '' OR trim(l.city) = '' OR trim(l.state_province) = ''
   OR (l.country_id IS NOT NULL AND l.country_id NOT IN (SELECT country_id FROM countries))
   OR (l.postal_code IS NOT NULL AND NOT regexp_matches(l.postal_code, '[0-9]'))
"""


PLACE_LEVELS = ("region", "country", "location", "department")


def payroll_by_place(
    employees: DataFrame, departments: DataFrame, locations: DataFrame, countries: DataFrame, regions: DataFrame
) -> DataFrame:
    """Headcount and payroll of the company, each region, country, location and department.

    Every employee row counts at every level.  Where an id leads nowhere, that
    place and all wider ones are unknown and NULL, which is one place of its
    own; ``grouping_id`` keeps it apart from the NULLs of a subtotal.  Employees
    are added up by department first; one rollup then gives all levels.
    """
    # Without employees, the company still has its row.
    nobody = employees.sparkSession.range(1).select(F.lit(None).cast("bigint").alias("_department"), F.lit(0).alias("rows"), F.lit(0).alias("total"))
    placed = (
        employees.groupBy(F.col("department_id").alias("_department"))
        .agg(F.count(F.lit(1)).alias("rows"), wide_sum("salary").alias("total"))
        .unionByName(nobody)
        .join(departments.select("department_id", "department_name", F.col("location_id").alias("_location")), F.col("_department") == F.col("department_id"), "left")
        .join(locations.select("location_id", "city", F.col("country_id").alias("_country")), F.col("_location") == F.col("location_id"), "left")
        .join(countries.select("country_id", "country_name", F.col("region_id").alias("_region")), F.col("_country") == F.col("country_id"), "left")
        .join(regions.select("region_id", "region_name"), F.col("_region") == F.col("region_id"), "left")
    )
    names = ("region_name", "country_name", "city", "department_name")
    totals = placed.rollup(*(f"{level}_id" for level in PLACE_LEVELS)).agg(
        F.grouping_id().alias("summed"), F.sum("rows").cast("bigint").alias("employee_count"),
        F.coalesce(F.sum("total"), F.lit(0)).cast("decimal(28,2)").alias("total_salary"), *(F.max(name).alias(name) for name in names),
    )
    # Each id that is summed over sets a bit of grouping_id, the narrowest the lowest: 15 for the company, 0 for a department.
    level, name = F.when(F.col("summed") == 15, "company"), F.when(F.col("summed") == 15, F.lit(None).cast("string"))
    for i, place in enumerate(PLACE_LEVELS):
        bits = 7 >> i
        level = level.when(F.col("summed") == bits, place)
        name = name.when((F.col("summed") == bits) & F.col(f"{place}_id").isNotNull(), F.col(names[i]))
    return totals.where("summed = 15 OR employee_count > 0").select(
        level.alias("level"), *(f"{place}_id" for place in PLACE_LEVELS), name.alias("name"), "employee_count", "total_salary"
    )


PAYROLL_BY_PLACE_SQL = """
WITH p AS (
  SELECT r.region_id, c.country_id, l.location_id, d.department_id, r.region_name, c.country_name, l.city, d.department_name, e.salary
  FROM employees e
  LEFT JOIN departments d ON e.department_id = d.department_id
  LEFT JOIN locations l ON d.location_id = l.location_id
  LEFT JOIN countries c ON l.country_id = c.country_id
  LEFT JOIN regions r ON c.region_id = r.region_id
), s AS (
  SELECT 'company' AS level, CAST(NULL AS BIGINT) AS region_id, CAST(NULL AS VARCHAR) AS country_id, CAST(NULL AS BIGINT) AS location_id,
         CAST(NULL AS BIGINT) AS department_id, CAST(NULL AS VARCHAR) AS name, count(*) AS employee_count, sum(salary) AS total FROM p
  UNION ALL SELECT 'region', region_id, NULL, NULL, NULL, max(region_name), count(*), sum(salary) FROM p GROUP BY region_id
  UNION ALL SELECT 'country', region_id, country_id, NULL, NULL, max(country_name), count(*), sum(salary) FROM p GROUP BY region_id, country_id
  UNION ALL SELECT 'location', region_id, country_id, location_id, NULL, max(city), count(*), sum(salary) FROM p GROUP BY region_id, country_id, location_id
  UNION ALL SELECT 'department', region_id, country_id, location_id, department_id, max(department_name), count(*), sum(salary)
  FROM p GROUP BY region_id, country_id, location_id, department_id
)
SELECT * EXCLUDE (total), CAST(coalesce(total, 0) AS DECIMAL(28,2)) AS total_salary FROM s
"""
