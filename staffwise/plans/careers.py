"""Reports that follow people through their past jobs to their present one.

A past job is a job_history row with two real dates, end not before start;
employee_id 0 means nobody.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staffwise.functions import is_blank
from staffwise.operators.grouping import dealt
from staffwise.operators.quality import conform_job_history
from staffwise.sources.catalog import stored


def _past_jobs(job_history: DataFrame) -> DataFrame:
    return conform_job_history(job_history).where((F.col("employee_id") != 0) & (F.col("end_date") >= F.col("start_date")))


def department_headcount_history(
    job_history: DataFrame, employees: DataFrame, first_year: int = 1987, last_year: int = 2025
) -> DataFrame:
    """How many different people each department had on 31 December of every year.

    People are in a past job's department from its first to its last day, and
    in their present one from their earliest hire date or the day after their
    latest past job, whichever is later.  Nobody leaves.  Someone in several
    departments counts in each; a NULL department has its own rows.

    Each stay becomes the range of year ends it covers, cut to what earlier
    stays of the same person in the department leave.  Ranges turn into changes
    of the headcount, which add up per department and year before they are
    carried forward, so there is never a row for each person and year.
    """
    past = _past_jobs(job_history)
    people = employees.where("employee_id <> 0")
    latest_end = past.groupBy("employee_id").agg(F.max("end_date").alias("last_end"))
    since = (
        people.groupBy("employee_id")
        .agg(F.min("hire_date").alias("hired"))
        .join(latest_end, "employee_id", "left")
        .select("employee_id", F.greatest("hired", F.date_add("last_end", 1)).alias("since"))
    )
    present = people.select("employee_id", "department_id").distinct().join(since.where("since IS NOT NULL"), "employee_id")
    last_day = F.col("end_date") == F.make_date(F.year("end_date"), F.lit(12), F.lit(31))
    stays = past.select(
        "employee_id", "department_id", F.year("start_date").alias("first"), (F.year("end_date") - F.when(last_day, 0).otherwise(1)).alias("last")
    ).unionByName(present.select("employee_id", "department_id", F.year("since").alias("first"), F.lit(last_year).alias("last")))
    in_order = Window.partitionBy("employee_id", "department_id").orderBy("first", "last").rowsBetween(Window.unboundedPreceding, -1)
    free = F.greatest("first", F.lit(first_year), F.max("last").over(in_order) + 1)
    ranges = stays.withColumns({"first": free, "last": F.least("last", F.lit(last_year))}).where("first <= last")
    change = F.explode(F.array(F.struct(F.col("first").alias("year"), F.lit(1).alias("n")), F.struct((F.col("last") + 1).alias("year"), F.lit(-1).alias("n"))))
    changes = ranges.select("department_id", change.alias("change")).groupBy("department_id", "change.year").agg(F.sum("change.n").alias("n"))
    years = Window.partitionBy("department_id").orderBy("year")  # at most a row for each year
    levels = changes.select(
        "department_id", "year", F.sum("n").over(years).alias("employee_count"), F.coalesce(F.lead("year").over(years), F.lit(last_year + 1)).alias("until")
    ).where(f"employee_count > 0 AND year <= {last_year}")
    return levels.select(F.explode(F.sequence("year", F.col("until") - 1)).alias("year"), "department_id", "employee_count")


_PAST_JOBS_SQL = """
past AS (
  SELECT * FROM (
    SELECT employee_id, job_id, department_id,
      CASE WHEN regexp_matches(start_date, '^ *[0-9]{4}-[0-9]{2}-[0-9]{2} *$')
           THEN CAST(try_strptime(trim(start_date), '%Y-%m-%d') AS DATE) END AS s,
      CASE WHEN regexp_matches(end_date, '^ *[0-9]{4}-[0-9]{2}-[0-9]{2} *$')
           THEN CAST(try_strptime(trim(end_date), '%Y-%m-%d') AS DATE) END AS e
    FROM job_history WHERE employee_id <> 0
  ) WHERE e >= s
)
"""

DEPARTMENT_HEADCOUNT_HISTORY_SQL = f"""
WITH {_PAST_JOBS_SQL},
present AS (
  SELECT employee_id, department_id,
    greatest((SELECT min(hire_date) FROM employees x WHERE x.employee_id = m.employee_id),
             (SELECT max(e) + 1 FROM past WHERE past.employee_id = m.employee_id)) AS s
  FROM employees m WHERE employee_id <> 0
), stays AS (
  SELECT employee_id, department_id, s, e FROM past
  UNION ALL SELECT employee_id, department_id, s, DATE '9999-12-31' FROM present WHERE s IS NOT NULL
)
SELECT CAST(y AS INTEGER) AS year, department_id, count(DISTINCT employee_id) AS employee_count
FROM stays JOIN range(1987, 2026) r(y) ON make_date(y, 12, 31) BETWEEN s AND e
GROUP BY y, department_id
"""


def career_moves(job_history: DataFrame, employees: DataFrame) -> DataFrame:
    """How often people moved from one job code to the next, and how many people did.

    A career is a person's past jobs by first day, then job code, and last the
    job they hold now: the smallest code among their employee rows.  Blank
    codes are no jobs; rows with one first day and code are one job.
    """
    named = F.col("job_id").isNotNull() & ~is_blank("job_id")
    past = _past_jobs(job_history).where(named).select("employee_id", F.lit(0).alias("now"), F.col("start_date").alias("start"), "job_id").distinct()
    present = employees.where(named & (F.col("employee_id") != 0)).groupBy("employee_id").agg(F.min("job_id").alias("job_id"))
    jobs = past.unionByName(present.select("employee_id", F.lit(1).alias("now"), F.lit(None).cast("date").alias("start"), "job_id"))
    career = Window.partitionBy("employee_id").orderBy("now", "start", "job_id")
    moves = jobs.select("employee_id", F.col("job_id").alias("from_job_id"), F.lead("job_id").over(career).alias("to_job_id")).where("to_job_id IS NOT NULL")
    by_person = moves.groupBy("from_job_id", "to_job_id", "employee_id").agg(F.count(F.lit(1)).alias("n"))
    return by_person.groupBy("from_job_id", "to_job_id").agg(F.sum("n").alias("moves"), F.count(F.lit(1)).alias("employees"))


CAREER_MOVES_SQL = f"""
WITH {_PAST_JOBS_SQL},
jobs AS (
  SELECT DISTINCT employee_id, 0 AS now, s, job_id FROM past WHERE trim(job_id, ' ') <> ''
  UNION ALL SELECT employee_id, 1, NULL, min(job_id) FROM employees
  WHERE trim(job_id, ' ') <> '' AND employee_id <> 0 GROUP BY employee_id
), moves AS (
  SELECT employee_id, job_id AS from_job_id, lead(job_id) OVER (PARTITION BY employee_id ORDER BY now, s, job_id) AS to_job_id FROM jobs
)
SELECT from_job_id, to_job_id, count(*) AS moves, count(DISTINCT employee_id) AS employees
FROM moves WHERE to_job_id IS NOT NULL GROUP BY from_job_id, to_job_id
"""


def job_successors(job_history: DataFrame, employees: DataFrame) -> DataFrame:
    """Per past job, the next other person to start in its job and department after its last day.

    People start a past job on its first day, and their present one on their
    earliest hire date or the day after their latest past job, whichever is
    later.  Of several on one day the smallest id counts.  Without a successor,
    a job code or a department (0 is none), successor_id and days are NULL.

    Only the two smallest ids of a day can be anyone's successor, and people
    who leave on one day share their answers.  So a job and department has a
    few rows for each calendar day, however many people work there, and one
    ordered pass over them finds the next start and the next by someone else.
    """
    rows = job_history.count() + employees.count()
    columns = ["employee_id", "start_date", "end_date", "job_id", "department_id"]
    past = dealt(_past_jobs(job_history).select(*columns), "employee_id", rows=rows).distinct()
    people = dealt(employees.where("employee_id <> 0").select("employee_id", "hire_date", "job_id", "department_id"), "employee_id", rows=rows)
    since = (
        people.groupBy("employee_id")
        .agg(F.min("hire_date").alias("hired"))
        .join(past.groupBy("employee_id").agg(F.max("end_date").alias("last_end")), "employee_id", "left")
        .select("employee_id", F.greatest("hired", F.date_add("last_end", 1)).alias("day"))
    )
    placed = ~is_blank("job_id") & (F.col("department_id") != 0)
    place = ["job_id", "department_id"]
    present = people.where(placed).select(*place, "employee_id").join(since.where("day IS NOT NULL"), "employee_id")
    starts = past.where(placed).select(*place, F.col("start_date").alias("day"), "employee_id").unionByName(present)
    on_day = Window.partitionBy(*place, "day").orderBy("employee_id")
    starts = dealt(starts, *place, "day", rows=rows).withColumn("nth", F.dense_rank().over(on_day)).where("nth <= 2").drop("nth").distinct()

    # Latest first; people who leave on a day come before those who start on it, so they see later starts only.
    ends = past.where(placed).select(*place, F.col("end_date").alias("day"), F.lit(None).cast("bigint").alias("employee_id")).distinct()
    backwards = Window.partitionBy(*place).orderBy(F.desc("day"), F.desc_nulls_first("employee_id"))
    start = F.when(F.col("employee_id").isNotNull(), F.struct("day", "employee_id"))
    later = F.last(start, ignorenulls=True).over(backwards.rowsBetween(Window.unboundedPreceding, -1))
    so_far = backwards.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    answers = (
        dealt(starts.unionByName(ends), *place, rows=rows)
        .withColumn("next", later)
        .withColumn("other", F.last(F.when(F.col("next.employee_id") != F.col("employee_id"), F.col("next")), ignorenulls=True).over(so_far))
        .where("employee_id IS NULL")
        .select(*place, F.col("day").alias("end_date"), "next", "other")
    )
    successor = F.when(F.col("next.employee_id") != F.col("employee_id"), F.col("next")).otherwise(F.col("other"))
    return (
        dealt(past, *place, "end_date", rows=rows)
        .join(dealt(stored(answers, "job-successors"), *place, "end_date", rows=rows), [*place, "end_date"], "left")
        .withColumn("successor", successor)
        .select(
            "employee_id", "start_date", "end_date", *place,
            F.col("successor.employee_id").alias("successor_id"), F.datediff("successor.day", "end_date").alias("days"),
        )
    )


JOB_SUCCESSORS_SQL = f"""
WITH {_PAST_JOBS_SQL},
jobs AS (SELECT DISTINCT employee_id, s AS start_date, e AS end_date, job_id, department_id FROM past),
starts AS (
  SELECT employee_id, job_id, department_id, start_date AS s FROM jobs
  UNION SELECT employee_id, job_id, department_id,
    greatest((SELECT min(hire_date) FROM employees x WHERE x.employee_id = m.employee_id),
             (SELECT max(e) + 1 FROM past WHERE past.employee_id = m.employee_id))
  FROM employees m WHERE employee_id <> 0
)
SELECT j.*, n.employee_id AS successor_id, CAST(n.s - j.end_date AS INTEGER) AS days
FROM jobs j LEFT JOIN starts n
  ON n.job_id = j.job_id AND n.department_id = j.department_id AND n.s > j.end_date AND n.employee_id <> j.employee_id
  AND trim(j.job_id, ' ') <> '' AND j.department_id <> 0
QUALIFY row_number() OVER (PARTITION BY j.employee_id, j.start_date, j.end_date, j.job_id, j.department_id ORDER BY n.s, n.employee_id) = 1
"""
