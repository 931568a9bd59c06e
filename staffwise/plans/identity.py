"""People who may be entered more than once."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffwise.operators.similarity import one_edit_apart


#: Most people hired in one period whose names are compared by a single task.
PEOPLE_PER_PERIOD = 1_000_000
#: People that a task should get, of one period or several.
PEOPLE_PER_TASK = 300_000


def likely_same_person(employees: DataFrame, max_days: int = 30, people_per_period: int = PEOPLE_PER_PERIOD) -> DataFrame:
    """Pairs of ids hired at most ``max_days`` apart whose full names are at most one edit apart, and the fewest edits.

    Names compare without case and outer spaces; rows without a first name, a
    last name or a hire date match nobody.

    Everyone is put into the period of their hire date, and also into the next
    one if people hired there may be close enough.  A period's people go to one
    task, which compares their names on its own; only the names of periods with
    more than ``people_per_period`` people are spread over all tasks.
    """
    part = lambda column: F.lower(F.trim(column))
    day = F.unix_date("hire_date")
    period = lambda date: F.floor(date / (2 * max(1, max_days)))
    people = employees.where((part("first_name") != "") & (part("last_name") != "") & F.col("hire_date").isNotNull()).select(
        F.concat_ws(" ", part("first_name"), part("last_name")).alias("name"),
        F.struct("employee_id", "hire_date").alias("person"),
        F.explode(F.sequence(period(day), period(day + max_days))).alias("period"),
    )
    # As many rows as the calendar has periods.
    sizes = {r["period"]: r["count"] for r in people.groupBy("period").count().collect()}
    crowded = [p for p, n in sizes.items() if n > people_per_period]
    tasks = ceil(sum(sizes.values()) / PEOPLE_PER_TASK) or 1
    pairs = _close_pairs(people.where(~F.col("period").isin(crowded)).repartitionByRange(tasks, "period"), max_days)
    if crowded:
        pairs = pairs.unionByName(_close_pairs(people.where(F.col("period").isin(crowded)).repartition(tasks, "period", "name"), max_days))
    return pairs.groupBy("employee_id_1", "employee_id_2").agg(F.min("edits").alias("edits"))


def _close_pairs(people: DataFrame, max_days: int) -> DataFrame:
    """Pairs of ids with the edits between two of their names in one period; a pair may come several times."""
    names = people.groupBy("period", "name").agg(F.collect_set("person").alias("people"))
    same = names.where(F.size("people") > 1).select("people", F.col("people").alias("other_people"), F.lit(0).alias("edits"))
    near = one_edit_apart(names, "name", ["period"]).where("text < other").select("people", "other_people", F.lit(1).alias("edits"))
    x, y = F.col("x"), F.col("y")
    return (
        same.unionByName(near)
        .select("edits", "other_people", F.explode("people").alias("x"))
        .select("edits", "x", F.explode("other_people").alias("y"))
        .where((x["employee_id"] != y["employee_id"]) & (F.abs(F.datediff(x["hire_date"], y["hire_date"])) <= max_days))
        .select(
            F.least(x["employee_id"], y["employee_id"]).alias("employee_id_1"),
            F.greatest(x["employee_id"], y["employee_id"]).alias("employee_id_2"),
            "edits",
        )
    )


# DuckDB's levenshtein counts bytes, of which a character has up to four; it only narrows the pairs here.
LIKELY_SAME_PERSON_SQL = """
WITH p AS (
  SELECT DISTINCT employee_id AS id, lower(trim(first_name, ' ')) || ' ' || lower(trim(last_name, ' ')) AS n, hire_date AS d
  FROM employees WHERE trim(first_name, ' ') <> '' AND trim(last_name, ' ') <> '' AND hire_date IS NOT NULL
), near AS (
  SELECT x.id AS a, y.id AS b, x.n AS n, y.n AS m, range(1, greatest(length(x.n), length(y.n)) + 1) AS places
  FROM p x JOIN p y ON y.d BETWEEN x.d - 30 AND x.d + 30 AND x.id < y.id AND levenshtein(x.n, y.n) <= 4
), rated AS (
  SELECT a, b, CASE WHEN n = m THEN 0 WHEN len(list_filter(places, lambda i:
      substr(n, 1, i - 1) || substr(n, i + 1) = substr(m, 1, i - 1) || substr(m, i + 1)
      OR n = substr(m, 1, i - 1) || substr(m, i + 1) OR substr(n, 1, i - 1) || substr(n, i + 1) = m)) > 0 THEN 1 END AS edits
  FROM near
)
SELECT a AS employee_id_1, b AS employee_id_2, CAST(min(edits) AS INTEGER) AS edits
FROM rated WHERE edits IS NOT NULL GROUP BY a, b
"""
