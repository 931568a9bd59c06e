"""Texts one edit apart, and people with such names, against comparisons of all pairs."""

import datetime as dt
import itertools
import random

from staffwise.operators.similarity import one_edit_apart
from staffwise.plans.identity import likely_same_person

EMPLOYEE = "employee_id long, first_name string, last_name string, hire_date date"


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_pairs_of_texts_match_all_distances(spark):
    rng = random.Random(4)
    texts = {"", "a", "aa", "aaa", "é", "é", "😀a", "😀b", "😀"} | {"".join(rng.choices("ab é", k=rng.randint(0, 6))) for _ in range(200)}
    found = [tuple(r) for r in one_edit_apart(spark.createDataFrame([(t,) for t in [*texts, None]], "name string"), "name").collect()]
    assert len(found) == len(set(found))
    assert set(found) == {p for p in itertools.permutations(texts, 2) if edits(*p) == 1}


def test_people_match_all_pairs(spark):
    rng = random.Random(5)
    first, last = ["Ann", "ann ", "Anne", "Jo", "Jó", " ", None], ["Lee", "Leo", " LEE", "Li", ""]
    rows = [(rng.randint(1, 150), rng.choice(first), rng.choice(last), dt.date(1969, 10, 1) + dt.timedelta(rng.randint(0, 300))) for _ in range(250)]
    rows += [(i, "Common", "Name", dt.date(2000, 1, 1)) for i in range(500, 540)] + [(1, "Ann", "Lee", None)]  # made up for the test
    for days in (0, 30):
        expected = {}
        for x, y in itertools.product(rows, rows):
            if x[0] < y[0] and all((n or "").strip() for n in (*x[1:3], *y[1:3])) and x[3] and y[3] and abs((x[3] - y[3]).days) <= days:
                n = edits(*(f"{r[1].strip()} {r[2].strip()}".lower() for r in (x, y)))
                if n <= 1:
                    expected[x[0], y[0]] = min(n, expected.get((x[0], y[0]), 1))
        for people_per_period in (10**6, 60, 1):
            found = likely_same_person(spark.createDataFrame(rows, EMPLOYEE), days, people_per_period).collect()
            assert {(r.employee_id_1, r.employee_id_2): r.edits for r in found} == expected and len(found) == len(expected)
    assert likely_same_person(spark.createDataFrame([], EMPLOYEE)).count() == 0


def test_names_are_compared_where_they_are(spark):
    names = spark.createDataFrame([(1, "ann lee"), (1, "ann leo"), (2, "ann le")], "period int, name string").repartition(3, "period")
    pairs = one_edit_apart(names, "name", ["period"])
    assert {tuple(r) for r in pairs.collect()} == {(1, "ann lee", "ann leo"), (1, "ann leo", "ann lee")}
    assert pairs._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1].count("Exchange ") == 1
