"""Seeded random workforce tables for differential tests.

Every value is invented.  The generator draws from small pools so that
collisions are common: names differing only in case or trailing spaces,
repeated rows, repeated ids with other values, NULLs in every nullable
column, dangling references, zero placeholders, ties in pay, hires on
consecutive days, cycles in reporting lines and invalid history dates.
"""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import SparkSession

from staffwise.schema import TABLE_NAMES, raw_schema
from staffwise.sources.tables import EVENTS_SCHEMA

FIRST = ["Ann", "ann", "Ann ", "Bo", "Cy", "Dee", "  Eve", "Jo", "jo", "Jules"]
LAST = ["Lee", "LEE", "Lee ", "Ng", "Olsen", "Dawson", "Park", "Smithson"]


def _maybe(rng: random.Random, value, p_null: float = 0.08):
    return None if rng.random() < p_null else value


def _hire_day(rng: random.Random, start: dt.date) -> dt.date:
    """Mostly a dense six-week span (runs of days, shared days); sometimes any
    day from 1987 on (early hires, every month and weekday)."""
    draw = rng.random()
    if draw < 0.75:
        return start + dt.timedelta(days=rng.randint(0, 40))
    if draw < 0.82:
        return dt.date(1987, 1, 1) + dt.timedelta(days=rng.randint(0, 300))
    return dt.date(1987, 1, 1) + dt.timedelta(days=rng.randint(0, 14000))


def random_rows(seed: int) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    regions = [(i, rng.choice(["Europe", "europe ", "Americas", "Asia", None])) for i in range(1, 6)]
    countries = [
        (code, _maybe(rng, rng.choice(["Land", "land ", "Isle"])), _maybe(rng, rng.randint(1, 7)))
        for code in ["AA", "BB", "CC", "DD", "EE", "FF", "US"]
    ]
    regions[1] = (2, "Americas")
    countries[-1] = ("US", "Union", 2)
    locations = []
    for i in range(1, 13):
        locations.append(
            (
                i * 100,
                _maybe(rng, rng.choice(["1 Main St", "", "  ", "A Very Long Street Address Beyond Forty Chars!"])),
                _maybe(rng, rng.choice(["12345", "", "NONE", "AB1 2CD", "XYZ"])),
                rng.choice(["South Town", "south town ", "North", "  ", "East"]),
                _maybe(rng, rng.choice(["ST", "", "  ", "Province"])),
                _maybe(rng, rng.choice(["AA", "BB", "US", "US", "ZZ", "EE"])),
            )
        )
    departments = []
    for i in range(1, 16):
        departments.append(
            (
                i * 10,
                rng.choice(["Sales", "sales ", "Human Resources", "Ops", "R&D"]),
                _maybe(rng, rng.choice([0, 1000, 1001, 1002, 1003, 1004, 9999])),
                _maybe(rng, rng.choice([100, 200, 300, 400, 500, 600, 700, 9900])),
            )
        )
    jobs = [
        ("AD_PRES", "President", Decimal("200000"), Decimal("400000")),
        ("MGR", "Manager", Decimal("90000"), Decimal("200000")),
        ("mgr2", "sales manager ", Decimal("80000"), None),
        ("CLERK", "Clerk", None, Decimal("60000")),
        ("REP", "Rep", Decimal("30000"), Decimal("120000")),
    ]
    start = dt.date(2019, 12, 25)
    employees = [
        (1000, "Ada", "Top", "E1000", "555", dt.date(2019, 12, 20), "AD_PRES",
         Decimal("300000.00"), Decimal("0.00"), 0, 10)
    ]
    for eid in range(1001, 1001 + 90):
        employees.append(
            (
                eid,
                _maybe(rng, rng.choice(FIRST)),
                _maybe(rng, rng.choice(LAST), 0.04),
                _maybe(rng, f"E{rng.randint(1000, 1080)}"),
                _maybe(rng, "555.0100"),
                _maybe(rng, _hire_day(rng, start), 0.05),
                _maybe(rng, rng.choice(["MGR", "mgr2", "CLERK", "REP", "", "NOPE"])),
                _maybe(rng, Decimal(rng.choice([0, 30000, 45000, 45000, 60000, 150000, 160000, 250000]))
                       + Decimal(rng.choice(["0.00", "0.50"]))),
                _maybe(rng, Decimal(rng.choice(["0.00", "0.10", "0.25"]))),
                _maybe(rng, rng.choice([0, 1000, 1001, 1002, 1003, 1004, rng.randint(1001, 1095), 5000])),
                _maybe(rng, rng.choice([10, 20, 30, 40, 50, 60, 70, 0, 999])),
            )
        )
    # Repeated rows and repeated ids with other values.
    employees += rng.sample(employees, 8)
    for row in rng.sample(employees[1:], 4):
        changed = list(row)
        changed[7] = Decimal("77777.00")
        changed[10] = rng.choice([10, 20, 30])
        employees.append(tuple(changed))
    history = []
    for _ in range(60):
        s = start - dt.timedelta(days=rng.randint(100, 3000))
        e = s + dt.timedelta(days=rng.randint(-30, 900))
        history.append(
            (
                rng.choice([1001, 1002, 1003, 1050, 0, 4242]),
                rng.choice([s.isoformat(), s.isoformat(), "0000-00-00", s.strftime("%Y/%m/%d"), "2003-02-31"]),
                rng.choice([e.isoformat(), e.isoformat(), "", " " + e.isoformat() + " "]),
                rng.choice(["MGR", "CLERK", "", "GONE"]),
                _maybe(rng, rng.choice([10, 20, 30, 777])),
            )
        )
    history += rng.sample(history, 5)
    return {
        "regions": regions,
        "countries": countries,
        "locations": locations,
        "departments": departments,
        "jobs": jobs,
        "employees": employees,
        "job_history": history,
    }


def random_events(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    base = dt.datetime(2024, 1, 15)
    out = []
    for i in range(40):
        ts = base + dt.timedelta(seconds=rng.randint(-10**6, 10**6), microseconds=rng.randint(0, 999999))
        out.append((i, _maybe(rng, ts), rng.randint(1, 5), "view", 1.0, "{}"))
    return out


def write_random_tables(spark: SparkSession, folder: str, seed: int) -> str:
    rows = random_rows(seed)
    for name in TABLE_NAMES:
        spark.createDataFrame(rows[name], raw_schema(name)).coalesce(1).write.mode("overwrite").parquet(
            f"{folder}/{name}.parquet"
        )
    spark.createDataFrame(random_events(seed), EVENTS_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
        f"{folder}/events.parquet"
    )
    return folder
