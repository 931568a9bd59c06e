"""A small, made-up set of the workforce tables that packs the awkward cases
into a few rows: NULLs, blanks, zero placeholders, dangling references,
repeated rows and ids, names differing only in case or trailing spaces, ties,
runs of hiring days across a month end, hires before their manager, a cycle
in the reporting lines, and invalid job-history dates.

All names, addresses, numbers and dates are invented for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import SparkSession

from staffwise.schema import TABLE_NAMES, raw_schema
from staffwise.sources.tables import EVENTS_SCHEMA

d = dt.date.fromisoformat

REGIONS = [(1, "Europe"), (2, "Americas "), (3, "Asia"), (4, "Empty Region"), (5, None), (6, "europe")]

COUNTRIES = [
    ("US", "United States", 2),
    ("UK", "United Kingdom ", 1),
    ("FR", None, 1),
    ("JP", "Japan", 3),
    ("XX", "Nowhere", 9),
    ("NR", "No Region", None),
    ("CA", "Canada", 2),
    ("DE", "germany", 6),
]

LOCATIONS = [
    (100, "1 Main St", "12345", "South City", "CA", "US"),
    (200, "", "", "north town ", " ", "UK"),
    (300, "3 Rue", "NONE", "Paris", "  ", "FR"),
    (400, "4 Road", None, "Tokyo", None, "JP"),
    (500, "5 Way", "ABC", "Lost", "X", "ZZ"),
    (600, "6 Avenue That Is Much Longer Than Forty Chars", "99999", "SOUTH bay", "ON", "CA"),
    (700, "7 St", "11111", "Nowhereville", "N", None),
    (800, "8 Platz", "10115", "Berlin", "BE", "DE"),
    (900, "9 Lane", "22222", "South City ", "CA", "US"),
]

DEPARTMENTS = [
    (10, "Sales", 101, 100),
    (20, "sales ", 102, 200),
    (30, "Human Resources", 103, 300),
    (40, "Empty Dept", 0, 400),
    (50, "Fulfilment", 104, 100),
    (60, "No Location", None, None),
    (70, "Ghost Location", 105, 9999),
    (80, "Tokyo Ops", 106, 400),
    (90, "Berlin Lab", 107, 800),
    (100, "South Bay Office", 999, 600),
]

JOBS = [
    ("AD_PRES", "President", D("200000"), D("400000")),
    ("SA_MAN", "Sales Manager", D("100000"), D("200000")),
    ("SA_REP", "Sales Rep ", D("5000"), D("120000")),
    ("hr_man", "hr manager", D("8000"), D("150000")),
    ("CLERK", "Clerk", None, None),
    ("A_JOB_CODE_TOO_LONG", "Job With A Title Longer Than Thirty Five Chars", None, None),
]


def _e(eid, first, last, email, hire, job, salary, comm, mgr, dept, phone="555.0100"):
    return (
        eid,
        first,
        last,
        email,
        phone,
        None if hire is None else d(hire),
        job,
        None if salary is None else D(salary),
        None if comm is None else D(comm),
        mgr,
        dept,
    )


EMPLOYEES = [
    _e(100, "Ada", "King", "AKING", "2019-12-30", "AD_PRES", "300000.00", "0.00", 0, 90),
    _e(101, "Jon", "Snowson", "JSNOW", "2020-01-01", "SA_MAN", "180000.00", "0.20", 100, 10),
    _e(102, "jane", "Doe", "JDOE", "2020-01-03", "SA_MAN", "180000.00", "0.20", 100, 20),
    _e(103, "Hal", "Jordan", "HJORDAN", "2019-12-31", "hr_man", "150000.00", "0.00", 100, 30),
    _e(104, "Ivy", "Stone", "ISTONE", "2020-01-31", "SA_MAN", "150000.00", None, 100, 50),
    _e(105, "Gus", "Fring", "GFRING", "2020-02-01", "SA_REP", "150000.50", "0.00", 100, 70),
    _e(106, None, "Nakamura", "HNAKA", "2020-02-02", "SA_REP", "160000.00", "0.10", 100, 80),
    _e(107, "Otto", "Berg", "OBERG", "2020-07-15", "CLERK", None, "0.00", 100, 90),
    # Reports of 101 in Sales: ties, a value exactly at the mean, a repeated row.
    _e(110, "John", "Smithson", "JSMITH", "2020-01-02", "SA_REP", "60000.00", "0.10", 101, 10),
    _e(111, "JOHN ", "Smith", "JSMITH2", "2020-01-04", "SA_REP", "40000.00", "0.00", 101, 10),
    _e(112, "Mary", "Smith", "MSMITH", "2019-12-29", "SA_REP", "60000.00", "0.05", 101, 10),
    _e(112, "Mary", "Smith", "MSMITH", "2019-12-29", "SA_REP", "60000.00", "0.05", 101, 10),
    _e(113, "Zoe", "Young", None, "2020-08-31", "SA_REP", "80000.00", "0.00", 101, 10),
    # The same id twice with other pay and department (a later correction).
    _e(114, "Tom", "Hardy", "THARDY", "2020-03-02", "SA_REP", "70000.00", "0.00", 102, 20),
    _e(114, "Tom", "Hardy", "THARDY", "2020-03-02", "SA_REP", "90000.00", "0.00", 102, 10),
    # Missing or dangling values.
    _e(115, "Nora", None, "NNULL", "2020-07-01", "CLERK", "30000.00", "0.00", 103, 30),
    _e(116, "Liam", "Noname", "LNONAME", None, "CLERK", "30000.00", "0.00", 103, 30),
    _e(117, "Emma", "Nojob", "ENOJOB", "2020-07-04", None, "20000.00", "0.00", 103, 30),
    _e(118, "Finn", "Blank", "FBLANK", "2020-08-01", "", "25000.00", "0.00", 103, 0),
    _e(119, "Gail", "Ghost", "GGHOST", "2020-08-30", "NOPE", "0.00", "0.00", 999, 999),
    _e(120, "Hugo", "Nodept", "HNODEPT", "2020-07-05", "CLERK", "35000.00", "0.00", None, None),
    _e(121, "Iris", "Nodept", "INODEPT", "2020-07-06", "CLERK", None, "0.00", 100, None),
    _e(122, "Jack", "Alone", "JALONE", "2020-02-29", "CLERK", "45000.00", "0.00", 106, 80),
    # Long names; outliers; a weekend hire in the Americas.
    _e(123, "Bartholomew-Alexander", "Featherstonehaugh-Cholmondeley", "BFEATHERSTONEHAUGHCHOLMONDELEY",
       "2020-01-05", "SA_REP", "500.00", "0.00", 104, 50),
    _e(124, "Cleo", "Paid", "CPAID", "2020-01-04", "SA_REP", "260000.00", "0.40", 104, 50),
    # A reporting cycle (125 -> 126 -> 125) and someone reporting into it.
    _e(125, "Cy", "Cycle", "CCYCLE", "2021-05-03", "CLERK", "30000.00", "0.00", 126, 50),
    _e(126, "Di", "Cycle", "DCYCLE", "2021-05-04", "CLERK", "30000.00", "0.00", 125, 50),
    _e(127, "Ed", "Loop", "ELOOP", "2021-05-08", "CLERK", "31000.00", "0.00", 125, 50),
    # Ids that only a job-history row or nobody refers to.
    _e(128, "  Jo", "Space", "JSPACE", "2020-09-30", "CLERK", "30000.00", "0.00", 101, 10),
    _e(129, "Kim", "Lee ", "KLEE", "2020-11-15", "CLERK", "30000.00", "0.00", 128, 20),
]

JOB_HISTORY = [
    (101, "2015-01-01", "2019-12-31", "SA_REP", 10),
    (101, "2015-01-01", "2019-12-31", "SA_REP", 10),
    (101, "2015-01-01", "2018-06-30", "SA_REP", 10),
    (102, "2010-02-28", "2014-03-01", "CLERK", None),
    (103, "0000-00-00", "0000-00-00", "", 30),
    (104, "2016-05-05", "", "CLERK", 50),
    (105, "2003/02/01", "2004-02-01", "CLERK", 70),
    (106, "2003-02-31", "2004-02-01", "CLERK", 80),
    (107, "2012-06-01", "2011-06-01", "CLERK", 90),
    (110, " 2017-03-01 ", "2017-04-01", "SA_REP", 10),
    (0, "2001-01-01", "2002-01-01", "CLERK", 10),
    (555, "2001-01-01", "2002-01-01", "GONE", 777),
]

EVENTS = [
    (1, dt.datetime(2024, 1, 31, 23, 59, 59, 900000), 7, "click", 1.0, "{}"),
    (2, dt.datetime(2024, 2, 1, 0, 0, 0), 7, "view", 2.0, "{}"),
    (3, dt.datetime(2024, 2, 3, 12, 0, 0), 8, "view", None, None),
    (4, None, 9, "click", 3.5, "{}"),
    (5, dt.datetime(2023, 12, 25, 6, 30, 15, 123456), 9, "buy", 10.0, "{}"),
    (5, dt.datetime(2023, 12, 25, 6, 30, 15, 123456), 9, "buy", 10.0, "{}"),
    (6, dt.datetime(2020, 2, 29, 13, 1, 2), 10, "view", 0.0, "{}"),
]

ROWS = {
    "regions": REGIONS,
    "countries": COUNTRIES,
    "locations": LOCATIONS,
    "departments": DEPARTMENTS,
    "jobs": JOBS,
    "employees": EMPLOYEES,
    "job_history": JOB_HISTORY,
}


def write_edge_tables(spark: SparkSession, folder: str) -> str:
    """Write the tables as ``<folder>/<table>.parquet`` and return the folder."""
    for name in TABLE_NAMES:
        df = spark.createDataFrame(ROWS[name], raw_schema(name))
        df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    spark.createDataFrame(EVENTS, EVENTS_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
        f"{folder}/events.parquet"
    )
    return folder
