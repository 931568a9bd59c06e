"""Helpers that run DuckDB reference SQL and compare results as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import os

import duckdb
import pytest

TABLES = (
    "regions", "countries", "locations", "departments", "jobs", "employees", "job_history", "events",
)


def duck_rows(sql: str, base: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    try:
        for t in TABLES:
            path = f"{base}/{t}.parquet"
            if os.path.isdir(path):
                path = f"{path}/*.parquet"
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
        cur = con.execute(sql)
        names = [d[0] for d in cur.description]
        return names, [tuple(r) for r in cur.fetchall()]
    finally:
        con.close()


def canon(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, str(v))
    if isinstance(v, decimal.Decimal):
        return (2, format(v.normalize(), "f") if v != 0 else "0")
    if isinstance(v, float):
        if math.isnan(v):
            return (3, "nan")
        return (2, format(decimal.Decimal(repr(v)).quantize(decimal.Decimal("1e-9")).normalize(), "f"))
    if isinstance(v, int):
        return (2, str(v))
    if isinstance(v, (dt.datetime, dt.date)):
        return (4, v.isoformat())
    if isinstance(v, (list, tuple)):
        return (5, tuple(canon(x) for x in v))
    return (6, str(v))


def canon_rows(rows) -> list[tuple]:
    return sorted(tuple(canon(v) for v in r) for r in rows)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


#: What a job says where its reference SQL fails too: a one-row lookup that finds several rows.
SEVERAL_ROWS = {
    "managers_hired_after": "SCALAR_SUBQUERY_TOO_MANY_ROWS",
    "name_lookup": "more than one name for employee_id",
}


def check_job(spark, job, name: str, sql: str, base: str) -> None:
    """``job`` returns the columns and rows of ``sql``, or both fail for the reason given above."""
    try:
        ref_names, ref_rows = duck_rows(sql, base)
    except duckdb.Error as error:
        assert "More than one row" in str(error)
        with pytest.raises(Exception, match=SEVERAL_ROWS[name]):
            spark_rows(job(spark, base))
        return
    names, rows = spark_rows(job(spark, base))
    assert names == ref_names
    assert len(rows) == len(ref_rows)
    assert canon_rows(rows) == canon_rows(ref_rows)
